"""Deduplicate lines across documents by comparing only their hashes.

Line hashes are range-partitioned and sorted by document and position, so the first row for each
hash is the occurrence to keep. Only a small bitmap per document is joined back, rather than text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwright.llm.expressions import ascii_lower, let, text_or_empty
from barwright.llm.rows import join_derived_columns, row_key, get_shuffle_partitions
from barwright.operators.joins import prepare_lookup_table
from barwright.session import checkpoint

_WHITESPACE = " \t\n\x0b\x0c\r"

# Two independent 64-bit hashes make a collision unlikely even across 10^13 lines.
_HASH_COLUMNS = ("hash_high", "hash_low")


def dedup_lines(docs: DataFrame, min_length: int = 20, min_docs: int = 3) -> DataFrame:
    """Drop duplicate lines from ``text``; add ``n_lines`` (pre-dedup), ``n_dropped`` and ``keep``.

    Lines are split on ``\\n`` and compared after trimming whitespace and ASCII lowercasing. A line
    of at least ``min_length`` code points that appears in at least ``min_docs`` documents is kept
    only in the document with the largest id, which retains all of its occurrences. See
    ``build_keep_bitmaps`` for the format of ``keep``.

    Null or empty text counts as one empty line and is left unchanged. Rows with the same id count
    as one document, and a null id sorts below all others. Rows are never removed.
    """

    def build_output_columns(found: Column) -> dict[str, Column]:
        return {
            **_deduplicated_text_columns(found),
            "n_lines": F.size(F.split(text_or_empty(), "\n")).cast("long"),
            "n_dropped": F.zeroifnull(found["n_dropped"]),
            "keep": F.coalesce(found["keep"], F.create_map().cast("MAP<INT, BIGINT>")),
        }

    return join_derived_columns(
        docs, build_keep_bitmaps(docs, min_length, min_docs), build_output_columns
    )


def drop_duplicate_lines(
    docs: DataFrame, min_length: int = 20, min_docs: int = 3
) -> DataFrame:
    """Deduplicate ``text`` as ``dedup_lines`` does, without adding any columns."""
    return join_derived_columns(
        docs, build_keep_bitmaps(docs, min_length, min_docs), _deduplicated_text_columns
    )


def build_keep_bitmaps(
    docs: DataFrame, min_length: int = 20, min_docs: int = 3
) -> DataFrame:
    """Return ``row`` (see ``row_key``), ``n_dropped`` and ``keep`` for documents with dropped lines.

    ``keep`` maps ``line // 64`` to a 64-bit word in which bit ``line % 64`` is set if the line is
    kept. The bitmap is sparse: words in which every line is kept are omitted.
    """
    dropped_df = _find_dropped_lines(
        checkpoint(_hash_lines(docs, min_length)), min_docs
    )
    bits_df = dropped_df.select(
        F.struct("doc_id", "text_hash").alias("row"),
        F.shiftright("position", 6).alias("word"),
        F.expr("shiftleft(1L, position % 64)").alias("bit"),
    )
    bitmasks_df = bits_df.groupBy("row", "word").agg(F.bit_or("bit").alias("dropped"))
    entries = F.collect_list(F.struct("word", F.bitwise_not("dropped")))
    return bitmasks_df.groupBy("row").agg(
        F.sum(F.bit_count("dropped")).alias("n_dropped"),
        F.map_from_entries(F.sort_array(entries)).alias("keep"),
    )


def apply_keep_bitmap(text: Column, bitmap: Column) -> Column:
    """Filter a text's lines with a bitmap from ``build_keep_bitmaps`` and rejoin with ``\\n``."""

    def filter_lines(lines: Column) -> Column:
        indexes = F.sequence(F.lit(0), F.shiftright(F.size(lines), 6))
        return let(
            F.transform(indexes, lambda index: F.coalesce(bitmap[index], F.lit(-1))),
            lambda bitmasks: F.filter(
                lines, lambda _, i: F.getbit(bitmasks[F.shiftright(i, 6)], i % 64) == 1
            ),
        )

    return F.array_join(let(F.split(text, "\n"), filter_lines), "\n")


def _deduplicated_text_columns(found: Column) -> dict[str, Column]:
    text = F.col("text")
    return {
        "text": F.when(found.isNull(), text).otherwise(
            apply_keep_bitmap(text, found["keep"])
        )
    }


def _hash_lines(docs: DataFrame, min_length: int) -> DataFrame:
    keyed_df = docs.select(row_key().alias("row"), "text").select("row.*", "text")
    lines_df = keyed_df.select(
        "*", F.posexplode(F.split("text", "\n")).alias("position", "line")
    )
    trimmed_df = lines_df.withColumn("line", F.btrim("line", F.lit(_WHITESPACE)))
    eligible_df = trimmed_df.filter(F.length("line") >= min_length)
    return eligible_df.withColumn("line", ascii_lower(F.col("line"))).select(
        *(
            F.xxhash64(F.lit(hash_col), "line").alias(hash_col)
            for hash_col in _HASH_COLUMNS
        ),
        "doc_id",
        "text_hash",
        "position",
    )


def _find_dropped_lines(lines_df: DataFrame, min_docs: int) -> DataFrame:
    stats_df = _with_shard_stats(_shard_hot_keys(lines_df))
    should_drop = (F.col("n_docs") >= min_docs) & ~F.col("doc_id").eqNullSafe(
        F.col("owner")
    )
    candidates_df = checkpoint(
        stats_df.filter(F.col("shard").isNotNull() | should_drop)
    )

    # Per-shard stats are partial, so aggregate each shard's first row to get the global stats.
    sharded_df = candidates_df.filter(F.col("shard").isNotNull())
    global_stats = sharded_df.filter("first").groupBy(*_HASH_COLUMNS)
    global_stats = global_stats.agg(
        F.max("owner").alias("owner"), F.sum("n_docs").alias("n_docs")
    )
    merged_df = sharded_df.drop("owner", "n_docs").join(
        prepare_lookup_table(global_stats), list(_HASH_COLUMNS)
    )
    return candidates_df.filter(F.col("shard").isNull()).unionByName(
        merged_df.filter(should_drop)
    )


def _shard_hot_keys(lines_df: DataFrame) -> DataFrame:
    """Add ``shard``, a per-document salt for hashes too frequent for one partition (else null).

    Like the range bounds, hot keys are estimated from a sample that affects only partitioning,
    not results. There are at most about four hot keys per partition.
    """
    num_partitions = get_shuffle_partitions(lines_df)
    half_partition_rows = max(lines_df.count() // (2 * num_partitions), 32)
    sample_df = lines_df.filter(
        F.pmod(F.xxhash64(*lines_df.columns), half_partition_rows) < 32
    )
    hot_keys_df = sample_df.groupBy(*_HASH_COLUMNS).count().filter("count >= 16")
    shard = F.when(
        F.col("count").isNotNull(), F.pmod(F.xxhash64("doc_id"), 4 * num_partitions)
    )
    joined_df = lines_df.join(
        prepare_lookup_table(hot_keys_df), list(_HASH_COLUMNS), "left"
    )
    return joined_df.select(*lines_df.columns, shard.alias("shard"))


def _with_shard_stats(lines_df: DataFrame) -> DataFrame:
    """Add ``owner`` (largest ``doc_id``), ``n_docs`` and a ``first`` row flag per hash and shard."""
    partition_cols = (*_HASH_COLUMNS, "shard")
    sort_cols = (F.desc_nulls_last("doc_id"), "position")
    sorted_df = lines_df.repartitionByRange(*partition_cols).sortWithinPartitions(
        *partition_cols, *sort_cols
    )
    window = Window.partitionBy(*partition_cols).orderBy(*sort_cols)
    is_first = F.row_number().over(window) == 1
    is_new_doc = is_first | ~F.col("doc_id").eqNullSafe(F.lag("doc_id").over(window))
    flagged_df = sorted_df.withColumns(
        {
            "first": is_first,
            "owner": F.first("doc_id").over(window),
            "opens": is_new_doc,
        }
    )
    n_docs = F.count_if("opens").over(Window.partitionBy(*partition_cols))
    return flagged_df.withColumn("n_docs", n_docs).drop("opens")
