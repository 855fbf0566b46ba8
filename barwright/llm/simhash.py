"""SimHash near-duplicate detection, using the anchors of a covering code as blocking keys.

Fingerprints are deduplicated first. Each distinct fingerprint is then replicated to its nearby
anchors and compared only with the home rows there: the fingerprints whose home anchor it is.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from barwright.functions.columns import quoted
from barwright.llm.components import find_component_roots, reduce_to_star_forest
from barwright.llm.covering import COARSE_CODES, FINE_CODES, AnchorFinder, PerfectCode
from barwright.llm.expressions import map_text_bytes
from barwright.llm.rows import (
    join_derived_columns,
    fields,
    row_key,
    salted_left_join,
    get_shuffle_partitions,
    unused_column_name,
    rebatch_by_group,
)
from barwright.operators.joins import prepare_lookup_table
from barwright.session import checkpoint

HASH_SEED = 42

_ANCHOR_ASSIGNMENT_SCHEMA = "fingerprint BIGINT, anchor BIGINT, home BOOLEAN"
_PROBES_PER_TILE = 8
# Above this many fingerprints, every anchor of the coarse code would be a hot key.
_COARSE_FINGERPRINT_THRESHOLD = 2**28


@dataclass(frozen=True)
class SimHashConfig:
    """Settings for SimHash near-duplicate detection.

    Fingerprints are built from shingles of ``shingle_words`` words and are linked if their Hamming
    distance is at most ``max_distance``.

    The other fields affect performance only, never the result. ``code`` defines the anchors and by
    default is chosen from the fingerprint count. Hot anchors are split into tiles of about
    ``tile_rows`` home rows and as many non-home rows.
    """

    shingle_words: int = 3
    max_distance: int = 3
    code: Sequence[PerfectCode] | None = None
    tile_rows: int = 1024


def find_near_duplicates(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Add ``fingerprint`` (a signed 64-bit integer) and ``component_id`` to every row.

    ``component_id`` is the smallest id in the row's connected component. Null texts and texts
    without words have fingerprint 0 and are linked like any other. Rows with null ids are also
    linked, but ``component_id`` is null only if every id in the component is null.
    """
    members = _assign_components(docs, config)
    component_ids = members.groupBy("root").agg(
        F.min("row.doc_id").alias("component_id")
    )
    members_with_ids = salted_left_join(members, component_ids, ["root"], spread="row")
    return join_derived_columns(
        docs, members_with_ids, fields("fingerprint", "component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep exactly one row per ``find_near_duplicates`` component, with its columns unchanged.

    The row with the smallest id is kept, with nulls ordered last. Ties are broken by the text hash
    and then by the remaining columns.
    """
    sort_key = F.struct(F.col("row.doc_id").isNull().alias("nameless"), "row")
    representatives = (
        _assign_components(docs, config)
        .groupBy("root")
        .agg(F.min(sort_key).alias("leader"))
    )
    key_col = unused_column_name(docs)
    keys = representatives.select(F.col("leader.row").alias(key_col)).hint(
        "shuffle_hash"
    )
    candidates = docs.withColumn(key_col, row_key()).join(keys, key_col)
    tiebreaker = F.struct(
        *(quoted(name) for name in docs.columns if name != "text")
    ).cast("string")
    row_number = F.row_number().over(Window.partitionBy(key_col).orderBy(tiebreaker))
    return (
        candidates.withColumn(key_col, row_number)
        .filter(F.col(key_col) == 1)
        .drop(key_col)
    )


def hash_shingles(text: bytes, width: int) -> np.ndarray:
    """Return the XXH64 of each lowercased ``width``-word shingle; shorter texts are one shingle."""
    words = text.lower().split()
    shingles = zip(*(words[start:] for start in range(min(width, len(words)))))
    return np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), np.uint64
    )


def fingerprint(text: bytes, width: int) -> int:
    """Return the signed 64-bit SimHash: the bits set in more than half of the shingle hashes."""
    hashes = hash_shingles(text, width)
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[0])


def link_fingerprints(
    fingerprints: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return edges (``high``, ``low``) that connect all fingerprints within ``max_distance``.

    The ``fingerprint`` column must be distinct. Each task emits a spanning forest of the matching
    pairs it finds rather than every pair.
    """
    code = config.code or (
        COARSE_CODES
        if fingerprints.count() <= _COARSE_FINGERPRINT_THRESHOLD
        else FINE_CODES
    )
    anchors = AnchorFinder(code, config.max_distance)

    def assign_anchors(df: DataFrame) -> DataFrame:
        return df.mapInArrow(
            partial(_replicate_to_anchors, anchors=anchors), _ANCHOR_ASSIGNMENT_SCHEMA
        )

    # Detect hot anchors from a sample of the fingerprints. This only affects partitioning.
    stride = max(config.tile_rows // _PROBES_PER_TILE, 1)
    sample = assign_anchors(
        fingerprints.filter(F.pmod(F.hash("fingerprint"), stride) == 0)
    )
    tiled = _with_tiles(assign_anchors(fingerprints), sample, config.tile_rows / stride)
    partitioned = tiled.repartition("anchor", "tile")
    ordered = partitioned.sortWithinPartitions("anchor", "tile", F.desc("home"))
    compare = partial(_compare_within_tiles, distance=config.max_distance)
    return ordered.mapInArrow(compare, "high BIGINT, low BIGINT")


def _assign_components(docs: DataFrame, config: SimHashConfig) -> DataFrame:
    """Return each distinct ``row``, its ``fingerprint`` and ``root``, the component's minimum."""
    simhash = map_text_bytes(partial(fingerprint, width=config.shingle_words), "BIGINT")
    rows = checkpoint(
        docs.select(row_key().alias("row"), simhash.alias("fingerprint")).distinct()
    )
    fingerprints = rows.select("fingerprint").distinct()
    # Each row will fan out into hundreds, so fix the partition count to prevent AQE coalescing.
    repartitioned = checkpoint(
        fingerprints.repartition(get_shuffle_partitions(docs), "fingerprint")
    )
    roots = find_component_roots(link_fingerprints(repartitioned, config))
    roots = roots.withColumnRenamed("node", "fingerprint")
    joined = salted_left_join(rows, roots, ["fingerprint"], spread="row")
    return checkpoint(joined.withColumn("root", F.coalesce("root", "fingerprint")))


def _with_tiles(
    assignments: DataFrame, sample: DataFrame, samples_per_tile: float
) -> DataFrame:
    """Add ``tile``, splitting each hot anchor into a grid of its home rows by all its rows.

    Each home row is replicated as a home row across one grid row, and every row of the anchor is
    replicated down one grid column, so every candidate pair still shares a tile.
    """

    def num_splits(count: Column) -> Column:
        return F.greatest(F.ceil(count / samples_per_tile), F.lit(1)).cast("int")

    grid_sizes = sample.groupBy("anchor").agg(
        num_splits(F.count_if("home")).alias("height"),
        num_splits(F.count("*")).alias("width"),
    )
    with_grid = assignments.join(
        prepare_lookup_table(grid_sizes.filter("width > 1")), "anchor", "left"
    )
    height = F.col("height")
    width = F.col("width")
    is_home = F.col("home")
    grid_row = F.pmod(F.xxhash64("fingerprint", F.lit("row")), height)
    grid_col = F.pmod(F.xxhash64("fingerprint", F.lit("column")), width)

    # Non-negative steps index the tiles of the grid column; negative steps those of the grid row.
    steps = F.sequence(F.when(is_home, -width).otherwise(0), height - 1)
    step = F.col("step")
    replicated = with_grid.withColumn("step", F.explode_outer(steps)).filter(
        ~is_home | step.isNull() | (step != grid_row)
    )
    tile = F.when(step < 0, grid_row * width - step - 1).otherwise(
        step * width + grid_col
    )
    return replicated.select(
        "fingerprint",
        "anchor",
        F.zeroifnull(tile).alias("tile"),
        F.coalesce(step < 0, is_home).alias("home"),
    )


def _replicate_to_anchors(
    batches: Iterable[pa.RecordBatch], anchors: AnchorFinder
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fingerprints = batch["fingerprint"].to_numpy()
        for start in range(0, len(fingerprints), 512):
            assignments = anchors.visits(fingerprints[start : start + 512])
            yield pa.record_batch(
                list(map(pa.array, assignments)), ["fingerprint", "anchor", "home"]
            )


def _find_tile_starts(batch: pa.RecordBatch) -> np.ndarray:
    anchors = batch["anchor"].to_numpy()
    tiles = batch["tile"].to_numpy()
    return np.flatnonzero(np.diff(anchors) | np.diff(tiles)) + 1


def _compare_within_tiles(
    batches: Iterable[pa.RecordBatch], distance: int
) -> Iterator[pa.RecordBatch]:
    """Compare each home row with the later rows in its tile, vectorized across a batch's tiles."""
    for batch in rebatch_by_group(batches, _find_tile_starts):
        fingerprints = batch["fingerprint"].to_numpy()
        tile_ends = np.append(_find_tile_starts(batch), len(batch))
        home_idx = np.flatnonzero(batch["home"].to_numpy(zero_copy_only=False))
        other_idx = tile_ends[np.searchsorted(tile_ends, home_idx, side="right")] - 1
        pairs = []
        while (is_active := other_idx > home_idx).any():
            home_idx = home_idx[is_active]
            other_idx = other_idx[is_active]
            left = fingerprints[home_idx]
            right = fingerprints[other_idx]
            is_match = np.bitwise_count((left ^ right).view(np.uint64)) <= distance
            pairs.append((left[is_match], right[is_match]))
            other_idx = other_idx - 1
        if pairs:
            high, low = reduce_to_star_forest(*np.concatenate(pairs, axis=1))
            yield pa.record_batch({"high": high, "low": low})
