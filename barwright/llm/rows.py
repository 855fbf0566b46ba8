"""Helpers for joining computed results back to their source rows."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwright.session import broadcast_cells, checkpoint

ColumnBuilder = Callable[[Column], Mapping[str, Column]]

# Size of one row key in a hash table, measured in numeric cells.
_CELLS_PER_KEY = 8


def row_key() -> Column:
    """Return a null-safe document join key that distinguishes different texts with the same id."""
    return F.struct(F.col("doc_id"), F.xxhash64("text").alias("text_hash"))


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def unused_column_name(df: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    name = "_work"
    while name in existing_names:
        name += "_"
    return name


def fields(*names: str) -> ColumnBuilder:
    """Return a column builder that extracts the named fields from a struct."""
    return lambda struct: {name: struct[name] for name in names}


def with_derived_columns(
    df: DataFrame, value: Column, build_columns: ColumnBuilder
) -> DataFrame:
    """Compute ``value`` once per row and add the columns that ``build_columns`` derives from it."""
    temp_col = unused_column_name(df)
    return (
        df.withColumn(temp_col, value)
        .withColumns(dict(build_columns(F.col(temp_col))))
        .drop(temp_col)
    )


def join_derived_columns(
    docs: DataFrame, lookup: DataFrame, build_columns: ColumnBuilder
) -> DataFrame:
    """Add columns derived from the ``lookup`` row whose ``row`` matches the document's ``row_key``.

    ``build_columns`` receives that row as a struct, or null if there is no match. Uses a shuffle
    hash join with ``lookup`` as the build side to avoid sorting the texts.
    """
    key_col = unused_column_name(docs)
    keyed = docs.withColumn(key_col, row_key())
    struct_col = unused_column_name(keyed)
    packed = lookup.select(F.col("row").alias(key_col), F.struct("*").alias(struct_col))
    joined = keyed.join(packed.hint("shuffle_hash"), key_col, "left")
    return joined.withColumns(dict(build_columns(F.col(struct_col)))).drop(
        key_col, struct_col
    )


def anti_join_rows(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the documents whose ``row_key`` is not in the ``row`` column of ``excluded``.

    Counts the keys and broadcasts them if they fit, which avoids shuffling the texts.
    """
    key_col = unused_column_name(docs)
    keys = checkpoint(excluded.select(F.col("row").alias(key_col)).distinct())
    can_broadcast = keys.count() * _CELLS_PER_KEY <= broadcast_cells(docs.sparkSession)
    keys = keys.hint("broadcast" if can_broadcast else "shuffle_hash")
    return (
        docs.withColumn(key_col, row_key())
        .join(keys, key_col, "left_anti")
        .drop(key_col)
    )


def salted_left_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], spread: str
) -> DataFrame:
    """Left-join ``lookup`` on ``keys``, using salting to handle key skew in ``df``.

    ``lookup`` can be any size but must be unique on ``keys``. The salt is a hash of the ``spread``
    column, and each lookup row is replicated only for the salts that occur with its key. ``df`` is
    read twice, so it should be narrow and materialized.
    """
    salt_col = unused_column_name(df)
    salted = df.withColumn(
        salt_col, F.pmod(F.xxhash64(spread), 4 * get_shuffle_partitions(df))
    )
    replicated = salted.select(*keys, salt_col).distinct().join(lookup, list(keys))
    return salted.join(replicated, [*keys, salt_col], "left").drop(salt_col)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch],
    find_group_starts: Callable[[pa.RecordBatch], np.ndarray],
) -> Iterator[pa.RecordBatch]:
    """Rebatch a task's rows so that no contiguous group is split across batches.

    ``find_group_starts`` returns the offsets in a batch at which a group is known to begin.
    """
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        starts = find_group_starts(batch)
        if len(starts) and (pending or starts[-1] > 0):
            yield pa.concat_batches([*pending, batch.slice(0, starts[-1])])
            pending, batch = [], batch.slice(starts[-1])
        pending.append(batch)
    if pending:
        yield pa.concat_batches(pending)
