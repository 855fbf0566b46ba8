"""Deduplicate tables by key and validate key uniqueness."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from barwright.errors import DuplicateKeyError
from barwright.functions.columns import aggregate, quoted
from barwright.session import group_rows


def get_latest_records(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the row with the highest ``order`` values for each key.

    Rows that tie on ``order`` must be exact duplicates. Partial aggregation reduces each task's
    rows before the shuffle, so a key with millions of versions does not cause skew.
    """
    return _deduplicate_by_key(df, keys, order, "max_by")


def get_earliest_records(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the row with the lowest ``order`` values for each key; see ``get_latest_records``."""
    return _deduplicate_by_key(df, keys, order, "min_by")


def _deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], agg_func: str
) -> DataFrame:
    # Aggregating each column separately keeps the buffers fixed-width, which allows hash aggregation.
    sort_key = order[0] if len(order) == 1 else f"struct({', '.join(order)})"
    agg_exprs = {
        name: f"{agg_func}({quoted(name)}, {sort_key})"
        for name in df.columns
        if name not in keys
    }
    return aggregate(df, keys, agg_exprs).selectExpr(*map(quoted, df.columns))


def repartition_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition for a group-by on nearly unique keys. ``df`` must be cheap to count.

    Such an aggregation keeps one entry per row. Sizing partitions by compressed bytes would put
    millions of entries in one task, so they are sized by row count instead.
    """
    spark = df.sparkSession
    min_partitions = math.ceil(df.count() / group_rows(spark))
    return df.repartition(
        max(min_partitions, spark.sparkContext.defaultParallelism), *keys
    )


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that occur in more than one row, with their ``row_count``."""
    return aggregate(df, keys, {"row_count": "count(*)"}).filter("row_count > 1")


def require_unique_keys(df: DataFrame, keys: Sequence[str], table: str) -> None:
    """Raise ``DuplicateKeyError`` if ``df`` has duplicate ``keys``, which would fan out a join."""
    duplicate = find_duplicate_keys(df, keys).first()
    if duplicate is not None:
        raise DuplicateKeyError(f"{table} repeats a key: {duplicate.asDict()}")
