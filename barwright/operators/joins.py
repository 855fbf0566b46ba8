"""Join helpers that broadcast a table only after checking its size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwright.operators.keys import require_unique_keys
from barwright.session import broadcast_cells, checkpoint


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint if a table of at most ``row_count`` rows is within the broadcast limit.

    Larger tables fall back to a shuffle join, where adaptive execution splits skewed partitions.
    """
    can_broadcast = row_count * len(df.columns) <= broadcast_cells(df.sparkSession)
    return F.broadcast(df) if can_broadcast else df


def prepare_lookup_table(df: DataFrame) -> DataFrame:
    """Checkpoint and count the smaller side of a join, and broadcast it if it is small enough."""
    checkpointed_df = checkpoint(df)
    return broadcast_if_small(checkpointed_df, checkpointed_df.count())


def unique_side(df: DataFrame, keys: Sequence[str], table: str) -> DataFrame:
    """Like ``prepare_lookup_table``, but require unique ``keys``; errors identify ``df`` as ``table``."""
    checkpointed_df = checkpoint(df)
    counts_df = checkpointed_df.selectExpr(
        "count(*)", f"count(DISTINCT {', '.join(keys)})"
    )
    row_count, distinct_key_count = counts_df.first()
    if row_count > distinct_key_count:
        require_unique_keys(checkpointed_df, keys, table)
    return broadcast_if_small(checkpointed_df, row_count)
