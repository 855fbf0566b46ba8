"""Time-based table layout that enables partition pruning and row group skipping.

Files are partitioned by month and sorted by minute. The minute is stored as a separate column
because the default Parquet timestamp type (INT96) has no min/max statistics.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame

from barwright.functions.columns import aggregate
from barwright.functions.dates import period_start, utc_date

MONTH, MINUTE = "_month", "_minute"

# Maximum number of spans per scan; beyond this, spans are merged across the shortest gaps.
MAX_SPANS = 16

# An inclusive (start, end) range in minutes since the epoch.
TimeSpan = tuple[int, int]


def apply_write_layout(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Add the month and minute columns, rebalance by month and sort within partitions."""
    layout_df = df.selectExpr(
        "*",
        f"{_epoch_minute_expr('ts')} AS {MINUTE}",
        f"{_month_start_expr('ts')} AS {MONTH}",
    )
    return layout_df.hint("rebalance", MONTH).sortWithinPartitions(
        MONTH, MINUTE, *key_columns
    )


def collect_time_spans(
    df: DataFrame, start_expr: str = "ts", seconds: int = 60
) -> list[TimeSpan]:
    """Return up to ``MAX_SPANS`` spans covering ``seconds`` from each row's ``start_expr``.

    Only one row per calendar hour is collected to the driver, regardless of the input size.
    """
    minutes_df = df.selectExpr(
        f"{_epoch_minute_expr(start_expr)} AS minute", "minute div 60 AS hour"
    )
    hourly_df = aggregate(
        minutes_df, ["hour"], {"first": "min(minute)", "last": "max(minute)"}
    )
    spans = sorted(
        (first, last + (seconds - 1) // 60) for _, first, last in hourly_df.collect()
    )
    gaps = [
        (left[1], right[0]) for left, right in pairwise(spans) if right[0] > left[1] + 1
    ]
    widest_gaps = sorted(sorted(gaps, key=lambda gap: gap[0] - gap[1])[: MAX_SPANS - 1])
    bounds = (
        [spans[0][0], *(bound for gap in widest_gaps for bound in gap), spans[-1][1]]
        if spans
        else []
    )
    return list(zip(bounds[::2], bounds[1::2], strict=True))


def build_span_predicate(spans: Sequence[TimeSpan]) -> str:
    """Build a SQL predicate that filters a time-partitioned table to the given spans."""
    month_predicates = ["false"]
    minute_predicates = ["false"]
    for span in spans:
        first_month, last_month = (
            _month_start_expr(f"timestamp_seconds({60 * minute}L)") for minute in span
        )
        month_predicates.append(f"{MONTH} >= {first_month} AND {MONTH} <= {last_month}")
        minute_predicates.append(f"{MINUTE} >= {span[0]} AND {MINUTE} <= {span[1]}")
    return f"({' OR '.join(month_predicates)}) AND ({' OR '.join(minute_predicates)})"


def _epoch_minute_expr(timestamp_expr: str) -> str:
    return f"floor(unix_seconds({timestamp_expr}) / 60)"


def _month_start_expr(timestamp_expr: str) -> str:
    return period_start(utc_date(timestamp_expr), "month")
