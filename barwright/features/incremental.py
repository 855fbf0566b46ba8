"""A feature table that is updated incrementally, without recomputing its full history.

The table stores the inputs and smoothing state alongside the features. An update resumes from the
last row before each ticker's earliest change, so it computes and writes only the affected rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barwright.features.bars import (
    FUTURE_GROWTH_COLUMN,
    LABEL_COLUMN,
    growth_ratios,
    moving_averages,
    next_bar_targets,
    volatility,
)
from barwright.functions.columns import aggregate
from barwright.functions.dates import DAY_SECONDS, interval_start
from barwright.indicators import resumable
from barwright.indicators.resumable import INPUT_COLUMNS
from barwright.operators.joins import broadcast_if_small, prepare_lookup_table
from barwright.operators.panel import Panel, get_window_bounds
from barwright.session import checkpoint
from barwright.sources.bars import BAR_KEY
from barwright.sources.store import Table

FEATURES = (
    "growth_1h",
    FUTURE_GROWTH_COLUMN,
    "sma20",
    "volatility",
    LABEL_COLUMN,
    "rsi",
    "atr",
    "obv",
)

_WINDOW_STUDIES = (
    growth_ratios([1]),
    moving_averages(),
    volatility(),
    next_bar_targets(),
)
_LOOKBACK_ROWS = 1 + get_window_bounds(_WINDOW_STUDIES)[0]

# Row counts are tracked per ticker in four-week periods.
_PERIOD_SECONDS = 28 * DAY_SECONDS


class IncrementalFeatureStore:
    """A feature table plus per-period row counts that determine which periods an update reads.

    An undercount is safe and only makes an update read more data. A missing period is not, so each
    period is registered with a zero count before its rows are written and recounted afterwards.
    """

    def __init__(self, spark: SparkSession, base_path: str) -> None:
        self.table = Table(
            spark, f"{base_path}/running_features", BAR_KEY, by_time=True
        )
        self.counts = Table(
            spark, f"{base_path}/running_feature_counts", BAR_KEY, ["bars"]
        )

    def exists(self) -> bool:
        """Return whether ``build`` has completed."""
        return self.counts.exists()

    def build(self, bars: Panel) -> None:
        """Compute and store the features for the full history."""
        self.counts.replace(
            _count_bars_by_period(self.table.replace(compute_initial_features(bars)))
        )

    def update(self, updates_df: DataFrame) -> None:
        """Upsert features for new and corrected bars, which must be unique by key."""
        updates_df = checkpoint(updates_df.select(*BAR_KEY, *INPUT_COLUMNS))
        self.counts.upsert(_count_bars_by_period(updates_df, count="0L"))
        self.table.upsert(
            compute_feature_updates(
                checkpoint(self.history_for(updates_df)), updates_df
            )
        )
        self.counts.upsert(
            _count_bars_by_period(
                self.table.read_near(updates_df, _PERIOD_SECONDS, "ticker")
            )
        )

    def history_for(self, updates_df: DataFrame) -> DataFrame:
        """Read each updated ticker's stored rows from the lookback before its first update on."""
        starts_df = aggregate(
            _count_bars_by_period(updates_df), ["ticker"], {"start": "min(ts)"}
        )
        window_prefix = (
            "PARTITION BY ticker ORDER BY ts DESC ROWS BETWEEN UNBOUNDED PRECEDING AND"
        )
        gap_expr = f"zeroifnull(sum(IF(ts < start, bars, 0)) OVER ({window_prefix} 1 PRECEDING))"
        periods_df = (
            self.counts.read()
            .join(starts_df, "ticker")
            .selectExpr("*", f"{gap_expr} AS gap")
        )
        required_periods_df = periods_df.filter(f"gap < {_LOOKBACK_ROWS}")
        return self.table.read_near(required_periods_df, _PERIOD_SECONDS, "ticker")


def compute_initial_features(bars: Panel) -> DataFrame:
    """Compute the feature table for the full history."""
    return _select_stored_columns(
        _compute_features(bars.with_rows(resumable.with_initial_state(bars.rows)))
    )


def compute_feature_updates(stored_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Compute the feature rows to upsert for the incoming bars, which must be unique by key."""
    updates_df = checkpoint(_filter_changed_bars(updates_df, stored_df))
    starts_df = aggregate(updates_df, ["ticker"], {"first_change": "min(ts)"})
    affected_df = stored_df.join(prepare_lookup_table(starts_df), "ticker")
    recompute_df = affected_df.filter("ts >= first_change").select(
        *BAR_KEY, *INPUT_COLUMNS
    )
    lookback_df = resumable.get_last_rows(
        affected_df.filter("ts < first_change"), _LOOKBACK_ROWS
    )
    existing_df = resumable.build_seed_rows(lookback_df).unionByName(
        recompute_df, allowMissingColumns=True
    )
    combined_df = existing_df.selectExpr("*", "false AS is_fresh").unionByName(
        updates_df.selectExpr("*", "true AS is_fresh"), allowMissingColumns=True
    )
    features_df = _compute_features(Panel(checkpoint(combined_df), version="is_fresh"))
    # Also rewrite the last unchanged bar, because its targets depend on the next bar.
    return _select_stored_columns(features_df.filter("coalesce(bars_back, 0) <= 1"))


def _count_bars_by_period(bars_df: DataFrame, count: str = "count(*)") -> DataFrame:
    bucketed_df = bars_df.selectExpr(
        "ticker", f"{interval_start('ts', _PERIOD_SECONDS)} AS ts"
    )
    return aggregate(bucketed_df, BAR_KEY, {"bars": count})


def _filter_changed_bars(updates_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return only new or changed bars, since most rows in a backfill are already stored."""
    keys_df = broadcast_if_small(updates_df.select(*BAR_KEY), updates_df.count())
    matched_df = stored_df.join(keys_df, list(BAR_KEY), "left_semi")
    return updates_df.exceptAll(matched_df.select(*updates_df.columns))


def _compute_features(bars: Panel) -> DataFrame:
    return bars.compute(*_WINDOW_STUDIES, resumable.resumable_indicators())


def _select_stored_columns(features_df: DataFrame) -> DataFrame:
    return features_df.selectExpr(
        *dict.fromkeys((*BAR_KEY, *INPUT_COLUMNS, *FEATURES, *resumable.STATE_COLUMNS))
    )
