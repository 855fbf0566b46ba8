"""The wide feature table: bars with their indicators, candlestick patterns and market context."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from barwright.features.bars import basic_studies
from barwright.features.macro import FIRST_DATE
from barwright.functions.columns import to_select_exprs
from barwright.functions.dates import utc_date
from barwright.functions.windows import lag
from barwright.indicators import cycle, momentum, trend, volume
from barwright.indicators.patterns import all_patterns
from barwright.indicators.transforms import PRICE_TRANSFORMS
from barwright.operators.joins import prepare_lookup_table, unique_side
from barwright.operators.keys import get_earliest_records
from barwright.operators.panel import Panel, Study
from barwright.session import run_concurrently


def indicator_studies() -> list[Study]:
    """Return all indicators that can be computed with window functions, using default periods."""
    return [
        Study([PRICE_TRANSFORMS]),
        momentum.rate_of_change(),
        momentum.commodity_channel_index(),
        momentum.stochastics(),
        momentum.williams_r(),
        momentum.ultimate_oscillator(),
        momentum.relative_strength(),
        momentum.stochastic_rsi(),
        trend.simple_average_oscillators(),
        trend.macd(),
        trend.fixed_factor_macd(),
        trend.trix(),
        trend.aroon(),
        trend.average_true_range(),
        trend.directional_movement(),
        volume.volume_indicators(),
        volume.money_flow_index(),
        volume.chaikin_oscillator(),
    ]


def with_indicators(bars: Panel, *more: Study) -> DataFrame:
    """Add the 55 indicator columns, log volume and 61 pattern columns to each bar's latest version.

    Any additional studies are computed in the same pass.
    """
    # Compute the cycle first, so only narrow rows go through Python workers and the second shuffle.
    cycle_panel = cycle.with_dominant_cycle(
        bars, cycle.PERIOD_RECURRENCE, cycle.PHASE_RECURRENCE
    )
    phase_studies = [Study([cycle.SINE_LINES]), cycle.trend_mode()]
    studies = [*phase_studies, *more, *indicator_studies(), *all_patterns()]
    return cycle_panel.compute(*studies, tasks=bars.even_tasks()).drop(
        *cycle.TREND_MODE_INPUTS
    )


def compute_opening_indicators(bars: Panel) -> DataFrame:
    """Return the ``with_indicators`` rows for each ticker's first bar of each UTC day.

    The windows cover all bars, but the final expressions are evaluated only for the opening bars.
    """
    is_opening_bar = f"{utc_date()} IS DISTINCT FROM {lag(utc_date())}"
    flagged_df = with_indicators(bars, Study([{"opens_day": is_opening_bar}], before=1))
    return flagged_df.filter("opens_day").drop("opens_day")


def with_market_context(
    bars: DataFrame, indexes: DataFrame, macro: DataFrame
) -> DataFrame:
    """Left join bars to the macro table on ``date`` and to the index table on exact ``ts``.

    ``has_macro`` and ``has_indexes`` flag whether each matched. No bar is dropped or duplicated.
    """
    macro_df = macro.selectExpr(
        "* EXCEPT (quarter_start, month_start)", "true AS has_macro"
    )
    indexes_df = indexes.selectExpr("*", "true AS has_indexes")
    macro_df, indexes_df = run_concurrently(
        bars.sparkSession,
        partial(unique_side, macro_df, ["date"], "The macro table"),
        partial(unique_side, indexes_df, ["ts"], "The index table"),
    )
    joined_df = bars.join(macro_df, "date", "left").join(indexes_df, "ts", "left")
    match_flags = {name: f"{name} IS NOT NULL" for name in ("has_macro", "has_indexes")}
    context_columns = [
        name for name in joined_df.columns if name not in (*bars.columns, *match_flags)
    ]
    return joined_df.selectExpr(
        *bars.columns, *to_select_exprs(match_flags), *context_columns
    )


def feature_table(
    bars: Panel,
    indexes: DataFrame,
    macro: DataFrame,
    first_date: dt.date = FIRST_DATE,
    more: Sequence[Study] = (),
) -> DataFrame:
    """Build one feature row per bar from ``first_date`` on, using earlier bars for warm-up."""
    features_df = filter_from_date(
        with_indicators(bars, *basic_studies(), *more), first_date
    )
    return with_market_context(features_df, indexes, macro).drop(
        "has_macro", "has_indexes"
    )


def filter_from_date(df: DataFrame, first_date: dt.date = FIRST_DATE) -> DataFrame:
    """Return the rows whose ``date`` is on or after ``first_date``."""
    return df.filter(f"date >= DATE'{first_date}'")


def with_daily_opening_features(bars: DataFrame, features_df: DataFrame) -> DataFrame:
    """Join each bar to the features of its ticker's first bar on the same ``date``.

    This simulates a trading desk that refreshes its indicators once a day.
    """
    join_keys = ["ticker", "date"]
    feature_columns = [name for name in features_df.columns if name not in bars.columns]
    opening_df = get_earliest_records(
        features_df.selectExpr(*join_keys, "ts", *feature_columns), join_keys, ["ts"]
    ).drop("ts")
    return bars.join(prepare_lookup_table(opening_df), join_keys).selectExpr(
        *bars.columns, *feature_columns
    )
