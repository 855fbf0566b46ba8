"""Quarterly, monthly and daily economic series aligned to a daily calendar.

Each value applies from the first day of its period, which is before its publication date. Models
that use these columns therefore have a slight look-ahead bias.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwright.functions.columns import aggregate, text_literal
from barwright.functions.dates import period_start
from barwright.functions.numbers import finite
from barwright.operators.keys import get_latest_records

# Start of the analysis period. Earlier bars are used only for indicator warm-up.
FIRST_DATE = dt.date(2023, 8, 27)

# The daily table has one row for each observation of this series.
CALENDAR_SERIES = "DGS1"


class MacroFeature(NamedTuple):
    """Definition of a column in the daily macro table.

    Attributes:
        series: The source series ID.
        period: Each day is joined to the observation dated at the start of this period.
        change_over: Report the relative change over this many observations; 0 reports the level.
        fill_forward: Whether to forward-fill missing values.
    """

    series: str
    period: str
    change_over: int = 0
    fill_forward: bool = False


MACRO_FEATURES = {
    "gdppot_us_yoy": MacroFeature("GDPPOT", "quarter", change_over=4),
    "gdppot_us_qoq": MacroFeature("GDPPOT", "quarter", change_over=1),
    "cpi_core_yoy": MacroFeature(
        "CPILFESL", "month", change_over=12, fill_forward=True
    ),
    "cpi_core_mom": MacroFeature("CPILFESL", "month", change_over=1, fill_forward=True),
    "trade_balance_us_yoy": MacroFeature("BOPGSTB", "month", change_over=12),
    "trade_balance_us_mom": MacroFeature("BOPGSTB", "month", change_over=1),
    "fedfunds": MacroFeature("FEDFUNDS", "month", fill_forward=True),
    "dgs1": MacroFeature("DGS1", "day", fill_forward=True),
    "dgs5": MacroFeature("DGS5", "day", fill_forward=True),
    "dgs10": MacroFeature("DGS10", "day", fill_forward=True),
}


def macro_table(
    series_df: DataFrame,
    first_date: dt.date = FIRST_DATE,
    features: Mapping[str, MacroFeature] = MACRO_FEATURES,
) -> DataFrame:
    """Build the daily macro table from the latest revision of each raw observation."""
    series_ids = {CALENDAR_SERIES, *(feature.series for feature in features.values())}
    filtered_df = series_df.filter(F.col("series_id").isin(*series_ids)).filter(
        f"obs_date >= DATE'{first_date}'"
    )
    return align_to_daily_calendar(
        get_latest_records(filtered_df, ["series_id", "obs_date"], ["obs_id"]), features
    )


def align_to_daily_calendar(
    observations_df: DataFrame, features: Mapping[str, MacroFeature]
) -> DataFrame:
    """Resample observations to daily rows. The query fails if a series has duplicate dates.

    A series has at most one row per calendar day, which bounds the size of every window partition.
    """
    calendar_df = observations_df.filter(f"series_id = '{CALENDAR_SERIES}'").selectExpr(
        "obs_date AS date"
    )
    lookup_structs = ", ".join(
        f"struct({text_literal(name)} AS feature, {feature.fill_forward} AS fill_forward, "
        f"{period_start('date', feature.period)} AS obs_date)"
        for name, feature in features.items()
    )
    forward_filled = "last(value, true) OVER (PARTITION BY feature ORDER BY date)"
    daily_values_df = (
        calendar_df.selectExpr("date", f"inline(array({lookup_structs}))")
        .join(
            _compute_feature_values(observations_df, features),
            ["feature", "obs_date"],
            "left",
        )
        .selectExpr(
            "date", "feature", f"IF(fill_forward, {forward_filled}, value) AS value"
        )
    )
    pivot_exprs = {
        name: f"max(IF(feature = {text_literal(name)}, value, NULL))"
        for name in features
    }
    period_exprs = {
        f"{period}_start": period_start("date", period)
        for period in ("quarter", "month")
    }
    return aggregate(daily_values_df, ["date"], period_exprs | pivot_exprs)


def _compute_feature_values(
    observations_df: DataFrame, features: Mapping[str, MacroFeature]
) -> DataFrame:
    """Return one row per feature and observation of its source series."""
    over_clause = "OVER (PARTITION BY series_id ORDER BY obs_date)"
    duplicate_error = (
        "raise_error(series_id || ' has two observations on ' || obs_date)"
    )
    levels_df = observations_df.selectExpr(
        "*",
        f"IF(lag(obs_date) {over_clause} = obs_date, {duplicate_error}, {finite('value')}) AS level",
    )

    def build_value_expr(feature: MacroFeature) -> str:
        if not feature.change_over:
            return "level"
        return f"try_divide(level, lag(level, {feature.change_over}) {over_clause}) - 1"

    candidate_structs = ", ".join(
        f"struct({text_literal(name)} AS feature, {text_literal(feature.series)} AS series, "
        f"{build_value_expr(feature)} AS value)"
        for name, feature in features.items()
    )
    return (
        levels_df.selectExpr(
            "series_id", "obs_date", f"array({candidate_structs}) AS candidates"
        )
        .selectExpr(
            "obs_date", "inline(filter(candidates, it -> it.series = series_id))"
        )
        .drop("series")
    )
