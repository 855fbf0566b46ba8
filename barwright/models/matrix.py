"""Build model inputs from the feature table: time-based splits, dummies and numeric features."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwright.features.bars import FUTURE_GROWTH_COLUMN, LABEL_COLUMN
from barwright.functions.columns import to_select_exprs, text_literal
from barwright.functions.dates import calendar_parts, month_name
from barwright.functions.numbers import finite_or_zero
from barwright.operators.joins import broadcast_if_small
from barwright.operators.ordering import number_rows
from barwright.session import checkpoint
from barwright.sources.bars import BAR_KEY, BAR_VALUE_COLUMNS

HAS_NEXT_BAR = f"{FUTURE_GROWTH_COLUMN} IS NOT NULL"

# SQL for a row's level name in each dummy group, in vocabulary order.
DUMMY_EXPRESSIONS = {
    "month": f"concat('month_', {month_name('date')})",
    "weekday": "concat('weekday_', weekday(date))",
    "ticker": "concat('ticker_', ticker)",
    "month_weekday": f"concat('month_weekday_', {month_name('date')}, '_', weekday(date))",
}
DUMMY_NAMES_EXPR = f"array({', '.join(DUMMY_EXPRESSIONS.values())})"

_NON_FEATURE_COLUMNS = {
    *BAR_KEY,
    *BAR_VALUE_COLUMNS,
    *calendar_parts(),
    "day_offset",
    "split",
    "label",
}


def get_numeric_feature_columns(columns: Sequence[str]) -> list[str]:
    """Return the feature columns, excluding keys, raw prices and columns that leak future data."""
    return [
        name
        for name in columns
        if name not in _NON_FEATURE_COLUMNS and "future" not in name
    ]


@dataclass(frozen=True)
class TimeSplit:
    """Consecutive train, validation and test date ranges, in days since the epoch."""

    first_day: int
    last_train_day: int
    last_validation_day: int

    @classmethod
    def of(
        cls, df: DataFrame, train_percent: int = 70, validation_percent: int = 15
    ) -> TimeSplit:
        """Split the table's ``date`` range by elapsed time rather than by row count."""
        bound_exprs = (
            f"coalesce(unix_date({agg_func}(date)), 0)" for agg_func in ("min", "max")
        )
        first_day, last_day = df.selectExpr(*bound_exprs).first()
        cumulative_percents = (0, train_percent, train_percent + validation_percent)
        return cls(
            *(
                first_day + percent * (last_day - first_day) // 100
                for percent in cumulative_percents
            )
        )

    def name(self, date: str) -> str:
        """Return a SQL expression that maps a date to its split name."""
        return (
            f"CASE WHEN unix_date({date}) <= {self.last_train_day} THEN 'train' "
            f"WHEN unix_date({date}) <= {self.last_validation_day} THEN 'validation' "
            "ELSE 'test' END"
        )

    def assign(self, df: DataFrame) -> DataFrame:
        """Add each row's ``day_offset`` from the first day, and its ``split``."""
        offset_expr = f"unix_date(date) - ({self.first_day})"
        return df.selectExpr(
            "*", f"{offset_expr} AS day_offset", f"{self.name('date')} AS split"
        )


def with_split(df: DataFrame) -> DataFrame:
    """Assign a 70/15/15 train/validation/test split over the table's date range."""
    return TimeSplit.of(df).assign(df)


def build_dummy_index(df: DataFrame) -> DataFrame:
    """Return the ``name`` and zero-based ``position`` of each distinct dummy level."""
    ticker_dates_df = df.select("ticker", "date").distinct()
    levels_df = ticker_dates_df.selectExpr(
        f"posexplode({DUMMY_NAMES_EXPR}) AS (dummy_group, name)"
    )
    numbered_df = number_rows(
        checkpoint(levels_df.distinct()), [], ["dummy_group", "name"], "place"
    )
    return checkpoint(numbered_df.selectExpr("name", "int(place - 1) AS position"))


def with_dummies(df: DataFrame, levels: DataFrame) -> DataFrame:
    """Add a sparse one-hot encoding: the names and positions of each row's four active dummies."""
    level_count = levels.count()
    # There are at most 12 + 7 + 84 calendar levels, but any number of tickers. Only the ticker
    # levels are joined, since every join copies the whole row.
    calendar_levels = (
        levels.filter("NOT startswith(name, 'ticker_')")
        .select("name", "position")
        .collect()
    )
    map_entries = ", ".join(
        f"{text_literal(name)}, {position}" for name, position in calendar_levels
    )
    calendar_map = f"CAST(map({map_entries}) AS MAP<STRING, INT>)"
    lookup_df = levels.selectExpr("name AS ticker_level", "position AS ticker_position")
    join_condition = F.expr(f"{DUMMY_EXPRESSIONS['ticker']} = ticker_level")
    joined_df = df.join(
        broadcast_if_small(lookup_df, level_count), join_condition, "left"
    )
    positions = ", ".join(
        (
            "ticker_position"
            if group == "ticker"
            else f"try_element_at({calendar_map}, {level_expr})"
        )
        for group, level_expr in DUMMY_EXPRESSIONS.items()
    )
    return joined_df.selectExpr(
        *df.columns,
        f"{DUMMY_NAMES_EXPR} AS dummy_names",
        f"array({positions}) AS dummy_positions",
        f"{level_count} AS dummy_count",
    )


def build_model_matrix(
    features: DataFrame, dates: DataFrame | None = None
) -> DataFrame:
    """Build the model input matrix as plain columns that any tool can read.

    Pass a table with the same tickers and dates as ``dates`` to scan ``features`` only once.
    """
    dates = features if dates is None else dates
    return with_dummies(
        TimeSplit.of(dates).assign(features), build_dummy_index(dates)
    ).selectExpr(
        *BAR_KEY,
        "split",
        f"{LABEL_COLUMN} AS label",
        f"{HAS_NEXT_BAR} AS has_next_bar",
        *to_select_exprs(
            {
                name: finite_or_zero(name)
                for name in get_numeric_feature_columns(features.columns)
            }
        ),
        "dummy_positions",
        "dummy_count",
    )
