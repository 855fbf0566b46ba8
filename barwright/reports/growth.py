"""Next-bar growth statistics: overall, per ticker and per candlestick pattern."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwright.features.bars import FUTURE_GROWTH_COLUMN, LABEL_COLUMN, next_bar_targets
from barwright.functions.columns import aggregate, to_select_exprs, text_literal
from barwright.indicators.patterns import all_patterns
from barwright.operators.panel import Panel, get_output_columns
from barwright.operators.statistics import describe, approx_quantile_exprs

# The lower tail suggests a stop-loss level and the upper tail a take-profit level.
GROWTH_QUANTILES = {"q10": 0.1, "q25": 0.25, "q50": 0.5, "q75": 0.75, "q95": 0.95}


def compute_growth_statistics(panel: Panel) -> DataFrame:
    """Summarize next-bar growth across all series in a single row, with exact quantiles."""
    growth_df = panel.compute(next_bar_targets()).selectExpr(
        "'all' AS scope", FUTURE_GROWTH_COLUMN
    )
    stats_df = describe(growth_df, ["scope"], FUTURE_GROWTH_COLUMN, GROWTH_QUANTILES)
    # A final global aggregation guarantees one row even when the input is empty.
    agg_exprs = {name: f"max({name})" for name in stats_df.drop("scope").columns}
    return aggregate(
        stats_df, [], agg_exprs | {"value_count": "coalesce(max(value_count), 0)"}
    )


def estimate_growth_quantiles(bars: Panel, rank_error: float = 0.001) -> DataFrame:
    """Compute approximate quantiles of next-bar growth per ticker and overall (ticker ``*``)."""
    quantiles = {name: GROWTH_QUANTILES[name] for name in ("q10", "q50", "q75", "q95")}
    agg_exprs = {
        "value_count": "count(*)",
        "minimum": f"min({FUTURE_GROWTH_COLUMN})",
        **approx_quantile_exprs(FUTURE_GROWTH_COLUMN, quantiles, rank_error),
        "maximum": f"max({FUTURE_GROWTH_COLUMN})",
    }
    growth_df = bars.compute(next_bar_targets()).filter(
        f"{FUTURE_GROWTH_COLUMN} IS NOT NULL"
    )
    return (
        growth_df.rollup("ticker")
        .agg(*map(F.expr, to_select_exprs(agg_exprs)))
        .selectExpr(
            "IF(ticker IS NULL, 'all', 'ticker') AS scope",
            "coalesce(ticker, '*') AS ticker",
            *agg_exprs,
        )
    )


def build_pattern_scorecard(bars: Panel) -> DataFrame:
    """Compute how often the next bar rose for each observed candlestick pattern and score."""
    studies = all_patterns()
    pattern_columns = get_output_columns(*studies)
    events_df = (
        bars.compute(*studies, next_bar_targets())
        .selectExpr(
            "ticker",
            FUTURE_GROWTH_COLUMN,
            LABEL_COLUMN,
            f"array({', '.join(pattern_columns)}) AS scores",
        )
        .selectExpr("* EXCEPT (scores)", "posexplode(scores) AS (number, score)")
        .filter("score != 0")
    )
    agg_exprs = {
        "events": "count(*)",
        "tickers": "count(DISTINCT ticker)",
        "followed": f"count({FUTURE_GROWTH_COLUMN})",
        "rises": f"sum({LABEL_COLUMN})",
        "rise_rate": f"try_divide(sum({LABEL_COLUMN}), count({FUTURE_GROWTH_COLUMN}))",
        "mean_growth": f"avg({FUTURE_GROWTH_COLUMN})",
    }
    pattern_literals = ", ".join(map(text_literal, pattern_columns))
    totals_df = aggregate(events_df, ["number", "score"], agg_exprs)
    return totals_df.selectExpr(
        f"array({pattern_literals})[number] AS pattern", "score", *agg_exprs
    )
