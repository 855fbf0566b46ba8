"""Daily rankings of predictions and tickers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwright.features.bars import (
    FUTURE_GROWTH_COLUMN,
    LABEL_COLUMN,
    growth_ratios,
    next_bar_targets,
)
from barwright.functions.columns import aggregate, with_columns
from barwright.functions.dates import utc_date
from barwright.functions.windows import lead
from barwright.operators.ordering import number_rows, top_k
from barwright.operators.panel import Panel, Study
from barwright.session import checkpoint
from barwright.sources.predictions import BUY_THRESHOLD, buy_signal_expr


def get_ranking_order(score_column: str = "probability") -> list[Column]:
    """Return the sort order for predictions: score descending, then ticker and timestamp."""
    return [F.desc(score_column), F.asc("ticker"), F.asc("ts")]


def with_day_rank(
    predictions_df: DataFrame,
    score_column: str = "probability",
    superset: DataFrame | None = None,
) -> DataFrame:
    """Add each prediction's ``day_rank`` within its date, or null if it has no score.

    See ``number_rows`` for ``superset``.
    """
    ranked_df = number_rows(
        predictions_df, ["date"], get_ranking_order(score_column), "day_rank", superset
    )
    return with_columns(
        ranked_df, {"day_rank": f"IF({score_column} IS NULL, NULL, int(day_rank))"}
    )


def get_top_and_bottom_k(
    predictions_df: DataFrame, k: int = 3, num_latest: int = 10
) -> DataFrame:
    """Return the top ``k`` and bottom ``k`` predictions for each date.

    The ``latest`` column flags the last ``num_latest`` rows of each side, by date and rank.
    """
    scored_df = predictions_df.filter("probability IS NOT NULL")
    scored_df = checkpoint(
        scored_df.select("date", "ticker", "ts", "close", "probability")
    )
    reverse_order = [F.asc("probability"), F.desc("ticker"), F.desc("ts")]
    top_df = top_k(scored_df, ["date"], get_ranking_order(), k, "day_rank").selectExpr(
        "*", "'top' AS side"
    )
    bottom_df = (
        top_k(scored_df, ["date"], reverse_order, k, "from_last")
        .join(aggregate(scored_df, ["date"], {"day_rows": "count(*)"}), "date")
        .selectExpr(
            *scored_df.columns,
            "day_rows + 1 - from_last AS day_rank",
            "'bottom' AS side",
        )
    )
    recency_rank = (
        "row_number() OVER (PARTITION BY side ORDER BY date DESC, day_rank DESC)"
    )
    return top_df.unionByName(bottom_df).selectExpr(
        "side",
        "date",
        "int(day_rank) AS day_rank",
        "ticker",
        "ts",
        "close",
        "probability",
        f"{recency_rank} <= {num_latest} AS latest",
    )


def confirmed_signals(
    predictions: Panel, threshold: float = BUY_THRESHOLD
) -> DataFrame:
    """Return the buy signals followed by a rise on the next bar, ranked within each date.

    This looks ahead and keeps only true positives, so it is not a measure of model quality.
    """
    is_signal = buy_signal_expr(threshold)
    confirmed_df = predictions.compute(next_bar_targets()).filter(
        f"{is_signal} AND close > 0 AND {LABEL_COLUMN} = 1"
    )
    confirmed_df = confirmed_df.select("ticker", "ts", "date", "probability")
    return with_day_rank(
        confirmed_df, superset=predictions.rows.filter(is_signal)
    ).selectExpr(
        "ticker", "ts", "string(date) AS date_label", "probability", "day_rank AS place"
    )


def get_momentum_leaders(bars: Panel, k: int = 3, lookback: int = 4) -> DataFrame:
    """Return each date's top ``k`` tickers by momentum at their last bar, with next-bar growth."""
    momentum_study = growth_ratios([lookback])
    (momentum_column,) = momentum_study.columns
    date_study = Study([{"date": utc_date(), "next_date": lead(utc_date())}], after=1)
    closing_bars_df = bars.compute(
        momentum_study, next_bar_targets(), date_study
    ).filter(f"date IS DISTINCT FROM next_date AND {momentum_column} IS NOT NULL")
    leaders_df = top_k(
        closing_bars_df, ["date"], [F.desc(momentum_column), "ticker"], k, "place"
    )
    return leaders_df.select(
        "date", "place", "ticker", "ts", "close", momentum_column, FUTURE_GROWTH_COLUMN
    )
