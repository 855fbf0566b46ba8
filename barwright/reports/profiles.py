"""Data profiles of a prediction table by split, month and date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwright.functions.columns import aggregate, text_literal, with_columns
from barwright.functions.dates import period_start
from barwright.operators.ordering import top_k
from barwright.operators.statistics import QUARTILES, approx_quantile_exprs
from barwright.sources.predictions import (
    BUY_THRESHOLD,
    IS_TEST_ROW,
    REPORTED_SPLIT_EXPR,
    buy_signal_expr,
    get_fired_signals,
    get_predictors,
)

# 2 ** 15 HyperLogLog registers give distinct counts a standard error of about 0.6%.
SKETCH_BITS = 15


def build_split_profile(
    predictions_df: DataFrame, threshold: float = BUY_THRESHOLD
) -> DataFrame:
    """Compute exact counts of rows, dates, tickers and signals per split."""
    # Pre-aggregate by ticker and date to make the two distinct counts cheap.
    ticker_days_df = aggregate(
        with_columns(predictions_df, {"split": REPORTED_SPLIT_EXPR}),
        ["split", "date", "ticker"],
        {
            "bars": "count(*)",
            "priced": "count(close)",
            "scored": "count(probability)",
            "bought": f"count_if({buy_signal_expr(threshold)})",
        },
    )
    agg_exprs = {
        "row_count": "sum(bars)",
        "closes": "sum(priced)",
        "dates": "count(DISTINCT date)",
        "tickers": "count(DISTINCT ticker)",
        "first_date": "min(date)",
        "last_date": "max(date)",
        "buys": "sum(bought)",
        "sells": "sum(scored - bought)",
        "unscored": "sum(bars - scored)",
    }
    return aggregate(ticker_days_df, ["split"], agg_exprs)


def estimate_monthly_profile(
    predictions_df: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Compute an approximate profile per split and month using bounded-size sketches."""

    def approx_distinct_expr(column: str) -> str:
        return f"hll_sketch_estimate(hll_sketch_agg(xxhash64({column}), {SKETCH_BITS}))"

    group_exprs = {
        "split": REPORTED_SPLIT_EXPR,
        "month_start": period_start("date", "month"),
    }
    agg_exprs = {
        "row_count": "count(*)",
        "scored": "count(probability)",
        "tickers": approx_distinct_expr("ticker"),
        "bar_times": approx_distinct_expr("ts"),
        **approx_quantile_exprs("probability", QUARTILES, rank_error),
    }
    return aggregate(
        with_columns(predictions_df, group_exprs), list(group_exprs), agg_exprs
    )


def build_trading_calendar(
    predictions_df: DataFrame, close_only_days: int = 5
) -> DataFrame:
    """List the dates with data. Positions open on all but the last ``close_only_days`` test dates."""
    daily_df = aggregate(
        predictions_df,
        ["date"],
        {
            "row_count": "count(*)",
            "tickers": "count(DISTINCT ticker)",
            "is_test": f"count_if({IS_TEST_ROW}) > 0",
        },
    )
    # Unpartitioned windows are safe here because there is only one row per date.
    running_test_count = "count_if(is_test) OVER (ORDER BY date)"
    return daily_df.selectExpr(
        "date",
        "row_number() OVER (ORDER BY date) - 1 AS date_index",
        "row_count",
        "tickers",
        "year(date) IS DISTINCT FROM lag(year(date)) OVER (ORDER BY date) AS first_of_year",
        f"CASE WHEN is_test THEN int({running_test_count}) - 1 END AS test_index",
        f"is_test AND count_if(is_test) OVER () - {running_test_count} >= {close_only_days} "
        "AS opens_positions",
    )


def count_signals_per_date(predictions_df: DataFrame) -> DataFrame:
    """Count signals and signaled tickers per predictor and date, omitting dates with no signals."""
    predictors = dict(enumerate(get_predictors(predictions_df)))
    signal_count_exprs = {
        f"fired_{index}": f"count_if({predictor.fires})"
        for index, predictor in predictors.items()
    }
    ticker_days_df = aggregate(
        predictions_df, ["date", "ticker"], {"bars": "count(*)", **signal_count_exprs}
    )
    count_structs = ", ".join(
        f"struct({text_literal(predictor.name)} AS predictor, sum(fired_{index}) AS signals, "
        f"count_if(fired_{index} > 0) AS tickers)"
        for index, predictor in predictors.items()
    )
    daily_agg_exprs = {
        "counts": f"array({count_structs})",
        "opportunities": "sum(bars)",
    }
    return (
        aggregate(ticker_days_df, ["date"], daily_agg_exprs)
        .selectExpr("*", "inline(counts)")
        .filter("signals > 0")
        .select("predictor", "date", "signals", "tickers", "opportunities")
    )


def sample_signals(
    predictions_df: DataFrame, sample_size: int = 5, seed: int = 42
) -> DataFrame:
    """Sample each predictor's signals uniformly. The result depends only on the seed and data."""
    hash_order = [F.xxhash64(F.lit(seed), "predictor", "ticker", "ts"), "ticker", "ts"]
    sampled_df = top_k(
        get_fired_signals(predictions_df),
        ["predictor"],
        hash_order,
        sample_size,
        "draw",
    )
    return sampled_df.select(
        "predictor", "draw", "ticker", "ts", "close", "probability"
    )
