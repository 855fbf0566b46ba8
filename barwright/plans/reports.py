"""Jobs that rank, profile and summarize predictions and bars.

Jobs that read predictions accept either the raw data directory or the output directory of a main run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barwright.functions.columns import text_literal
from barwright.models.evaluation import predictor_metrics
from barwright.operators.statistics import describe, compute_histogram
from barwright.reports import growth, profiles, rankings
from barwright.sources.bars import read_bars
from barwright.sources.predictions import (
    buy_signal_expr,
    read_predictions,
    read_predictions_with_flags,
)


def _filter_by_date(df: DataFrame, day: str | None, column: str = "date") -> DataFrame:
    return df if day is None else df.filter(f"date({column}) = DATE{text_literal(day)}")


def daily_rank(spark: SparkSession, data_dir: str, day: str | None = None) -> DataFrame:
    """Return predictions as buy or sell signals ranked within each date, optionally for one day."""
    predictions = read_predictions(spark, data_dir)
    predictions = predictions.with_rows(_filter_by_date(predictions.rows, day))
    signals = predictions.current().selectExpr(
        "ticker", "ts", "date", "probability", f"{buy_signal_expr()} AS signal"
    )
    return rankings.with_day_rank(signals, superset=predictions.rows)


def top_bottom_per_date(
    spark: SparkSession, data_dir: str, day: str | None = None
) -> DataFrame:
    """Return the top three and bottom three predictions per date, optionally for one day."""
    predictions = read_predictions(spark, data_dir)
    return rankings.get_top_and_bottom_k(
        predictions.with_rows(_filter_by_date(predictions.rows, day)).current()
    )


def confirmed_signals(
    spark: SparkSession, data_dir: str, day: str | None = None
) -> DataFrame:
    """Return each date's buy signals that proved correct in hindsight, optionally for one day."""
    return _filter_by_date(
        rankings.confirmed_signals(read_predictions(spark, data_dir)), day, "date_label"
    )


def momentum_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top three tickers by end-of-day 4-bar growth, with their next price move."""
    return rankings.get_momentum_leaders(read_bars(spark, data_dir))


def split_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size, time range and signal counts of each split of the predictions table."""
    return profiles.build_split_profile(read_predictions(spark, data_dir).current())


def approx_score_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a low-cost monthly profile of the predictions, with approximate counts and quartiles."""
    return profiles.estimate_monthly_profile(
        read_predictions(spark, data_dir).current()
    )


def trading_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the dates with predictions, flagging those on which a strategy may open positions."""
    return profiles.build_trading_calendar(read_predictions(spark, data_dir).current())


def signals_per_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the signals per predictor and test date."""
    return profiles.count_signals_per_date(
        read_predictions_with_flags(spark, data_dir, test_only=True).current()
    )


def daily_signal_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics of each predictor's daily signal counts on the test split."""
    return describe(signals_per_date(spark, data_dir), ["predictor"], "double(signals)")


def sample_test_signals(
    spark: SparkSession, data_dir: str, seed: int = 42
) -> DataFrame:
    """Randomly sample five test signals per predictor for manual inspection."""
    test_rows = read_predictions_with_flags(spark, data_dir, test_only=True).current()
    return profiles.sample_signals(test_rows, seed=seed)


def probability_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 10-bin histogram of the predicted probabilities for each date."""
    return compute_histogram(
        read_predictions(spark, data_dir).current(), ["date"], "probability", bins=10
    )


def evaluate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the accuracy, precision and AUC of every stored predictor, by split."""
    return predictor_metrics(read_predictions_with_flags(spark, data_dir))


def future_growth_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact statistics of next-bar growth in the predictions, for choosing exit levels."""
    return growth.compute_growth_statistics(read_predictions(spark, data_dir))


def approx_growth_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of next-bar growth per ticker and overall, in one pass over the bars."""
    return growth.estimate_growth_quantiles(read_bars(spark, data_dir))
