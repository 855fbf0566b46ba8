"""Prediction tables, either written by this library or supplied externally."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from barwright.errors import MissingDataError
from barwright.functions.columns import (
    double_literal,
    quoted,
    text_literal,
    with_columns,
)
from barwright.functions.dates import utc_date
from barwright.functions.numbers import finite
from barwright.operators.panel import Panel
from barwright.sources.bars import BAR_KEY
from barwright.sources.raw import SCORED_BARS
from barwright.sources.store import Table

PREDICTOR_PREFIX = "pred_"

# The minimum probability for a buy signal, and the stricter minimum for trading on it.
BUY_THRESHOLD = 0.56
TRADE_THRESHOLD = 0.58

IS_TEST_ROW = "split = 'test'"
REPORTED_SPLIT_EXPR = "coalesce(split, 'unknown')"


class Predictor(NamedTuple):
    """A source of buy signals, with SQL expressions for its score and its signal condition."""

    name: str
    score: str
    fires: str


def buy_signal_expr(threshold: float = BUY_THRESHOLD) -> str:
    """Return a SQL predicate for ``probability >= threshold`` that treats null as false."""
    return f"coalesce(probability >= {double_literal(threshold)}, false)"


def get_predictors(
    predictions_df: DataFrame, threshold: float = TRADE_THRESHOLD
) -> list[Predictor]:
    """Return one predictor per ``pred_*`` column, where a value of 1 is a signal.

    Also includes ``pred_threshold`` if there is a ``probability`` column.
    """
    predictors = [
        Predictor(name, quoted(name), f"{quoted(name)} <=> 1")
        for name in predictions_df.columns
        if name.startswith(PREDICTOR_PREFIX)
    ]
    if "probability" in predictions_df.columns:
        predictors.append(
            Predictor("pred_threshold", "probability", buy_signal_expr(threshold))
        )
    return predictors


def get_fired_signals(predictions_df: DataFrame) -> DataFrame:
    """Explode each prediction into one row per ``predictor`` that signals a buy."""
    signal_exprs = ", ".join(
        f"CASE WHEN {condition} THEN {text_literal(name)} END"
        for name, _, condition in get_predictors(predictions_df)
    )
    exploded_df = predictions_df.selectExpr(
        f"explode(array({signal_exprs})) AS predictor", "*"
    )
    return exploded_df.filter("predictor IS NOT NULL")


def build_prediction_panel(scores_df: DataFrame, test_only: bool = False) -> Panel:
    """Build a panel of the latest prediction per bar, adding its UTC ``date``.

    Non-finite numbers become null. With ``test_only``, a bar is included only if its latest
    prediction is in the test split.
    """
    finite_exprs = {
        name: finite(name) for name in ("high", "low", "close", "probability")
    }
    cleaned_df = with_columns(scores_df, {**finite_exprs, "date": utc_date()})
    if not test_only:
        return Panel(cleaned_df, version="score_id")
    # Unlike the split string, a boolean flag lets deduplication use hash instead of sort aggregation.
    flagged_df = cleaned_df.selectExpr("*", f"{IS_TEST_ROW} AS is_test")
    return Panel(flagged_df, version="score_id", condition="is_test")


def get_predictions_table(spark: SparkSession, folder: str) -> Table:
    """Return the table that stores a run's predictions. It has the columns of ``scored_bars``."""
    return Table(spark, f"{folder}/predictions", BAR_KEY, by_time=True)


def read_predictions(
    spark: SparkSession, data_dir: str, test_only: bool = False
) -> Panel:
    """Read ``scored_bars`` as a panel, falling back to the predictions saved in ``data_dir``."""
    return build_prediction_panel(
        _read_scores(spark, data_dir, with_flags=False), test_only
    )


def read_predictions_with_flags(
    spark: SparkSession, data_dir: str, test_only: bool = False
) -> Panel:
    """Like ``read_predictions``, but include the ``pred_*`` buy flag columns found in any file."""
    return build_prediction_panel(
        _read_scores(spark, data_dir, with_flags=True), test_only
    )


def _read_scores(spark: SparkSession, data_dir: str, with_flags: bool) -> DataFrame:
    try:
        scores_df = SCORED_BARS.read(spark, data_dir)
    except MissingDataError:
        if not (predictions_table := get_predictions_table(spark, data_dir)).exists():
            raise
        return predictions_table.read()
    if not with_flags:
        return scores_df
    path = SCORED_BARS.path(data_dir)
    merged_schema = spark.read.parquet(path, mergeSchema=True).schema
    flag_fields = [
        field for field in merged_schema if field.name.startswith(PREDICTOR_PREFIX)
    ]
    return spark.read.schema(StructType(scores_df.schema.fields + flag_fields)).parquet(
        path
    )
