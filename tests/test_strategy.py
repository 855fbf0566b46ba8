"""Test picks, exits and compounding against manually calculated results."""

import pyarrow.parquet as pq
import pytest
from barwright.plans.strategy import predictor_scorecard
from barwright.sources.predictions import build_prediction_panel
from barwright.sources.raw import SCORED_BARS
from tests.tables import make_dataframe, score


def make_prediction_panel(spark, scores):
    return build_prediction_panel(make_dataframe(spark, SCORED_BARS, scores))


def test_scorecard_includes_predictor_column_present_only_in_later_file(
    spark, tmp_path
):
    base_df = make_dataframe(spark, SCORED_BARS, [score(0, 0.1)])
    evolved_df = make_dataframe(
        spark, SCORED_BARS, [score(1, 0.1, score_id=2)]
    ).selectExpr("*", "1 AS pred_new")
    (tmp_path / "scored_bars.parquet").mkdir()
    for name, df in {"a": base_df, "b": evolved_df, "c": base_df}.items():
        pq.write_table(
            df.toArrow(), tmp_path / "scored_bars.parquet" / f"{name}.parquet"
        )
    trade_counts = dict(
        predictor_scorecard(spark, str(tmp_path))
        .select("predictor", "trades")
        .collect()
    )
    assert trade_counts["pred_new"] == 1
