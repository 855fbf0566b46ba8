"""Check approximate and sampling jobs against exact results."""

import pandas as pd
import pytest

from barwright.plans import reports
from barwright.reports.profiles import sample_signals
from tests.comparison import run_sql_definition, to_pandas


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, test_data, awkward_dir):
    return awkward_dir if request.param == "awkward" else str(test_data / "sf0.1")


def assert_quantiles_within_rank_error(row: pd.Series, values: pd.Series) -> None:
    estimates = row.filter(regex=r"^q\d+$")
    assert estimates.is_monotonic_increasing
    for name, estimate in estimates.items():
        level = int(name[1:]) / 100
        assert (values < estimate).sum() <= (level + 0.001) * len(values) + 1
        assert (values <= estimate).sum() >= (level - 0.001) * len(values) - 1


def test_approx_growth_quantiles(spark, data_dir):
    exact = run_sql_definition(data_dir, "build_bar_features").dropna(
        subset="growth_future_1h"
    )
    groups = {("ticker", name): rows for name, rows in exact.groupby("ticker")}
    groups["all", "*"] = exact
    result = to_pandas(reports.approx_growth_quantiles(spark, data_dir))

    assert sorted(zip(result["scope"], result["ticker"])) == sorted(groups)
    for _, row in result.iterrows():
        values = groups[row["scope"], row["ticker"]]["growth_future_1h"]
        assert row["value_count"] == len(values)
        assert (row["minimum"], row["maximum"]) == (values.min(), values.max())
        assert_quantiles_within_rank_error(row, values)


def test_approx_score_profile(spark, data_dir):
    exact = run_sql_definition(data_dir, "predictions")
    months = exact["date"].map(lambda date: date.replace(day=1))
    groups = dict(iter(exact.groupby([exact["split"].fillna("unknown"), months])))
    result = to_pandas(reports.approx_score_profile(spark, data_dir))

    assert sorted(zip(result["split"], result["month_start"])) == sorted(groups)
    for _, row in result.iterrows():
        rows = groups[row["split"], row["month_start"]]
        assert (row["row_count"], row["scored"]) == (
            len(rows),
            rows["probability"].count(),
        )
        assert row["tickers"] == pytest.approx(
            rows["ticker"].nunique(), rel=0.05, abs=1
        )
        assert row["bar_times"] == pytest.approx(rows["ts"].nunique(), rel=0.05, abs=1)
        if row["scored"]:
            assert_quantiles_within_rank_error(row, rows["probability"].dropna())


def test_samples_five_distinct_source_signals_per_predictor(spark, data_dir):
    signals = run_sql_definition(data_dir, "test_signals")
    sample = to_pandas(reports.sample_test_signals(spark, data_dir))

    assert len(sample.merge(signals)) == len(sample)
    assert not sample.duplicated(["predictor", "ticker", "ts"]).any()
    draws = sample.groupby("predictor")["draw"].agg(sorted).to_dict()
    assert draws == dict.fromkeys(signals["predictor"], [1, 2, 3, 4, 5])


def test_sample_is_uniform_and_depends_only_on_seed(spark):
    signals = spark.range(4000).selectExpr(
        "IF(id < 1000, 'RARE', 'COMMON') AS ticker",
        "timestamp(id) AS ts",
        "1D AS close",
        "0.9D AS probability",
    )
    sample = sorted(sample_signals(signals, 800, seed=1).collect())
    assert sum(row.ticker == "RARE" for row in sample) == pytest.approx(200, abs=40)
    assert sample == sorted(
        sample_signals(signals.repartition(3), 800, seed=1).collect()
    )
    assert sample != sorted(sample_signals(signals, 800, seed=2).collect())
