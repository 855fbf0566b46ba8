"""Check the key, join, ranking and statistics operators against brute-force results."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from barwright.errors import DuplicateKeyError
from barwright.operators.joins import unique_side
from barwright.operators.keys import (
    get_earliest_records,
    get_latest_records,
    require_unique_keys,
)
from barwright.operators.ordering import (
    forward_fill,
    number_rows,
    with_running_max,
    with_running_totals,
    top_k,
)
from barwright.operators.statistics import describe, compute_histogram
from barwright.session import GROUP_ROWS_CONF
from tests.comparison import to_pandas

PARAMETRIZE_GROUP_ROWS = pytest.mark.parametrize("group_rows", [1_000_000, 50])


@pytest.fixture
def skewed(setting) -> pd.DataFrame:
    """Return rows skewed toward one hot key, and disable AQE partition coalescing."""
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = np.random.default_rng(3)
    groups = rng.choice(["hot", "a", "b", "c"], 3000, p=[0.7, 0.2, 0.099, 0.001])
    return pd.DataFrame(
        {"g": groups, "id": rng.permutation(3000), "x": rng.integers(0, 40, 3000)}
    )


def test_latest_and_earliest_records_preserve_whole_rows_including_nulls(spark):
    rows = [
        ("k", 1, 9, "old"),
        ("k", 2, 1, "middle"),
        ("k", 2, 3, None),
        ("k", 2, 3, None),
    ]
    df = spark.createDataFrame(rows, "key STRING, major INT, minor INT, note STRING")
    assert get_latest_records(df, ["key"], ["major", "minor"]).collect() == [
        ("k", 2, 3, None)
    ]
    assert get_earliest_records(df, ["key"], ["major"]).collect() == [
        ("k", 1, 9, "old")
    ]


def test_duplicate_key_error_identifies_dataset_and_key(spark):
    df = spark.range(5).selectExpr("least(id, 3) AS day")
    require_unique_keys(df.distinct(), ["day"], "The calendar")
    with pytest.raises(
        DuplicateKeyError, match="The calendar repeats a key: {'day': 3"
    ):
        unique_side(df, ["day"], "The calendar")


@PARAMETRIZE_GROUP_ROWS
def test_number_rows(spark, setting, skewed, group_rows):
    setting(GROUP_ROWS_CONF, group_rows)
    numbered_df = number_rows(
        spark.createDataFrame(skewed), ["g"], [F.desc("x"), "id"], "n"
    )
    result = to_pandas(numbered_df).sort_values(["x", "id"], ascending=[False, True])
    assert len(result) == len(skewed)
    assert result["n"].tolist() == (result.groupby("g").cumcount() + 1).tolist()


@PARAMETRIZE_GROUP_ROWS
def test_running_totals(spark, setting, skewed, group_rows):
    setting(GROUP_ROWS_CONF, group_rows)
    totals_df = with_running_totals(spark.createDataFrame(skewed), ["g"], ["id"], ["x"])
    result = to_pandas(totals_df).sort_values("id")
    assert len(result) == len(skewed)
    assert result["x_so_far"].tolist() == result.groupby("g")["x"].cumsum().tolist()


@PARAMETRIZE_GROUP_ROWS
def test_running_max(spark, setting, skewed, group_rows):
    setting(GROUP_ROWS_CONF, group_rows)
    trending_df = spark.createDataFrame(skewed).selectExpr(
        "g", "id", "id + 30 * x AS x"
    )
    result = to_pandas(with_running_max(trending_df, ["g"], ["id"], "x")).sort_values(
        "id"
    )
    assert len(result) == len(skewed)
    assert result["x_so_far"].tolist() == result.groupby("g")["x"].cummax().tolist()


@pytest.mark.parametrize("k", [0, 3, 1500])
def test_top_k(spark, setting, skewed, k):
    setting(GROUP_ROWS_CONF, 50)
    result = to_pandas(top_k(spark.createDataFrame(skewed), ["g"], ["x", "id"], k, "n"))
    assert set(result["id"]) == set(
        skewed.sort_values(["x", "id"]).groupby("g").head(k)["id"]
    )


@PARAMETRIZE_GROUP_ROWS
def test_describe_is_exact(spark, setting, tmp_path, group_rows):
    setting(GROUP_ROWS_CONF, group_rows)
    rng = np.random.default_rng(4)
    samples = {
        "spread": rng.standard_cauchy(1_200_000),
        "mostly tied": np.where(
            rng.random(60_000) < 0.6, 1.0, rng.normal(1, 1e-6, 60_000)
        ),
        "two values": np.repeat([1.0, 2.0], 10_000),
        "few": np.array([3.0, 1.0, 2.0, 10.0]),
        "one": np.array([7.0]),
    }
    rows = pd.concat(
        pd.DataFrame({"g": name, "x": values}) for name, values in samples.items()
    )
    null_rows = pd.DataFrame({"g": ["few", "none"], "x": np.nan})
    pd.concat([rows, null_rows]).to_parquet(tmp_path / "values", index=False)
    df = spark.read.parquet(str(tmp_path / "values")).repartition(8)
    quantiles = {"low": 0.0, "rare": 0.0004, "half": 0.5, "most": 0.95, "high": 1.0}
    result = to_pandas(describe(df, ["g"], "x", quantiles))

    assert set(result["g"]) == set(samples)
    for _, row in result.iterrows():
        values = pd.Series(samples[row["g"]])
        expected = [
            len(values),
            values.mean(),
            values.std(),
            *values.quantile([*quantiles.values()]),
        ]
        actual = row[["value_count", "mean", "std", *quantiles]].astype(float)
        np.testing.assert_allclose(actual, expected, rtol=1e-9)


def test_histogram_keeps_empty_bins_and_widens_zero_width_range(spark):
    rows = [
        ("a", 0.0),
        ("a", 0.1),
        ("a", 4.0),
        ("a", None),
        ("b", 2.0),
        ("b", 2.0),
        ("c", None),
    ]
    result = compute_histogram(
        spark.createDataFrame(rows, "g STRING, x DOUBLE"), ["g"], "x", bins=4
    )
    assert sorted(result.collect()) == [
        ("a", 1, 0.0, 1.0, 2),
        ("a", 2, 1.0, 2.0, 0),
        ("a", 3, 2.0, 3.0, 0),
        ("a", 4, 3.0, 4.0, 1),
        ("b", 1, 1.5, 1.75, 0),
        ("b", 2, 1.75, 2.0, 0),
        ("b", 3, 2.0, 2.25, 2),
        ("b", 4, 2.25, 2.5, 0),
    ]


def test_forward_fill_crosses_partitions_but_not_groups(spark, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = spark.range(2000).selectExpr(
        "id", "int(id >= 1500) AS part", "IF(id IN (10, 900, 1990), id, NULL) AS mark"
    )
    filled = forward_fill(df, ["part"], ["id"], "mark").orderBy("id").collect()
    expected = [None] * 10 + [10] * 890 + [900] * 600 + [None] * 490 + [1990] * 10
    assert [row.mark for row in filled] == expected
