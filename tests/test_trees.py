"""Test that histogram-based trees match MLlib, at a cost independent of the dummy variable count."""

import numpy as np
import pytest

from barwright.features.bars import FUTURE_GROWTH_COLUMN, LABEL_COLUMN
from barwright.models.direction import TrainingSet
from tests.comparison import auc, to_pandas


def make_training_data(spark, num_rows, num_tickers=5):
    """Build training data with noisy labels that depend on both features and on one ticker."""
    return spark.range(num_rows).selectExpr(
        f"concat('T', id % {num_tickers}) AS ticker",
        "timestamp(id) AS ts",
        "DATE'2024-01-01' AS date",
        "'train' AS split",
        "double(pmod(xxhash64(id, 1), 20)) AS trend",
        "double(pmod(xxhash64(id, 2), 9)) AS swing",
        f"int(pmod(xxhash64(id, 3), 60) < trend + 2 * swing + IF(ticker = 'T1', 20, 0)) AS {LABEL_COLUMN}",
        f"1D AS {FUTURE_GROWTH_COLUMN}",
    )


def scores(model, df):
    return to_pandas(model.score(df)).sort_values("ts", ignore_index=True)


def test_binned_row_size_is_independent_of_ticker_cardinality(spark):
    def get_binned_size_bytes(num_tickers):
        blocks = TrainingSet(
            make_training_data(spark, 2000, num_tickers)
        )._binned.blocks.collect()
        return sum(array.nbytes for block in blocks for array in block.values())

    assert get_binned_size_bytes(2) == get_binned_size_bytes(1000)


def make_training_data_with_flags(spark):
    """Build training data with 30 extra binary or ternary features, two of which affect the label."""
    flag_exprs = (
        f"pmod(xxhash64(ts, {i}), {2 + i % 2}) AS flag_{i}" for i in range(30)
    )
    df = make_training_data(spark, 4000).selectExpr(
        f"* EXCEPT ({LABEL_COLUMN})", *flag_exprs
    )
    label_expr = "pmod(xxhash64(ts), 80) < trend + 25 * flag_2 + 12 * flag_29"
    return df.selectExpr("*", f"int({label_expr}) AS {LABEL_COLUMN}").coalesce(1)
