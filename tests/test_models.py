"""Tests for model training, selection and persistence, using synthetic features."""

import math
from dataclasses import replace

import numpy as np
import pytest

from barwright.errors import BarwrightError, MissingDataError
from barwright.features.bars import FUTURE_GROWTH_COLUMN, LABEL_COLUMN
from barwright.models import direction
from barwright.models.direction import TrainingSet
from barwright.models.matrix import with_split
from barwright.sources.store import Table
from tests.comparison import auc, to_pandas


@pytest.fixture
def planted(spark):
    """Return 101 days of features in which ``hint`` predicts the label almost perfectly."""
    df = spark.range(101 * 40).selectExpr(
        "concat('T', id % 4) AS ticker",
        "timestamp(id) AS ts",
        "date_add(DATE'2024-01-01', int(id div 40)) AS date",
        "CASE id % 50 WHEN 0 THEN NULL WHEN 1 THEN double('inf') ELSE sin(id * id) END AS hint",
        f"int(sin(id * id) > 0) AS {LABEL_COLUMN}",
        f"1 + sin(id * id) AS {FUTURE_GROWTH_COLUMN}",
    )
    return with_split(df)


def test_splits_by_elapsed_days(planted):
    days_per_split = dict(
        planted.select("split", "date").distinct().groupBy("split").count().collect()
    )
    assert days_per_split == {"train": 71, "validation": 15, "test": 15}


def test_raises_on_missing_training_data(planted):
    with pytest.raises(MissingDataError, match="to learn from"):
        TrainingSet(planted.where("split = 'test'"))


@pytest.fixture
def many_tickers(spark):
    """Return 600 tickers with random labels, except for one whose label is always positive."""
    df = spark.range(600 * 180).selectExpr(
        "concat('T', id % 600) AS ticker",
        "timestamp(id) AS ts",
        "date_add(DATE'2024-01-01', int(id div 3600)) AS date",
        "sin(id) AS noise",
        f"int(id % 600 = 7 OR xxhash64(id) > 0) AS {LABEL_COLUMN}",
        f"1D AS {FUTURE_GROWTH_COLUMN}",
    )
    return with_split(df)


def test_raises_on_too_many_dummy_variables_instead_of_truncating(
    many_tickers, monkeypatch
):
    monkeypatch.setattr(direction, "MAX_DUMMIES", 500)
    with pytest.raises(BarwrightError, match="615 dummies"):
        TrainingSet(many_tickers)
