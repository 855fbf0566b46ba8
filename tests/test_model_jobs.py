"""Tests for the model training jobs: holdout accuracy and deterministic behavior."""

import datetime as dt
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from barwright.plans import models
from barwright.plans.features import build_bar_features, build_feature_table
from barwright.plans.scope import JobScope
from barwright.sources.bars import BAR_KEY
from barwright.sources.store import Table
from tests.comparison import (
    auc,
    to_pandas,
)

NARROW_SCOPE = JobScope(
    ("LEAD=X", "NEW"), dt.date(2024, 1, 5), train_percent=20, validation_percent=10
)


def read_stored_table(spark, folder, name):
    return Table(spark, f"{folder}/{name}", BAR_KEY).read()


def assert_ranked_signals(signals: pd.DataFrame) -> None:
    assert signals["probability"].between(0, 1).all()
    assert (signals["signal"] == (signals["probability"] >= 0.56)).all()
    ordered = signals.sort_values(
        ["probability", "ticker", "ts"], ascending=[False, True, True]
    )
    assert (ordered["day_rank"] == ordered.groupby("date").cumcount() + 1).all()


def test_signal_counts_are_logged(spark, caplog):
    with caplog.at_level("INFO", "barwright"):
        models.log_signal_counts(spark.range(5).selectExpr("id < 2 AS signal"))
    assert "2 buy signals and 3 sell signals" in caplog.text
