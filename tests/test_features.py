"""Tests for the feature tables, using hand-computed expected values."""

import datetime as dt

import pytest

from barwright.features.bars import LABEL_COLUMN, compute_bar_features, basic_studies
from barwright.features.indexes import (
    INDEX_SYMBOLS,
    pivot_index_returns,
    compute_index_returns,
)
from barwright.features.macro import (
    MACRO_FEATURES,
    align_to_daily_calendar,
    macro_table,
)
from barwright.features.table import (
    with_daily_opening_features,
    compute_opening_indicators,
    with_indicators,
)
from barwright.models.matrix import get_numeric_feature_columns
from barwright.operators import panel as panel_module
from barwright.plans.features import incremental_feature_refresh
from barwright.sources.bars import BAR_KEY, build_bar_panel
from barwright.sources.raw import FX_BARS, INDEX_BARS, MACRO_SERIES
from barwright.sources.store import Table
from tests.comparison import assert_matches_definition, assert_same_rows, to_pandas
from tests.tables import (
    HOUR,
    START,
    make_bar,
    bars,
    make_download,
    make_dataframe,
    line,
    generate_random_walk,
    write_tables,
)


def collect_features(spark, rows):
    return sorted(
        compute_bar_features(
            build_bar_panel(make_dataframe(spark, FX_BARS, rows))
        ).collect()
    )


def make_observation(series_id, month, day, value):
    return {
        "series_id": series_id,
        "obs_date": dt.date(2024, month, day),
        "value": value,
    }


def test_growth_lags_by_bars_not_hours_and_last_label_is_zero(spark):
    rows = collect_features(
        spark, [make_bar(0, 100.0), make_bar(1, 110.0), make_bar(60, 99.0)]
    )
    assert [row.growth_1h for row in rows] == [None, 1.1, 0.9]
    assert [row.growth_future_1h for row in rows] == [1.1, 0.9, None]
    assert [row[LABEL_COLUMN] for row in rows] == [1, 0, 0]
    assert [row.weekday for row in rows] == [0, 0, 2]


def test_rolling_feature_warm_up_periods(spark):
    rows = collect_features(spark, bars(range(1, 41)))
    assert [row.sma10 for row in rows[8:10]] == [None, 5.5]
    assert [row.sma20 for row in rows[18:20]] == [None, 10.5]
    assert [row.growing_moving_average for row in rows[18:20]] == [0, 1]
    assert [row.volatility is None for row in rows[29:31]] == [True, False]


def test_model_features_have_no_lookahead_bias(spark):
    history = generate_random_walk("WHOLE", 160, 9)
    truncated_rows = [
        {**row, "ticker": str(end)} for end in (20, 70, 159) for row in history[:end]
    ]
    panel = build_bar_panel(make_dataframe(spark, FX_BARS, history + truncated_rows))
    features = to_pandas(with_indicators(panel, *basic_studies())).sort_values("ts")

    input_columns = ["ts", *get_numeric_feature_columns(features.columns)]
    by_ticker = dict(iter(features.groupby("ticker")[input_columns]))
    for ticker_features in by_ticker.values():
        assert_same_rows(ticker_features, by_ticker["WHOLE"].head(len(ticker_features)))


def test_index_growth_uses_bars_missing_from_lead_index(spark):
    closes = {
        "snp500": {0: 10.0, 2: 20.0, 3: 10.0},
        "gold": {0: 1.0, 1: 2.0, 2: 6.0, 4: 1.0},
    }
    quotes = [
        {"symbol": symbol, "ts": START + hour * HOUR, "close": close}
        for symbol, series in closes.items()
        for hour, close in series.items()
    ]
    pivoted_df = compute_index_returns(make_dataframe(spark, INDEX_BARS, quotes))
    assert len(pivoted_df.columns) == 1 + 5 * len(INDEX_SYMBOLS)
    growth_df = pivoted_df.orderBy("ts").select(
        "growth_snp500_1h", "growth_gold_1h", "growth_dax_1h"
    )
    assert growth_df.collect() == [
        (None, None, None),
        (2.0, 3.0, None),
        (0.5, None, None),
    ]


def test_forward_fills_rates_but_not_trade_balance(spark):
    yields = [(1, 31, None), (2, 1, 1.0), (3, 1, float("nan")), (3, 4, 2.0)]
    observations = [
        *(make_observation("DGS1", *args) for args in yields),
        make_observation("FEDFUNDS", 2, 1, 9.0),
        make_observation("FEDFUNDS", 2, 1, 5.0),
        make_observation("BOPGSTB", 1, 1, -100.0),
        make_observation("BOPGSTB", 2, 1, -150.0),
    ]
    macro_df = macro_table(make_dataframe(spark, MACRO_SERIES, observations)).orderBy(
        "date"
    )
    rows = macro_df.select("dgs1", "fedfunds", "trade_balance_us_mom").collect()
    assert rows == [
        (None, None, None),
        (1.0, 5.0, 0.5),
        (1.0, 5.0, None),
        (2.0, 5.0, None),
    ]


def test_alignment_rejects_duplicate_timestamps(spark):
    duplicates_df = make_dataframe(
        spark, MACRO_SERIES, [make_observation("DGS1", 1, 2, 1.0)] * 2
    )
    with pytest.raises(Exception, match="DGS1 has two observations on 2024-01-02"):
        align_to_daily_calendar(duplicates_df, MACRO_FEATURES).collect()
    returns_df = spark.range(2).selectExpr(
        "'dax' AS symbol", "timestamp(0) AS ts", "1D AS growth_1h"
    )
    with pytest.raises(Exception, match="An index has two bars"):
        pivot_index_returns(returns_df, ["snp500", "dax"], [1]).collect()


def test_opening_value_applies_to_whole_day_even_if_null(spark):
    rows = [("A", 1, 1, None), ("A", 1, 2, 2.0), ("A", 2, 3, 3.0), ("A", 2, 4, 4.0)]
    df = spark.createDataFrame(rows, "ticker STRING, date INT, ts INT, rsi DOUBLE")
    result = with_daily_opening_features(df.drop("rsi"), df).orderBy("ts").collect()
    assert [row.rsi for row in result] == [None, None, 3.0, 3.0]


def test_opening_indicators_use_all_bars_but_return_first_bar_per_day(spark):
    panel = build_bar_panel(make_dataframe(spark, FX_BARS, bars(range(1, 61))))
    opening_rows = sorted(
        compute_opening_indicators(panel).select("close", "mom").collect()
    )
    assert opening_rows == [(1.0, None), (25.0, 10.0), (49.0, 10.0)]


def test_incremental_refresh_resumes_at_any_offset_and_writes_only_changed_rows(
    spark, tmp_path
):
    change_offsets = (0, 1, 13, 14, 15, 16, 30, 31, 32, 80)
    history = {
        offset: generate_random_walk(f"AT{offset}", 90, offset)
        for offset in change_offsets
    }
    stored_rows = [
        *(row for rows in history.values() for row in rows[:80]),
        *generate_random_walk("IDLE", 50, 1),
    ]
    downloads = [
        make_download(
            f"AT{offset}", *map(line, rows[80:]), line({**rows[offset], "close": 97.0})
        )
        for offset, rows in history.items()
    ]
    data_dir = write_tables(
        tmp_path / "in", fx_bars=stored_rows, bar_downloads=downloads
    )

    first_run_df = incremental_feature_refresh(spark, data_dir, str(tmp_path))
    assert_matches_definition(first_run_df, data_dir, "incremental_feature_refresh")
    table = Table(spark, str(tmp_path / "running_features"), BAR_KEY)
    written_counts = dict(table.read_version(2).groupBy("ticker").count().collect())
    assert written_counts == {
        f"AT{offset}": 90 - max(offset - 1, 0) for offset in change_offsets
    }

    second_run_df = incremental_feature_refresh(spark, data_dir, str(tmp_path))
    assert sorted(second_run_df.collect()) == sorted(first_run_df.collect())
    assert table.read_version(3).isEmpty()


def test_indicator_partitions_are_balanced(spark, monkeypatch):
    monkeypatch.setattr(panel_module, "FEWEST_TASK_ROWS", 300)
    series_lengths = {f"T{i:02}": 40 if i < 20 else 10 for i in range(60)}
    rows = [
        make_bar(hour, 1.0 + hour, ticker)
        for ticker, length in series_lengths.items()
        for hour in range(length)
    ]
    features = with_indicators(build_bar_panel(make_dataframe(spark, FX_BARS, rows)))
    partition_sizes = to_pandas(features.selectExpr("spark_partition_id() AS task"))[
        "task"
    ].value_counts()
    assert len(partition_sizes) == min(spark.sparkContext.defaultParallelism, 4)
    assert (
        partition_sizes.sum() == len(rows)
        and partition_sizes.max() <= 1.25 * partition_sizes.mean()
    )
