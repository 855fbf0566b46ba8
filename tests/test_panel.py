"""Check that splitting a series into blocks does not change any result."""

from decimal import Decimal

import numpy as np
import pandas as pd
import pytest

from barwright.features.bars import growth_ratios, moving_averages, next_bar_targets
from barwright.functions.smoothing import (
    effective_lookback,
    exponential_smoothing_steps,
)
from barwright.functions.windows import OWNED_COLUMN, surrounding_agg, lag, running_sum
from barwright.indicators import cycle, momentum, resumable, trend, volume
from barwright.operators import panel as panel_module
from barwright.operators.panel import BLOCK_COLUMN, Panel, Study
from barwright.operators.recurrence import Recurrence, run_recurrences
from barwright.session import GROUP_ROWS_CONF
from barwright.sources.bars import build_bar_panel
from barwright.sources.raw import FX_BARS
from tests.comparison import assert_same_rows, to_pandas
from tests.tables import make_bar, bars, make_dataframe, generate_random_walk


def make_bar_panel(spark, rows) -> Panel:
    return build_bar_panel(make_dataframe(spark, FX_BARS, rows).checkpoint())


def by_time(df) -> pd.DataFrame:
    return to_pandas(df).sort_values(["ticker", "ts"], ignore_index=True)


def naive_exponential_smoothing(values, factor, seed_start, seed_end):
    result = [np.nan] * (seed_end - 1) + [np.mean(values[seed_start - 1 : seed_end])]
    for value in values[seed_end:]:
        result.append(result[-1] + factor * (value - result[-1]))
    return result


def test_block_size_is_bounded_under_skew(spark, setting):
    setting(GROUP_ROWS_CONF, 200)
    burst_rows = [make_bar(5 + i / 3_600_000, 1.0, "BURST") for i in range(1500)]
    duplicate_rows = [make_bar(0, 1.0, "COPIED", bar_id=0)] * 1500
    rows = [
        *burst_rows,
        make_bar(9000, 1.0, "BURST"),
        *duplicate_rows,
        *bars(range(1, 100), "PLAIN"),
    ]
    panel = make_bar_panel(spark, rows)

    blocks = to_pandas(panel.long_series(before=10, after=5))
    assert blocks.groupby(["ticker", BLOCK_COLUMN]).size().max() == 50 + 10 + 5
    assert blocks[blocks[OWNED_COLUMN]].groupby("ticker").size().to_dict() == {
        "BURST": 1501,
        "COPIED": 1,
    }
    assert set(to_pandas(panel.short_series())["ticker"]) == {"PLAIN"}


@pytest.mark.parametrize("most_named", [1000, 1])
def test_windows_and_running_totals_span_block_boundaries(
    spark, setting, monkeypatch, most_named
):
    setting(GROUP_ROWS_CONF, 20)
    monkeypatch.setattr(panel_module, "MOST_NAMED_SERIES", most_named)
    rows = [
        *generate_random_walk("A", 101, 1),
        *generate_random_walk("B", 70, 2),
        *generate_random_walk("C", 3, 3),
    ]
    formulas = {
        "peak": surrounding_agg("max", "close", 4, 3),
        "total": running_sum("close"),
    }
    result = by_time(
        make_bar_panel(spark, rows).compute(Study([formulas], 4, 3, totals=["total"]))
    )

    assert len(result) == len(rows)
    for _, series in result.groupby("ticker"):
        closes = series["close"].to_numpy()
        expected_peaks = [
            closes[max(i - 4, 0) : i + 4].max() for i in range(len(closes))
        ]
        np.testing.assert_array_equal(series["peak"], expected_peaks)
        np.testing.assert_allclose(series["total"], closes.cumsum(), rtol=1e-14)


def test_condition_applies_to_latest_version_only(spark):
    rows = [*bars([1.0, 2.0, 3.0, 4.0]), make_bar(1, 2.0, volume=0)]
    panel = Panel(
        make_dataframe(spark, FX_BARS, rows), version="bar_id", condition="volume > 0"
    )
    result = by_time(panel.compute(growth_ratios([1])))
    np.testing.assert_array_equal(result["growth_1h"], [np.nan, 3.0, 4 / 3])


def test_studies_can_share_but_not_redefine_columns(spark):
    panel = make_bar_panel(spark, bars([1.0, 2.0]))
    assert (
        panel.compute(moving_averages(), moving_averages(), next_bar_targets()).count()
        == 2
    )
    with pytest.raises(ValueError, match="two different formulas"):
        panel.compute(Study([{"x": lag("close")}], 1), Study([{"x": lag("open")}], 1))


@pytest.mark.parametrize("factor", [2 / 3, 0.5, 0.2, 1 / 14, 2 / 201])
def test_smoothing_matches_naive_recurrence_across_segments(spark, factor):
    closes = np.random.default_rng(1).lognormal(5, 3, 9000)
    study = Study(
        exponential_smoothing_steps("level", "close", factor, seed=(3, 12)),
        before=effective_lookback(factor),
    )
    result = by_time(make_bar_panel(spark, bars(closes)).compute(study))
    np.testing.assert_allclose(
        result["level"], naive_exponential_smoothing(closes, factor, 3, 12), 1e-12
    )


@pytest.mark.parametrize("factor", [0, 0.9, 1])
def test_smoothing_rejects_unsupported_factors(factor):
    with pytest.raises(ValueError, match="Cannot smooth"):
        exponential_smoothing_steps("level", "close", factor, seed=(1, 1))


def naive_wilder_ratios(bars: pd.DataFrame) -> dict[str, pd.Series]:
    """Compute the ratio indicators with plain loops, using Decimal to avoid underflow on flat prices."""

    def wilder_smooth(values, seed_start=1):
        decimals = np.array([Decimal(value) for value in values.fillna(0)])
        return naive_exponential_smoothing(
            decimals, Decimal(1) / 14, seed_start, seed_start + 13
        )[14:]

    def to_percent(numerator, denominator):
        return pd.Series(
            100 * np.divide(numerator, denominator), range(14, len(bars)), float
        )

    deltas = bars["close"].diff()
    up = bars["high"].diff()
    down = -bars["low"].diff()
    gain = wilder_smooth(deltas.clip(0), seed_start=2)
    loss = wilder_smooth((-deltas).clip(0), seed_start=2)
    plus_dm = wilder_smooth(up.where(up > down.clip(0)))
    minus_dm = wilder_smooth(down.where(down > up.clip(0)))
    prev_close = bars["close"].shift()
    atr = wilder_smooth(
        np.maximum(bars["high"], prev_close) - np.minimum(bars["low"], prev_close)
    )

    rsi = to_percent(gain, np.add(gain, loss))
    dx = to_percent(np.abs(np.subtract(plus_dm, minus_dm)), np.add(plus_dm, minus_dm))
    adx = pd.Series(naive_exponential_smoothing(dx.to_numpy(), 1 / 14, 1, 14), dx.index)
    rsi_min = rsi.rolling(5).min()
    rsi_range = rsi.rolling(5).max() - rsi.rolling(5).min()
    return {
        "rsi": rsi,
        "cmo": 2 * rsi - 100,
        "plus_di": to_percent(plus_dm, atr),
        "dx": dx,
        "adx": adx,
        "adxr": (adx + adx.shift(13)) / 2,
        "fastk_rsi": (100 * (rsi - rsi_min) / rsi_range)
        .mask(rsi_range < 1e-9, 0)
        .loc[20:],
    }


@pytest.mark.parametrize("frozen", [range(4090, 13_000), range(5000, 37_000)], ids=str)
def test_recursive_indicators_handle_flat_prices_with_and_without_blocks(
    spark, setting, frozen
):
    rows = generate_random_walk("LEAD", frozen.stop + 11_000, 5, frozen=frozen)
    flat_close = rows[frozen.stop - 1]["close"]
    for step, delta in enumerate([0.1, 0.3, 0.2, -0.1]):
        rows[frozen.stop + step] = make_bar(
            frozen.stop + step, flat_close + delta, "LEAD"
        )
    studies = [
        momentum.relative_strength(),
        momentum.stochastic_rsi(),
        trend.macd(),
        trend.trix(),
        trend.average_true_range(),
        trend.directional_movement(),
        volume.chaikin_oscillator(),
    ]
    unsplit_result = by_time(make_bar_panel(spark, rows).compute(*studies))
    setting(GROUP_ROWS_CONF, 1000)
    split_result = by_time(make_bar_panel(spark, rows).compute(*studies))
    assert_same_rows(split_result, unsplit_result)
    for name, expected in naive_wilder_ratios(unsplit_result).items():
        np.testing.assert_allclose(
            split_result[name][expected.index], expected, atol=1e-7, err_msg=name
        )


def test_resumed_rsi_is_correct_after_averages_underflow(spark):
    bars_df = make_dataframe(
        spark, FX_BARS, generate_random_walk("A", 12_000, 5, frozen=range(100, 11_990))
    )
    initial_panel = Panel(
        resumable.with_initial_state(bars_df.where("bar_id <= 11900"))
    )
    state_df = resumable.get_last_rows(
        initial_panel.compute(resumable.resumable_indicators())
    )
    incremental_df = resumable.build_seed_rows(state_df).unionByName(
        bars_df.where("bar_id > 11900"), True
    )
    resumed = by_time(
        Panel(incremental_df)
        .compute(resumable.resumable_indicators())
        .where("bar_id > 0")
    )
    expected = naive_wilder_ratios(by_time(bars_df))["rsi"]
    np.testing.assert_allclose(resumed["rsi"], expected[-100:], atol=1e-7)


def test_dominant_cycle_is_unchanged_by_block_split_across_flat_prices(spark, setting):
    rows = generate_random_walk("LEAD", 9000, 6, frozen=range(1500, 4500))

    def compute_cycle():
        return by_time(
            cycle.with_dominant_cycle(
                make_bar_panel(spark, rows), cycle.PERIOD_RECURRENCE
            ).current()
        )

    unsplit_result = compute_cycle()
    setting(GROUP_ROWS_CONF, 1000)
    assert_same_rows(compute_cycle(), unsplit_result)


def test_dominant_cycle_detects_sine_wave_period(spark):
    closes = 100 + np.sin(2 * np.pi * np.arange(400) / 20)
    result = by_time(
        cycle.with_dominant_cycle(
            make_bar_panel(spark, bars(closes)), cycle.PERIOD_RECURRENCE
        ).current()
    )
    assert result["ht_dcperiod"].first_valid_index() == 32
    np.testing.assert_allclose(result["ht_dcperiod"][200:], 20, atol=0.1)


def test_non_decaying_recurrence_is_corrected_block_by_block(spark, setting):
    def advance(values, start, state):
        totals = np.cumsum([*(state or [0.0]), *values[start:]])
        return totals[None, 1:], [totals[-1]]

    setting(GROUP_ROWS_CONF, 40)
    panel = make_bar_panel(
        spark, [*bars(range(1, 46), "LONG"), *bars([5.0, 7.0], "SHORT")]
    )
    totals_panel = run_recurrences(
        panel, "close", [Recurrence(advance, ["total"])], lead_in=3
    )
    result = by_time(
        totals_panel.compute(
            Study([{"step": f"total - {lag('total', default='0')}"}], 1)
        )
    )
    assert result["total"].tolist() == [*np.cumsum(range(1, 46)), 5, 12]
    assert result["step"].tolist() == result["close"].tolist()
