"""Check indicators against hand-computed values on simple price series."""

import numpy as np
import pytest

from barwright.indicators import cycle, momentum, trend, volume
from tests.tables import make_bar, bars
from tests.test_panel import by_time, make_bar_panel


def last(spark, rows, *studies):
    return by_time(make_bar_panel(spark, rows).compute(*studies)).iloc[-1]


def test_moving_averages_lag_linear_trend_by_half_their_period(spark):
    # An n-bar average lags by (n - 1) / 2 bars: 12.5 - 5.5 = 7 for MACD, and 3 * 14.5 for TRIX.
    row = last(spark, bars(range(1, 121)), trend.macd(), trend.trix())
    assert (row.macd, row.macdsignal, row.macdhist) == pytest.approx(
        (7, 7, 0), abs=1e-9
    )
    assert row.trix == pytest.approx(100 / (119 - 43.5))


def test_macd_after_single_price_jump(spark):
    row = last(
        spark, bars([100.0] * 40 + [451.0]), trend.macd(), trend.fixed_factor_macd()
    )
    # MACD is 351 * (2 / 13 - 2 / 27) = 28, and the signal line is one fifth of that.
    assert (row.macd, row.macdsignal, row.macdhist) == pytest.approx((28, 5.6, 22.4))
    assert row.macd_fix == pytest.approx(351 * 0.075)


def test_directional_movement_on_uptrend_reversal(spark):
    closes = [*range(10, 510), 508]
    rows = [
        make_bar(hour, close, high=close + 1, low=close - 1)
        for hour, close in enumerate(closes)
    ]
    row = last(spark, rows, trend.directional_movement())
    # The smoothed +DM, -DM and true range converge to 14, 0 and 28.
    # After the reversal they are 13, 1 and 28.
    assert (row.dm, row.minus_di, row.plus_di) == pytest.approx((13, 1, 1300 / 28))
    assert row.dx == pytest.approx(1200 / 14)
    assert row.adx == pytest.approx((1300 + 1200 / 14) / 14)
    assert row.adxr == pytest.approx((row.adx + 100) / 2)


def test_commodity_channel_index_on_linear_trend(spark):
    # The last of the 14 prices is 6.5 above their mean, and the mean absolute deviation is 3.5.
    row = last(spark, bars(range(1, 15)), momentum.commodity_channel_index())
    assert row.cci == pytest.approx(6.5 / (0.015 * 3.5))


def test_money_flow_index_on_alternating_prices(spark):
    # Money flow is 3 * 2 for each of the seven up bars and 1 * 4 for each of the seven down bars.
    rows = [
        make_bar(hour, 1.0 + hour % 2 * 2, volume=4 - hour % 2 * 2)
        for hour in range(15)
    ]
    assert last(spark, rows, volume.money_flow_index()).mfi == pytest.approx(60)


def test_aroon_breaks_ties_by_latest_extreme(spark):
    row = last(
        spark, bars([5, 9, 5, 5, 5, 5, 5, 1, 5, 5, 5, 5, 9, 5, 5]), trend.aroon()
    )
    assert (row.aroon_1, row.aroon_2, row.aroonosc) == pytest.approx(
        (50, 1200 / 14, 500 / 14)
    )


def test_stochastics_within_fixed_range(spark):
    closes = [100, 100, 100, 100, 110, 120, 160, 170, 190]
    rows = [
        make_bar(hour, close, high=200, low=100) for hour, close in enumerate(closes)
    ]
    row = last(spark, rows, momentum.stochastics())
    # Fast %K is 10, 20, 60, 70 and 90, so its 3-bar moving averages are 30, 50 and 220 / 3.
    assert (row.fastk, row.fastd, row.slowk) == pytest.approx((90, 220 / 3, 220 / 3))
    assert row.slowd == pytest.approx((30 + 50 + 220 / 3) / 3)


def test_dominant_cycle_phase_matches_sine_wave_angle(spark):
    angles = 18 * np.arange(400)
    panel = make_bar_panel(spark, bars(100 + np.sin(np.radians(angles))))
    phases = by_time(
        cycle.with_dominant_cycle(panel, cycle.PHASE_RECURRENCE).current()
    )["ht_dcphase"]
    np.testing.assert_allclose((phases - angles + 180)[200:] % 360, 180, atol=1)
