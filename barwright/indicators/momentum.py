"""Momentum oscillators that measure the speed and magnitude of price changes."""

from __future__ import annotations

from dataclasses import replace

from barwright.functions.numbers import ratio_or_zero
from barwright.functions.prices import TYPICAL_PRICE, true_range
from barwright.functions.smoothing import (
    effective_lookback,
    exponential_smoothing_steps,
)
from barwright.functions.windows import (
    POSITION_COLUMN,
    mask_warmup,
    forward_fill,
    lag,
    trailing_agg,
)
from barwright.operators.panel import Study, merge_step_lists

# An RSI range below this tolerance is floating-point noise and is treated as flat.
FLAT_RSI_TOLERANCE = 1e-9

GAIN = "greatest(close - previous_close, 0)"
LOSS = "greatest(previous_close - close, 0)"


def rate_of_change(period: int = 10) -> Study:
    """Compute the change over ``period`` bars as a difference, fraction, ratio and percentage."""
    lagged_close = f"close_{period}_ago"
    outputs = {
        "mom": f"close - {lagged_close}",
        "roc": f"100 * ((close - {lagged_close}) / {lagged_close})",
        "rocp": f"(close - {lagged_close}) / {lagged_close}",
        "rocr": f"close / {lagged_close}",
        "rocr100": f"100 * (close / {lagged_close})",
    }
    return Study([{lagged_close: lag("close", period)}, outputs], before=period)


def commodity_channel_index(period: int = 14) -> Study:
    """Compute the typical price's distance from its mean, in units of 0.015 mean absolute deviations."""
    # Center on the current price so that a flat window has a deviation of exactly 0.
    diffs = {
        f"cci_gap_{offset}": f"{lag('typical', offset)} - typical"
        for offset in range(period)
    }
    total_deviation = " + ".join(f"abs({diff} - cci_mean_gap)" for diff in diffs)
    steps = [
        {"typical": TYPICAL_PRICE},
        diffs,
        {
            "cci_mean_gap": f"({' + '.join(diffs)}) / {period}",
            "cci_deviation": total_deviation,
        },
        {
            "cci": ratio_or_zero(
                "0 - cci_mean_gap", f"0.015D * cci_deviation / {period}"
            )
        },
    ]
    return Study(steps, before=period - 1)


def stochastics(period: int = 5, smoothing: int = 3) -> Study:
    """Compute fast and slow %K and %D, from 0 at the trailing low to 100 at the trailing high."""
    fast_start = period + smoothing - 1
    slow_start = period + 2 * (smoothing - 1)
    steps = [
        {
            "stoch_high": trailing_agg("max", "high", period),
            "stoch_low": trailing_agg("min", "low", period),
        },
        {
            "stoch_k": ratio_or_zero(
                "100 * (close - stoch_low)", "stoch_high - stoch_low"
            )
        },
        {"stoch_d": trailing_agg("avg", "stoch_k", smoothing)},
        {
            "fastk": mask_warmup(fast_start, "stoch_k"),
            "fastd": mask_warmup(fast_start, "stoch_d"),
            "slowk": mask_warmup(slow_start, "stoch_d"),
            "slowd": mask_warmup(slow_start, trailing_agg("avg", "stoch_d", smoothing)),
        },
    ]
    return Study(steps, before=slow_start - 1)


def williams_r(period: int = 14) -> Study:
    """Compute Williams %R, from -100 for a close at the trailing low to 0 at the trailing high."""
    extremes = {
        "willr_high": trailing_agg("max", "high", period),
        "willr_low": trailing_agg("min", "low", period),
    }
    percent_r = ratio_or_zero("100 * (close - willr_high)", "willr_high - willr_low")
    return Study(
        [extremes, {"willr": mask_warmup(period, percent_r)}], before=period - 1
    )


def ultimate_oscillator(short: int = 7, medium: int = 14, long: int = 28) -> Study:
    """Compute the ratio of buying pressure to true range over three periods, weighted 4:2:1."""

    def pressure_ratio(period: int) -> str:
        pressure = trailing_agg("sum", "buying_pressure", period)
        return f"coalesce(try_divide({pressure}, {trailing_agg('sum', 'true_range', period)}), 0)"

    weighted_avg = f"100 * (4 * {pressure_ratio(short)} + 2 * {pressure_ratio(medium)} + {pressure_ratio(long)}) / 7"
    steps = [
        {"previous_close": lag("close")},
        {
            "buying_pressure": "close - least(low, previous_close)",
            "true_range": true_range("previous_close"),
        },
        {"ultosc": mask_warmup(long + 1, weighted_avg)},
    ]
    return Study(steps, before=long)


def smoothed_gain_ratio(gain: str, loss: str, period: int) -> str:
    """Return SQL for the smoothed ``gain / (gain + loss)`` on bars where the ratio can change.

    It is null on other bars, where both averages only decay, and until the price first moves.
    """
    should_update = f"close != previous_close OR {POSITION_COLUMN} = {period + 1}"
    return f"CASE WHEN {should_update} THEN try_divide({gain}, {gain} + {loss}) END"


def rsi_from_gain_ratio(gain_ratio: str, period: int) -> str:
    """Return SQL for the RSI from a forward-filled ``smoothed_gain_ratio``; 0 if the price never moved."""
    return mask_warmup(period + 1, f"coalesce(100 * {gain_ratio}, 0D)")


def _forward_filled_gain_ratio(period: int) -> Study:
    """Compute the forward-filled gain ratio from Wilder's averages of close-to-close gains and losses."""
    gain, loss, gain_ratio = (
        f"{name}_{period}" for name in ("gain", "loss", "gain_share")
    )
    averages = merge_step_lists(
        exponential_smoothing_steps(gain, GAIN, 1 / period, seed=(2, period + 1)),
        exponential_smoothing_steps(loss, LOSS, 1 / period, seed=(2, period + 1)),
    )
    steps = [
        {"previous_close": lag("close")},
        *averages,
        {gain_ratio: smoothed_gain_ratio(gain, loss, period)},
        {f"held_{gain_ratio}": forward_fill(gain_ratio)},
    ]
    return Study(
        steps, before=period + effective_lookback(1 / period), holds=[gain_ratio]
    )


def relative_strength(period: int = 14) -> Study:
    """Compute the RSI (0 to 100) and the Chande momentum oscillator (-100 to 100)."""
    ratio_study = _forward_filled_gain_ratio(period)
    (gain_ratio,) = ratio_study.columns
    outputs = {
        "rsi": rsi_from_gain_ratio(gain_ratio, period),
        "cmo": mask_warmup(period + 1, f"coalesce(200 * {gain_ratio} - 100, 0D)"),
    }
    return replace(ratio_study, steps=[*ratio_study.steps, outputs])


def stochastic_rsi(period: int = 14, window: int = 5, smoothing: int = 3) -> Study:
    """Compute the RSI's position in its own trailing range (%K) and its moving average (%D)."""
    ratio_study = _forward_filled_gain_ratio(period)
    start = period + window + smoothing - 1
    rsi_range = "srsi_high - srsi_low"
    percent_k = f"IF({rsi_range} < {FLAT_RSI_TOLERANCE}, 0D, try_divide(100 * (srsi - srsi_low), {rsi_range}))"
    steps = [
        *ratio_study.steps,
        {"srsi": rsi_from_gain_ratio(*ratio_study.columns, period)},
        {
            "srsi_high": trailing_agg("max", "srsi", window),
            "srsi_low": trailing_agg("min", "srsi", window),
        },
        {
            "fastk_rsi": mask_warmup(start, percent_k),
            "fastd_rsi": mask_warmup(start, trailing_agg("avg", percent_k, smoothing)),
        },
    ]
    return replace(
        ratio_study, steps=steps, before=ratio_study.before + window + smoothing
    )
