"""Dominant cycle indicators, based on Ehlers, *Rocket Science for Traders* (2001).

The estimated period sets the gain of the filters used on the next bar. Window functions cannot
express this feedback loop, so it runs in Python over the blocks of a panel. The sine lines and
the trend mode are SQL expressions over its output.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from barwright.functions.windows import POSITION_COLUMN, lag, trailing_agg
from barwright.operators.panel import Panel, Study
from barwright.operators.recurrence import Recurrence, State, run_recurrences

SHORTEST_CYCLE, LONGEST_CYCLE = 6, 50

# The effect of the filters' initial state decays within a few hundred bars.
WARMUP_BARS = 2048

# A cycle amplitude below this fraction of the price is floating-point noise; its angle is set to 0.
CYCLE_EPSILON = 1e-9

# A smoothed price that deviates this much from the trend line signals a trend, regardless of phase.
TREND_DEVIATION_THRESHOLD = 0.015

# The last nine detrended values, the last six quadrature values, and six smoothed loop variables.
_INITIAL_STATE = [0.0] * 21


def _hilbert_transform(current, lag_2, lag_4, lag_6):
    """Apply Ehlers' four-tap approximation of the Hilbert transform to scalars or arrays."""
    return 0.0962 * current + 0.5769 * lag_2 - 0.5769 * lag_4 - 0.0962 * lag_6


def _lag_matrix(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return a view whose column ``k`` is the series lagged by ``k`` bars, padded with zeros."""
    return sliding_window_view(np.pad(values, (window_size - 1, 0)), window_size)[
        :, ::-1
    ]


def _homodyne_discriminator(
    signal: Sequence[float], state: State
) -> tuple[np.ndarray, State]:
    """Return the period, in-phase and quadrature components per value, and the final state."""
    detrended, quadrature = state[:9], state[9:15]
    real, imag, dot, cross, period, smoothed_period = state[15:]
    periods = []
    for value in signal:
        gain = 0.075 * period + 0.54
        detrended.append(value * gain)
        quadrature.append(
            _hilbert_transform(
                detrended[-1], detrended[-3], detrended[-5], detrended[-7]
            )
            * gain
        )
        shifted_in_phase = (
            _hilbert_transform(
                detrended[-4], detrended[-6], detrended[-8], detrended[-10]
            )
            * gain
        )
        shifted_quadrature = (
            _hilbert_transform(
                quadrature[-1], quadrature[-3], quadrature[-5], quadrature[-7]
            )
            * gain
        )
        prev_real, prev_imag = real, imag
        real = 0.2 * (detrended[-4] - shifted_quadrature) + 0.8 * real
        imag = 0.2 * (quadrature[-1] + shifted_in_phase) + 0.8 * imag
        dot = 0.2 * (real * prev_real + imag * prev_imag) + 0.8 * dot
        cross = 0.2 * (real * prev_imag - imag * prev_real) + 0.8 * cross
        phase_delta = math.degrees(math.atan(cross / dot)) if dot else 0.0
        measured_period = (
            min(max(360 / phase_delta, 0.67 * period), 1.5 * period)
            if phase_delta
            else period
        )
        period = (
            0.2 * min(max(measured_period, SHORTEST_CYCLE), LONGEST_CYCLE)
            + 0.8 * period
        )
        smoothed_period = 0.33 * period + 0.67 * smoothed_period
        periods.append(smoothed_period)
    final_state = [
        *detrended[-9:],
        *quadrature[-6:],
        real,
        imag,
        dot,
        cross,
        period,
        smoothed_period,
    ]
    return np.array([periods, detrended[6:-3], quadrature[6:]]), final_state


def _track_cycle(
    close: np.ndarray, start: int, state: State | None, skipped: int
) -> tuple[np.ndarray, np.ndarray, State]:
    """Return the smoothed price, discriminator output and state, ignoring the first ``skipped`` bars."""
    lags = _lag_matrix(close, 4).T
    smoothed = (4 * lags[0] + 3 * lags[1] + 2 * lags[2] + lags[3]) / 10
    smoothed[:skipped] = 0
    signal = _hilbert_transform(*_lag_matrix(smoothed, 7).T[::2])[max(start, skipped) :]
    outputs, final_state = _homodyne_discriminator(
        signal.tolist(), state or _INITIAL_STATE
    )
    return (
        smoothed,
        np.pad(outputs, ((0, 0), (len(close) - len(signal), 0))),
        final_state,
    )


def _advance_period(
    close: np.ndarray, start: int, state: State | None
) -> tuple[np.ndarray, State]:
    _, outputs, final_state = _track_cycle(close, start, state, skipped=12)
    outputs[:, :32] = np.nan
    return outputs[:, start:], final_state


def _advance_phase(
    close: np.ndarray, start: int, state: State | None
) -> tuple[np.ndarray, State]:
    smoothed, (period, _, _), final_state = _track_cycle(
        close, start, state, skipped=37
    )
    lengths = (period + 0.5).astype(int)
    phase, cycle_mean = np.zeros((2, len(close)))
    for length in np.unique(lengths[lengths > 0]):
        mask = lengths == length
        # One term of a discrete Fourier transform over the last full cycle.
        dft_term = _lag_matrix(smoothed, length)[mask] @ np.exp(
            2j * np.pi * np.arange(length) / length
        )
        dft_term[abs(dft_term) < CYCLE_EPSILON * close[mask]] = 0
        phase[mask] = (np.angle(dft_term, deg=True) + 90) % 360 + 360 / period[mask]
        cycle_mean[mask] = _lag_matrix(close, length)[mask].mean(axis=1)
    phase[phase > 315] -= 360
    masked_phase = np.where(np.arange(len(close)) >= 63, phase, np.nan)
    return (
        np.array([masked_phase, phase, period, smoothed, cycle_mean])[:, start:],
        final_state,
    )


PERIOD_RECURRENCE = Recurrence(
    _advance_period, ("ht_dcperiod", "ht_phasor_inphase", "ht_phasor_quadrature")
)

TREND_MODE_INPUTS = ("cycle_phase", "cycle_period", "cycle_price", "cycle_mean")
PHASE_RECURRENCE = Recurrence(_advance_phase, ("ht_dcphase", *TREND_MODE_INPUTS))

# Two lines derived from the phase that cross at the turning points of the cycle.
SINE_LINES = {
    "ht_sine_sine": "sin(radians(ht_dcphase))",
    "ht_sine_leadsine": "sin(radians(ht_dcphase + 45))",
}


def with_dominant_cycle(bars: Panel, *recurrences: Recurrence) -> Panel:
    """Add the ``PERIOD_RECURRENCE`` and/or ``PHASE_RECURRENCE`` (degrees) columns to the current bars."""
    return run_recurrences(bars, "close", recurrences, WARMUP_BARS)


def trend_mode() -> Study:
    """Flag trend mode as 1 and cycle mode as 0. Requires the ``PHASE_RECURRENCE`` columns.

    The market is in cycle mode for half a period after the sine lines cross, and while the phase
    advances at roughly the rate implied by the period.
    """
    sine_diff_sign = (
        "signum(sin(radians(cycle_phase)) - sin(radians(cycle_phase + 45)))"
    )
    weights = (0.4, 0.3, 0.2, 0.1)
    trend_line = " + ".join(
        f"{weight}D * {lag('cycle_mean', offset)}"
        for offset, weight in enumerate(weights)
    )
    last_crossing = trailing_agg(
        "max", f"IF(cycle_crossing, {POSITION_COLUMN}, NULL)", LONGEST_CYCLE // 2
    )
    mode = f"""CASE
        WHEN ht_dcphase IS NULL THEN 0
        WHEN abs(try_divide(cycle_price, cycle_line) - 1) >= {TREND_DEVIATION_THRESHOLD}D THEN 1
        WHEN {POSITION_COLUMN} - {last_crossing} + 1 < cycle_period / 2 THEN 0
        WHEN cycle_pace > 0.67D AND cycle_pace < 1.5D THEN 0
        ELSE 1 END"""
    inputs = {
        "cycle_crossing": f"{sine_diff_sign} != 0 AND {sine_diff_sign} != {lag(sine_diff_sign)}",
        "cycle_pace": f"(cycle_phase - {lag('cycle_phase')}) * cycle_period / 360",
        "cycle_line": trend_line,
    }
    return Study([inputs, {"ht_trendmod": mode}], before=LONGEST_CYCLE // 2)
