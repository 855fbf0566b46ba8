"""Indicators of trend direction, trend strength and volatility."""

from __future__ import annotations

from barwright.functions.numbers import ratio_or_zero
from barwright.functions.prices import true_range
from barwright.functions.smoothing import (
    effective_lookback,
    exponential_smoothing_steps,
    ema_smoothing_factor,
)
from barwright.functions.windows import (
    POSITION_COLUMN,
    mask_warmup,
    forward_fill,
    lag,
    trailing_agg,
)
from barwright.operators.panel import Study, merge_step_lists

# The traditional rounded smoothing factors for the 12-bar and 26-bar EMAs.
FIXED_MACD_FACTORS = (0.15, 0.075)


def simple_average_oscillators(
    fast: int = 12, slow: int = 26, signal: int = 9
) -> Study:
    """Compute the absolute and percentage price oscillators and a MACD from simple moving averages."""
    sma_diff = "apo_fast - apo_slow"
    start = slow + signal - 1
    steps = [
        {
            "apo_fast": trailing_agg("avg", "close", fast),
            "apo_slow": trailing_agg("avg", "close", slow),
        },
        {"apo_signal": trailing_agg("avg", sma_diff, signal)},
        {
            "apo": mask_warmup(slow, sma_diff),
            "ppo": mask_warmup(slow, f"100 * ({sma_diff}) / apo_slow"),
            "macd_ext": mask_warmup(start, sma_diff),
            "macdsignal_ext": mask_warmup(start, "apo_signal"),
            "macdhist_ext": mask_warmup(start, f"{sma_diff} - apo_signal"),
        },
    ]
    return Study(steps, before=start - 1)


def macd(
    fast: int = 12,
    slow: int = 26,
    signal: int = 9,
    factors: tuple[float, float] | None = None,
    suffix: str = "",
) -> Study:
    """Compute the MACD line (fast EMA minus slow EMA), its signal line and the histogram.

    Both EMAs start on bar ``slow``. ``factors`` overrides the period-based smoothing factors.
    """
    fast_factor, slow_factor = factors or (
        ema_smoothing_factor(fast),
        ema_smoothing_factor(slow),
    )
    prefix, start = f"macd{suffix}", slow + signal - 1
    macd_line = f"{prefix}_fast - {prefix}_slow"
    steps = [
        *merge_step_lists(
            exponential_smoothing_steps(
                f"{prefix}_fast", "close", fast_factor, seed=(slow - fast + 1, slow)
            ),
            exponential_smoothing_steps(
                f"{prefix}_slow", "close", slow_factor, seed=(1, slow)
            ),
        ),
        *exponential_smoothing_steps(
            f"{prefix}_average",
            macd_line,
            ema_smoothing_factor(signal),
            seed=(slow, start),
        ),
        {
            f"macd{suffix}": mask_warmup(start, macd_line),
            f"macdsignal{suffix}": f"{prefix}_average",
            f"macdhist{suffix}": f"{macd_line} - {prefix}_average",
        },
    ]
    return Study(
        steps,
        before=start
        + effective_lookback(
            min(fast_factor, slow_factor, ema_smoothing_factor(signal))
        ),
    )


def fixed_factor_macd(signal: int = 9) -> Study:
    """Compute MACD 12/26 with the traditional rounded factors, in columns suffixed with ``_fix``."""
    return macd(signal=signal, factors=FIXED_MACD_FACTORS, suffix="_fix")


def trix(period: int = 30) -> Study:
    """Compute the one-bar percent change of the triple exponentially smoothed close."""
    factor = ema_smoothing_factor(period)
    steps = []
    source = "close"
    for level in range(3):
        seed_start = 1 + level * (period - 1)
        steps += exponential_smoothing_steps(
            f"trix_level_{level}",
            source,
            factor,
            seed=(seed_start, seed_start + period - 1),
        )
        source = f"trix_level_{level}"
    pct_change = f"100 * (try_divide({source}, {lag(source)}) - 1)"
    return Study(
        [*steps, {"trix": pct_change}], before=3 * period + effective_lookback(factor)
    )


def aroon(period: int = 14) -> Study:
    """Compute the recency (0 to 100) of the lowest low (``aroon_1``) and highest high (``aroon_2``)."""

    def recency(price: str) -> str:
        # Struct comparison breaks ties in favour of the latest bar.
        extreme = trailing_agg(
            "max", f"struct({price} AS price, {POSITION_COLUMN} AS place)", period + 1
        )
        bars_since_extreme = f"{POSITION_COLUMN} - ({extreme}).place"
        return mask_warmup(
            period + 1, f"100 * ({period} - ({bars_since_extreme})) / {period}"
        )

    steps = [
        {"aroon_down": recency("-low"), "aroon_up": recency("high")},
        {
            "aroon_1": "aroon_down",
            "aroon_2": "aroon_up",
            "aroonosc": "aroon_up - aroon_down",
        },
    ]
    return Study(steps, before=period)


def average_true_range(period: int = 14) -> Study:
    """Compute Wilder's average true range, in absolute terms and as a percentage of the close."""
    steps = [
        {"previous_close": lag("close")},
        *exponential_smoothing_steps(
            "atr_mean", true_range("previous_close"), 1 / period, seed=(2, period + 1)
        ),
        {"atr": "atr_mean", "natr": "100 * atr_mean / close"},
    ]
    return Study(steps, before=period + effective_lookback(1 / period))


def directional_movement(period: int = 14) -> Study:
    """Compute Wilder's directional movement indicators, including ADX and ADXR.

    ``dm`` and ``minus_di`` are the smoothed sums of upward and downward movement. Despite its
    name, ``minus_di`` is not scaled by the true range, unlike ``plus_di``.
    """
    factor, seed = 1 / period, (1, period)
    plus_dm = "IF(dm_up > greatest(dm_down, 0), dm_up, 0)"
    minus_dm = "IF(dm_down > greatest(dm_up, 0), dm_down, 0)"
    true_range_expr = true_range("previous_close")

    def percent_if_moved(numerator: str, denominator: str, has_moved: str) -> str:
        # Without movement both sums only decay, so emit null and forward-fill the previous ratio.
        should_update = f"{has_moved} OR {POSITION_COLUMN} = {period + 1}"
        return f"CASE WHEN {should_update} THEN {ratio_or_zero(f'100 * {numerator}', denominator)} END"

    ratios = {
        "dm_share": percent_if_moved(
            "dm_plus", "dm_range", f"{plus_dm} > 0 OR {true_range_expr} != 0"
        ),
        "dm_gap": percent_if_moved(
            "abs(dm_plus - dm_minus)",
            "dm_plus + dm_minus",
            f"{plus_dm} + {minus_dm} > 0",
        ),
    }
    steps = [
        {
            "previous_close": lag("close"),
            "dm_up": f"high - {lag('high')}",
            "dm_down": f"{lag('low')} - low",
        },
        *merge_step_lists(
            exponential_smoothing_steps("dm_plus", plus_dm, factor, seed),
            exponential_smoothing_steps("dm_minus", minus_dm, factor, seed),
            exponential_smoothing_steps("dm_range", true_range_expr, factor, seed),
        ),
        ratios,
        {f"held_{name}": forward_fill(name) for name in ratios},
        *exponential_smoothing_steps(
            "dm_average", "held_dm_gap", factor, seed=(period + 1, 2 * period)
        ),
        {
            "dm": f"{period} * dm_plus",
            "minus_di": f"{period} * dm_minus",
            "plus_di": mask_warmup(period + 1, "held_dm_share"),
            "dx": mask_warmup(period + 1, "held_dm_gap"),
            "adx": "dm_average",
            "adxr": f"(dm_average + {lag('dm_average', period - 1)}) / 2",
        },
    ]
    return Study(
        steps, before=3 * period + effective_lookback(factor), holds=list(ratios)
    )
