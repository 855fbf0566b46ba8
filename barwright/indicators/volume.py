"""Indicators that weight price changes by volume. A null volume is treated as 0."""

from __future__ import annotations

from barwright.functions.columns import double_literal
from barwright.functions.numbers import ratio_or_zero
from barwright.functions.prices import (
    MONEY_FLOW_VOLUME,
    TYPICAL_PRICE,
    VOLUME,
    signed_volume,
)
from barwright.functions.smoothing import (
    effective_lookback,
    exponential_smoothing_steps,
    ema_smoothing_factor,
)
from barwright.functions.windows import mask_warmup, lag, running_sum, trailing_agg
from barwright.operators.panel import Study, merge_step_lists


def volume_indicators() -> Study:
    """Compute the accumulation/distribution line, on-balance volume and log volume."""
    outputs = {
        "ad": running_sum(MONEY_FLOW_VOLUME),
        "obv": running_sum(signed_volume("previous_close")),
        "ln_volume": "CASE WHEN volume > 0 THEN ln(volume) END",
    }
    return Study(
        [{"previous_close": lag("close")}, outputs], before=1, totals=("ad", "obv")
    )


def money_flow_index(period: int = 14) -> Study:
    """Compute the percentage of trailing money flow from bars whose typical price rose."""

    def sum_money_flow(comparison: str) -> str:
        money_flow = (
            f"IF(typical {comparison} previous_typical, typical * {VOLUME}, 0D)"
        )
        return trailing_agg("sum", money_flow, period)

    positive_flow_pct = ratio_or_zero("100 * mfi_rising", "mfi_rising + mfi_falling")
    steps = [
        {"typical": TYPICAL_PRICE, "previous_typical": lag(TYPICAL_PRICE)},
        {"mfi_rising": sum_money_flow(">"), "mfi_falling": sum_money_flow("<")},
        {"mfi": mask_warmup(period + 1, positive_flow_pct)},
    ]
    return Study(steps, before=period)


def chaikin_oscillator(fast: int = 3, slow: int = 10) -> Study:
    """Compute the fast EMA minus the slow EMA of the accumulation/distribution line.

    An ``n``-bar EMA lags a running sum by ``(n - 1) / 2`` times the same EMA of its increments.
    The line itself cancels out, which avoids a running sum over the full history.
    """
    increment = mask_warmup(2, MONEY_FLOW_VOLUME)
    averages = merge_step_lists(
        exponential_smoothing_steps(
            "adosc_fast", increment, ema_smoothing_factor(fast), seed=(1, 1)
        ),
        exponential_smoothing_steps(
            "adosc_slow", increment, ema_smoothing_factor(slow), seed=(1, 1)
        ),
    )
    slow_lag = double_literal((slow - 1) / 2)
    fast_lag = double_literal((fast - 1) / 2)
    oscillator = mask_warmup(slow, f"{slow_lag} * adosc_slow - {fast_lag} * adosc_fast")
    return Study(
        [*averages, {"adosc": oscillator}],
        before=effective_lookback(ema_smoothing_factor(slow)),
    )
