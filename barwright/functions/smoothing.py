"""Exponential smoothing with built-in window functions, so it runs entirely in the JVM.

The recurrence ``y[t] = decay * y[t-1] + term[t]`` unrolls to a sum of terms weighted by powers of
``decay``. Weighting each term by its distance to a reference row turns that into a running sum. The
weights would underflow on a long series, so the reference row is the middle of a segment, and the
totals of earlier segments are fetched with ``lag``.
"""

from __future__ import annotations

import math

from barwright.functions.columns import Formulas, double_literal
from barwright.functions.windows import (
    POSITION_COLUMN,
    SEGMENT_WINDOWS,
    mask_warmup,
    lag,
)

# Weights stay between this and its reciprocal, leaving the values 100 orders of magnitude of
# headroom in each direction.
MIN_WEIGHT = 1e-200


def ema_smoothing_factor(period: int) -> float:
    """Return the standard smoothing factor of an EMA over ``period`` bars."""
    return 2 / (period + 1)


def effective_lookback(alpha: float) -> int:
    """Return the number of rows after which a value's weight falls below the smallest double.

    Smoothing that starts this far back is indistinguishable from smoothing over the full history.
    On a constant price, the ratio of two smoothed series stays defined after both underflow, so it
    must be carried forward with ``forward_fill``.
    """
    return math.ceil(math.log(math.ulp(0.0)) / math.log(1 - alpha))


def exponential_smoothing_steps(
    name: str, value: str, alpha: float, seed: tuple[int, int]
) -> list[Formulas]:
    """Build the steps that compute ``previous + alpha * (value - previous)`` as column ``name``.

    ``seed`` gives the first and last row of the warm-up. The result is null before the last seed
    row, where it equals the mean of the seed rows. Null values are treated as 0.
    """
    seed_start, seed_end = seed
    segment_rows = _max_segment_rows(alpha)
    decay = double_literal(1 - alpha)
    weight = (
        f"pow({decay}, pmod(-{POSITION_COLUMN}, {segment_rows}) - {segment_rows // 2})"
    )
    # Scale up warm-up values to offset the decay applied to them by the last seed row.
    coefficient = (
        f"CASE WHEN {POSITION_COLUMN} > {seed_end} THEN {double_literal(alpha)} "
        f"WHEN {POSITION_COLUMN} >= {seed_start} THEN pow({decay}, {POSITION_COLUMN} - {seed_end}) / {seed_end - seed_start + 1} "
        "ELSE 0 END"
    )
    weighted_sum = f"sum(coalesce({value}, 0) * {coefficient} * {weight})"
    window_prefix = (
        f"{SEGMENT_WINDOWS[segment_rows]} ROWS BETWEEN UNBOUNDED PRECEDING AND"
    )
    # Rescale each segment's total to its last row, so that no factor underflows before the value.
    segment_total = f"{weighted_sum} OVER ({window_prefix} UNBOUNDED FOLLOWING) * pow({decay}, {segment_rows // 2})"
    # Combined contribution of earlier segments, as of the last row before this segment.
    carryover = " + ".join(
        f"pow({decay}, {offset - segment_rows}) * {lag(f'{name}_segment', offset, default='0D')}"
        for offset in range(
            segment_rows, effective_lookback(alpha) + segment_rows, segment_rows
        )
    )
    carryover_decay = f"pow({decay}, {segment_rows // 2}) * {name}_scale"
    # These columns are never null. Making them non-nullable with coalesce keeps the generated code
    # small enough for the JIT.
    return [
        {
            f"{name}_scale": f"coalesce(1 / {weight}, 0D)",
            f"{name}_so_far": f"coalesce({weighted_sum} OVER ({window_prefix} CURRENT ROW), 0D)",
            f"{name}_segment": f"coalesce({segment_total}, 0D)",
        },
        {
            name: mask_warmup(
                seed_end,
                f"{name}_so_far * {name}_scale + ({carryover}) * ({carryover_decay})",
            )
        },
    ]


def _max_segment_rows(alpha: float) -> int:
    """Return the largest segment size for which the weights stay representable."""
    for segment_rows in sorted(SEGMENT_WINDOWS, reverse=True):
        if 0 < alpha < 1 and (1 - alpha) ** (segment_rows // 2) >= MIN_WEIGHT:
            return segment_rows
    raise ValueError(
        f"Cannot smooth with factor {alpha}; use a period of two bars or more."
    )
