"""RSI, average true range and on-balance volume, computed incrementally from stored results.

These indicators depend on a ticker's full history. To resume them, the latest stored rows are
prepended to the new bars, with ``resume_*`` columns that carry the accumulated state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwright.functions.columns import to_select_exprs
from barwright.functions.prices import signed_volume, true_range
from barwright.functions.smoothing import (
    effective_lookback,
    exponential_smoothing_steps,
)
from barwright.functions.windows import forward_fill, lag, running_sum
from barwright.indicators.momentum import (
    GAIN,
    LOSS,
    smoothed_gain_ratio,
    rsi_from_gain_ratio,
)
from barwright.operators.ordering import top_k
from barwright.operators.panel import Study, merge_step_lists
from barwright.sources.bars import BAR_KEY

PERIOD = 14

# Columns required to resume the indicators from a stored row.
INPUT_COLUMNS = ("high", "low", "close", "volume")
STATE_COLUMNS = ("mean_gain", "mean_loss", "rsi", "atr", "obv")

_SMOOTHING_INPUTS = {
    "mean_gain": GAIN,
    "mean_loss": LOSS,
    "atr": true_range("previous_close"),
}


def resumable_indicators() -> Study:
    """Compute ``STATE_COLUMNS`` for rows from ``with_initial_state`` or following ``build_seed_rows``."""
    averages = [
        exponential_smoothing_steps(
            f"next_{name}",
            f"coalesce(resume_{name}, {expr})",
            1 / PERIOD,
            (2, PERIOD + 1),
        )
        for name, expr in _SMOOTHING_INPUTS.items()
    ]
    outputs = {name: f"next_{name}" for name in _SMOOTHING_INPUTS} | {
        "rsi": rsi_from_gain_ratio(forward_fill("next_share"), PERIOD),
        "obv": running_sum(f"coalesce(resume_obv, {signed_volume('previous_close')})"),
    }
    gain_ratio = f"coalesce(resume_rsi / 100, {smoothed_gain_ratio('next_mean_gain', 'next_mean_loss', PERIOD)})"
    steps = [
        {"previous_close": lag("close")},
        *merge_step_lists(*averages),
        {"next_share": gain_ratio},
    ]
    lookback = PERIOD + effective_lookback(1 / PERIOD)
    return Study([*steps, outputs], lookback, totals=["obv"], holds=["next_share"])


def with_initial_state(bars: DataFrame) -> DataFrame:
    """Add null ``resume_*`` columns to bars that have no stored state."""
    return bars.selectExpr(
        "*", *(f"double(NULL) AS resume_{name}" for name in STATE_COLUMNS)
    )


def get_last_rows(stored_df: DataFrame, num_rows: int = PERIOD + 1) -> DataFrame:
    """Return each ticker's latest rows, ranked newest first in ``bars_back``.

    ``num_rows`` is raised to the warm-up length if it is smaller.
    """
    selected_df = stored_df.select(*BAR_KEY, *INPUT_COLUMNS, *STATE_COLUMNS)
    return top_k(
        selected_df, ["ticker"], [F.desc("ts")], max(num_rows, PERIOD + 1), "bars_back"
    )


def build_seed_rows(last_rows_df: DataFrame) -> DataFrame:
    """Convert the output of ``get_last_rows`` into seed rows that restore the stored state.

    All rows except the latest contribute 0. A ticker still in warm-up is recomputed from the start.
    """
    is_warmed_up = f"count(*) OVER (PARTITION BY ticker) > {PERIOD}"
    resume_exprs = {
        f"resume_{name}": f"CASE WHEN {is_warmed_up} THEN IF(bars_back = 1, {PERIOD} * {name}, 0) END"
        for name in _SMOOTHING_INPUTS
    }
    resume_exprs["resume_rsi"] = "IF(bars_back = 1, rsi, NULL)"
    resume_exprs["resume_obv"] = "IF(bars_back = 1, obv, 0)"
    return last_rows_df.selectExpr(
        *BAR_KEY, *INPUT_COLUMNS, "bars_back", *to_select_exprs(resume_exprs)
    )
