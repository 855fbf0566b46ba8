"""Row-based window expressions over one time series, for use in the steps of a ``Study``.

Frames count rows, not time, so gaps such as weekends do not affect an offset. The window spec is a
placeholder that ``Panel.compute`` fills in, because only the panel knows how the series are
partitioned into blocks.
"""

from collections.abc import Sequence

from barwright.functions.columns import Formulas

SERIES_WINDOW = "{series}"

# Windows over consecutive segments of a block, keyed by segment size in rows.
LONG_SEGMENT, SHORT_SEGMENT = 4096, 512
SEGMENT_WINDOWS = {LONG_SEGMENT: "{long_segment}", SHORT_SEGMENT: "{short_segment}"}

# 1-based row number within the series. In later blocks of a long series it restarts in the
# lookback overlap, so use it only to check whether a warm-up is complete.
POSITION_COLUMN = "_position"

# False on overlap rows copied from adjacent blocks.
OWNED_COLUMN = "_owned"

# False on the first half of a block's lookback overlap, which only serves as warm-up for the rest.
SETTLED_COLUMN = "_settled"


def uses_segments(steps: Sequence[Formulas]) -> bool:
    """Return whether any formula references one of the ``SEGMENT_WINDOWS``."""
    formulas = [sql for step in steps for sql in step.values()]
    return any(window in sql for sql in formulas for window in SEGMENT_WINDOWS.values())


def lag(value: str, offset: int = 1, default: str = "NULL") -> str:
    """Return the value ``offset`` rows before the current row."""
    return (
        f"lag({value}, {offset}, {default}) OVER ({SERIES_WINDOW})" if offset else value
    )


def lead(value: str, offset: int = 1) -> str:
    """Return the value ``offset`` rows after the current row."""
    return f"lead({value}, {offset}) OVER ({SERIES_WINDOW})"


def _window_agg(agg_func: str, value: str, start: str, end: str) -> str:
    return f"{agg_func}({value}) OVER ({SERIES_WINDOW} ROWS BETWEEN {start} AND {end})"


def trailing_agg(agg_func: str, value: str, window_size: int) -> str:
    """Aggregate over the last ``window_size`` rows, including the current row."""
    return _window_agg(agg_func, value, f"{window_size - 1} PRECEDING", "CURRENT ROW")


def preceding_agg(agg_func: str, value: str, window_size: int) -> str:
    """Aggregate over the ``window_size`` rows before the current row; null until that many exist."""
    return mask_warmup(
        window_size + 1,
        _window_agg(agg_func, value, f"{window_size} PRECEDING", "1 PRECEDING"),
    )


def following_agg(agg_func: str, value: str, start: int, end: int) -> str:
    """Aggregate over the following rows at offsets ``start`` to ``end``; the current row is 0."""
    return _window_agg(agg_func, value, f"{start} FOLLOWING", f"{end} FOLLOWING")


def surrounding_agg(agg_func: str, value: str, before: int, after: int) -> str:
    """Aggregate over the current row, ``before`` preceding rows and ``after`` following rows."""
    return _window_agg(agg_func, value, f"{before} PRECEDING", f"{after} FOLLOWING")


def running_sum(value: str) -> str:
    """Return the cumulative sum over the series. The study must list the result in ``totals``."""
    return _window_agg(
        "sum", f"IF({OWNED_COLUMN}, {value}, 0)", "UNBOUNDED PRECEDING", "CURRENT ROW"
    )


def forward_fill(column: str) -> str:
    """Return the column's last non-null value, however far back in the series.

    The study must list the column in ``holds``. Half of its ``before`` must be enough to compute
    the column, and the other half for anything derived from the forward-filled value.
    """
    source_expr = f"IF({SETTLED_COLUMN}, {column}, {column}_carried)"
    return f"last({source_expr}) IGNORE NULLS OVER ({SERIES_WINDOW} ROWS UNBOUNDED PRECEDING)"


def mask_warmup(first_valid_row: int, value: str) -> str:
    """Return the value from ``first_valid_row`` on, and null during the warm-up before it."""
    return f"CASE WHEN {POSITION_COLUMN} >= {first_valid_row} THEN {value} END"
