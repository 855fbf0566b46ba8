"""Evaluate row-based windows over many time series, even when one series has most of the rows.

A ``Study`` declares window formulas and their lookback and lookahead. A ``Panel`` evaluates any
number of studies together. A short series is processed whole, in a single shuffle that also
deduplicates its row versions. A long series is split into blocks that overlap by exactly the
lookback and lookahead the studies need, so block boundaries do not affect the result.
"""

from __future__ import annotations

import math
import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import zip_longest
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwright.functions.columns import (
    Formulas,
    aggregate,
    to_select_exprs,
    quoted,
    with_columns,
)
from barwright.functions.windows import (
    LONG_SEGMENT,
    OWNED_COLUMN,
    POSITION_COLUMN,
    SEGMENT_WINDOWS,
    SERIES_WINDOW,
    SETTLED_COLUMN,
    SHORT_SEGMENT,
    uses_segments,
)
from barwright.operators.joins import broadcast_if_small
from barwright.operators.keys import get_latest_records
from barwright.operators.ordering import (
    number_rows_range_partitioned,
    find_oversized_groups,
    with_running_totals,
)
from barwright.session import checkpoint, group_rows

BLOCK_COLUMN = "_block"
_ROW_COLUMN = "_row"

# Up to this many long series are filtered by key. If there are more, every series is split.
MOST_NAMED_SERIES = 1000

# Splitting adds shuffles, so its threshold is high, but blocks are kept small to balance the load.
BLOCKS_PER_LIMIT = 4

# With hundreds of formulas, compiling a task takes longer than processing this many rows.
FEWEST_TASK_ROWS = 2**14


@dataclass(frozen=True)
class Study:
    """Columns computed from the neighbouring rows of a series.

    Attributes:
        steps: Formulas grouped into steps, each of which may reference columns from earlier
            steps. The last step defines the study's output.
        before: The lookback in rows, across all steps combined.
        after: The lookahead in rows, across all steps combined.
        totals: The output columns that are a ``running_sum`` over the whole series.
        holds: The columns that a later step passes to ``forward_fill``. All must be defined in
            the same step.
    """

    steps: Sequence[Formulas]
    before: int = 0
    after: int = 0
    totals: Sequence[str] = ()
    holds: Sequence[str] = ()

    @property
    def columns(self) -> list[str]:
        """The names of the output columns."""
        return list(self.steps[-1])


def get_output_columns(*studies: Study) -> list[str]:
    """Return the output columns of all the studies, in order."""
    return [name for study in studies for name in study.columns]


def get_window_bounds(studies: Sequence[Study]) -> tuple[int, int]:
    """Return the maximum lookback and lookahead across the studies, in rows."""
    return max(study.before for study in studies), max(study.after for study in studies)


def merge_step_lists(*step_lists: Sequence[Formulas]) -> list[Formulas]:
    """Merge independent step lists, aligned on their last step, so that they share window passes."""
    merged_steps: list[Formulas] = []
    definitions: dict[str, str] = {}
    for steps in reversed(list(zip_longest(*map(reversed, step_lists), fillvalue={}))):
        new_formulas = {}
        for name, sql in (item for step in steps for item in step.items()):
            if name not in definitions:
                definitions[name] = new_formulas[name] = sql
            elif definitions[name] != sql:
                raise ValueError(f"Column {name} is given two different formulas.")
        merged_steps.append(new_formulas)
    return merged_steps


class _SeriesLengthSplit(NamedTuple):
    """The raw rows of the short series and the numbered current rows of the long series."""

    short: DataFrame
    long: DataFrame | None


class Panel:
    """A table of time series, ordered by column ``ts``.

    Args:
        rows: The input table. ``key`` and ``ts`` must not be null.
        key: The column that identifies a row's series.
        version: The column used to deduplicate rows with the same key and timestamp. The row with
            the highest value is the current one.
        condition: A SQL filter on the current rows. Rows that fail it are excluded from all series.
    """

    def __init__(
        self,
        rows: DataFrame,
        key: str = "ticker",
        version: str | None = None,
        condition: str | None = None,
    ) -> None:
        self.rows = rows
        self.key = key
        self.version = version
        self.condition = condition
        self._partition = f"PARTITION BY {key}, {BLOCK_COLUMN}"

    def with_rows(self, rows: DataFrame) -> Panel:
        """Return a panel over ``rows`` with the same key, version and condition."""
        return Panel(rows, self.key, self.version, self.condition)

    def current(self) -> DataFrame:
        """Return the current row per series and timestamp, for operations that need no window."""
        return self._current(self.rows)

    def even_tasks(self) -> int:
        """Return a task count that bounds task size and loads all cores evenly. Triggers a count."""
        spark = self.rows.sparkSession
        row_count = self.rows.count()
        cores = spark.sparkContext.defaultParallelism
        tasks_per_core = math.ceil(row_count / (cores * 2 * group_rows(spark)))
        return max(min(tasks_per_core * cores, row_count // FEWEST_TASK_ROWS), 1)

    def compute(self, *studies: Study, tasks: int | None = None) -> DataFrame:
        """Return the current rows with the output columns of all the studies added.

        Spark sizes tasks by bytes, which leaves cores idle when narrow rows are expensive to
        process. Setting ``tasks`` balances rows across that many tasks, at the cost of an extra pass.
        """
        blocks_df = self._uncut()
        long_blocks_df = self.long_series(*get_window_bounds(studies))
        if holds := list(
            dict.fromkeys(name for study in studies for name in study.holds)
        ):
            null_carryover_exprs = (f"double(NULL) AS {name}_carried" for name in holds)
            blocks_df = blocks_df.selectExpr(
                "*", f"true AS {SETTLED_COLUMN}", *null_carryover_exprs
            )
            if long_blocks_df is not None:
                long_blocks_df = self._with_carried(long_blocks_df, studies, holds)
        if long_blocks_df is not None:
            blocks_df = blocks_df.unionByName(long_blocks_df.drop(_ROW_COLUMN))
        if tasks:
            partition_columns = (
                [self.key] if long_blocks_df is None else [self.key, BLOCK_COLUMN]
            )
            blocks_df = blocks_df.repartitionByRange(tasks, *partition_columns)
        result_df = self._evaluate(self._resolve_in_blocks(blocks_df), studies)
        cumulative_studies = [study for study in studies if study.totals]
        if cumulative_studies and long_blocks_df is not None:
            result_df = self._add_earlier_blocks(
                result_df, long_blocks_df, cumulative_studies
            )
        columns = dict.fromkeys(self.rows.columns + get_output_columns(*studies))
        return result_df.selectExpr(*map(quoted, columns))

    def short_series(self) -> DataFrame:
        """Return the current rows of the series that are short enough not to be split."""
        return self._resolve_in_blocks(self._uncut())

    def long_series(self, before: int, after: int) -> DataFrame | None:
        """Return the current rows of the long series in overlapping blocks, or None if there are none."""
        numbered_df = self._by_length.long
        if numbered_df is None:
            return None
        block_size = self._block_rows(before, after)
        first_block = f"greatest({_ROW_COLUMN} - 1 - {after}, 0) div {block_size}"
        last_block = f"({_ROW_COLUMN} - 1 + {before}) div {block_size}"
        exploded_df = numbered_df.selectExpr(
            "*", f"explode(sequence({first_block}, {last_block})) AS {BLOCK_COLUMN}"
        )
        return exploded_df.selectExpr(
            "*",
            f"{BLOCK_COLUMN} = ({_ROW_COLUMN} - 1) div {block_size} AS {OWNED_COLUMN}",
        )

    def reassemble(self, short: DataFrame, long: DataFrame | None) -> Panel:
        """Build a panel from the owned rows of ``short_series`` and ``long_series``, with added columns.

        It reuses this panel's short/long split, so the series are not counted and numbered again.
        """
        drop_columns = [BLOCK_COLUMN, OWNED_COLUMN, *filter(None, [self.version])]
        split = _SeriesLengthSplit(
            short.drop(*drop_columns),
            None if long is None else long.drop(*drop_columns),
        )
        combined_df = (
            split.short
            if long is None
            else split.short.unionByName(split.long.drop(_ROW_COLUMN))
        )
        panel = Panel(combined_df, self.key)
        panel._by_length = split
        return panel

    @cached_property
    def _by_length(self) -> _SeriesLengthSplit:
        oversized_groups = find_oversized_groups(self.rows, [self.key]).take(
            MOST_NAMED_SERIES + 1
        )
        if not oversized_groups:
            return _SeriesLengthSplit(self.rows, None)
        long_keys = [row[self.key] for row in oversized_groups]
        is_long = (
            F.col(self.key).isin(long_keys)
            if len(long_keys) <= MOST_NAMED_SERIES
            else F.lit(True)
        )
        long_df = self._current(self.rows.filter(is_long))
        numbered_df = number_rows_range_partitioned(
            long_df, [self.key], ["ts"], _ROW_COLUMN
        )
        return _SeriesLengthSplit(self.rows.filter(~is_long), numbered_df)

    def _block_rows(self, before: int, after: int) -> int:
        return max(
            group_rows(self.rows.sparkSession) // BLOCKS_PER_LIMIT, before + after, 1
        )

    def _uncut(self) -> DataFrame:
        return self._by_length.short.selectExpr(
            "*", f"0L AS {BLOCK_COLUMN}", f"true AS {OWNED_COLUMN}"
        )

    def _current(self, df: DataFrame) -> DataFrame:
        if self.version:
            df = get_latest_records(df, [self.key, "ts"], [self.version])
        return df.filter(self.condition) if self.condition else df

    def _resolve_in_blocks(self, blocks_df: DataFrame) -> DataFrame:
        """Deduplicate and filter like ``_current``, reusing the shuffle and sort of the windows."""
        if self.version:
            next_ts = f"lead(ts) OVER ({self._partition} ORDER BY ts, {self.version})"
            flagged_df = blocks_df.selectExpr("*", f"{next_ts} <=> ts AS _superseded")
            blocks_df = flagged_df.filter("NOT _superseded").drop("_superseded")
        return blocks_df.filter(self.condition) if self.condition else blocks_df

    def _evaluate(self, blocks_df: DataFrame, studies: Sequence[Study]) -> DataFrame:
        steps = merge_step_lists(*map(_align_steps, studies))
        windows = {SERIES_WINDOW: f"{self._partition} ORDER BY ts"}
        df = blocks_df.selectExpr(
            "*", f"row_number() OVER ({windows[SERIES_WINDOW]}) AS {POSITION_COLUMN}"
        )
        if uses_segments(steps):
            df = df.selectExpr(
                "*",
                f"({POSITION_COLUMN} - 1) div {LONG_SEGMENT} AS _long",
                f"({POSITION_COLUMN} - 1) div {SHORT_SEGMENT} AS _short",
            )
            # These specs are written so that all three windows share a single sort.
            windows = {
                SERIES_WINDOW: f"{self._partition} ORDER BY _long, _short, ts",
                SEGMENT_WINDOWS[
                    LONG_SEGMENT
                ]: f"{self._partition}, _long ORDER BY _short, ts",
                SEGMENT_WINDOWS[
                    SHORT_SEGMENT
                ]: f"{self._partition}, _long, _short ORDER BY ts",
            }
        for step, drop_columns in zip(
            steps,
            _find_droppable_columns(steps, get_output_columns(*studies)),
            strict=True,
        ):
            select_exprs = to_select_exprs(step)
            for placeholder, window in windows.items():
                select_exprs = [
                    expr.replace(placeholder, window) for expr in select_exprs
                ]
            df = df.selectExpr(
                f"* EXCEPT ({', '.join(drop_columns)})" if drop_columns else "*",
                *select_exprs,
            )
        return df.filter(OWNED_COLUMN)

    def _with_carried(
        self, blocks_df: DataFrame, studies: Sequence[Study], holds: Sequence[str]
    ) -> DataFrame:
        """Seed each block's forward fill with the last non-null values before its warm-up ends."""
        before, after = get_window_bounds(studies)
        # The last block in which a row is settled, i.e. past that block's warm-up rows.
        last_settled_block = (
            f"({_ROW_COLUMN} - 1 + {before // 2}) div {self._block_rows(before, after)}"
        )
        evaluated_df = self._evaluate(
            blocks_df,
            [_truncate_after_held_columns(study) for study in studies if study.holds],
        )
        last_values = {
            name: f"max_by({name}, IF({name} IS NULL, NULL, ts))" for name in holds
        }
        shifted_df = with_columns(
            evaluated_df, {BLOCK_COLUMN: f"{last_settled_block} + 1"}
        )
        block_ends_df = checkpoint(
            aggregate(shifted_df, [self.key, BLOCK_COLUMN], last_values)
        )
        # This window processes only one row per block.
        window_clause = (
            f"IGNORE NULLS OVER (PARTITION BY {self.key} ORDER BY {BLOCK_COLUMN})"
        )
        carryover_df = block_ends_df.selectExpr(
            self.key,
            BLOCK_COLUMN,
            *(f"last({name}) {window_clause} AS {name}_carried" for name in holds),
        )
        joined_df = blocks_df.join(
            broadcast_if_small(carryover_df, block_ends_df.count()),
            [self.key, BLOCK_COLUMN],
            "left",
        )
        return joined_df.selectExpr(
            "*", f"{BLOCK_COLUMN} <= {last_settled_block} AS {SETTLED_COLUMN}"
        )

    def _add_earlier_blocks(
        self, result_df: DataFrame, blocks_df: DataFrame, studies: Sequence[Study]
    ) -> DataFrame:
        """Convert per-block running sums into running sums over the whole series."""
        total_columns = [name for study in studies for name in study.totals]
        evaluated_df = self._evaluate(blocks_df, studies)
        last_values = {name: f"max_by({name}, ts)" for name in total_columns}
        block_totals_df = checkpoint(
            aggregate(evaluated_df, [self.key, BLOCK_COLUMN], last_values)
        )
        offsets_df = with_running_totals(
            block_totals_df, [self.key], [BLOCK_COLUMN], total_columns
        ).selectExpr(
            self.key,
            f"{BLOCK_COLUMN} + 1 AS {BLOCK_COLUMN}",
            *(f"{name}_so_far" for name in total_columns),
        )
        joined_df = result_df.join(
            broadcast_if_small(offsets_df, block_totals_df.count()),
            [self.key, BLOCK_COLUMN],
            "left",
        )
        series_totals = {
            name: f"{name} + coalesce({name}_so_far, 0)" for name in total_columns
        }
        return with_columns(joined_df, series_totals)


def _truncate_after_held_columns(study: Study) -> Study:
    """Return the study truncated after the step that computes its ``holds`` columns."""
    last_index = max(
        index for index, step in enumerate(study.steps) if step.keys() & study.holds
    )
    return Study(study.steps[: last_index + 1])


def _find_droppable_columns(
    steps: Sequence[Formulas], output_columns: Sequence[str]
) -> list[list[str]]:
    """Return, for each step, the intermediate columns that it is the last to read."""
    defined_at = {
        name: index
        for index, step in enumerate(steps)
        for name in step
        if name not in output_columns
    }
    last_read_at = {
        name: index
        for index, step in enumerate(steps)
        for name in re.findall(r"\w+", " ".join(step.values()))
        if defined_at.get(name, index) < index
    }
    return [
        [name for name in last_read_at if last_read_at[name] == index]
        for index in range(len(steps))
    ]


def _align_steps(study: Study) -> list[Formulas]:
    """Pad the study's steps so that they share window passes with other studies.

    This keeps window functions out of the final step, where they would buffer the widest rows, and
    aligns the two steps of each smoothing calculation across studies.
    """
    ends_in_window = any(SERIES_WINDOW in sql for sql in study.steps[-1].values())
    return (
        [*study.steps, {}]
        if ends_in_window or uses_segments(study.steps)
        else [*study.steps]
    )
