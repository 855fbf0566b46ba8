"""Evaluate recurrences that window functions cannot express over every series of a panel.

Short series are processed sequentially. The blocks of a long series are processed in parallel: each
estimates its initial state from the preceding warm-up rows. Every estimate is then validated
against the final state of the previous block, and a mismatched block is recomputed from that
state. A recurrence that converges regardless of its initial state needs no second pass; any other
recurrence is still exact, at the cost of additional passes.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from barwright.functions.columns import aggregate
from barwright.functions.windows import OWNED_COLUMN
from barwright.operators.joins import prepare_lookup_table
from barwright.operators.panel import BLOCK_COLUMN, Panel
from barwright.session import checkpoint

State = list[float]

# Relative tolerance for the element-wise comparison of two states.
STATE_PRECISION = 1e-9


class Recurrence(NamedTuple):
    """A stateful row-by-row computation.

    ``advance(values, start, state)`` processes ``values[start:]``, resuming from ``state``, or from
    scratch if it is None. It returns an array with one row per output, and the final state.
    """

    advance: Callable[[np.ndarray, int, State | None], tuple[np.ndarray, State]]
    outputs: Sequence[str]


def run_recurrences(
    panel: Panel, source: str, recurrences: Sequence[Recurrence], lead_in: int
) -> Panel:
    """Return the panel's current rows with the recurrence outputs added; NaN becomes null.

    ``lead_in`` is the number of preceding ``source`` values available to each block for warm-up.
    """
    block = [panel.key, BLOCK_COLUMN]
    run = partial(_run_blocks, block=block, source=source, recurrences=recurrences)

    short_result = run(panel.short_series()).drop("_start", "_end")
    long_blocks = panel.long_series(before=lead_in, after=0)
    if long_blocks is None:
        return panel.reassemble(short_result, None)

    def extract_states(df: DataFrame, repaired: bool) -> DataFrame:
        first_rows = df.where("_end IS NOT NULL")
        return first_rows.selectExpr(
            *block, "_start", "_end", f"{repaired} AS _repaired"
        )

    result = checkpoint(run(long_blocks))
    states = estimated_states = checkpoint(extract_states(result, repaired=False))
    # Each pass fixes at least the first mismatched block of every series and checkpoints only states.
    while not (
        mismatches := prepare_lookup_table(_find_state_mismatches(states, panel.key))
    ).isEmpty():
        recomputed_states = extract_states(
            run(long_blocks.join(mismatches, block)), repaired=True
        )
        states = checkpoint(
            states.join(mismatches, block, "left_anti").unionByName(recomputed_states)
        )
    if states is not estimated_states:
        start_states = prepare_lookup_table(
            states.where("_repaired").selectExpr(*block, "_start AS _true_start")
        )
        repaired = checkpoint(run(long_blocks.join(start_states, block)))
        result = result.join(start_states, block, "left_anti").unionByName(repaired)
    return panel.reassemble(short_result, result.drop("_start", "_end"))


def _run_blocks(
    blocks: DataFrame,
    block: Sequence[str],
    source: str,
    recurrences: Sequence[Recurrence],
) -> DataFrame:
    """Evaluate the recurrences per block, recording the start and end states on its first row."""
    base_schema = blocks.drop(OWNED_COLUMN, "_true_start").schema
    # Input timestamps are tagged with the session time zone, but output must be tagged as UTC.
    arrow_schema = to_arrow_schema(base_schema)

    def run_block(table: pa.Table) -> pa.Table:
        table = table.sort_by("ts")
        owned_rows = (
            table.filter(table[OWNED_COLUMN])
            .select(arrow_schema.names)
            .cast(arrow_schema)
        )
        values = table[source].to_numpy()
        num_warmup_rows = len(table) - len(owned_rows)
        if "_true_start" in table.column_names:
            start_states = table["_true_start"][0].as_py()
        elif num_warmup_rows:
            start_states = [
                advance(values[:num_warmup_rows], 0, None)[1]
                for advance, _ in recurrences
            ]
        else:
            start_states = [None] * len(recurrences)

        end_states = []
        for (advance, outputs), start_state in zip(
            recurrences, start_states, strict=True
        ):
            results, end_state = advance(values, num_warmup_rows, start_state)
            end_states.append(end_state)
            for name, result in zip(outputs, results, strict=True):
                owned_rows = owned_rows.append_column(
                    name, pa.array(result, mask=np.isnan(result))
                )
        for name, states in (("_start", start_states), ("_end", end_states)):
            state_column = ([states] + [None] * len(owned_rows))[: len(owned_rows)]
            owned_rows = owned_rows.append_column(
                name, pa.array(state_column, pa.list_(pa.list_(pa.float64())))
            )
        return owned_rows

    output_fields = [
        StructField(name, DoubleType())
        for _, outputs in recurrences
        for name in outputs
    ]
    state_fields = [
        StructField(name, ArrayType(ArrayType(DoubleType())))
        for name in ("_start", "_end")
    ]
    return blocks.groupBy(*block).applyInArrow(
        run_block, StructType(base_schema.fields + output_fields + state_fields)
    )


def _find_state_mismatches(states: DataFrame, key: str) -> DataFrame:
    """Return blocks whose start state differs from the previous block's end state (``_true_start``)."""
    expected_starts = states.selectExpr(
        key, f"{BLOCK_COLUMN} + 1 AS {BLOCK_COLUMN}", "_end AS _true_start"
    )
    # A self-join would square the plan's size estimate on every pass, until planning stalls.
    combined = states.select(key, BLOCK_COLUMN, "_start").unionByName(
        expected_starts, allowMissingColumns=True
    )
    agg_exprs = {
        name: f"first({name}) IGNORE NULLS" for name in ("_start", "_true_start")
    }
    is_close = f"a <=> b OR abs(a - b) <= {STATE_PRECISION} * least(abs(a), abs(b))"
    element_matches = (
        f"zip_with(flatten(_start), flatten(_true_start), (a, b) -> {is_close})"
    )
    boundary_states = aggregate(combined, [key, BLOCK_COLUMN], agg_exprs)
    return boundary_states.where(f"array_contains({element_matches}, false)").drop(
        "_start"
    )
