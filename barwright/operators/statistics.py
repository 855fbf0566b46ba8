"""Exact summary statistics for groups that are too large for a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from barwright.functions.columns import (
    Formulas,
    aggregate,
    to_select_exprs,
    double_literal,
)
from barwright.operators.joins import broadcast_if_small, prepare_lookup_table
from barwright.session import checkpoint, group_rows

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}

SUMMARY_AGGREGATES = {
    "value_count": "count(*)",
    "mean": "avg(value)",
    "std": "stddev_samp(value)",
    "minimum": "min(value)",
    "maximum": "max(value)",
}

# Each pass splits a bracket into NUM_SLICES slices, with a rank error of a tenth of a slice, and
# retains at most RETAINED_SLICES. Brackets with at most SKETCH_ACCURACY values are not narrowed.
NUM_SLICES = 500
RETAINED_SLICES = 5
SKETCH_ACCURACY = 10 * NUM_SLICES


def describe(
    df: DataFrame,
    by: Sequence[str],
    value: str,
    quantiles: Mapping[str, float] = QUARTILES,
) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and exact quantiles per group.

    Nulls are ignored. Spark's exact ``percentile`` collects a group's distinct values in one task,
    so a sketch first finds a narrow bracket guaranteed to contain each quantile, and values are
    clamped to its bounds. This preserves ranks within the bracket and leaves ``percentile`` few
    distinct values. Each pass narrows the brackets by a factor of 100 and shuffles only sketches.
    """
    values = checkpoint(
        df.selectExpr(*by, f"{value} AS value").filter("value IS NOT NULL")
    )
    unbounded_brackets = dict.fromkeys(quantiles, ("double('-inf')", "double('inf')"))
    bracket_columns = {name: (f"{name}_low", f"{name}_high") for name in quantiles}

    brackets = checkpoint(
        _narrow_quantile_brackets(values, by, quantiles, unbounded_brackets)
    )
    num_groups, max_bracket_rows = brackets.selectExpr(
        "count(*)", "coalesce(max(_count), 0)"
    ).first()

    def join_brackets() -> DataFrame:
        return values.join(broadcast_if_small(brackets, num_groups), list(by))

    while (
        max_bracket_rows := max_bracket_rows * RETAINED_SLICES // NUM_SLICES
    ) > group_rows(df.sparkSession):
        brackets = checkpoint(
            _narrow_quantile_brackets(join_brackets(), by, quantiles, bracket_columns)
        )
    quantile_exprs = {
        name: f"percentile(least(greatest(value, {name}_low), {name}_high), {level}D)"
        for name, level in quantiles.items()
    }
    summary = aggregate(join_brackets(), by, {**SUMMARY_AGGREGATES, **quantile_exprs})
    return summary.select(
        *by, "value_count", "mean", "std", "minimum", *quantiles, "maximum"
    )


def _narrow_quantile_brackets(
    values: DataFrame,
    by: Sequence[str],
    quantiles: Mapping[str, float],
    brackets: Mapping[str, tuple[str, str]],
) -> DataFrame:
    """Return one row per group with tighter lower and upper bounds for each quantile."""
    levels = ", ".join(
        double_literal(edge / NUM_SLICES) for edge in range(NUM_SLICES + 1)
    )
    sketch_exprs = {"_count": "count(*)"}
    bound_exprs = {}
    for name, (low, high) in brackets.items():
        value_in_bracket = f"CASE WHEN value > {low} AND value < {high} THEN value END"
        sketch_exprs |= {
            f"{name}_old_low": f"min({low})",
            f"{name}_old_high": f"max({high})",
            f"{name}_below": f"count_if(value <= {low})",
            f"{name}_inside": f"count({value_in_bracket})",
            f"{name}_edges": f"percentile_approx({value_in_bracket}, array({levels}), {SKETCH_ACCURACY})",
        }
        rank = f"{double_literal(quantiles[name])} * (_count - 1) - {name}_below"
        position = (
            f"least(greatest(try_divide({rank}, {name}_inside), 0), 1) * {NUM_SLICES}"
        )
        for side, edge in (
            ("low", f"floor({position}) - 1"),
            ("high", f"ceil({position}) + 1"),
        ):
            new_bound = f"IF({name}_inside > {SKETCH_ACCURACY}, get({name}_edges, int({edge})), NULL)"
            bound_exprs[f"{name}_{side}"] = f"coalesce({new_bound}, {name}_old_{side})"
    return aggregate(values, by, sketch_exprs).selectExpr(
        *by, "_count", *to_select_exprs(bound_exprs)
    )


def approx_quantile_exprs(
    value: str, quantiles: Mapping[str, float], rank_error: float
) -> Formulas:
    """Build aggregates that estimate quantiles from one shared sketch, within a relative rank error."""
    levels = ", ".join(map(double_literal, quantiles.values()))
    sketch = f"percentile_approx({value}, array({levels}), {int(2 / rank_error)})"
    return {name: f"{sketch}[{index}]" for index, name in enumerate(quantiles)}


def compute_histogram(
    df: DataFrame, by: Sequence[str], value: str, bins: int
) -> DataFrame:
    """Count each group's non-null values in equal-width bins, numbered from 1, including empty bins.

    The bins span the group's minimum to maximum, or a range of width 1 if all its values are equal.
    """
    values = checkpoint(
        df.selectExpr(*by, f"{value} AS value").filter("value IS NOT NULL")
    )
    padding = "IF(min(value) = max(value), 0.5D, 0D)"
    value_ranges = prepare_lookup_table(
        aggregate(
            values,
            by,
            {"low": f"min(value) - {padding}", "high": f"max(value) + {padding}"},
        )
    )
    bin_index = f"floor(try_divide({bins} * (value - low), high - low))"
    binned = values.join(value_ranges, list(by)).selectExpr(
        "*", f"least({bin_index} + 1, {bins}) AS bin"
    )
    counts = ", ".join(
        f"count_if(bin = {bin_number})" for bin_number in range(1, bins + 1)
    )
    return (
        aggregate(binned, [*by, "low", "high"], {"counts": f"array({counts})"})
        .selectExpr("*", "posexplode(counts) AS (bins_below, row_count)")
        .selectExpr(
            *by,
            "bins_below + 1 AS bin",
            f"low + bins_below * (high - low) / {bins} AS lower_edge",
            f"low + (bins_below + 1) * (high - low) / {bins} AS upper_edge",
            "row_count",
        )
    )
