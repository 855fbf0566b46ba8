"""Ranks and running aggregates within groups of any size.

A plain window sends a whole group to one task, so these operators use one only after checking that
every group is small. Otherwise they range-partition the rows to spread a large group over many
sorted runs, compute within each run, and combine the result with the group's earlier runs.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwright.functions.columns import aggregate, quoted
from barwright.operators.joins import prepare_lookup_table
from barwright.session import checkpoint, group_rows

SortOrder = Sequence[str | Column]
AggregateFunction = Callable[[str], Column]


def find_oversized_groups(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the keys of groups that exceed the row limit for sorting in a single task."""
    group_sizes_df = aggregate(df, by, {"_rows": "count(*)"})
    return group_sizes_df.filter(f"_rows > {group_rows(df.sparkSession)}").drop("_rows")


def top_k(
    df: DataFrame, by: Sequence[str], order: SortOrder, k: int, name: str
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1 in column ``name``.

    For a small ``k``, Spark keeps only ``k`` rows per group and task before the shuffle.
    """
    threshold = df.sparkSession.conf.get(
        "spark.sql.optimizer.windowGroupLimitThreshold"
    )
    add_row_numbers = _number_rows_in_window if k <= int(threshold) else number_rows
    return add_row_numbers(df, by, order, name).filter(f"{name} <= {k}")


def number_rows(
    df: DataFrame,
    by: Sequence[str],
    order: SortOrder,
    name: str,
    superset: DataFrame | None = None,
) -> DataFrame:
    """Number each group's rows from 1. ``order`` must have no ties; keys must not be null.

    ``superset`` is a table that is cheaper to count and whose groups are at least as large.
    """
    if find_oversized_groups(df if superset is None else superset, by).isEmpty():
        return _number_rows_in_window(df, by, order, name)
    return number_rows_range_partitioned(df, by, order, name)


def number_rows_range_partitioned(
    df: DataFrame, by: Sequence[str], order: SortOrder, name: str
) -> DataFrame:
    """Like ``number_rows``, but skip the size check when a group is known to be oversized."""
    runs_df = _build_sorted_runs(df, by, order).selectExpr("*", "1 AS _count")
    with_offsets_df = _with_run_offsets(runs_df, by, ["_count"], F.sum)
    row_number_expr = (
        f"zeroifnull(_count_earlier) + _serial - _first_serial + 1 AS {name}"
    )
    return with_offsets_df.selectExpr(*map(quoted, df.columns), row_number_expr)


def with_running_totals(
    df: DataFrame, by: Sequence[str], order: SortOrder, values: Sequence[str]
) -> DataFrame:
    """Add ``<value>_so_far``: each value's cumulative sum per group, including the current row."""
    return _with_running_aggregate(
        df,
        by,
        order,
        values,
        F.sum,
        lambda run_sum, offset: run_sum + F.zeroifnull(offset),
    )


def with_running_max(
    df: DataFrame, by: Sequence[str], order: SortOrder, value: str
) -> DataFrame:
    """Add ``<value>_so_far``: the cumulative maximum per group, including the current row."""
    return _with_running_aggregate(df, by, order, [value], F.max, F.greatest)


def forward_fill(
    df: DataFrame, by: Sequence[str], order: SortOrder, value: str
) -> DataFrame:
    """Fill each null ``value`` with the previous non-null one in its group; keys must not be null.

    This always uses sorted runs, so it handles any mix of group sizes. Only a run's last group
    can continue into the next run, so only one row per run needs to be carried over.
    """
    runs_df = _build_sorted_runs(df, by, order)
    last_non_null = F.max_by(
        F.struct(*by, value), F.when(F.col(value).isNotNull(), F.col("_serial"))
    )
    preceding_runs = Window.orderBy("_run").rowsBetween(Window.unboundedPreceding, -1)
    run_ends_df = runs_df.groupBy("_run").agg(last_non_null.alias("_last"))
    carryover_df = run_ends_df.select(
        "_run", F.last("_last", ignorenulls=True).over(preceding_runs).alias("_carried")
    )

    run_window = Window.partitionBy(*by, "_run").orderBy("_serial")
    filled_in_run = F.last(value, ignorenulls=True).over(
        run_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    is_same_group = F.struct(*by) == F.struct(
        *(F.col("_carried")[key].alias(key) for key in by)
    )
    carryover_value = F.when(is_same_group, F.col("_carried")[value])
    filled_df = runs_df.withColumn(value, filled_in_run).join(
        prepare_lookup_table(carryover_df), "_run"
    )
    return filled_df.withColumn(value, F.coalesce(value, carryover_value)).select(
        *df.columns
    )


def _with_running_aggregate(
    df: DataFrame,
    by: Sequence[str],
    order: SortOrder,
    values: Sequence[str],
    agg_func: AggregateFunction,
    combine: Callable[[Column, str], Column],
) -> DataFrame:
    def running_aggregate(value: str, *partition_columns: str) -> Column:
        window = Window.partitionBy(*partition_columns).orderBy(*order)
        return agg_func(value).over(window.rowsBetween(Window.unboundedPreceding, 0))

    if find_oversized_groups(df, by).isEmpty():
        return df.withColumns(
            {f"{value}_so_far": running_aggregate(value, *by) for value in values}
        )
    with_offsets_df = _with_run_offsets(
        _build_sorted_runs(df, by, order), by, values, agg_func
    )
    running_columns = (
        combine(running_aggregate(value, *by, "_run"), f"{value}_earlier").alias(
            f"{value}_so_far"
        )
        for value in values
    )
    return with_offsets_df.select(*df.columns, *running_columns)


def _number_rows_in_window(
    df: DataFrame, by: Sequence[str], order: SortOrder, name: str
) -> DataFrame:
    return df.withColumn(
        name, F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    )


def _build_sorted_runs(df: DataFrame, by: Sequence[str], order: SortOrder) -> DataFrame:
    # Range boundaries are sampled, so the checkpoint is required to keep run IDs stable.
    sorted_df = df.repartitionByRange(*by, *order).sortWithinPartitions(*by, *order)
    id_exprs = (
        "spark_partition_id() AS _run",
        "monotonically_increasing_id() AS _serial",
    )
    return checkpoint(sorted_df.selectExpr("*", *id_exprs))


def _with_run_offsets(
    runs_df: DataFrame,
    by: Sequence[str],
    values: Sequence[str],
    agg_func: AggregateFunction,
) -> DataFrame:
    """Add each run's ``_first_serial`` and each value's aggregate over the preceding runs."""
    run_totals_df = runs_df.groupBy(*by, "_run").agg(
        F.min("_serial").alias("_first_serial"),
        *(agg_func(value).alias(value) for value in values),
    )
    # Each group has at most one row per shuffle partition here.
    preceding_runs = (
        Window.partitionBy(*by)
        .orderBy("_run")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = {
        f"{value}_earlier": agg_func(value).over(preceding_runs) for value in values
    }
    return runs_df.join(
        prepare_lookup_table(run_totals_df.withColumns(offsets).drop(*values)),
        [*by, "_run"],
    )
