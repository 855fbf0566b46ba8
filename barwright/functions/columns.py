"""Apply named SQL expressions to a DataFrame."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Formulas = Mapping[str, str]


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def text_literal(value: str) -> str:
    """Escape and quote a Python string as a SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def double_literal(value: float) -> str:
    """Format a number as a SQL double literal; without the suffix Spark would parse a decimal."""
    return f"{float(value)!r}D"


def to_select_exprs(formulas: Formulas) -> list[str]:
    """Convert formulas to aliased expressions for ``selectExpr``."""
    return [f"{sql} AS {quoted(name)}" for name, sql in formulas.items()]


def with_columns(df: DataFrame, formulas: Formulas) -> DataFrame:
    """Add or replace columns in one projection."""
    return df.withColumns({name: F.expr(sql) for name, sql in formulas.items()})


def aggregate(df: DataFrame, group_by: Sequence[str], formulas: Formulas) -> DataFrame:
    """Aggregate to one row per group, or to a single row if ``group_by`` is empty."""
    return df.groupBy(*group_by).agg(*map(F.expr, to_select_exprs(formulas)))
