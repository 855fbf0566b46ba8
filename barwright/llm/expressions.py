"""Column expressions shared by the text operators."""

from __future__ import annotations

import json
import string
from collections.abc import Callable
from typing import Any

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Maximum number of function arguments printed in a query plan (spark.sql.debug.maxToStringFields).
_MAX_PLAN_STRING_FIELDS = 25


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase A to Z and leave all other characters unchanged."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    # On pure ASCII, lower() gives the same result as translate() and is many times faster.
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark does not eliminate common subexpressions inside higher-order functions, so an array that
    a lambda references would otherwise be recomputed for every element.
    """
    return F.aggregate(F.array(), value, lambda acc, _: acc, body)


def large_literal(value: Any, data_type: str) -> Column:
    """Build a large literal, sent to the JVM as one JSON string that the optimizer parses once."""
    return F.from_json(F.lit(json.dumps(value, separators=(",", ":"))), data_type)


def hide_from_plan(constant: Column, data_type: str) -> Column:
    """Cast a large constant to ``data_type`` and keep it out of query plan descriptions.

    A session retains the descriptions of its last thousand queries, and a vocabulary would add
    megabytes to each. The constant is placed after enough null arguments to be truncated.
    """
    return let(
        F.lit(None).cast(data_type),
        lambda null: F.coalesce(
            *[null] * _MAX_PLAN_STRING_FIELDS, constant.cast(data_type)
        ),
    )


def map_text_bytes(func: Callable[[bytes], Any], data_type: str) -> Column:
    """Apply ``func`` to the UTF-8 bytes of every ``text``, one Arrow batch at a time."""
    spark_type = DataType.fromDDL(data_type)
    arrow_type = to_arrow_type(spark_type)

    @F.arrow_udf(spark_type)
    def apply(texts: pa.Array) -> pa.Array:
        return pa.array([func(text.as_py()) for text in texts], arrow_type)

    return apply(text_or_empty().cast("binary"))
