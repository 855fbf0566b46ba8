"""Helpers that build formulas as Spark SQL expression strings.

Catalyst sees the same expressions as with the ``Column`` API. Strings are used because a table with
hundreds of formulas then needs one JVM call per column instead of several per operator, and because
a formula can be declared before a SparkSession exists.
"""
