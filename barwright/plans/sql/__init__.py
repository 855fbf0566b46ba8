"""Reference implementations of the jobs in plain DuckDB SQL, over views named after the raw tables.

The queries are deliberately naive: whole-series windows, row-by-row recursion, all-pairs joins.
They share no code with the Spark jobs, and the tests compare the results of the two.

A file declares its dependencies with a leading ``-- uses: a, b``. ``a as b`` includes file ``a``
under the alias ``b``. The first definition of an alias takes precedence, so a query can override
an input of one of its dependencies.
"""

from __future__ import annotations

import re
from importlib.resources import files

_USES_DIRECTIVE_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def has_sql_definition(name: str) -> bool:
    """Return whether a SQL file with the given name exists."""
    return files(__name__).joinpath(f"{name}.sql").is_file()


def load_sql_definition(name: str) -> str:
    """Return the named SQL file as a self-contained query, with its dependencies as CTEs."""
    ctes: dict[str, str] = {}
    _include_sql_dependency(name, name, ctes)
    cte_clauses = ",\n".join(
        f"{alias} AS MATERIALIZED (\n{sql})" for alias, sql in ctes.items()
    )
    return f"WITH {cte_clauses}\nSELECT * FROM {name}"


def _include_sql_dependency(name: str, alias: str, ctes: dict[str, str]) -> None:
    if alias in ctes:
        return
    sql = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    for directive in _USES_DIRECTIVE_PATTERN.findall(sql):
        for dependency in directive.split(", "):
            dependency_name, _, dependency_alias = dependency.partition(" as ")
            _include_sql_dependency(
                dependency_name, dependency_alias or dependency_name, ctes
            )
    ctes[alias] = sql
