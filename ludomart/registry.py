"""Registry of named queries and their equivalent DuckDB SQL, used for cross-checking.

A named query is a public function `(spark, data_dir) -> DataFrame` in a package's `queries` module.
If it can be expressed in SQL, its equivalent is `sql/<name>.sql` in the same package.
"""

import inspect
import re
from collections.abc import Callable
from functools import cache
from importlib import import_module, resources

from pyspark.sql import DataFrame

PACKAGES = (
    "plans",
    "bronze",
    "silver",
    "gold",
    "history",
    "quality",
    "reports",
    "mining",
    "models",
    "streaming",
    "steps",
)

_TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all named queries, keyed by name, in package order."""
    modules = [import_module(f"ludomart.{package}.queries") for package in PACKAGES]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


@cache
def _load_sql_statements() -> dict[str, str]:
    sql_dirs = [resources.files(f"ludomart.{package}") / "sql" for package in PACKAGES]
    files = [
        file for sql_dir in sql_dirs if sql_dir.is_dir() for file in sql_dir.iterdir()
    ]
    return {file.name.removesuffix(".sql"): file.read_text("utf-8") for file in files}


def has_sql(name: str) -> bool:
    """Return whether the query has a SQL equivalent."""
    return name in _load_sql_statements()


def _resolve_dependencies(name: str) -> list[str]:
    dependencies = filter(
        has_sql, _TABLE_REFERENCE_PATTERN.findall(_load_sql_statements()[name])
    )
    return list(
        dict.fromkeys(
            [*(n for dep in dependencies for n in _resolve_dependencies(dep)), name]
        )
    )


def build_duckdb_sql(name: str) -> str:
    """Build a self-contained SQL statement over views named after the export tables.

    A SQL file may select from other SQL files by name; those become common table expressions.
    """
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_load_sql_statements()[cte_name]})"
        for cte_name in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
