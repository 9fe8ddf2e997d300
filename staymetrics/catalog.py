"""Registry of named queries and the reference SQL that defines their expected results.

Each package keeps its queries in ``queries.py`` and their reference SQL in ``sql/``. The SQL
targets DuckDB and favours clarity over scalability. The tests compare the results of the two.
"""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from functools import cache
from importlib import import_module, resources

from pyspark.sql import DataFrame, SparkSession

PACKAGES = (
    "sources",
    "plans",
    "quality",
    "incremental",
    "analytics",
    "models",
    "streaming",
)

Query = Callable[[SparkSession, str], DataFrame]


def queries() -> dict[str, Query]:
    """Return all queries by name. Each takes a SparkSession and a directory of source tables."""
    modules = (import_module(f"staymetrics.{package}.queries") for package in PACKAGES)
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def build_query_sql(name: str) -> str | None:
    """Return a query's reference SQL as one statement over the source tables, or None if absent.

    A SQL file may select from other files by name, which are included as CTEs. It may also call
    the macros in ``functions/sql`` on a column, which are expanded inline.
    """
    sql_by_name = _load_sql_files(*PACKAGES)
    if name not in sql_by_name:
        return None
    sql = ",\n".join(
        f"{cte} AS (\n{sql_by_name[cte]}\n)" for cte in _resolve_dependencies(name)
    )
    macros = _load_sql_files("functions")
    macro_pattern = re.compile(rf"\b({'|'.join(macros)})\((\w+)\)")
    sql = macro_pattern.sub(
        lambda match: f"({macros[match[1]].replace('$1', match[2])})", sql
    )
    return f"WITH {sql}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> list[str]:
    sql_by_name = _load_sql_files(*PACKAGES)
    refs = (
        ref
        for ref in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql_by_name[name])
        if ref in sql_by_name
    )
    return [
        *dict.fromkeys(dep for ref in refs for dep in _resolve_dependencies(ref)),
        name,
    ]


@cache
def _load_sql_files(*packages: str) -> dict[str, str]:
    sql_dirs = (
        resources.files(f"staymetrics.{package}") / "sql" for package in packages
    )
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8").strip()
        for sql_dir in sql_dirs
        if sql_dir.is_dir()
        for file in sql_dir.iterdir()
    }
