"""Discover queries by name and build the reference SQL that defines their expected results."""

import inspect
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from reelgap.queries import (
    analysis,
    coverage,
    estimates,
    feeds,
    identity,
    lake,
    profiling,
    ratings,
)

QUERY_MODULES = (
    lake,
    feeds,
    identity,
    ratings,
    coverage,
    analysis,
    estimates,
    profiling,
)

_USES_PREFIX = "-- uses:"

type Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def find_sql_files(extra_folders: Sequence[Path] = ()) -> dict[str, Path]:
    """Return the SQL file paths keyed by name. Files in ``extra_folders`` override the bundled ones."""
    return {
        path.stem: path
        for folder in (Path(__file__).parent, *extra_folders)
        for path in folder.rglob("*.sql")
    }


def build_expected_sql(name: str, extra_folders: Sequence[Path] = ()) -> str:
    """Build one DuckDB statement over the source tables, adding each file's ``-- uses:`` dependencies as CTEs."""
    sql_files = find_sql_files(extra_folders)
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        if cte_name not in ctes:
            sql = sql_files[cte_name].read_text(encoding="utf-8")
            for line in sql.splitlines():
                for dependency in (
                    line.removeprefix(_USES_PREFIX).split()
                    if line.startswith(_USES_PREFIX)
                    else ()
                ):
                    add_cte(dependency)
            ctes[cte_name] = sql

    add_cte(name)
    definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"
