"""Predefined queries. Each takes a SparkSession and the input table directory, and returns a DataFrame.

Queries that write tables also take a `destination`, which defaults to a new scratch directory.

If a query can be expressed in plain SQL, an adjacent `.sql` file with the same name holds an unoptimized reference
implementation in DuckDB's dialect. The tests compare the query's output against it.
"""

import inspect
import re
from collections.abc import Callable
from importlib import import_module
from pathlib import Path
from pkgutil import iter_modules

from pyspark.sql import DataFrame, SparkSession

_FOLDER = Path(__file__).parent


def catalog() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all queries keyed by name, discovered from the public functions of each subpackage."""
    packages = [
        import_module(f"{__name__}.{package.name}")
        for package in iter_modules([str(_FOLDER)])
    ]
    return {
        name: query
        for package in packages
        for name, query in inspect.getmembers(package, inspect.isfunction)
        if query.__module__ == package.__name__ and not name.startswith("_")
    }


def load_sql_definition(name: str) -> str:
    """Load a query's reference SQL as a single statement over the input tables."""
    (sql_file,) = _FOLDER.glob(f"*/{name}.sql")
    return expand_sql_definitions(sql_file.read_text(encoding="utf-8"))


def expand_sql_definitions(sql: str) -> str:
    """Replace each `{name}` placeholder with the matching SQL definition as a subquery."""
    return re.sub(
        r"\{([a-z_]+)\}",
        lambda placeholder: f"({load_sql_definition(placeholder[1])})",
        sql,
    )
