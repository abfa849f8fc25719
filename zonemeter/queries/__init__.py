"""The standard queries: functions that take a SparkSession and a data directory and return a DataFrame.

They bind the operators, jobs and streams to the tables of ``zonemeter.sources.tables`` and to the default
parameters. Intermediate job output is written to a new directory under ``spark.checkpoint.dir``. Most
queries also have a DuckDB reference implementation in ``sql/``, which the tests compare them against.
"""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module, resources
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def get_public_functions(module: ModuleType) -> dict[str, Callable]:
    """Return the public functions defined in a module, keyed by name."""
    return {
        name: function
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def discover_queries() -> dict[str, Query]:
    modules = [
        import_module(f"{__name__}.{module.name}")
        for module in pkgutil.iter_modules(__path__)
    ]
    return {
        name: query
        for module in modules
        for name, query in get_public_functions(module).items()
    }


def with_shared_ctes(statement: str) -> str:
    """Prepend the CTEs shared by the reference queries to a DuckDB statement."""
    shared_ctes = (
        resources.files(__name__)
        .joinpath("sql", "shared_definitions.sql")
        .read_text(encoding="utf-8")
    )
    return f"{shared_ctes}SELECT * FROM (\n{statement})"


def get_reference_sql(name: str) -> str | None:
    """Return a query's DuckDB reference SQL over views named after the tables, or None if it has no fixed result."""
    sql_file = resources.files(__name__).joinpath("sql", f"{name}.sql")
    return (
        with_shared_ctes(sql_file.read_text(encoding="utf-8"))
        if sql_file.is_file()
        else None
    )
