"""Named queries that run the operators and jobs on the standard tables in a data directory.

Each query takes a SparkSession and that directory and returns a DataFrame. Queries that run a job
create a new store in the cluster's shared directory and read their result from it, so the inputs
are never modified. Where a result can be specified exactly, a DuckDB query of the same name next to
the code serves as an independent reference implementation, and the tests compare the two.
"""

import inspect
from collections.abc import Callable
from importlib import import_module, resources
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_DOMAINS = ("snapshots", "reservations", "sales", "tables")


def get_module_queries(module: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in ``module``, keyed by name."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def get_named_queries() -> dict[str, Query]:
    """Return the queries of all domains, keyed by name."""
    modules = (import_module(f"{__name__}.{domain}.queries") for domain in _DOMAINS)
    return {
        name: query
        for module in modules
        for name, query in get_module_queries(module).items()
    }


def get_sql_definitions() -> dict[str, str]:
    """Return the DuckDB SQL of each query that has it. The SQL reads views named after the tables."""
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for domain in _DOMAINS
        for file in resources.files(f"{__name__}.{domain}").iterdir()
        if file.name.endswith(".sql")
    }
