"""Registry of named queries: functions that take a SparkSession and a data directory and return a DataFrame."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_PACKAGES = ("plans", "jobs", "streaming", "models")
_queries: dict[str, Query] = {}


def query(function: Query) -> Query:
    """Register a function as a CLI query under its own name."""
    _queries[function.__name__] = function
    return function


def all_queries() -> dict[str, Query]:
    """Import the query modules and return all registered queries, sorted by name."""
    for name in _QUERY_PACKAGES:
        package = importlib.import_module(f"{__package__}.{name}")
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            importlib.import_module(module.name)
    return dict(sorted(_queries.items()))


def get_reference_sql(function: Query) -> str | None:
    """Return the query's reference DuckDB SQL, or None if it has no SQL equivalent.

    Reference SQL deliberately ignores scalability. It defines the expected result that tests compare with the
    Spark output. Each statement is stored in the ``sql`` directory next to its query and may use the shared CTEs.
    """
    if not (package := inspect.getmodule(function).__package__):
        return None
    sql_file = resources.files(package) / "sql" / f"{function.__name__}.sql"
    return with_shared_ctes(sql_file.read_text("utf-8")) if sql_file.is_file() else None


def with_shared_ctes(statement: str) -> str:
    """Prepend the shared CTEs (readings, legs, fixes, etc.) to a SQL statement."""
    cte_file = resources.files(__package__) / "operators" / "readings.sql"
    return f"{cte_file.read_text('utf-8')}SELECT * FROM (\n{statement}\n)"
