"""Look up queries and their reference SQL by name."""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tailrace.queries import (
    backfills,
    changes,
    daily_flows,
    databases,
    documents,
    exports,
    flows,
    ingestion,
    lookups,
    monitoring,
    relays,
    steps,
)

Query = Callable[[SparkSession, str], DataFrame]

MODULES = (
    flows,
    daily_flows,
    relays,
    backfills,
    ingestion,
    steps,
    lookups,
    changes,
    documents,
    exports,
    databases,
    monitoring,
)


def all_queries() -> dict[str, Query]:
    """Return the query modules' public functions whose first parameters are ``spark`` and ``data_dir``, by name."""
    return {
        name: function
        for module in MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def get_reference_sql(query: Query) -> str:
    """Return a query's DuckDB reference SQL, which omits columns that cannot be derived in SQL."""
    return getattr(
        importlib.import_module(f"{query.__module__}_sql"), query.__name__.upper()
    )
