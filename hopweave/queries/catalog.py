"""Registry of all built-in queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from hopweave.queries import (
    attributes,
    clustering,
    connectivity,
    crawls,
    estimates,
    models,
    neighborhoods,
    programs,
    searches,
    storage,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    attributes,
    storage,
    neighborhoods,
    programs,
    searches,
    connectivity,
    clustering,
    crawls,
    estimates,
    models,
    streams,
)

QUERIES: dict[str, Query] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member) and member.__module__ == module.__name__
}


def get_reference_sql(name: str) -> str | None:
    """Return the equivalent DuckDB statement for a query, or ``None`` if SQL cannot express it."""
    return getattr(inspect.getmodule(QUERIES[name]), f"{name.upper()}_SQL", None)
