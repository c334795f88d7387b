"""Registry of built-in queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from hailgrid.plans import (
    assignment,
    conversions,
    dispatch,
    fleet,
    geography,
    learning,
    sampling,
    steps,
    streams,
    travel,
)

QUERY_MODULES = (
    dispatch,
    assignment,
    fleet,
    geography,
    travel,
    sampling,
    learning,
    streams,
    steps,
    conversions,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: query
        for module in QUERY_MODULES
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }
