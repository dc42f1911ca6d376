"""Lookup of the built-in queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tickloom.queries import (
    admission,
    backfill,
    candles,
    datasets,
    features,
    feed,
    files,
    models,
    polls,
    streams,
    ticks,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    polls,
    backfill,
    files,
    ticks,
    candles,
    features,
    feed,
    datasets,
    models,
    streams,
    admission,
)


def get_all_queries() -> dict[str, Query]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: query
        for module in _QUERY_MODULES
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }
