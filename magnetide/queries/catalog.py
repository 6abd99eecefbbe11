"""Registry of built-in queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from magnetide.queries import (
    evaluation,
    events,
    features,
    forecasts,
    ingestion,
    series,
    storms,
    streams,
    training,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    ingestion,
    series,
    events,
    features,
    storms,
    training,
    evaluation,
    forecasts,
    streams,
)


def get_all_queries() -> dict[str, Query]:
    """Return the public functions of the query modules, keyed by name and in definition order."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
