"""Registry of the built-in queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from boardcast.plans import (
    assignees,
    audits,
    boards,
    candidates,
    dataset,
    delivery,
    features,
    forecasts,
    models,
    requests,
    scoring,
    streams,
    text,
    training_data,
)

QUERY_MODULES = (
    boards,
    dataset,
    delivery,
    assignees,
    audits,
    training_data,
    text,
    features,
    requests,
    models,
    scoring,
    forecasts,
    candidates,
    streams,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: query
        for module in QUERY_MODULES
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }
