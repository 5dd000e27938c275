"""Registry of the predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from formlearn.plans import (
    answers,
    features,
    forests,
    ingestion,
    neighbours,
    runs,
    scoring,
    splits,
    streams,
    text,
)

_TOPIC_MODULES = (
    answers,
    text,
    splits,
    features,
    neighbours,
    forests,
    scoring,
    runs,
    ingestion,
    streams,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the topic modules, keyed by name."""
    return {
        name: query
        for module in _TOPIC_MODULES
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }
