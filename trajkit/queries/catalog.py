"""Registry of the built-in queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from trajkit.queries import (
    candidates,
    datasets,
    exports,
    features,
    generations,
    networks,
    reports,
    rewards,
    splits,
    training,
)

MODULES = (
    datasets,
    splits,
    exports,
    rewards,
    candidates,
    generations,
    features,
    training,
    networks,
    reports,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: query
        for module in MODULES
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }
