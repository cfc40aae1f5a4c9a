"""Predefined queries. Each takes a SparkSession and the directory containing the raw archive.

Intermediate tables are written to a new directory under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from kerbside.queries import (
    fleet,
    learning,
    live,
    loading,
    network,
    service,
    travel_times,
)

QUERY_MODULES = (travel_times, loading, service, fleet, network, live, learning)


def catalogue() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public query functions, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
