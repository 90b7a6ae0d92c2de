"""Registry of the reports available from the command line."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from creditloom.plans import (
    evaluation,
    features,
    modelling,
    profiling,
    scoring,
    streams,
    upkeep,
)

MODULES = (profiling, features, modelling, scoring, evaluation, upkeep, streams)


def discover_reports() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the report modules, keyed by name."""
    return {
        name: function
        for module in MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
