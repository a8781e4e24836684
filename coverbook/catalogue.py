"""Registry of named queries. Each query takes a session and an input table directory."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

SUBJECTS = (
    "plans.ingest",
    "plans.cleanse",
    "plans.append",
    "plans.warehouse",
    "plans.renewal",
    "plans.customers",
    "plans.vehicles",
    "plans.quality",
    "plans.finance",
    "plans.refresh",
    "plans.matching",
    "plans.estimates",
    "plans.models",
    "streaming",
)


def all_queries() -> dict[str, Query]:
    """Return the public functions of each subject area's `queries` module, keyed by name."""
    modules = [import_module(f"coverbook.{subject}.queries") for subject in SUBJECTS]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
