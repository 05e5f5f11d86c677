"""Discovery of named queries: functions that take a SparkSession and an input directory and return a DataFrame."""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

PACKAGES = [
    "ingest",
    "staging",
    "plans",
    "masters",
    "sales",
    "consolidation",
    "ledger",
    "aging",
    "inventory",
    "production",
    "workforce",
    "streaming",
]


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in each package's `queries` module, keyed by name."""
    modules = [
        importlib.import_module(f"tallymill.{package}.queries") for package in PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function) and function.__module__ == module.__name__
        if not name.startswith("_")
    }
