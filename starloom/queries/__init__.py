"""Predefined jobs that run on a folder of the shop's Parquet tables.

Each job takes a SparkSession and the folder path and returns a DataFrame. Jobs that write tables put them under
``spark.checkpoint.dir``; to write to a permanent location, call the underlying function or class. Jobs that can be
expressed in plain SQL have a DuckDB reference query alongside them, and the tests compare the two results.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def catalog() -> dict[str, Query]:
    """Discover all jobs in this package and return them keyed by name."""
    modules = [
        importlib.import_module(f"{__name__}.{module_info.name}")
        for module_info in pkgutil.iter_modules(__path__)
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "folder"]
    }
