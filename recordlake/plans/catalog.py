"""Registry of built-in queries, keyed by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from recordlake import plans

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return every ``queries`` module's public functions. Each takes a session and a directory of Parquet tables."""
    packages = (
        module_info.name
        for module_info in pkgutil.iter_modules(plans.__path__)
        if module_info.ispkg
    )
    modules = [
        importlib.import_module(f"{plans.__name__}.{package}.queries")
        for package in packages
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
