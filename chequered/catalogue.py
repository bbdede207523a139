"""Registry of built-in queries: every public function in each package's `queries` module."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_PACKAGES = [
    "plans",
    "ingest",
    "quality",
    "features",
    "model",
    "projection",
    "streaming",
]


def discover_queries() -> dict[str, Query]:
    modules = [
        import_module(f"chequered.{package}.queries") for package in _QUERY_PACKAGES
    ]
    return {
        name: query
        for module in modules
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }
