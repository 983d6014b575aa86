"""Catalog of built-in queries, keyed by name."""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

QUERY_PACKAGES = (
    "customers",
    "tracker",
    "insights",
    "documents",
    "search",
    "chat",
    "plans",
    "streaming",
)


def discover_queries() -> dict[str, Query]:
    """Return the public functions in `queries` modules whose only required parameters are `spark` and `data_dir`."""
    queries = {}
    for package in QUERY_PACKAGES:
        module = importlib.import_module(f"lakelens.{package}.queries")
        for name, function in vars(module).items():
            if inspect.isfunction(function) and function.__module__ == module.__name__:
                parameters = inspect.signature(function).parameters.values()
                required = [
                    parameter.name
                    for parameter in parameters
                    if parameter.default is parameter.empty
                ]
                if required == ["spark", "data_dir"] and not name.startswith("_"):
                    queries[name] = function
    return queries
