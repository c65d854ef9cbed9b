"""Named query discovery: the public ``(spark, folder) -> DataFrame`` functions in each package's ``queries`` module."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

QUERY_PACKAGES = (
    "plans",
    "sources",
    "models",
    "rates",
    "quality",
    "incremental",
    "privacy",
    "analytics",
    "streaming",
    "ml",
)

Query = Callable[..., DataFrame]


def get_named_queries() -> dict[str, Query]:
    """Return all query functions, keyed by name."""
    modules = [
        import_module(f"tallyhouse.{package}.queries") for package in QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
