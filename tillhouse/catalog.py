"""Registry of built-in queries. Each takes a SparkSession and a dataset directory and returns a DataFrame."""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "plans",
    "quality",
    "incremental",
    "reports",
    "identity",
    "models",
    "streaming",
)


def get_package_queries(package: str) -> dict[str, Query]:
    """Return the public functions of the package's ``queries`` module, in definition order."""
    module = importlib.import_module(f"tillhouse.{package}.queries")
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def all_queries() -> dict[str, Query]:
    """Return the queries from all :data:`PACKAGES`, keyed by name."""
    return {
        name: query
        for package in PACKAGES
        for name, query in get_package_queries(package).items()
    }
