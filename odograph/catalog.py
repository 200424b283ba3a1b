"""Registry of analyses that run on a data directory: the public functions of each package's ``queries`` module."""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "plans",
    "sources",
    "trips",
    "diary",
    "feed",
    "tracks",
    "routes",
    "places",
    "maintenance",
    "streaming",
    "models",
    "privacy",
)


def get_package_queries(package: str) -> dict[str, Query]:
    """Return a package's queries by name, in definition order."""
    module = importlib.import_module(f"odograph.{package}.queries")
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_all_queries() -> dict[str, Query]:
    """Return the queries of all ``PACKAGES`` by name."""
    return {
        name: query
        for package in PACKAGES
        for name, query in get_package_queries(package).items()
    }
