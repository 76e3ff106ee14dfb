"""Discovery of telemetry queries, defined as the public functions in ``queries`` modules."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_TELEMETRY_PACKAGES = ("meterloom.jobs", "meterloom.plans")


def discover_queries(*packages: str) -> dict[str, Query]:
    """Return the packages' queries by name. Each takes a SparkSession and a table directory."""
    modules = [
        importlib.import_module(module_info.name)
        for package in packages or _TELEMETRY_PACKAGES
        for module_info in pkgutil.walk_packages(
            importlib.import_module(package).__path__, f"{package}."
        )
        if module_info.name.endswith(".queries")
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
