"""Discover the built-in queries: functions that take a Spark session and a folder of raw tables."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

_PACKAGES = ("analytics", "jobs", "maintenance", "models", "plans")

Query = Callable[[SparkSession, str], DataFrame]


def available_queries() -> dict[str, Query]:
    """Return all ``(spark, data_dir)`` query functions for the browsing and campaign tables, keyed by name."""
    packages = (importlib.import_module(f"domainsieve.{name}") for name in _PACKAGES)
    module_names = (
        info.name
        for pkg in packages
        for info in pkgutil.iter_modules(pkg.__path__, f"{pkg.__name__}.")
    )
    return {
        name: function
        for module in map(importlib.import_module, module_names)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
