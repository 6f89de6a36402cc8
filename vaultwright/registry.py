"""Registry of built-in queries by name: the public functions of each package's ``queries`` module."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

QUERY_PACKAGES = (
    "catalog",
    "lineage",
    "loadconfig",
    "vault",
    "marts",
    "streaming",
    "semantic",
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    modules = [
        import_module(f"vaultwright.{package}.queries") for package in QUERY_PACKAGES
    ]
    return {
        name: query
        for module in modules
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and not name.startswith("_")
    }
