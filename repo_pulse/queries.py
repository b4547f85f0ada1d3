"""Finding the query functions by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

PACKAGES = (
    "ingest",
    "models",
    "plans",
    "quality",
    "analytics",
    "learning",
    "streaming",
)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """The public functions of every package's ``queries``. Each takes a session and a folder."""
    modules = [import_module(f"repo_pulse.{package}.queries") for package in PACKAGES]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
