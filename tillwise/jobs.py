"""Discover runnable jobs and index them by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Iterable
from importlib import import_module
from pkgutil import iter_modules
from types import ModuleType

from pyspark.sql import DataFrame

from tillwise import plans, streaming

Jobs = dict[str, Callable[..., DataFrame]]


def get_all_jobs() -> Jobs:
    """Return all jobs in the ``plans`` and ``streaming`` packages."""
    return discover_jobs(
        import_module(module.name)
        for package in (plans, streaming)
        for module in iter_modules(package.__path__, f"{package.__name__}.")
    )


def discover_jobs(modules: Iterable[ModuleType]) -> Jobs:
    """Return the public functions defined in ``modules`` whose first parameters are ``(spark, data_dir)``."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
