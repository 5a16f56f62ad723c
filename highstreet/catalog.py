"""Report discovery and lookup by name."""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from functools import cache
from importlib import import_module

from pyspark.sql import DataFrame

Report = Callable[..., DataFrame]

_PACKAGES = ("reports", "network", "estimates", "models", "feeds", "plans")
_HELPER_MODULES = ("highstreet.reports.inputs",)


@cache
def reports() -> dict[str, Report]:
    """Discover all public functions taking ``(spark, data_dir, ...)`` in the report packages."""
    packages = [import_module(f"highstreet.{name}") for name in _PACKAGES]
    return {
        name: function
        for package in packages
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
        if module.name not in _HELPER_MODULES
        for name, function in inspect.getmembers(
            import_module(module.name), inspect.isfunction
        )
        if function.__module__ == module.name and _is_report_function(function)
    }


def summary(report: Report) -> str:
    """Return the first line of a report's docstring."""
    return inspect.getdoc(report).splitlines()[0]


def _is_report_function(function: Callable[..., object]) -> bool:
    leading_params = list(inspect.signature(function).parameters)[:2]
    return leading_params == ["spark", "data_dir"] and not function.__name__.startswith(
        "_"
    )
