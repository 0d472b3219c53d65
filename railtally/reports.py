"""Discovery and listing of the standard reports."""

from collections.abc import Callable
from importlib import import_module
from pkgutil import iter_modules

from pyspark.sql import DataFrame, SparkSession

from railtally import models, plans, sources

_QUERY_PREFIX = "query_"


def discover_reports() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the report packages' ``query_<name>(spark, data_dir)`` functions, keyed by report name."""
    modules = [
        import_module(module_info.name)
        for package in (sources, plans, models)
        for module_info in iter_modules(package.__path__, f"{package.__name__}.")
    ]
    return {
        name.removeprefix(_QUERY_PREFIX): function
        for module in modules
        for name, function in vars(module).items()
        if name.startswith(_QUERY_PREFIX)
    }


def describe_reports() -> str:
    """Return one line per report with its name and docstring."""
    reports = sorted(discover_reports().items())
    return "\n".join(f"{name:28}{function.__doc__}" for name, function in reports)
