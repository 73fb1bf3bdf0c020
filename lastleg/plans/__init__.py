"""Ready-to-run jobs.

A job is a function that takes ``(spark, data_dir)`` and returns a DataFrame; any other parameters have
defaults. Jobs that write tables store them under ``output_dir`` if given, otherwise in scratch space.
"""

import inspect
from collections.abc import Callable
from importlib import import_module
from pkgutil import iter_modules

from pyspark.sql import DataFrame


def get_all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs in this package, keyed by name."""
    modules = (
        import_module(f"{__name__}.{name}")
        for _, name, _ in iter_modules(__path__)
        if name != "inputs"
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
