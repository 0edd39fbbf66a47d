"""Catalog of built-in queries and jobs, keyed by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from duewise import jobs, plans, streaming

Query = Callable[..., DataFrame]


def all_queries() -> dict[str, Query]:
    """Return the public functions in `plans`, `jobs` and `streaming` that require only `spark` and `data_dir`."""
    modules = [
        importlib.import_module(module_info.name)
        for package in (plans, jobs, streaming)
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        )
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and _is_query_function(function)
    }


def _is_query_function(function: Callable) -> bool:
    parameters = inspect.signature(function).parameters.values()
    return [param.name for param in parameters if param.default is param.empty] == [
        "spark",
        "data_dir",
    ]
