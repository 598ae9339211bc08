"""Built-in analytical queries over a social network's tables.

Every query is a function ``(spark, data_dir) -> DataFrame``. Where a query can be expressed in SQL,
the accompanying ``<NAME>_SQL`` constant holds a straightforward DuckDB reference implementation,
and the tests compare the two results.
"""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def catalog() -> dict[str, Query]:
    """Return every query in this package, keyed by name."""
    module_names = (
        module.name
        for module in pkgutil.iter_modules(__path__)
        if module.name != "inputs"
    )
    return {
        name: func
        for module in (
            import_module(f"{__name__}.{module_name}") for module_name in module_names
        )
        for name, func in inspect.getmembers(module, inspect.isfunction)
        if func.__module__ == module.__name__
        and not name.startswith("_")
        and "data_dir" in inspect.signature(func).parameters
    }
