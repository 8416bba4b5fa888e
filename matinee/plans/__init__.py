"""Named queries: functions that take a session and an export directory and run operators and jobs from the raw tables.

Intermediate tables and models are written to scratch space. To keep them, run the jobs directly.
Where a query can be expressed in SQL, a DuckDB statement of the same name is stored alongside it; see ``specification``.
"""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return all public functions defined in the subpackages, keyed by name."""
    packages = [
        import_module(f"{__name__}.{module_info.name}")
        for module_info in pkgutil.iter_modules(__path__)
        if module_info.ispkg
    ]
    return {
        name: function
        for package in packages
        for name, function in inspect.getmembers(package, inspect.isfunction)
        if function.__module__ == package.__name__ and not name.startswith("_")
    }
