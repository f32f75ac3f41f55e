"""Predefined queries over a directory of Parquet tables. Each takes ``(spark, data_dir)`` and returns a DataFrame.

A query binds operators or a job to the tables in ``lexitally.sources.tables``. Job output is written to
scratch space; call the job directly to choose the output path. The ``*_SQL`` constant next to a query is its
DuckDB equivalent, and the tests compare their results.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return all queries in this package, keyed by function name."""
    queries = {}
    for module_info in pkgutil.iter_modules(__path__):
        module = importlib.import_module(f"{__name__}.{module_info.name}")
        for name, func in inspect.getmembers(module, inspect.isfunction):
            is_query = list(inspect.signature(func).parameters) == ["spark", "data_dir"]
            if (
                is_query
                and func.__module__ == module.__name__
                and not name.startswith("_")
            ):
                queries[name] = func
    return dict(sorted(queries.items()))
