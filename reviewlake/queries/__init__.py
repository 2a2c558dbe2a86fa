"""Predefined queries: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` contains one ``<table>.parquet`` per input table, as listed in the README. Queries that
write data use a new directory under ``spark.checkpoint.dir``, and any database they need is named
``adhoc_*``.

Where a query can be expressed in SQL, an adjacent ``*_SQL`` constant provides a DuckDB reference
implementation that is independent of the Spark code. The tests compare the two results.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable, Iterable
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    "ingestion",
    "enrichment",
    "marts",
    "dashboards",
    "maintenance",
    "comparisons",
    "products",
    "wording",
    "estimates",
    "models",
)


def discover_queries(modules: Iterable[ModuleType] | None = None) -> dict[str, Query]:
    """Return the public functions defined in ``modules`` (default: ``QUERY_MODULES``), by name."""
    return {
        name: member
        for module in modules
        or [import_module(f"{__name__}.{name}") for name in QUERY_MODULES]
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
