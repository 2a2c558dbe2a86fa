"""Helpers that prevent repeated evaluation of expensive expressions.

When Spark pushes a filter below a projection, it inlines the projected expressions into the
predicate. This includes lambda bodies, where they would be evaluated once per array element.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(value: Column) -> Column:
    """Wrap a ``withColumn`` expression in a generator so that the optimizer cannot inline it."""
    return F.explode(F.array(value))


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)`` as a single expression that evaluates ``value`` only once."""
    return F.transform(F.array(value), func)[0]
