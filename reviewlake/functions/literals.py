"""Helpers for building Spark literals from nested Python values."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake import schemas


def typed_literal(value: list | dict, sql_type: str) -> Column:
    """Convert a list or dict to a single literal. ``lit`` would make one JVM call per element."""
    return F.from_json(F.lit(json.dumps(value)), sql_type)


def create_literal_df(
    spark: SparkSession, schema: schemas.Schema, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a small DataFrame without starting a Python worker, unlike ``createDataFrame``."""
    records = [dict(zip(schema, row)) for row in rows]
    records_literal = typed_literal(records, f"array<struct<{schemas.to_ddl(schema)}>>")
    return spark.range(1, numPartitions=1).select(F.inline(records_literal))
