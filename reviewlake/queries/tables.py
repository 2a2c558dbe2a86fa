"""Helpers for locating and reading input tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlake.operators.sizing import repartition_small_input
from reviewlake.sources.parquet import read_gold
from reviewlake.sources.storage import join_path


def table_path(data_dir: str, name: str) -> str:
    """Return the path to a table's Parquet file or directory."""
    return join_path(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table with its stored schema."""
    return spark.read.parquet(table_path(data_dir, name))


def read_for_parsing(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, repartitioning small inputs so that text parsing uses all cores."""
    return repartition_small_input(read_table(spark, data_dir, name))


def read_scored_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the scored reviews, conformed to the Gold schema."""
    return read_gold(spark, table_path(data_dir, "scored_reviews"))
