"""Snapshot table maintenance: compaction and file statistics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.sources.snapshots import SnapshotTable
from reviewlake.sources.storage import join_path


def compact_table(
    spark: SparkSession, path: str, retained_versions: int = 0
) -> list[str]:
    """Compact a table into evenly sized files and return the superseded directories.

    Rows are unchanged, and an interrupted run is safe to retry. Nothing is deleted: a job expires
    the directories it wrote with ``SnapshotTable.expire``; the caller must remove any others.
    """
    table = SnapshotTable(spark, path)
    if not table.exists:
        raise FileNotFoundError(f"No table has been committed at {path}")
    table.compact()
    return table.superseded(retained_versions)


def get_file_stats(table: SnapshotTable, *group_cols: Column) -> DataFrame:
    """Return ``stored_rows`` and ``data_files`` counts per group, including superseded data."""
    reader = table.spark.read.schema(table.schema)
    return (
        reader.parquet(join_path(table.path, "data"), recursiveFileLookup=True)
        .withColumn("_file", F.col("_metadata.file_path"))
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("stored_rows"),
            F.count_distinct("_file").alias("data_files"),
        )
    )
