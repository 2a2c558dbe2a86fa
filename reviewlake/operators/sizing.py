"""Broadcast and repartitioning decisions based on Spark's DataFrame size estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Typical size of a Parquet row group, which cannot be split across tasks.
ROW_GROUP_BYTES = 128 * 1024 * 1024
# Below this size, a shuffle costs more than processing the data in a single task.
TRIVIAL_BYTES = 256 * 1024
# Below this size, a shuffle costs less than checking for partition skew.
CHEAP_SHUFFLE_BYTES = 16 * 1024 * 1024


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df`` without triggering a job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the rows are within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    return estimate_size_bytes(df) <= sql_conf.autoBroadcastJoinThreshold()


def repartition_small_input(df: DataFrame, *order_cols: str) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work.

    Uses range partitioning if ``order_cols`` are given. An input that is tiny, large or already
    evenly partitioned is returned without a shuffle.
    """
    size_bytes = estimate_size_bytes(df)
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if not TRIVIAL_BYTES < size_bytes < ROW_GROUP_BYTES * num_cores / 2:
        return df
    if size_bytes > CHEAP_SHUFFLE_BYTES and _largest_split_share(df) <= 2 / num_cores:
        return df
    num_partitions = min(num_cores, 2 * size_bytes // TRIVIAL_BYTES)
    return (
        df.repartitionByRange(num_partitions, *order_cols)
        if order_cols
        else df.repartition(num_partitions)
    )


def _largest_split_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition, without reading any columns."""
    partition_counts_df = df.groupBy(F.spark_partition_id()).count()
    return partition_counts_df.agg(
        F.zeroifnull(F.max("count") / F.sum("count"))
    ).first()[0]
