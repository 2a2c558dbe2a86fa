"""SparkSession helpers and default configuration."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

# Whole-stage codegen over all 72 Gold columns produces one method that takes the JVM a minute or
# more to JIT-compile, and all other new code runs unoptimised until then.
WIDE_ROW_CODEGEN_SETTINGS = {"spark.sql.codegen.maxFields": "60"}

# For wide rows already clustered by year: each task keeps one writer open per year, which avoids
# sorting its rows by year and spilling to disk.
CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "128"}

# Review text and IDs compress much better with Zstandard than with Spark's default, Snappy.
PARQUET_CODEC = "zstd"

DEFAULT_SETTINGS = {
    **WIDE_ROW_CODEGEN_SETTINGS,
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Recording the Python call site of every Column slows down building wide projections.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the ``DEFAULT_SETTINGS`` and any ``overrides``.

    Results do not depend on these settings, so jobs can also run in an externally created session.
    """
    builder = SparkSession.builder.appName("reviewlake")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(overrides or {})}).getOrCreate()


def clone_session(spark: SparkSession, overrides: Mapping[str, str]) -> SparkSession:
    """Clone the session and apply config overrides without affecting other jobs."""
    cloned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    for key, value in overrides.items():
        cloned_session.conf.set(key, value)
    return cloned_session


def bind_to_session(df: DataFrame, spark: SparkSession) -> DataFrame:
    """Bind a DataFrame's logical plan to another session in the same application."""
    dataset_class = getattr(spark._jvm, "org.apache.spark.sql.classic.Dataset")
    return DataFrame(
        dataset_class.ofRows(spark._jsparkSession, df._jdf.logicalPlan()), spark
    )


def with_settings(df: DataFrame, overrides: Mapping[str, str]) -> DataFrame:
    """Return the DataFrame bound to a cloned session with the given config overrides."""
    return bind_to_session(df, clone_session(df.sparkSession, overrides))
