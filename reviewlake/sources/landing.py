"""Read landing areas as raw lines in the ``LANDED_LINES`` schema, including malformed lines.

A ``jsonl`` landing area contains the raw source files: ``landed_at`` is the file's modification
time, and ``line_id`` increases within each file. Any other format refers to a table that already
has this schema. Files are assumed to be complete as soon as they appear.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake import schemas
from reviewlake.functions.cleaning import EPOCH_SQL
from reviewlake.session import bind_to_session, clone_session

JSONL = "jsonl"
_SCHEMA_DDL = schemas.to_ddl(schemas.LANDED_LINES)
_MODIFICATION_TIME_COLUMN = "_metadata.file_modification_time"


def list_landed_files(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Return the ``file_name`` and ``landed_at`` of every file without reading line contents."""
    if file_format == JSONL:
        return spark.read.load(path, "binaryFile", recursiveFileLookup=True).select(
            *_file_metadata_columns()
        )
    lines = read_landed_lines(spark, path, file_format)
    return lines.groupBy("file_name").agg(F.min("landed_at").alias("landed_at"))


def read_landed_lines(
    spark: SparkSession,
    path: str,
    file_format: str = "parquet",
    since: datetime | None = None,
    until: datetime | None = None,
) -> DataFrame:
    """Read all lines, or only those that landed from ``since`` to ``until`` (inclusive, UTC)."""
    if file_format == JSONL:
        df = _read_text(spark, path)
        timestamp_col = _MODIFICATION_TIME_COLUMN
        literal_template = "TIMESTAMP '{}Z'"
    else:
        df = spark.read.load(path, file_format, _SCHEMA_DDL)
        timestamp_col = "landed_at"
        literal_template = "TIMESTAMP_NTZ '{}'"
    for operator, bound in {">=": since, "<=": until}.items():
        if bound:
            df = df.where(
                f"{timestamp_col} {operator} {literal_template.format(bound)}"
            )
    return add_line_ids(with_source_metadata(df)) if file_format == JSONL else df


def with_source_metadata(text_df: DataFrame) -> DataFrame:
    """Add file metadata and the split offset to each line of a batch or streaming text source."""
    split_start = F.col("_metadata.file_block_start").alias("split_start")
    return text_df.select(
        *_file_metadata_columns(), F.col("value").alias("line"), split_start
    )


def add_line_ids(lines: DataFrame) -> DataFrame:
    """Add ``line_id`` to the output of ``with_source_metadata``, which must still be in read order.

    Each task numbers its lines as it reads them, and a first pass finds the starting number of
    each file split. This avoids shuffling the lines and broadcasts only one row per split. A split
    has at most twice as many lines as bytes, so its IDs stay below those of the next split.
    """
    numbered_lines = lines.withColumn("place", F.monotonically_increasing_id())
    split_keys = ["file_name", "split_start"]
    first_positions = numbered_lines.groupBy(*split_keys).agg(
        F.min("place").alias("first_place")
    )
    return (
        numbered_lines.join(F.broadcast(first_positions), split_keys, "left")
        .withColumn("line_id", F.expr("2 * split_start + place - first_place + 1"))
        .select(*schemas.LANDED_LINES)
    )


def _read_text(spark: SparkSession, path: str) -> DataFrame:
    """Read text files with stable split boundaries, even if the cluster scales up between scans."""
    overrides = {
        "spark.sql.files.minPartitionNum": str(spark.sparkContext.defaultParallelism)
    }
    return bind_to_session(
        clone_session(spark, overrides).read.text(path, recursiveFileLookup=True), spark
    )


def _file_metadata_columns() -> list[Column]:
    landed_at = F.timestamp_add(
        "MICROSECOND", F.unix_micros(_MODIFICATION_TIME_COLUMN), F.expr(EPOCH_SQL)
    )
    return [
        F.col("_metadata.file_path").alias("file_name"),
        landed_at.alias("landed_at"),
    ]
