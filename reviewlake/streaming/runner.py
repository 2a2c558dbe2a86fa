"""Helpers for reading file streams and running them with the ``availableNow`` trigger."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from reviewlake import schemas
from reviewlake.session import with_settings
from reviewlake.sources.snapshots import SnapshotTable
from reviewlake.sources.storage import join_path

# By default, Spark ignores files modified more than a week before the latest file it has seen.
_MAX_FILE_AGE = "36500d"


def read_file_stream(
    spark: SparkSession,
    path: str,
    schema: schemas.Schema,
    files_per_batch: int | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Read files arriving in a directory as a streaming DataFrame with the given schema.

    Without ``files_per_batch``, all available files are processed in one micro-batch.
    """
    options = {"maxFileAge": _MAX_FILE_AGE}
    if files_per_batch:
        options["maxFilesPerTrigger"] = files_per_batch
    return spark.readStream.load(path, file_format, schemas.to_ddl(schema), **options)


def get_checkpoint_path(table: SnapshotTable) -> str:
    """Return the streaming checkpoint path, located inside the table so the two stay in sync."""
    return join_path(table.path, "checkpoint")


def process_available_batches(
    stream_df: DataFrame,
    checkpoint_path: str,
    process_batch: Callable[[DataFrame, int], object],
    output_mode: str = "append",
    state_partitions: int | None = None,
) -> None:
    """Call ``process_batch`` on each micro-batch until all available input is processed.

    On restart, an incomplete batch is replayed with the same ID, so ``process_batch`` must be
    idempotent. The number of state store partitions defaults to the session's shuffle partitions.
    """
    if state_partitions:
        stream_df = with_settings(
            stream_df, {"spark.sql.shuffle.partitions": str(state_partitions)}
        )
    query = (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .foreachBatch(process_batch)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
