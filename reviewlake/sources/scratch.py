"""Storage for intermediate results that survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from reviewlake.session import with_settings
from reviewlake.sources.storage import StagingDirectory, join_path

Materializer = Callable[[DataFrame], DataFrame]

# Clean up upstream shuffle files after the write to free executor disk space.
_MATERIALIZE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new path in the shared folder that the cluster names in ``spark.checkpoint.dir``."""
    return join_path(_get_checkpoint_dir(spark), f"{purpose}-{uuid.uuid4().hex}")


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write the DataFrame to the shared checkpoint directory and read it back.

    This truncates its lineage and gives the planner accurate size statistics for downstream joins.
    """
    return _write_and_reload(rows, new_scratch_path(rows.sparkSession, purpose))


@contextmanager
def workspace(spark: SparkSession, purpose: str) -> Iterator[Materializer]:
    """Yield a function that materializes intermediate results, and delete them on exit."""
    staging_dir = StagingDirectory(spark, _get_checkpoint_dir(spark), purpose)
    try:
        yield lambda rows: _write_and_reload(
            rows, join_path(staging_dir.path, uuid.uuid4().hex)
        )
    finally:
        staging_dir.remove()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache the DataFrame across actions and unpersist it on exit. Lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _write_and_reload(rows: DataFrame, path: str) -> DataFrame:
    with_settings(rows, _MATERIALIZE_CONF).write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="reviewlake-"))
    return sc.getCheckpointDir()
