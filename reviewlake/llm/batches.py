"""Helpers for processing Arrow batches of text with NumPy, in slices of bounded size."""

from __future__ import annotations

import io
import math
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import reviewlake
from reviewlake.llm.frames import get_shuffle_partitions
from reviewlake.llm.lists import RaggedArray
from reviewlake.sources.scratch import new_scratch_path
from reviewlake.sources.storage import publish_file

# Intermediate arrays use roughly 30x the memory of the text slice they are built from.
SLICE_BYTES = 4 << 20
# Per-task memory budget for counting one bucket.
BUCKET_BYTES = 150 << 20

_shipped_contexts: weakref.WeakSet = weakref.WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Make this library importable in the executors' Python workers, once per application."""
    sc = spark.sparkContext
    package_dir = Path(reviewlake.__file__).parent
    if sc in _shipped_contexts or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    path = f"{new_scratch_path(spark, package_dir.name)}.zip"
    publish_file(spark, path, buffer.getvalue())
    sc.addPyFile(path)
    _shipped_contexts.add(sc)


def slice_by_bytes(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of at most ``max_bytes``. An oversized text gets its own slice."""
    offsets = np.cumsum(
        np.append(0, pc.binary_length(texts).fill_null(0)), dtype=np.int64
    )
    start = 0
    while start < len(texts):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator:
    """Split each batch by applying ``slice_by_bytes`` to its ``text`` column."""
    for batch in batches:
        yield from (
            batch[row_slice] for row_slice in slice_by_bytes(batch["text"], max_bytes)
        )


def with_text_columns(
    docs: DataFrame, schema_ddl: str, func: Callable[[pa.Array], Sequence]
) -> DataFrame:
    """Add the columns in ``schema_ddl``, computed by calling ``func`` on each slice of texts."""
    ship_library(docs.sparkSession)
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    @F.arrow_udf(schema)
    def compute_columns(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in slice_by_bytes(texts):
                yield pa.record_batch(
                    list(func(texts[row_slice])), arrow_schema
                ).to_struct_array()

    # Wrapping the UDF in a generator evaluates it once, however many filters use its columns.
    return docs.drop(*schema.names).select(
        "*", F.inline(F.array(compute_columns("text")))
    )


def map_batches(
    rows: DataFrame, schema_ddl: str, func: Callable[[Iterator], Iterator[dict]]
) -> DataFrame:
    """Apply ``mapInArrow`` with a function that yields dicts of column name to array or list."""
    ship_library(rows.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    return rows.mapInArrow(
        lambda batches: (
            pa.record_batch(columns, schema=arrow_schema) for columns in func(batches)
        ),
        schema_ddl,
    )


def bucket_count(rows: DataFrame, working_bytes: int) -> int:
    """Return a multiple of the shuffle partition count that lets each bucket fit in memory."""
    num_partitions = get_shuffle_partitions(rows)
    return num_partitions * max(
        1, math.ceil(working_bytes / BUCKET_BYTES / num_partitions)
    )


def partition_hashes(
    hashes: np.ndarray, buckets: int
) -> tuple[np.ndarray, RaggedArray]:
    """Return the sorted IDs of the non-empty buckets and the indices of the hashes in each.

    Shuffling one row per bucket instead of one per hash greatly reduces shuffle size and time.
    Only the upper 32 bits of a hash determine its bucket.
    """
    bucket_ids = ((hashes >> 32) * buckets >> 32).astype(np.min_scalar_type(buckets))
    order = np.argsort(bucket_ids, kind="stable")
    sorted_ids = bucket_ids[order].astype(np.int32)
    starts = np.flatnonzero(np.diff(sorted_ids, prepend=-1))
    return sorted_ids[starts], RaggedArray(order, np.append(starts, len(order)))


def packed(bucket_indices: RaggedArray, values: np.ndarray) -> pa.Array:
    """Pack the values for each bucket from ``partition_hashes`` into a single binary value."""
    return bucket_indices.holding(values[bucket_indices.values]).to_binary()
