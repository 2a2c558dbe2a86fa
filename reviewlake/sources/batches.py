"""Batch discovery: group a layer's files so that Spark can scan each group with one schema."""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reviewlake.concurrency import run_concurrently
from reviewlake.sources import catalog, storage

# Matches the partition directories and file name that follow the batch directory in a file path.
_BATCH_PATH_SUFFIX_PATTERN = r"(/[^/=]+=[^/]*)*/[^/]+$"


@dataclass(frozen=True)
class Batch:
    """A DataFrame in its stored schema, with the paths, options and format used to read it."""

    rows: DataFrame
    paths: list[str]
    options: dict[str, str]
    file_format: str = "parquet"

    @property
    def relation(self) -> str:
        """The SQL relation that reads this batch, for use in a ``FROM`` clause."""
        table_ref = catalog.quoted(self.file_format, storage.build_glob(self.paths))
        return f"{table_ref} WITH {catalog.format_options(self.options)}"


def find_batches(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> list[Batch]:
    """Group all files under a path into schema-compatible batches so that no column is lost.

    Schemas are merged with one Spark job per directory, regardless of file count. Files are
    listed individually only for directories where that fails, for example when a column is
    numeric in one file and a string in another.
    """
    if file_format != "parquet" or storage.is_file(spark, path):
        return [
            _read_batch(
                spark, [storage.qualify_path(spark, path)], file_format=file_format
            )
        ]
    files = spark.read.load(path, "binaryFile", recursiveFileLookup=True).select(
        "path", F.regexp_replace("path", _BATCH_PATH_SUFFIX_PATTERN, "").alias("folder")
    )
    file_counts = sorted(files.groupBy("folder").count().collect())
    if not file_counts:
        raise FileNotFoundError(f"{path} holds no data file")
    folder_batches = run_concurrently(
        spark, [partial(_find_folder_batches, files, *row) for row in file_counts]
    )

    batches_by_schema: dict[tuple, list[Batch]] = defaultdict(list)
    for batch in (batch for batches in folder_batches for batch in batches):
        batches_by_schema[batch.rows.schema, batch.options.get("basePath")].append(
            batch
        )
    return [
        (
            group[0]
            if len(group) == 1
            else _read_batch(spark, sum((b.paths for b in group), []), base, schema)
        )
        for (schema, base), group in batches_by_schema.items()
    ]


def _find_folder_batches(files: DataFrame, folder: str, count: int) -> list[Batch]:
    spark = files.sparkSession
    is_partitioned = storage.exists(
        spark, storage.join_path(storage.build_glob([folder]), "*=*")
    )
    base = folder if is_partitioned else None
    folder_batch = _try_read_batch(spark, [folder], base)
    # Check the file count: a directory scan may return a different file set, or nested batches.
    if folder_batch and len(folder_batch.rows._jdf.inputFiles()) == count:
        return [folder_batch]

    def bisect_paths(paths: list[str]) -> list[Batch]:
        batch = (_try_read_batch if len(paths) > 1 else _read_batch)(spark, paths, base)
        mid = len(paths) // 2
        return (
            [batch] if batch else bisect_paths(paths[:mid]) + bisect_paths(paths[mid:])
        )

    return bisect_paths(
        sorted(file.path for file in files.where(files.folder == folder).collect())
    )


def _try_read_batch(
    spark: SparkSession, paths: list[str], base: str | None
) -> Batch | None:
    try:
        return _read_batch(spark, paths, base)
    except (PySparkException, Py4JJavaError):
        return None


def _read_batch(
    spark: SparkSession,
    paths: list[str],
    base: str | None = None,
    schema: StructType | None = None,
    file_format: str = "parquet",
) -> Batch:
    options = {"mergeSchema": "true"} | ({"basePath": base} if base else {})
    globs = [storage.build_glob([path]) for path in paths]
    df = spark.read.load(globs, file_format, schema, **options)
    return Batch(df, paths, options, file_format)
