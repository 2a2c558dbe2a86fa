"""File and directory helpers that use the Hadoop FileSystem API to support any Spark path."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from os.path import commonprefix
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession

# Valid table directory entries: data files, partition directories, commit markers and checksums.
_TABLE_ENTRY = re.compile(
    r"part-.*|.*\.(?:parquet|csv|crc)|\w+=.*|_.*|\.spark-staging-.*"
)

# Writer options for compressed text. Gzip is not splittable, so keep the files small.
GZIPPED = {
    "compression": "gzip",
    "zlib.compress.level": "BEST_SPEED",
    "maxRecordsPerFile": 100_000,
}


class StagingDirectory:
    """A uniquely named directory created by this run. Only these directories are ever deleted."""

    def __init__(self, spark: SparkSession, parent: str, purpose: str):
        self.name = f"{purpose}-{uuid.uuid4().hex}"
        self.path = join_path(parent, self.name)
        self._spark = spark
        fs, hadoop_path = _get_fs_and_path(spark, self.path)
        fs.mkdirs(hadoop_path)

    def remove(self, *parts: str) -> None:
        """Recursively delete this directory, or the subdirectory given by ``parts``."""
        fs, hadoop_path = _get_fs_and_path(self._spark, join_path(self.path, *parts))
        fs.delete(hadoop_path, True)


def join_path(root: str, *parts: str) -> str:
    """Join path components onto ``root``, which may be a URI."""
    return "/".join([str(root).rstrip("/"), *parts])


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether the path or glob matches any file or directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return bool(fs.globStatus(hadoop_path))


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a single file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def build_glob(paths: Sequence[str]) -> str:
    """Build a glob matching exactly the given paths, which must share a file system."""
    escaped_paths = [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path) for path in paths]
    if len(escaped_paths) == 1:
        return escaped_paths[0]
    common_dir = commonprefix(escaped_paths).rpartition("/")[0]
    suffixes = (
        path[len(common_dir) + 1 :].replace(",", r"\,") for path in escaped_paths
    )
    return f"{common_dir}/{{{','.join(suffixes)}}}"


def require_paths(spark: SparkSession, **paths: str) -> None:
    """Fail fast with a ``FileNotFoundError`` listing every unset or missing input path."""
    missing = [
        f"{name} ({path or 'not set'})"
        for name, path in paths.items()
        if not path or not exists(spark, path)
    ]
    if missing:
        raise FileNotFoundError(f"Missing input: {', '.join(missing)}")


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names of a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    entries = fs.listStatus(hadoop_path)
    return sorted(entries[i].getPath().getName() for i in range(len(entries)))


def validate_output_path(spark: SparkSession, folder: str, replace: bool) -> bool:
    """Validate an output directory and return whether it already contains a table.

    A non-empty directory is rejected unless ``replace`` is set and it contains only table files.
    """
    names = list_names(spark, folder)
    if names and not replace:
        raise FileExistsError(
            f"{folder} is not empty; use the replace option or another folder"
        )
    for name in names:
        if not _TABLE_ENTRY.fullmatch(name):
            raise FileExistsError(
                f"{folder} is not replaced: {name} is not part of a table"
            )
    return bool(names)


@contextmanager
def writing_to(folder: str, rows: DataFrame, replace: bool) -> Iterator[str]:
    """Yield an empty output directory, staging the write if ``folder`` already holds a table.

    The existing table stays readable until the new one is complete. It is never deleted, but moved
    to a sibling ``_replaced`` directory, which Spark readers ignore.
    """
    spark = rows.sparkSession
    if not validate_output_path(spark, folder, replace):
        yield folder
        return

    folder = qualify_path(spark, folder)
    output_prefix = urlsplit(folder).path + "/"
    if any(
        unquote(urlsplit(file).path).startswith(output_prefix)
        for file in rows.inputFiles()
    ):
        raise FileExistsError(
            f"{folder} is not replaced: it holds the input of this job"
        )
    parent, _, name = folder.rpartition("/")
    version = f"{name}-{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    staging_path = join_path(parent, "_staged", version)
    yield staging_path
    _move(spark, folder, join_path(parent, "_replaced", version))
    _move(spark, staging_path, folder)
    spark.catalog.refreshByPath(folder)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def publish_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file atomically. An existing file is never overwritten."""
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    fs, hadoop_path = _get_fs_and_path(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    _move(spark, temp_path, path)


def _move(spark: SparkSession, source: str, target: str) -> None:
    fs, source_path = _get_fs_and_path(spark, source)
    _, target_path = _get_fs_and_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(f"{target} was written by another job")
    fs.mkdirs(target_path.getParent())
    if not fs.rename(source_path, target_path):
        raise OSError(f"Could not move {source} to {target}")


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )
