"""Read WARC records directly from ZIP-packaged web archives (WACZ), without extraction.

A package stores its WARC files without ZIP compression, alongside CDXJ indexes that give each
record's byte range. The ZIP directory and the indexes are loaded into a DataFrame of byte ranges,
which can be filtered and then read in parallel by as many tasks as its size requires.
"""

from __future__ import annotations

import gzip
import io
import json
import posixpath
import re
import zlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.llm import zip_directory
from reviewlake.llm.batches import SLICE_BYTES, map_batches
from reviewlake.llm.frames import get_shuffle_partitions
from reviewlake.operators.joins import lookup_join

# Size of a split: a byte range of a package whose records one task reads sequentially.
SPLIT_BYTES = 1 << 20

_INDEX_NAME = re.compile(r"indexes/.+\.cdxj?(\.gz)?")
_INDEX_LINES_PER_BATCH = 10_000
_GZIP_MAGIC = b"\x1f\x8b"
# Errors caused by corrupt content, as opposed to an unreachable file system.
_CORRUPTION_ERRORS = (KeyError, ValueError, EOFError, gzip.BadGzipFile, zlib.error)
_RECORD_SCHEMA = {
    "record_id": "string",
    "record_type": "string",
    "url": "string",
    "headers": "map<string, string>",
    "http_head": "string",
    "payload": "binary",
}


def find_packages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Recursively list the ``package`` paths under a directory, without opening any file."""
    files = spark.read.load(
        input_dir, "binaryFile", recursiveFileLookup=True, pathGlobFilter="*.wacz"
    )
    return files.select(F.col("path").alias("package"))


def read_index(packages: DataFrame) -> DataFrame:
    """Return each indexed record's ``package``, ``url``, package ``offset`` and ``length``.

    Package paths are deduplicated and null paths are skipped. The job fails with an error naming
    the package if it is corrupt, has no index or contains ZIP-compressed WARC files.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for path in (
            path for batch in batches for path in batch["package"].to_pylist()
        ):
            entries = _read_index_entries(path)
            while chunk := list(islice(entries, _INDEX_LINES_PER_BATCH)):
                yield dict(zip(("package", "url", "offset", "length"), zip(*chunk)))

    # Paths and ranges are tiny but expensive to process, so their partitions must not be coalesced.
    paths = (
        packages.select("package")
        .dropna()
        .repartition(get_shuffle_partitions(packages), "package")
    )
    schema_ddl = "package string, url string, offset bigint, length bigint"
    return map_batches(paths.distinct(), schema_ddl, read_partition)


def read_records(index: DataFrame) -> DataFrame:
    """Read the WARC record for each row returned by ``read_index``.

    ``headers`` holds the WARC fields, keyed by lowercase name. For an HTTP message, ``http_head``
    holds the header section and ``payload`` the raw body; for any other record, ``payload`` holds
    the entire block. A corrupt record fails the job with an error giving its package and offset.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        buffer, buffered_bytes = [], 0
        rows = (row for batch in batches for row in batch.to_pylist())
        for path, offset, raw in _read_ranges(rows):
            with _wrap_read_errors(f"{path} at byte {offset}"):
                content = gzip.decompress(raw) if raw.startswith(_GZIP_MAGIC) else raw
                buffer.append(_parse_record(content))
            buffered_bytes += len(content)
            if buffered_bytes >= SLICE_BYTES:
                yield dict(zip(_RECORD_SCHEMA, zip(*buffer)))
                buffer, buffered_bytes = [], 0
        if buffer:
            yield dict(zip(_RECORD_SCHEMA, zip(*buffer)))

    partitioned_ranges = (
        index.select("package", "offset", "length")
        .repartition(
            get_shuffle_partitions(index),
            "package",
            F.floor(F.col("offset") / SPLIT_BYTES),
        )
        .sortWithinPartitions("package", "offset")
    )
    return map_batches(
        partitioned_ranges,
        ", ".join(map(" ".join, _RECORD_SCHEMA.items())),
        read_partition,
    )


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Add an ``original`` struct with the given columns of the response each revisit refers to.

    It is null for other record types and when the response is missing from ``records``. The input
    is scanned twice, so consider materializing it first.
    """
    originals = (
        records.where(F.col("record_type") == "response")
        .groupBy(F.col("record_id").alias("_referred"))
        .agg(F.min(F.struct(*columns)).alias("original"))
    )
    join_key = F.when(
        F.col("record_type") == "revisit", F.col("headers")["warc-refers-to"]
    )
    keyed_records = records.drop("original").withColumn("_referred", join_key)
    return lookup_join(keyed_records, originals, "_referred").drop("_referred")


def _open(path: str) -> pa.NativeFile:
    file_system, fs_path = zip_directory.resolve_filesystem(path)
    return file_system.open_input_file(fs_path)


@contextmanager
def _wrap_read_errors(place: str) -> Iterator[None]:
    try:
        yield
    except _CORRUPTION_ERRORS as error:
        raise ValueError(f"{place} cannot be read: {error}") from error


def _read_index_entries(path: str) -> Iterator[tuple]:
    with _wrap_read_errors(path), _open(path) as file:
        members = zip_directory.read_directory(file)
        indexes = [name for name in members if _INDEX_NAME.fullmatch(name)]
        if not indexes:
            raise ValueError("it has no index")
        for line in (
            line for name in indexes for line in _iter_lines(file, members[name])
        ):
            entry = json.loads(line.split(b" ", 2)[-1])
            warc = members.get(posixpath.join("archive", entry["filename"]))
            if not warc or warc.method != zip_directory.STORED:
                raise ValueError(f"{entry['filename']} is not among its stored members")
            offset, length = int(entry["offset"]), int(entry["length"])
            if not 0 <= offset <= offset + length <= warc.size:
                raise ValueError(f"its index points outside {entry['filename']}")
            yield path, entry.get("url"), warc.offset + offset, length


def _iter_lines(
    file: pa.NativeFile, member: zip_directory.ZipMember
) -> Iterator[bytes]:
    """Stream a member's non-blank data lines, decompressing ZIP deflate or gzip as needed."""
    stream = file.get_stream(member.offset, member.size)
    if member.method == zip_directory.DEFLATED:
        stream = _DeflateReader(stream)
    elif member.method != zip_directory.STORED:
        raise ValueError(f"ZIP method {member.method} is not supported")
    stream = io.BufferedReader(stream, SPLIT_BYTES)
    if stream.peek().startswith(_GZIP_MAGIC):
        stream = gzip.GzipFile(fileobj=stream)
    return (line for line in stream if line.strip() and not line.startswith(b"!"))


class _DeflateReader(io.RawIOBase):
    """A readable stream that decompresses raw deflate data."""

    def __init__(self, source: pa.NativeFile):
        self._source = source
        self._inflater = zlib.decompressobj(-zlib.MAX_WBITS)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        while not self._inflater.eof:
            compressed = self._inflater.unconsumed_tail or self._source.read(
                SPLIT_BYTES
            )
            if data := self._inflater.decompress(compressed, len(buffer)):
                buffer[: len(data)] = data
                return len(data)
            if not compressed:
                raise ValueError("its index is cut off")
        return 0


def _read_ranges(ranges: Iterable[dict]) -> Iterator[tuple[str, int, bytes]]:
    """Yield each range's package, offset and bytes, issuing one read request per split."""
    for path, package_ranges in groupby(ranges, lambda row: row["package"]):
        with _open(path) as file:
            for _, split in groupby(
                package_ranges, lambda row: row["offset"] // SPLIT_BYTES
            ):
                spans = [
                    (row["offset"], row["offset"] + row["length"]) for row in split
                ]
                base_offset = spans[0][0]
                data = file.read_at(
                    max(end for _, end in spans) - base_offset, base_offset
                )
                for start, end in spans:
                    yield path, start, data[start - base_offset : end - base_offset]


def _parse_record(content: bytes) -> tuple:
    head, _, rest = content.partition(b"\r\n\r\n")
    version, *lines = re.sub(r"\r\n[ \t]+", " ", head.decode(errors="replace")).split(
        "\r\n"
    )
    fields = (line.partition(":") for line in lines)
    headers = {name.lower(): value.strip(" \t") for name, _, value in fields}
    length = int(headers.get("content-length", -1))
    if not version.startswith("WARC/") or not 0 <= length <= len(rest):
        raise ValueError(f"Not a whole WARC record: {content[:200]!r}")
    http_head, payload = None, rest[:length]
    if headers.get("content-type", "").startswith("application/http"):
        http_head, _, payload = payload.partition(b"\r\n\r\n")
        http_head = http_head.decode("latin-1")
    header_values = map(headers.get, ("warc-record-id", "warc-type", "warc-target-uri"))
    return *header_values, headers, http_head, payload
