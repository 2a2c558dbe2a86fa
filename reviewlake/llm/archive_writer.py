"""Write web pages as WARC 1.1 records in ZIP packages (WACZ), deduplicating payloads."""

from __future__ import annotations

import gzip
import hashlib
import json
import re
import uuid
import zipfile
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.llm import zip_directory
from reviewlake.llm.batches import map_batches, slice_by_bytes
from reviewlake.operators.joins import find_hot_keys_from_counts, lookup_join
from reviewlake.sources import storage
from reviewlake.sources.scratch import materialize, workspace

PAGE_ID_FIELD = "Page-ID"
UNKNOWN_URL = "about:blank"

# WACZ member names, and the WARC profile for a revisit with an identical payload.
_WARC_FILE = "data.warc.gz"
_INDEX = "indexes/index.cdxj"
_MANIFEST = "datapackage.json"
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_URL_PARTS = re.compile(r"(?:\w+://(?:www\.)?([^/?#]*))?([^#]*)")


def write_packages(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime,
    min_revisit_bytes: int = 100,
) -> DataFrame:
    """Write one record per row of ``page_id``, ``url`` and ``html``; return the ``package`` paths.

    The payload is the UTF-8 encoded HTML, or empty if null. Among pages with an identical payload
    of at least ``min_revisit_bytes``, those with the lowest ID are written as responses and the
    rest as revisits; null IDs sort last. A null URL becomes ``UNKNOWN_URL``, and whitespace and
    control characters in URLs are percent-encoded. Other columns are ignored.

    The output directory must be new or empty. Each task writes one package to a temporary file and
    renames it when complete, so task retries leave no partial or duplicate packages.
    """
    spark = pages.sparkSession
    storage.validate_output_path(spark, output_dir, replace=False)
    output_dir, captured_at_utc = storage.qualify_path(
        spark, output_dir
    ), captured_at.astimezone(UTC)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        rows = (
            row
            for batch in batches
            for row_slice in slice_by_bytes(batch["payload"])
            for row in batch[row_slice].to_pylist()
        )
        if first_row := next(rows, None):
            name = f"part-{TaskContext.get().partitionId():05d}.wacz"
            _write_package(chain([first_row], rows), output_dir, name, captured_at_utc)
            yield {"package": [storage.join_path(output_dir, name)]}

    payload = F.ifnull("html", F.lit("")).cast("binary").alias("payload")
    payloads = pages.select("page_id", "url", payload).withColumn(
        "digest", F.sha2("payload", 256)
    )
    with workspace(spark, "payloads") as materialize_temp:
        duplicate_digests = materialize_temp(
            payloads.where(F.length("payload") >= min_revisit_bytes)
            .groupBy("digest")
            .agg(F.min("page_id").alias("original_id"), F.count("*").alias("count"))
            .where(F.col("count") > 1)
        )
        hot_keys = find_hot_keys_from_counts(duplicate_digests, "digest")
        records = lookup_join(
            payloads, duplicate_digests.drop("count"), "digest", hot_keys=hot_keys
        )
        return materialize(
            map_batches(records, "package string", write_partition), "packages"
        )


def _write_package(
    pages: Iterable[dict], output_dir: str, name: str, captured_at: datetime
) -> None:
    index_lines: list[bytes] = []
    warc_date = f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"
    timestamp = f"{captured_at:%Y%m%d%H%M%S}"

    def generate_records() -> Iterator[bytes]:
        offset = 0
        for page in pages:
            url = re.sub(
                r"[\x00-\x20\x7f]",
                lambda match: quote(match[0]),
                page["url"] or UNKNOWN_URL,
            )
            # Compress each record as a separate gzip member so it can be read independently.
            record = gzip.compress(
                _build_warc_record(page, url, warc_date), compresslevel=1, mtime=0
            )
            entry = {
                "url": url,
                "filename": _WARC_FILE,
                "offset": offset,
                "length": len(record),
            }
            index_lines.append(
                f"{_surt_key(url)} {timestamp} {json.dumps(entry)}\n".encode()
            )
            offset += len(record)
            yield record

    file_system, fs_dir = zip_directory.resolve_filesystem(output_dir)
    file_system.create_dir(fs_dir)
    temp_path = f"{fs_dir}/_{uuid.uuid4().hex}.draft"
    with file_system.open_output_stream(temp_path, buffer_size=1 << 20) as file:
        with zipfile.ZipFile(file, "w") as package:
            resources = [
                _add_member(package, f"archive/{_WARC_FILE}", generate_records())
            ]
            resources.append(_add_member(package, _INDEX, sorted(index_lines)))
            manifest = {
                "profile": "data-package",
                "wacz_version": "1.1.1",
                "resources": resources,
            }
            _add_member(package, _MANIFEST, [json.dumps(manifest).encode()])
    file_system.move(temp_path, f"{fs_dir}/{name}")


def _add_member(package: zipfile.ZipFile, path: str, chunks: Iterable[bytes]) -> dict:
    """Write a ZIP member of any size and return its manifest entry."""
    digest, size = hashlib.sha256(), 0
    with package.open(zipfile.ZipInfo(path), "w", force_zip64=True) as member:
        for chunk in chunks:
            size += member.write(chunk)
            digest.update(chunk)
    name = path.rpartition("/")[2]
    return {
        "name": name,
        "path": path,
        "hash": f"sha256:{digest.hexdigest()}",
        "bytes": size,
    }


def _build_warc_record(page: dict, url: str, warc_date: str) -> bytes:
    is_revisit = page["original_id"] not in (None, page["page_id"])
    http_head = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(page['payload'])}\r\n\r\n"
    )
    block = http_head.encode() + (b"" if is_revisit else page["payload"])
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page["page_id"], page["digest"]),
        "WARC-Date": warc_date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE if is_revisit else None,
        "WARC-Refers-To": (
            _record_id(page["original_id"], page["digest"]) if is_revisit else None
        ),
        PAGE_ID_FIELD: page["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    head = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def _record_id(page_id: int | None, digest: str) -> str:
    """Build a deterministic ID, so a revisit can reference a response written by another task."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id} {digest}').urn}>"


def _surt_key(url: str) -> str:
    """Return the SURT sort key used by web archive indexes: the URL with host labels reversed."""
    host, rest = _URL_PARTS.match(url.lower()).groups()
    return (
        rest if host is None else f"{','.join(reversed(host.split('.')))}){rest or '/'}"
    )
