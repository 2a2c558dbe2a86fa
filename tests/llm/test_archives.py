"""Tests for lossless WACZ round trips and for reading packages written by other tools.

All pages, URLs and corrupt packages are synthetic.
"""

from __future__ import annotations

import gzip
import hashlib
import json
import zipfile
from datetime import UTC, datetime
from unittest import mock

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from reviewlake.llm import archive_reader, archive_writer, zip_directory
from reviewlake.llm.archive_writer import UNKNOWN_URL, write_packages
from tests.llm import corpus
from tests.support import make_df, collect_sorted_tuples, without_broadcast

SCHEMA = {"page_id": "bigint", "url": "string", "html": "string", "digest": "string"}
NOON = datetime(2024, 1, 2, 12, tzinfo=UTC)
LONG_TEXT = "é" * 50
TEXT_WITH_ARCHIVE_MARKERS = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\nPK\x05\x06\0"


def read_archive_records(spark, directory):
    packages = archive_reader.find_packages(spark, str(directory))
    return archive_reader.read_records(archive_reader.read_index(packages))


def write_external_package(
    path, compress=bytes, index_name="indexes/a.cdxj", warc_method=0, shift=0
):
    """Write a two-record package and return its compressed member sizes and WARC bytes."""
    header = b"WARC/1.0\r\nwarc-type: resource\r\nX-Note: a\r\n b\r\nContent-Length: 2\r\n\r\n"
    records = [compress(header + block + b"\r\n\r\n") for block in (b"hi", b"ho")]
    entries = [
        {
            "url": f"u{n}",
            "filename": "x.warc",
            "offset": str(offset),
            "length": len(records[n]),
        }
        for n, offset in enumerate([shift, len(records[0])])
    ]
    index = "!meta\n" + "".join(f"key 2024 {json.dumps(entry)}\n" for entry in entries)
    with zipfile.ZipFile(path, "w") as package:
        package.writestr("pages/pages.jsonl", "{}" * 100, zipfile.ZIP_DEFLATED)
        package.writestr("archive/x.warc", b"".join(records), warc_method)
        package.writestr(index_name, compress(index.encode()), zipfile.ZIP_DEFLATED)
        package.comment = b"PK\x05\x06" + b" a comment that looks like the end" * 2
        return {
            info.filename: info.compress_size for info in package.infolist()
        }, b"".join(records)


def test_round_trip_preserves_pages_and_deduplicates_payloads(spark, tmp_path):
    huge_text = corpus.EDGE_CASE_TEXTS[-1] * 30
    cases = [
        (5, "http://a.example/x y\r\n", LONG_TEXT, "http://a.example/x%20y%0D%0A", 2),
        (None, "u", LONG_TEXT, "u", 2),
        (
            2,
            "https://www.b.example/ü?q#f",
            LONG_TEXT,
            "https://www.b.example/ü?q#f",
            None,
        ),
        (2, "u", LONG_TEXT, "u", None),
        (3, "u", LONG_TEXT[1:] + "e", "u", None),
        (4, "u", LONG_TEXT[1:] + "e", "u", None),
        (6, None, None, UNKNOWN_URL, None),
        (7, "", TEXT_WITH_ARCHIVE_MARKERS, UNKNOWN_URL, None),
        (8, "u", huge_text, "u", None),
    ]
    pages = make_df(
        spark, SCHEMA, [dict(zip(SCHEMA, case[:3])) for case in cases]
    ).repartition(3)
    output_dir = tmp_path / "crawl 100%"
    with without_broadcast(spark):
        written_df = write_packages(pages, str(output_dir), NOON)
    records = archive_reader.resolve_revisits(
        read_archive_records(spark, output_dir), "payload"
    )
    actual_df = records.select(
        F.col("headers")["page-id"].cast("bigint"),
        "url",
        F.coalesce("original.payload", "payload").cast("string"),
        "record_type",
        F.length("payload") > 0,
    )

    assert collect_sorted_tuples(actual_df) == corpus.sort_rows(
        (
            page_id,
            url,
            html or "",
            "revisit" if original_id else "response",
            bool(html) and not original_id,
        )
        for page_id, _, html, url, original_id in cases
    )
    assert written_df.count() == len(list(output_dir.iterdir()))
    for path in output_dir.iterdir():
        with zipfile.ZipFile(path) as package:
            assert gzip.decompress(package.read("archive/data.warc.gz")).startswith(
                b"WARC/1.1\r\n"
            )
            for resource in json.loads(package.read("datapackage.json"))["resources"]:
                digest = hashlib.sha256(package.read(resource["path"])).hexdigest()
                assert resource["hash"] == f"sha256:{digest}"
    with pytest.raises(FileExistsError):
        write_packages(pages, str(output_dir), NOON)


def test_task_retry_leaves_one_complete_package(spark, tmp_path):
    page = {
        "page_id": 1,
        "url": "u",
        "payload": b"hi",
        "digest": "0",
        "original_id": None,
    }

    def fail_after_first_page():
        yield page
        raise ConnectionError

    with pytest.raises(ConnectionError):
        archive_writer._write_package(
            fail_after_first_page(), f"file:{tmp_path}", "part.wacz", NOON
        )
    assert archive_reader.find_packages(spark, str(tmp_path)).isEmpty()
    for _ in range(2):
        archive_writer._write_package([page], f"file:{tmp_path}", "part.wacz", NOON)

    assert collect_sorted_tuples(read_archive_records(spark, tmp_path), "payload") == [
        (b"hi",)
    ]


def test_reads_external_packages_with_filtered_index(spark, tmp_path):
    write_external_package(tmp_path / "plain.wacz")
    with mock.patch.object(zipfile, "ZIP64_LIMIT", 10):
        write_external_package(
            tmp_path / "wide.wacz", gzip.compress, "indexes/index.cdx.gz"
        )
    packages = archive_reader.find_packages(spark, str(tmp_path))
    index = archive_reader.read_index(packages.union(packages))
    records = archive_reader.read_records(index.where("url = 'u1'"))

    actual_df = records.select(
        "record_type", F.col("headers")["x-note"], "http_head", "payload"
    )
    assert collect_sorted_tuples(actual_df) == [("resource", "a b", None, b"ho")] * 2


@pytest.mark.parametrize("limit", [10, 150, zipfile.ZIP64_LIMIT])
def test_locates_members_with_and_without_zip64(tmp_path, limit):
    with mock.patch.object(zipfile, "ZIP64_LIMIT", limit):
        sizes, warc_bytes = write_external_package(tmp_path / "a.wacz")
    content = (tmp_path / "a.wacz").read_bytes()
    members = zip_directory.read_directory(pa.BufferReader(content))

    assert (b"PK\x06\x06" in content) == (limit < len(content))
    assert {name: member.size for name, member in members.items()} == sizes
    assert members["archive/x.warc"].offset == content.index(warc_bytes)


@pytest.mark.parametrize("content", [b"", b"PK\x05\x06", b"not a package" * 9])
def test_rejects_file_without_zip_directory(content):
    with pytest.raises(ValueError, match="ZIP directory"):
        zip_directory.read_directory(pa.BufferReader(content))


def test_rejects_truncated_zip64_field(tmp_path):
    with mock.patch.object(zipfile, "ZIP64_LIMIT", 10):
        write_external_package(tmp_path / "a.wacz")
    content = (
        (tmp_path / "a.wacz")
        .read_bytes()
        .replace(b"\x01\x00\x18\x00", b"\x01\x00\x08\x00")
    )

    with pytest.raises(ValueError, match="ZIP directory is damaged"):
        zip_directory.read_directory(pa.BufferReader(content))


def make_corrupting_compressor(prefix, corrupt):
    """Return a gzip compressor that corrupts its output when the input starts with ``prefix``."""
    return lambda content: (corrupt if content.startswith(prefix) else bytes)(
        gzip.compress(content)
    )


@pytest.mark.parametrize(
    ("start", "place"), [(b"!meta", r"bad\.wacz"), (b"WARC/", r"bad\.wacz at byte \d+")]
)
@pytest.mark.parametrize(
    "spoil",
    [
        pytest.param(lambda compressed: compressed[:-12], id="cut off"),
        pytest.param(
            lambda compressed: compressed[:-8] + bytes(8), id="wrong checksum"
        ),
        pytest.param(
            lambda compressed: compressed[:10] + b"\xff" * 30, id="not deflated"
        ),
    ],
)
def test_corrupt_gzip_error_includes_location(spark, tmp_path, start, place, spoil):
    write_external_package(
        tmp_path / "bad.wacz", make_corrupting_compressor(start, spoil)
    )

    with pytest.raises(Exception, match=f"{place} cannot be read"):
        read_archive_records(spark, tmp_path).collect()


@pytest.mark.parametrize(
    ("fault", "message"),
    [
        ({"index_name": "notes.txt"}, "bad.wacz cannot be read: it has no index"),
        ({"warc_method": zipfile.ZIP_DEFLATED}, "not among its stored members"),
        ({"shift": 10**6}, "points outside"),
        ({"shift": 3}, r"bad.wacz at byte \d+ cannot be read: Not a whole WARC record"),
    ],
)
def test_malformed_package_fails_job(spark, tmp_path, fault, message):
    write_external_package(tmp_path / "bad.wacz", **fault)

    with pytest.raises(Exception, match=message):
        read_archive_records(spark, tmp_path).collect()
