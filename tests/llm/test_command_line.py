"""Tests for running the corpus jobs through the CLI. All pages and URLs are synthetic."""

from __future__ import annotations

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from reviewlake.llm.__main__ import main
from reviewlake.queries.tables import table_path
from tests.llm import corpus
from tests.llm.conftest import write_tables
from tests.support import collect_sorted_tuples

TEXTS = [
    "one two three four five six",
    "One two three four five six",
    "seven eight nine",
    None,
]


@pytest.fixture
def tables(tmp_path):
    pages = [
        {"page_id": n, "url": f"http://a.example/{n}", "html": f"<p>{n}"}
        for n in range(3)
    ]
    return write_tables(
        tmp_path, documents=corpus.make_document_rows([*TEXTS, TEXTS[2]]), pages=pages
    )


@pytest.fixture
def run(spark, tmp_path):
    def run_job(job, input_path, *options):
        output_path = str(tmp_path / job)
        main([job, "--input", input_path, "--output", output_path, *options], spark)
        return output_path

    return run_job


def test_query_writes_result_and_rejects_existing_output(spark, tables, run):
    result_df = spark.read.parquet(run("query", tables, "document_fingerprints"))
    fingerprints = dict(collect_sorted_tuples(result_df))

    assert len(fingerprints) == 5
    assert fingerprints[2] == fingerprints[4] != fingerprints[0]
    with pytest.raises(SystemExit, match="reviewlake.llm: "):
        run("query", tables, "license_scan")


def test_deduplication_keeps_whole_rows(spark, tables, run):
    deduplicated_df = spark.read.parquet(
        run("deduplicate", table_path(tables, "documents"))
    )

    assert collect_sorted_tuples(deduplicated_df, "doc_id", "text") == [
        (n, TEXTS[n]) for n in (0, 2, 3)
    ]


def test_packing_preserves_all_tokens(spark, tables, run):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    options = (
        f"--tokenizer={path}",
        "--end-id=50256",
        "--pad-id=99999",
        "--sequence-tokens=8",
    )
    sequences = spark.read.parquet(
        run("pack", table_path(tables, "documents"), *options)
    )
    ids = np.frombuffer(
        b"".join(
            ids for _, ids in collect_sorted_tuples(sequences, "sequence_id", "ids")
        ),
        "<u4",
    )

    encode = Tokenizer.from_file(path).encode
    expected = [
        token
        for text in [*TEXTS, TEXTS[2]]
        for token in [*encode(text or "").ids, 50256]
    ]
    assert sorted(ids[ids != 99999]) == sorted(expected)


def test_read_archives_filters_by_url(spark, tables, run):
    archive_path = run("archive", table_path(tables, "pages"))
    result_df = spark.read.parquet(
        run("read-archives", archive_path, "--urls", "/[02]$")
    )

    assert collect_sorted_tuples(result_df, "payload") == [(b"<p>0",), (b"<p>2",)]
