"""Fixtures that write synthetic corpus tables to temporary directories."""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.llm import corpus
from tests.support import make_arrow_table

SCHEMAS = {
    "documents": corpus.SCHEMA
    | {"score": "string", "size": "string", "document": "string"},
    "labels": {"doc_id": "bigint", "quality": "int"},
    "pages": {"page_id": "bigint", "url": "string", "html": "string"},
}


def write_tables(output_dir: Path, **tables: list[dict]) -> str:
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


@pytest.fixture(scope="session")
def empty_corpus_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("no-corpus"))


@pytest.fixture(scope="session")
def planted_corpus_dir(tmp_path_factory):
    """Write a corpus with known quality issues.

    IDs 0-99 are clean, 100-129 are spam, 130-149 are exact or near duplicates, 150-159 are
    repetitive, and the rest are edge cases.
    """
    rng = random.Random(1)
    texts = [corpus.generate_text(rng, rng.randint(100, 400)) for _ in range(100)]
    texts += [corpus.generate_spam(rng, 100) for _ in range(30)]
    texts += [corpus.mutate_text(rng, texts[n // 2], n % 2) for n in range(20)]
    texts += [f"{corpus.generate_text(rng, 60)}\n" * 3 for _ in range(10)]
    rows = [
        {
            **row,
            "source": rng.choice(["web", "web", "books", "news", None]),
            "score": "mine",
        }
        for row in corpus.make_document_rows([*texts, *corpus.EDGE_CASE_TEXTS[:6]])
    ]
    labels = [{"doc_id": n, "quality": int(n < 100)} for n in range(0, 130, 2)]
    output_dir = tmp_path_factory.mktemp("planted-corpus")
    return write_tables(
        output_dir, documents=[*rows, rows[50]], labels=[*labels, {"doc_id": 1}]
    )
