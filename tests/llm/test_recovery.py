"""Recomputing tasks after shuffle output is lost must not change any result."""

from __future__ import annotations

import pytest

import corpus_pipeline
from reviewlake.llm import queries
from reviewlake.queries.tables import read_table, table_path
from tests.support import (
    assert_same_records,
    get_data_dir,
    losing_shuffle_output,
    records,
)


@pytest.fixture(scope="module")
def split_corpus_dir(spark, tmp_path_factory):
    """Write multi-file tables so that a shuffle can lose some map outputs and retain others."""
    data_dir = str(tmp_path_factory.mktemp("split-corpus"))
    for name in ("documents", "labels", "pages"):
        df = read_table(spark, get_data_dir("sf0.001"), name)
        df.repartition(4).write.parquet(table_path(data_dir, name))
    return data_dir


@pytest.mark.parametrize(
    "query",
    [
        queries.license_scan,
        queries.document_fingerprints,
        queries.archived_pages,
        queries.language_id,
        queries.language_model_scores,
        corpus_pipeline.run,
    ],
)
def test_results_are_unchanged_after_shuffle_output_loss(
    spark, split_corpus_dir, query
):
    expected = records(query(spark, split_corpus_dir))
    with losing_shuffle_output(spark):
        recovered = records(query(spark, split_corpus_dir))

    assert expected
    assert_same_records(recovered, expected)
