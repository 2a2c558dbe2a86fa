"""Tests for the predefined corpus queries on the shared test tables and on empty tables."""

from __future__ import annotations

import duckdb
import pytest
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from reviewlake.llm import queries
from reviewlake.queries.tables import read_table, table_path
from tests.support import assert_same_records, records

SQL_BY_QUERY = {
    queries.license_scan: queries.LICENSE_PHRASES_SQL,
    queries.quality_rules: queries.QUALITY_MEASURES_SQL,
    queries.near_duplicates: queries.NEAR_DUPLICATES_SQL,
    queries.archived_pages: queries.ARCHIVED_PAGES_SQL,
    queries.source_mix: queries.SOURCE_SIZES_SQL,
}
QUERIES_WITHOUT_SQL = (
    queries.document_fingerprints,
    queries.language_id,
    queries.language_model_scores,
    queries.quality_classifier,
)


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, data_dir, query):
    with duckdb.connect() as connection:
        for name in ("documents", "pages"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{table_path(data_dir, name)}'"
            )
        expected = connection.sql(SQL_BY_QUERY[query]).to_arrow_table()
    result_df = query(spark, data_dir).select(expected.column_names)

    assert (
        result_df.schema.simpleString()
        == from_arrow_schema(expected.schema).simpleString()
    )
    assert_same_records(records(result_df), expected.to_pylist())


@pytest.mark.parametrize(
    ("query", "truth", "is_right"),
    [
        (queries.language_id, "documents", "lang_pred = lang"),
        (queries.quality_classifier, "labels", "predicted = quality"),
    ],
)
def test_held_out_accuracy(spark, data_dir, query, truth, is_right):
    held_out_df = query(spark, data_dir).where("held_out")
    labeled_df = held_out_df.join(read_table(spark, data_dir, truth), "doc_id")

    assert labeled_df.agg(F.avg(F.expr(is_right).cast("int"))).first()[0] > 0.95


@pytest.mark.parametrize(
    "query", [*SQL_BY_QUERY, *QUERIES_WITHOUT_SQL, queries.packed_sequences]
)
def test_empty_input_returns_no_rows(spark, empty_corpus_dir, query):
    assert query(spark, empty_corpus_dir).collect() == []
