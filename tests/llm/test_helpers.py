"""Tests for the tokenization, batching and range helpers against pure-Python results."""

from __future__ import annotations

from itertools import accumulate

import numpy as np
import pyarrow as pa
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reviewlake.llm import batches
from reviewlake.llm.lists import RaggedArray
from reviewlake.llm.ranges import with_running_total
from reviewlake.llm.words import LOWER_CASE, Words, ngrams
from tests.llm import corpus
from tests.support import collect_column, get_physical_plan, collect_sorted_tuples

TEXTS = st.lists(st.none() | st.text("aAb é\0\n\x85👍", max_size=60), max_size=6)


def hashes_match_value_equality(hashes: list, values: list) -> bool:
    return (
        len(set(hashes))
        == len(set(values))
        == len(set(zip(hashes, values, strict=True)))
    )


@settings(deadline=None, database=None)
@given(TEXTS, st.integers(1, 4))
@example(
    [" ".join("a" * size + suffix for size in range(40) for suffix in ("", "\0", "b"))],
    1,
)
def test_ngram_hashes_match_iff_words_match(texts, size):
    words = Words(corpus.to_arrow_array(texts), LOWER_CASE)
    expected = [corpus.words(corpus.lower(text)) for text in texts]
    expected_ngrams = [
        tuple(tokens[i : i + size])
        for tokens in expected
        for i in range(len(tokens) - size + 1)
    ]

    assert words.counts.tolist() == list(map(len, expected))
    assert words.spellings(np.arange(words.counts.sum())) == sum(expected, [])
    assert hashes_match_value_equality(
        ngrams(words.hashes, size).values.tolist(), expected_ngrams
    )


def test_characters_are_code_points_even_in_invalid_utf8():
    # The invalid byte is synthetic test data.
    words = Words(pa.array(["é👍 a".encode(), b"a\xffb"]).view(pa.string()))

    assert words.characters(np.arange(3)).sizes.tolist() == [4, 3, 5]


def test_slices_are_bounded_and_cover_all_texts():
    texts = corpus.to_arrow_array(["aaa", None, "bb", "c" * 50, "", "dddd", "ee"])

    assert [
        len(texts[batch_slice]) for batch_slice in batches.slice_by_bytes(texts, 5)
    ] == [3, 1, 2, 1]


def test_partitioned_hashes_round_trip():
    hashes = np.random.default_rng(0).integers(0, 2**64, 5000, np.uint64)
    bucket_ids, indices_by_bucket = batches.partition_hashes(hashes, 300)
    unpacked = RaggedArray.from_binary(
        batches.packed(indices_by_bucket, hashes)[1:], np.uint64
    )

    assert bucket_ids.tolist() == list(range(300))
    assert sorted([*hashes[indices_by_bucket[0]], *unpacked.values]) == sorted(hashes)


def test_running_total_splits_hot_key_and_balances_partitions_by_amount(spark):
    key_expr = (
        "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN NULL ELSE concat('é', id) END AS key"
    )
    df = spark.range(3000).selectExpr(
        key_expr, "id", "if(id % 3 = 0, 100, id % 2) AS amount"
    )
    running_totals_df = with_running_total(df, ["key", "id"], F.col("amount"), "before")

    result = collect_sorted_tuples(running_totals_df)
    assert [row[2] + row[3] for row in result] == list(
        accumulate(row[2] for row in result)
    )
    partition_totals_df = running_totals_df.groupBy(F.spark_partition_id()).agg(
        F.sum("amount").alias("share")
    )
    assert max(collect_column(partition_totals_df, "share")) < 100_000 / 2
    assert "SinglePartition" not in get_physical_plan(running_totals_df)
