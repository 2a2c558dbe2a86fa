"""Sequence packing preserves every token ID exactly once and clusters similar documents."""

from __future__ import annotations

import os
import random
from itertools import pairwise, product
from pathlib import Path
from unittest import mock

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reviewlake.llm import tokenizing
from reviewlake.llm.hilbert import hilbert_keys
from reviewlake.llm.packing import (
    Vocabulary,
    assemble_sequences,
    curve_keys,
    pack_documents,
)
from reviewlake.llm.words import Words
from tests.llm import corpus
from tests.support import records, collect_sorted_tuples

TEXT_FRAGMENTS = [
    *"aJΣİ7.' \n\t\0\x85 ́̌👍",
    "'s",
    "the",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


def tokenizer_file(name="word_bpe_49k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def unpack_token_ids(buffer):
    return np.frombuffer(buffer, "<u4").tolist()


@pytest.mark.parametrize(
    ("name", "end_id", "drops_spaces"),
    [("word_bpe_49k.json", 2, True), ("byte_bpe_50k.json", 70_000, False)],
)
def test_chunks_are_contiguous_and_reconstruct_documents(
    spark, name, end_id, drops_spaces
):
    rng = random.Random(1)
    texts = [
        *corpus.EDGE_CASE_TEXTS,
        *(corpus.generate_text(rng, rng.randrange(90)) for _ in range(200)),
    ]
    rows = corpus.with_duplicate_and_null_ids(corpus.make_document_rows(texts))
    vocabulary = Vocabulary(tokenizer_file(name), end_id, drops_spaces)
    chunks = records(
        pack_documents(corpus.documents(spark, rows, "ids", "row"), vocabulary, 100)
    )

    total_tokens, unpacked = 0, []
    for chunk in chunks:
        if chunk["start"] == 0:
            unpacked.append((chunk["doc_id"], chunk["doc_tokens"], []))
        assert (chunk["sequence_id"], chunk["offset"]) == divmod(total_tokens, 100)
        assert 0 < chunk["length"] <= 100 - chunk["offset"]
        assert chunk["start"] == len(unpacked[-1][2])
        unpacked[-1][2].extend(unpack_token_ids(chunk["ids"]))
        total_tokens += chunk["length"]

    tokenizer = Tokenizer.from_file(vocabulary.path)
    encoded = [
        tokenizer.encode(row["text"] or "", add_special_tokens=False).ids
        for row in rows
    ]
    assert corpus.sort_rows(unpacked) == corpus.sort_rows(
        (row["doc_id"], len(ids) + 1, [*ids, end_id]) for row, ids in zip(rows, encoded)
    )
    assert total_tokens == sum(map(len, encoded)) + len(rows)
    assert all(
        prev["curve_key"] <= curr["curve_key"] for prev, curr in pairwise(chunks)
    )


def test_packing_orders_by_phase_then_curve_key(spark):
    rng = random.Random(3)
    docs = corpus.documents(
        spark,
        corpus.make_document_rows(corpus.generate_text(rng, 20) for _ in range(40)),
    )
    phased_df = docs.withColumn(
        "row", F.explode(F.array(F.lit(7), F.lit(None), F.lit(2)))
    )
    phased_df = phased_df.where(
        "doc_id < CASE row WHEN 2 THEN 30 WHEN 7 THEN 20 ELSE 40 END"
    )
    chunks_df = pack_documents(
        phased_df, Vocabulary(tokenizer_file(), 2), 100, phase=F.col("row")
    )
    chunks = collect_sorted_tuples(
        chunks_df, "sequence_id", "offset", "length", "start", "curve_key", "doc_id"
    )

    assert all(
        a[0] * 100 + a[1] + a[2] == b[0] * 100 + b[1] for a, b in pairwise(chunks)
    )
    packed = [(key, doc_id) for *_, start, key, doc_id in chunks if start == 0]
    assert packed == [
        doc
        for id_limit in (40, 30, 20)
        for doc in sorted(set(packed))
        if doc[1] < id_limit
    ]


def test_repeats_last_moves_duplicates_to_end_of_phase(spark):
    ids_by_phase = {"1": [None, None, 4, 4, 4, 5], "2": [4, 6, 6]}
    rows = [
        {"doc_id": n, "lang": phase} for phase, ids in ids_by_phase.items() for n in ids
    ]
    docs = corpus.documents(spark, rows, "repeat")
    vocabulary = Vocabulary(tokenizer_file(), 2)
    chunks_df = pack_documents(docs, vocabulary, phase=F.col("lang"), repeats_last=True)

    assert collect_sorted_tuples(chunks_df, "offset", "doc_id") == list(
        enumerate([None, 4, 5, None, 4, 4, 4, 6, 6])
    )


@pytest.mark.parametrize(
    ("documents", "last"), [(9, [2, 2, 2, 9, 9, 9]), (10, [2, 2, 2, 2])]
)
def test_short_sequence_is_padded_unless_length_is_power_of_two(spark, documents, last):
    docs = corpus.documents(spark, corpus.make_document_rows([""] * documents))
    chunks_df = pack_documents(docs, Vocabulary(tokenizer_file(), 2), 6)
    sequences = collect_sorted_tuples(assemble_sequences(chunks_df, 6, pad_id=9))

    assert [unpack_token_ids(row[1]) for row in sequences] == [[2] * 6, last]
    assert sequences[1][2:] == (documents - 6, list(range(documents - 6)))


@pytest.fixture(scope="module")
def encoder():
    with mock.patch.object(tokenizing, "MAX_REMEMBERED_WORDS", 50):
        yield tokenizing.Encoder(Path(tokenizer_file()).read_text())


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), min_size=1
    )
)
def test_cached_word_encoding_matches_full_text_encoding(encoder, texts):
    expected = encoder.encode(corpus.to_arrow_array(texts))
    actual = encoder.encode_words(Words(corpus.to_arrow_array(texts)))

    assert actual.values.tolist() == expected.values.tolist()
    assert actual.offsets.tolist() == expected.offsets.tolist()


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 3), (2, 4), (3, 3), (6, 2)])
def test_hilbert_curve_visits_each_cell_once_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(1 << bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)

    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_curve_keys_cluster_documents_by_topic():
    rng = random.Random(2)
    topics = np.arange(400) % 8
    texts = [
        corpus.generate_text(rng, 300, [f"{topic}{letter}" for letter in "abcdef"])
        for topic in topics
    ]
    ordered_topics = topics[np.argsort(curve_keys(Words(corpus.to_arrow_array(texts))))]

    assert np.mean(ordered_topics[1:] == ordered_topics[:-1]) > 0.7


def test_chunk_boundaries_with_token_ids_over_16_bits(spark):
    text, end_id = "one two three four five", 70_000
    docs = spark.createDataFrame([(1, text)], "doc_id bigint, text string")
    chunks_df = pack_documents(
        docs, Vocabulary(tokenizer_file(), end_id), sequence_tokens=4
    )

    ids = (
        Tokenizer.from_file(tokenizer_file()).encode(text, add_special_tokens=False).ids
    )
    ids_by_chunk = [
        unpack_token_ids(chunk.ids) for chunk in chunks_df.orderBy("start").collect()
    ]
    assert ids_by_chunk == [ids[:4], [*ids[4:], end_id]]
