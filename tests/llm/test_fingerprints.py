"""Tests for I-Match signatures against their definition and on near-duplicates."""

from __future__ import annotations

import math
import random
from collections import Counter
from statistics import fmean

import pytest
import regex
from pyspark.sql import functions as F

from reviewlake.llm import fingerprints
from tests.llm import corpus
from tests.support import collect_column, get_physical_plan, collect_sorted_tuples


def terms(text):
    return set(regex.findall(r"[\p{L}\p{N}]+", (text or "").lower()))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    return [corpus.generate_text(rng, rng.choice([60, 200, 1500])) for _ in range(150)]


def test_signatures_match_iff_lexicon_terms_match(spark, texts):
    variants = [
        f"{' '.join(reversed(text.split())).upper()}, ba!" for text in texts[:5]
    ]
    rows = corpus.make_document_rows(
        [*texts, *variants, *corpus.EDGE_CASE_TEXTS, texts[0] + " unheard"]
    )
    rows = corpus.with_duplicate_and_null_ids(rows)
    docs = corpus.documents(spark, rows, "term", "idf", "signature")
    distinct_texts = {row["text"] or "" for row in rows}
    doc_freqs = Counter(term for text in distinct_texts for term in terms(text))
    expected_lexicon = {
        term
        for term, count in doc_freqs.items()
        if 1 <= math.log(len(distinct_texts) / count) <= 3.5
    }

    lexicon = fingerprints.fit_lexicon(docs, 1, 3.5)
    signatures_df = fingerprints.compute_signatures(
        docs, lexicon, ["doc_id", "text", "term"]
    )
    fingerprint_col = fingerprints.fingerprint(F.col("signature"))
    actual = collect_sorted_tuples(
        signatures_df.select("text", F.col("signature")[0].terms, fingerprint_col)
    )

    assert lexicon.count() == len(expected_lexicon)
    assert len(actual) == len(rows) - 1
    term_sets = [
        frozenset(terms(text) & expected_lexicon or [text or ""]) for text, *_ in actual
    ]
    assert [count for _, count, _ in actual] == list(map(len, term_sets))
    hashes = [row[2] for row in actual]
    assert (
        len(set(term_sets))
        == len(set(hashes))
        == len(set(zip(term_sets, hashes)))
        < len(actual) - 6
    )
    assert "Python" not in get_physical_plan(signatures_df)


def test_similarity_separates_near_duplicates_from_unrelated_texts(spark, texts):
    rng = random.Random(2)
    mutated = [corpus.mutate_text(rng, text, len(text.split()) // 10) for text in texts]
    docs = corpus.documents(spark, corpus.make_document_rows(texts + mutated))
    signatures_df = fingerprints.compute_signatures(
        docs, fingerprints.fit_lexicon(docs)
    ).cache()

    def compute_similarities(id_offset):
        shifted_df = signatures_df.selectExpr(
            f"doc_id - {id_offset} AS doc_id", "signature AS other"
        )
        similarity = fingerprints.signature_similarity(
            F.col("signature"), F.col("other")
        ).alias("near")
        return collect_column(
            signatures_df.join(shifted_df, "doc_id").select(similarity), "near"
        )

    self_scores, unrelated_scores, mutated_scores = map(
        compute_similarities, (0, 1, len(texts))
    )
    signatures_df.unpersist()
    assert set(self_scores) == {1.0}
    assert fmean(unrelated_scores) < 0.02
    assert fmean(mutated_scores) > 0.5 and sorted(mutated_scores)[3] > 0


def test_exact_duplicates_do_not_change_lexicon(spark, texts):
    def collect_lexicon(texts):
        return collect_sorted_tuples(
            fingerprints.fit_lexicon(
                corpus.documents(spark, corpus.make_document_rows(texts))
            )
        )

    assert collect_lexicon(
        [*texts, *[texts[0]] * 700, *texts[:9], None, ""]
    ) == collect_lexicon([*texts, ""])


@pytest.mark.parametrize("changes", [0, 3])
def test_near_duplicates_stay_similar_when_cluster_is_one_third_of_corpus(
    spark, texts, changes
):
    rng = random.Random(3)
    original = corpus.generate_text(rng, 290)
    cluster = [
        corpus.mutate_text(rng, original, changes) for _ in range(len(texts) // 2)
    ]
    lexicon = fingerprints.fit_lexicon(
        corpus.documents(spark, corpus.make_document_rows(texts + cluster))
    )
    mutated = [corpus.mutate_text(rng, original, 3) for _ in range(20)]
    docs = corpus.documents(
        spark, corpus.make_document_rows([original, *mutated, *texts])
    )
    signatures_df = fingerprints.compute_signatures(docs, lexicon)

    original_df = signatures_df.where("doc_id = 0").selectExpr("signature AS other")
    similarity = fingerprints.signature_similarity(F.col("signature"), F.col("other"))
    _, *scores = [
        value
        for _, value in collect_sorted_tuples(
            signatures_df.crossJoin(original_df).select("doc_id", similarity)
        )
    ]
    assert fmean(scores[: len(mutated)]) > 0.8 and min(scores[: len(mutated)]) > 0.4
    assert fmean(scores[len(mutated) :]) < 0.02
