"""Tests for the interpolated n-gram model against a pure-Python reference."""

from __future__ import annotations

import math
import random
from collections import Counter
from unittest import mock

import numpy as np
import pytest
from pyspark.sql import functions as F

from reviewlake.llm import language_model, ngram_counts
from reviewlake.llm.language_model import (
    FREQUENCY_CLASSES,
    fit_weights,
    score_documents,
)
from tests.llm import corpus
from tests.support import get_physical_plan, collect_sorted_tuples

START, END = 0, 1


def trigrams(text):
    tokens = [START, START, *corpus.words(corpus.lower(text)), END]
    return list(zip(tokens, tokens[1:], tokens[2:]))


class ReferenceLanguageModel:
    def __init__(self, texts, weights):
        ngrams = [
            ngram[i:] for text in texts for ngram in trigrams(text) for i in range(3)
        ]
        self.counts = Counter(ngrams)
        self.contexts = Counter(ngram[:-1] for ngram in ngrams)
        self.vocabulary = [ngram[0] for ngram in self.counts if len(ngram) == 1]
        self.weights = weights

    def base(self, ngram):
        return (self.counts[ngram[2:]] + 0.5) / (
            self.contexts[()] + (len(self.vocabulary) + 1) / 2
        )

    def mixed(self, ngram):
        suffixes = [ngram[i:] for i in (2, 1, 0) if self.contexts[ngram[i:-1]]]
        estimates = [
            self.counts[suffix] / self.contexts[suffix[:-1]] for suffix in suffixes
        ]
        frequency_class = (
            self.contexts[suffixes[-1][:-1]].bit_length() if len(suffixes) > 1 else 0
        )
        weights = self.weights[len(suffixes) * FREQUENCY_CLASSES + frequency_class]
        return sum(
            w * p for w, p in zip(weights, [1 / (len(self.vocabulary) + 1), *estimates])
        )


def generate_markov_text(rng, length):
    """Generate text from a mostly deterministic second-order Markov chain."""
    word_ids = [0, 0]
    for _ in range(length):
        word_ids.append(
            (3 * word_ids[-2] + word_ids[-1] + rng.choice([1] * 9 + [5])) % 17
        )
    return " ".join(f"W{word_id}" for word_id in word_ids[2:])


@pytest.fixture(scope="module")
def scored(spark):
    rng = random.Random(1)
    texts = [
        *corpus.EDGE_CASE_TEXTS,
        *(generate_markov_text(rng, rng.randrange(80)) for _ in range(300)),
    ]
    rows = corpus.with_duplicate_and_null_ids(corpus.make_document_rows(texts))
    fitted_weights = []

    def capture_weights(*args):
        fitted_weights.append(fit_weights(*args))
        return fitted_weights[0]

    with mock.patch.object(language_model, "fit_weights", capture_weights):
        docs = corpus.documents(spark, rows, "role", "score")
        result = collect_sorted_tuples(
            score_documents(docs, F.col("doc_id") % 3 > 0, tuning_share=0.3)
        )
    training_texts = [row["text"] for row in rows if (row["doc_id"] or 0) % 3]
    return rows, result, ReferenceLanguageModel(training_texts, fitted_weights[0])


def test_scores_all_rows_from_exact_counts(scored):
    rows, result, model = scored

    def build_expected_row(row):
        ngrams = trigrams(row["text"])
        in_vocab_count = sum(model.counts[ngram[2:]] > 0 for ngram in ngrams)
        scores = [
            sum(math.log10(p(ngram)) for ngram in ngrams)
            for p in (model.base, model.mixed)
        ]
        is_held_out = not (row["doc_id"] or 0) % 3
        return (
            row["doc_id"],
            is_held_out,
            len(ngrams),
            in_vocab_count,
            model.contexts[()],
            *scores,
        )

    for actual, expected in zip(
        result, corpus.sort_rows(map(build_expected_row, rows)), strict=True
    ):
        assert actual[:5] == expected[:5]
        assert actual[5:] == pytest.approx(expected[5:], rel=1e-9)


@pytest.mark.parametrize(
    "context", [(START, START), ("w1", "w2"), ("new", "w2"), ("w1", "new")]
)
def test_probabilities_sum_to_one_for_any_context(scored, context):
    model = scored[2]

    assert sum(
        model.mixed((*context, w)) for w in [*model.vocabulary, "new"]
    ) == pytest.approx(1)


def test_outperforms_unigram_baseline_on_held_out_texts(scored):
    held_out = [
        row
        for row in scored[1]
        if row[1] and (row[0] or 0) >= len(corpus.EDGE_CASE_TEXTS)
    ]

    assert sum(row[6] for row in held_out) > sum(row[5] for row in held_out) / 3


def test_fit_weights_recovers_known_mixture():
    estimates = np.array([[0.25] * 4, [0.7, 0.1, 0.1, 0.1], [0.0, 0.0, 0.5, 0.5]])
    bucket = 2 * FREQUENCY_CLASSES + 3
    weights = fit_weights(
        np.full(4, bucket), estimates, np.array([2, 3, 5]) @ estimates * 1e6
    )

    assert weights[bucket] == pytest.approx([0.2, 0.3, 0.5], abs=0.02)
    assert weights[bucket + 9] == pytest.approx(weights[bucket], abs=0.001)


def test_map_blocks_with_counts_shuffles_each_input_once(spark):
    blocks_df, counts_df = (
        spark.range(n).selectExpr("int(id) AS block") for n in (5, 9)
    )
    result_df = ngram_counts.map_blocks_with_counts(
        blocks_df, counts_df, lambda block, _: block, "block int"
    )

    assert get_physical_plan(result_df).count("Exchange") == 2


def test_scores_are_zero_without_training_data(spark):
    docs = corpus.documents(spark, corpus.make_document_rows(["a b", None]))

    assert collect_sorted_tuples(score_documents(docs, F.lit(False), order=2)) == [
        (0, True, 3, 0, 0, 0.0, 0.0),
        (1, True, 1, 0, 0, 0.0, 0.0),
    ]
