"""Tests for the quality classifier on held-out texts and edge-case rows."""

from __future__ import annotations

import random

import numpy as np
import pytest

from reviewlake.llm import quality_classifier
from reviewlake.llm.quality_classifier import (
    TrainingConfig,
    classify_quality,
    train_classifier,
)
from tests.llm import corpus
from tests.support import make_df, collect_sorted_tuples

TRAINING_CONFIG = TrainingConfig(
    max_examples=240, examples_per_shard=100, min_steps=400
)
LABELS_SCHEMA = {"doc_id": "bigint", "label": "int"}


def examples(seed, count):
    """Generate prose documents, with spam, all-caps text or repeated words for every third ID."""
    rng = random.Random(seed)
    low_quality_generators = [
        lambda size: corpus.generate_spam(rng, size),
        lambda size: corpus.generate_text(rng, size).upper(),
        lambda size: " ".join(
            word for word in corpus.generate_text(rng, size).split() for _ in range(5)
        ),
    ]
    generators = [
        rng.choice(low_quality_generators) if n % 3 == 0 else None for n in range(count)
    ]
    sizes = rng.choices(range(30, 200), k=count)
    return corpus.make_document_rows(
        gen(n) if gen else corpus.generate_text(rng, n)
        for gen, n in zip(generators, sizes)
    )


def train(spark, rows):
    labels = [{"doc_id": n, "label": int(n % 3 > 0)} for n in range(400)]
    labels += [
        {"doc_id": 1, "label": 1},
        {"doc_id": 3},
        {"doc_id": 6, "label": 7},
        {"label": 0},
    ]
    docs = corpus.documents(spark, rows, "label", "shard")
    return train_classifier(
        docs, make_df(spark, LABELS_SCHEMA, labels), TRAINING_CONFIG
    )


ROWS = corpus.with_duplicate_and_null_ids(
    [{"doc_id": 301}, {"doc_id": 302, "text": ""}, *examples(1, 300)]
)


@pytest.fixture(scope="module")
def model(spark):
    return train(spark, ROWS)


def test_held_out_accuracy(spark, model):
    scored_df = classify_quality(corpus.documents(spark, examples(2, 300)), model)

    assert scored_df.where("predicted = int(doc_id % 3 > 0)").count() >= 294


def test_training_is_independent_of_row_order(spark, model):
    assert np.array_equal(train(spark, ROWS[::-1]).parameters, model.parameters)


def test_scores_match_softmax_over_mean_embedding(spark, model):
    rows = corpus.with_duplicate_and_null_ids(
        corpus.make_document_rows([*corpus.EDGE_CASE_TEXTS, "BA!!", "ba de"])
    )
    scored_df = classify_quality(
        corpus.documents(spark, rows, "score", "predicted"), model
    )
    embeddings, output_weights, biases = model.layers

    result = collect_sorted_tuples(scored_df, "text", "score", "predicted")
    assert len(result) == len(rows)
    for text, score, predicted in result:
        vectors = embeddings[
            quality_classifier._Subwords(corpus.to_arrow_array([text])).of_text(0)
        ]
        exp_logits = np.exp(
            output_weights @ vectors.sum(axis=0, dtype=float) / max(len(vectors), 1)
            + biases
        )
        assert score == pytest.approx(exp_logits[1] / exp_logits.sum(), abs=1e-5)
        assert predicted == (score >= 0.3)


def test_features_include_unigrams_bigrams_and_character_ngrams():
    features = quality_classifier._Subwords(corpus.to_arrow_array(["été a"])).of_text(0)

    assert len(set(features)) == 2 + 2 + (3 + 2 + 1) + 1


def test_untrained_model_accepts_all_texts(spark):
    docs = corpus.documents(spark, corpus.make_document_rows(["a b", None]))
    untrained_model = train_classifier(
        docs, make_df(spark, LABELS_SCHEMA, [{"doc_id": 9, "label": 0}])
    )

    assert (
        collect_sorted_tuples(
            classify_quality(docs, untrained_model), "score", "predicted"
        )
        == [(0.5, 1)] * 2
    )
