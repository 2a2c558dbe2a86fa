"""Tests for language identification against a pure-Python reference and on held-out texts."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from statistics import fmean

import pytest
import regex

from reviewlake.llm.language_id import UNDETERMINED, fit_profiles, identify_languages
from tests.llm import corpus
from tests.support import collect_sorted_tuples, without_broadcast

SYLLABLES = {
    "aa": "ba de ki lo mu na".split(),
    "bb": "ba de zü ßa tr ön".split(),
    "cc": "ба де ки ло mu на".split(),
}


def tokenize_words(text):
    return regex.findall(r"[\p{L}\p{M}]+", (text or "").lower())


def features(word, length):
    padded = f" {word} "
    return (
        [padded[i : i + length] for i in range(len(padded) - length + 1)]
        if length
        else [word]
    )


def train_reference_classifier(rows, min_frequency):
    counts = defaultdict(Counter)
    for row in rows:
        for word in tokenize_words(row["text"]):
            for length in range(6):
                counts[row["lang"], length].update(features(word, length))
    feature_freqs = defaultdict(dict)
    for (language, length), counter in counts.items():
        total = counter.total()
        for feature, count in counter.items():
            if count / total >= min_frequency:
                feature_freqs[length, feature][language] = count / total

    def score_word(word, language):
        for length in (0, 5, 4, 3, 2, 1):
            if matches := [
                feature_freqs[length, f]
                for f in features(word, length)
                if (length, f) in feature_freqs
            ]:
                return fmean(math.log(freqs.get(language, 1e-7)) for freqs in matches)

    def predict(text):
        words = tokenize_words(text)
        likelihoods = {
            lang: math.exp(fmean(score_word(w, lang) for w in words))
            for lang in SYLLABLES
        }
        return {
            lang: value / sum(likelihoods.values())
            for lang, value in likelihoods.items()
        }

    return predict


def generate_labelled_rows(seed, rows_per_language, n_words):
    rng = random.Random(seed)
    return [
        {
            "text": corpus.generate_text(rng, n_words, syllables).title() + ".",
            "lang": language,
        }
        for language, syllables in SYLLABLES.items()
        for _ in range(rows_per_language)
    ]


TRAINING_ROWS = generate_labelled_rows(1, 10, 60)


@pytest.fixture(scope="module")
def profiles(spark):
    invalid_rows = [{"text": "zzz qqq"}, {"lang": "dd"}, {"text": "123", "lang": "dd"}]
    return fit_profiles(
        corpus.documents(spark, TRAINING_ROWS + invalid_rows, "count"),
        min_frequency=0.002,
    )


def test_scores_back_off_from_words_to_shorter_ngrams(spark, profiles):
    rows = [
        *generate_labelled_rows(2, 15, 2),
        {"text": "qöq"},
        {"text": "ba, ба; züx3lo"},
    ]
    predictions = identify_languages(corpus.documents(spark, rows), profiles)

    reference_classifier = train_reference_classifier(TRAINING_ROWS, 0.002)
    for text, language, score in collect_sorted_tuples(
        predictions, "text", "lang_pred", "score"
    ):
        probs = reference_classifier(text)
        assert (
            score
            == pytest.approx(probs[language])
            == pytest.approx(max(probs.values()))
        )


def test_scores_match_reference_without_broadcast(spark):
    rows = [*generate_labelled_rows(2, 15, 3), {"text": "qöq qöq ba"}]
    unpruned_profiles = fit_profiles(corpus.documents(spark, TRAINING_ROWS))
    with without_broadcast(spark):
        predictions = identify_languages(
            corpus.documents(spark, rows * 2), unpruned_profiles, broadcast_gains=0
        )
        actual = collect_sorted_tuples(predictions, "text", "lang_pred", "score")

    reference_classifier = train_reference_classifier(TRAINING_ROWS, 0)
    assert len(actual) == 2 * len(rows)
    for text, language, score in actual:
        probs = reference_classifier(text)
        assert (
            score
            == pytest.approx(probs[language])
            == pytest.approx(max(probs.values()))
        )


def test_very_rare_word_predicts_its_language(spark):
    large_corpus = [
        {"text": text, "lang": "aa"} for text in ["bade " * 100_000] * 11 + ["zützü"]
    ]
    fitted_profiles = fit_profiles(
        corpus.documents(spark, [*large_corpus, {"text": "zützüt", "lang": "bb"}])
    )
    docs = corpus.documents(spark, [{"text": "zützü"}])

    for floor in (1e-7, 1e-5):
        assert collect_sorted_tuples(
            identify_languages(docs, fitted_profiles, floor), "lang_pred"
        ) == [("aa",)]


def test_classifies_held_out_texts_correctly(spark, profiles):
    predictions = identify_languages(
        corpus.documents(spark, generate_labelled_rows(3, 40, 12)), profiles
    )

    assert predictions.where("lang = lang_pred").count() == 120


def test_edge_case_texts_are_undetermined_unless_they_contain_letters(spark, profiles):
    rows = corpus.with_duplicate_and_null_ids(
        corpus.make_document_rows([*corpus.EDGE_CASE_TEXTS, "́ 42 👍", "日本語"])
    )
    docs = corpus.documents(spark, rows, "score", "LANG_PRED")
    predictions = collect_sorted_tuples(
        identify_languages(docs, profiles), "text", "lang_pred", "score"
    )

    assert len(predictions) == len(rows)
    for text, language, score in predictions:
        if regex.search(r"\p{L}", text or ""):
            assert language in SYLLABLES and 1 / 3 <= score <= 1
        else:
            assert (language, score) == (UNDETERMINED, 0)


def test_language_is_undetermined_without_training_data(spark):
    docs = corpus.documents(spark, corpus.make_document_rows(["ba de"]))

    assert collect_sorted_tuples(
        identify_languages(docs, fit_profiles(docs)), "lang_pred"
    ) == [(UNDETERMINED,)]
