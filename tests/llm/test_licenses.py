"""Tests that the filtered join matches a brute-force scan of every template and block."""

from __future__ import annotations

import random
import re
from fractions import Fraction
from itertools import pairwise

import pytest

from reviewlake.llm.license_notices import PHRASES, TEMPLATES
from reviewlake.llm.licenses import scan_licenses
from tests.llm import corpus
from tests.support import collect_sorted_tuples


def split(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", corpus.lower(text))


def reference_license_scan(text, templates, phrases, threshold):
    words = split(text)
    mentions = [
        (start, label)
        for phrase, label in phrases.items()
        for phrase_words in [split(phrase)]
        for start in range(len(words))
        if words[start : start + len(phrase_words)] == phrase_words
    ]
    bigrams = list(enumerate(pairwise(words)))
    matches = set()
    stride = max(len(split(template)) for template in templates)
    for template, label in templates.items():
        template_bigrams = set(pairwise(split(template)))
        for offset in range(0, len(bigrams), stride):
            hits = {
                pos: bigram
                for pos, bigram in bigrams[offset : offset + 2 * stride]
                if bigram in template_bigrams
            }
            containment = Fraction(len(set(hits.values())), len(template_bigrams))
            if containment >= Fraction(str(threshold)):
                matches.add((min(hits), max(hits) + 2, label, float(containment)))
    return len(words), sorted(mentions), sorted(matches)


def assert_matches_reference(spark, rows, *scan_args):
    actual_df = scan_licenses(
        corpus.documents(spark, rows, "n_words", "row", "hits"), *scan_args
    )
    expected = [
        (row["doc_id"], *reference_license_scan(row["text"], *scan_args))
        for row in rows
    ]

    assert sum(bool(row[3]) for row in expected) > 10
    assert collect_sorted_tuples(actual_df) == corpus.sort_rows(expected)


def test_matches_reference_on_mutated_notices_and_edge_cases(spark):
    rng = random.Random(1)
    notices = [
        corpus.mutate_text(rng, notice, edits)
        for notice in TEMPLATES
        for edits in (0, 1, 2)
    ]
    texts = [
        f"{corpus.generate_text(rng, rng.randrange(70))}\n{notice.upper()}."
        for notice in notices
    ]
    trailing_mentions_text = (
        f"{corpus.EDGE_CASE_TEXTS[-1]} CC-BY, cc by; All\nrights_reserved"
    )
    rows = corpus.with_duplicate_and_null_ids(
        corpus.make_document_rows(
            [*corpus.EDGE_CASE_TEXTS, trailing_mentions_text, *texts]
        )
    )

    assert_matches_reference(spark, rows, TEMPLATES, PHRASES, 0.8)


@pytest.mark.parametrize("threshold", [0.3, 0.7, 1.0])
def test_filters_have_no_false_negatives_on_small_vocabulary(spark, threshold):
    rng = random.Random(2)

    def generate_random_text(n_words):
        return " ".join(rng.choices("abcde", [8, 4, 2, 1, 1], k=n_words))

    templates = {
        generate_random_text(rng.randint(2, 11)): f"label {i}" for i in range(15)
    }
    rows = corpus.make_document_rows(
        generate_random_text(rng.randrange(60)) for _ in range(40)
    )

    assert_matches_reference(
        spark, rows, templates, {"e": "one", "a a a": "three"}, threshold
    )


def test_locates_line_wrapped_notice(spark):
    text = "My notes.\n# Released under\n# the MIT license"
    [row] = scan_licenses(
        corpus.documents(spark, corpus.make_document_rows([text]))
    ).collect()

    assert (row.n_words, row.mentions, row.matches) == (7, [], [(2, 7, "mit", 1.0)])


@pytest.mark.parametrize("settings", [{"templates": {"MIT": "mit"}}, {"threshold": 0}])
def test_rejects_invalid_settings(spark, settings):
    with pytest.raises(ValueError):
        scan_licenses(corpus.documents(spark, []), **settings)
