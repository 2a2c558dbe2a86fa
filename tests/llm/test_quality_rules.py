"""Test the quality rules against a pure-Python reference and on clean and low-quality texts."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from reviewlake.llm.quality_rules import MEASURES, apply_rules, fit_log_ratios
from tests.llm import corpus
from tests.support import get_physical_plan, collect_sorted_tuples


def reference_quality_metrics(text):
    words = corpus.words(text)
    lines = [line for line in (text or "").split("\n") if corpus.words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(5)
    }
    symbol_count = sum(map((text or "").count, "#*$%&|<>"))
    failed = len(words) < 10 or 5 * len(repeated_positions) > len(words)
    repeated_lines = len(lines) - len(set(lines))
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        repeated_lines,
        len(repeated_positions),
        failed,
    )


def test_metrics_match_reference_on_edge_case_and_repetitive_texts(spark):
    rng = random.Random(1)
    repetitive_texts = [
        "".join(rng.choices(["a ", "b ", "c\n"], k=size)) for size in range(4, 70)
    ]
    boundary_texts = [
        f"a b c d e {' '.join(map(str, range(n)))} a b c d e" for n in (39, 40)
    ]
    texts = [
        *corpus.EDGE_CASE_TEXTS,
        corpus.EDGE_CASE_TEXTS[-1] * 2,
        *repetitive_texts,
        *boundary_texts,
    ]
    rows = corpus.with_duplicate_and_null_ids(corpus.make_document_rows(texts))
    result_df = apply_rules(
        corpus.documents(spark, rows, "words", "document", "KEPT"), [0.0]
    )

    expected = [
        (row["doc_id"], "words", "document", *reference_quality_metrics(row["text"]))
        for row in rows
    ]
    columns = ("doc_id", "words", "document", *MEASURES, "base_failed", "kept")
    assert collect_sorted_tuples(result_df, *columns) == corpus.sort_rows(
        (*row, not row[-1]) for row in expected
    )


def test_log_ratio_is_mean_over_unigrams_and_bigrams(spark):
    docs = corpus.documents(spark, corpus.make_document_rows(["a b", "a!", None]))
    log_ratios = fit_log_ratios(docs, F.col("doc_id") == 0, prior=1.0)

    # Half the n-grams come from the trusted text. Each text has two shared and two unique n-grams.
    assert collect_sorted_tuples(
        apply_rules(docs, log_ratios), "doc_id", "log_ratio"
    ) == [
        (0, pytest.approx(math.log(3 / 2) / 2)),
        (1, pytest.approx(math.log(1 / 2) / 2)),
        (2, 0.0),
    ]


@pytest.mark.parametrize("spoilt", [0, 30])
def test_keeps_untrusted_prose_and_rejects_spam(spark, spoilt):
    rng = random.Random(2)
    texts = [corpus.generate_text(rng, rng.randint(12, 300)) for _ in range(150)]
    texts += [corpus.generate_spam(rng, 100) for _ in range(spoilt)]
    docs = corpus.documents(spark, corpus.make_document_rows(texts))
    result_df = apply_rules(
        docs, fit_log_ratios(docs, F.when(F.col("doc_id") < 50, True))
    )

    assert collect_sorted_tuples(result_df, "doc_id", "kept") == [
        (n, n < 150) for n in range(len(texts))
    ]


def test_log_ratios_are_zero_without_trusted_texts(spark):
    docs = corpus.documents(spark, corpus.make_document_rows(["a b", None]))

    assert fit_log_ratios(docs, F.col("doc_id") == 1, buckets=4) == [0.0] * 4


def test_apply_rules_avoids_python_udfs_and_shuffles(spark):
    plan = get_physical_plan(
        apply_rules(spark.range(9).selectExpr("string(id) AS text"), [0.0])
    )

    assert "Python" not in plan and "Exchange" not in plan
