"""Quality filters: length and repetition heuristics, then similarity to trusted documents.

The similarity score is the importance weight of Xie, Santurkar, Ma and Liang (2023): the
log-likelihood ratio of a text's hashed unigrams and bigrams under two multinomials, one fitted to
the trusted documents and one to the whole corpus. Here it is normalised by the n-gram count and
compared with a fixed or fitted threshold, so no random sampling is involved. Everything runs in
built-in SQL functions.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlake.functions.literals import typed_literal
from reviewlake.functions.reuse import let, evaluate_once
from reviewlake.llm.frames import restore_columns, stash_columns

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
WINDOW_WORDS = 5
LOOSEST_THRESHOLD = -0.5
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_WORD_PATTERN = r"\S+"
_SYMBOL_PATTERN = r"[#*$%&|<>]"
# Runs of ASCII punctuation are separate tokens, to capture markup and excessive punctuation.
_TOKEN_PATTERN = r"[^\p{Punct}\s]+|\p{Punct}+"


def fit_log_ratios(
    docs: DataFrame, trusted: Column, buckets: int = 10_000, prior: float = 20.0
) -> list[float]:
    """Return each hash bucket's log probability ratio of ``trusted`` rows to all rows.

    All n-grams are counted. Each bucket is smoothed with ``prior`` pseudo-counts at the overall
    trusted rate, which shrinks the ratios of sparse buckets towards 0. A null ``trusted`` is
    treated as false. If there are no trusted n-grams, all ratios are 0.
    """
    return _log_ratios(*_bucket_counts(docs, trusted, buckets), prior)


def fit_rules(
    docs: DataFrame,
    trusted: Column,
    buckets: int = 10_000,
    prior: float = 20.0,
    deviations: float = 12.0,
) -> tuple[list[float], Column]:
    """Fit the log ratios and a threshold ``deviations`` standard deviations below the trusted mean.

    Low-quality text scores closer to 0 the rarer it is, so no fixed threshold suits a nearly clean
    corpus. The margin is wide because one hash collision with a low-quality n-gram can shift a
    clean text's score a lot. For texts with below-typical ``n_words``, it scales with the
    standard error.

    Trusted texts with at least one token are scored leave-one-out, so they cannot inflate their
    own scores. The threshold is floored at ``LOOSEST_THRESHOLD``, which is also the fallback when
    the scores have no variance.
    """
    corpus_counts, trusted_counts = _bucket_counts(docs, trusted, buckets)
    scored = _leave_one_out_ratios(
        docs.where(trusted), corpus_counts, trusted_counts, prior
    ).where("n_words > 0")
    mean, stddev, harmonic_mean_words = scored.agg(
        F.avg("log_ratio"),
        F.round(F.stddev("log_ratio"), 9),
        1 / F.avg(1 / F.col("n_words")),
    ).first()
    threshold = F.lit(LOOSEST_THRESHOLD)
    if stddev:
        margin_scale = F.sqrt(
            F.greatest(F.try_divide(F.lit(harmonic_mean_words), "n_words"), F.lit(1))
        )
        threshold = F.greatest(mean - deviations * stddev * margin_scale, threshold)
    return _log_ratios(corpus_counts, trusted_counts, prior), threshold


def apply_rules(
    docs: DataFrame,
    log_ratios: Sequence[float],
    threshold: float | Column = LOOSEST_THRESHOLD,
) -> DataFrame:
    """Add the ``MEASURES``, ``base_failed``, ``kept`` and ``log_ratio`` columns.

    Words are split on ASCII whitespace, and ``word_chars`` counts their code points.
    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line. ``n_repeat_words`` counts
    words in any five-word window that occurs more than once. ``base_failed`` is true if a text has
    fewer than ten words (including null and empty texts) or more than 20% repeated words.

    Any other text is ``kept`` if its ``log_ratio`` (the mean over its n-grams, or 0 if it has none)
    is at least ``threshold``. Texts similar to the trusted ones score near 0 or above, even in a
    clean corpus.
    """
    ratios = typed_literal(list(log_ratios), "array<double>")

    def mean_log_ratio(hashes: Column) -> Column:
        def add_log_ratio(acc: Column, ngram: Column) -> Column:
            return acc + ratios[F.pmod(ngram, F.lit(len(log_ratios)))]

        return F.aggregate(hashes, F.lit(0.0), add_log_ratio) / F.greatest(
            F.size(hashes), F.lit(1)
        )

    n_words = F.col("n_words")
    n_repeat_words = F.col("n_repeat_words")
    failed = (n_words < MIN_WORDS) | (
        100 * n_repeat_words > MAX_REPEATED_PERCENT * n_words
    )
    scored = (
        _with_measures(stash_columns(docs, F.ifnull("text", F.lit("")).alias("text")))
        .withColumn("log_ratio", evaluate_once(let(_ngram_hashes(), mean_log_ratio)))
        .withColumns(
            {"base_failed": failed, "kept": ~failed & (F.col("log_ratio") >= threshold)}
        )
    )
    return restore_columns(scored, *MEASURES, "base_failed", "kept", "log_ratio")


def _bucket_counts(
    docs: DataFrame, trusted: Column, buckets: int
) -> tuple[list[int], list[int]]:
    """Return the n-gram counts per bucket for all rows and for trusted rows."""
    # Explode a precomputed column, not the expression, so Spark can use codegen for the counting.
    counts = (
        docs.select(
            trusted.alias("trusted"), evaluate_once(_ngram_hashes()).alias("ngrams")
        )
        .select("trusted", F.explode("ngrams").alias("ngram"))
        .groupBy(F.pmod("ngram", F.lit(buckets)).alias("bucket"))
        .agg(F.count("*").alias("raw"), F.count_if("trusted").alias("target"))
        .collect()
    )
    corpus_counts = [0] * buckets
    trusted_counts = [0] * buckets
    for row in counts:
        corpus_counts[row.bucket], trusted_counts[row.bucket] = row.raw, row.target
    return corpus_counts, trusted_counts


def _log_ratios(
    corpus_counts: list[int], trusted_counts: list[int], prior: float
) -> list[float]:
    if not any(trusted_counts):
        return [0.0] * len(corpus_counts)
    trusted_fraction = sum(trusted_counts) / sum(corpus_counts)
    return [
        math.log((n_trusted / trusted_fraction + prior) / (n_total + prior))
        for n_total, n_trusted in zip(corpus_counts, trusted_counts)
    ]


def _leave_one_out_ratios(
    docs: DataFrame, corpus_counts: list[int], trusted_counts: list[int], prior: float
) -> DataFrame:
    """Compute each trusted text's ``log_ratio``, excluding its n-grams from ``trusted_counts``."""
    sorted_buckets = F.col("ordered")
    run_ends = F.col("ends")
    n_ngrams = F.size("ordered")
    corpus_array = typed_literal(corpus_counts, "array<bigint>")
    trusted_array = typed_literal(trusted_counts, "array<bigint>")
    trusted_fraction = (sum(trusted_counts) - n_ngrams) / sum(corpus_counts)

    def run_end_index(bucket: Column, i: Column) -> Column:
        return F.when(~bucket.eqNullSafe(F.get(sorted_buckets, i + 1)), i)

    def run_log_ratio(end: Column, i: Column) -> Column:
        bucket = sorted_buckets[end]
        run_length = end - F.coalesce(F.get(run_ends, i - 1), F.lit(-1))
        adjusted_count = F.try_divide(
            trusted_array[bucket] - run_length, trusted_fraction
        )
        return run_length * F.log(
            (adjusted_count + prior) / (corpus_array[bucket] + prior)
        )

    buckets = F.transform(
        _ngram_hashes(), lambda ngram: F.pmod(ngram, F.lit(len(corpus_counts)))
    )
    total = F.aggregate(
        F.transform(run_ends, run_log_ratio), F.lit(0.0), lambda acc, x: acc + x
    )
    return (
        docs.withColumn("n_words", F.regexp_count("text", F.lit(_WORD_PATTERN)))
        .select("n_words", evaluate_once(F.sort_array(buckets)).alias("ordered"))
        .withColumn(
            "ends",
            evaluate_once(F.array_compact(F.transform(sorted_buckets, run_end_index))),
        )
        .select(
            "n_words", evaluate_once(F.try_divide(total, n_ngrams)).alias("log_ratio")
        )
    )


def _ngram_hashes() -> Column:
    """Return the text's unigram and bigram hashes. The first token is paired with null."""

    def append_bigrams(hashes: Column) -> Column:
        return F.concat(
            hashes, F.transform(hashes, lambda h, i: F.hash(h, F.get(hashes, i - 1)))
        )

    tokens = F.regexp_extract_all("text", F.lit(_TOKEN_PATTERN), 0)
    return let(F.transform(tokens, lambda token: F.hash(token)), append_bigrams)


def _with_measures(docs: DataFrame) -> DataFrame:
    non_blank_lines = F.filter(
        F.split("text", "\n"), lambda line: line.rlike(_WORD_PATTERN)
    )
    measures = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": F.regexp_count("text", F.lit(_SYMBOL_PATTERN)),
        "n_dup_lines": let(
            non_blank_lines,
            lambda lines: F.size(lines) - F.size(F.array_distinct(lines)),
        ),
        "n_repeat_words": _count_covered_words(F.col("repeat_starts")),
    }
    measures_struct = F.struct(
        *(value.cast("bigint").alias(name) for name, value in measures.items())
    )
    return (
        docs.withColumn(
            "words",
            evaluate_once(F.regexp_extract_all("text", F.lit(_WORD_PATTERN), 0)),
        )
        .transform(_with_repeat_starts)
        .select(*docs.columns, F.inline(F.array(measures_struct)))
    )


def _with_repeat_starts(rows: DataFrame) -> DataFrame:
    """Add ``repeat_starts``, the sorted start indices of windows that occur more than once.

    Sorting makes duplicate windows adjacent, so the cost is O(n log n) for any text.
    """
    words = F.col("words")
    windows = F.col("windows")
    sorted_windows = F.col("ordered")

    def hash_window(start: Column) -> Column:
        return F.xxhash64(*(words[start + offset] for offset in range(WINDOW_WORDS)))

    def is_duplicate(entry: Column, i: Column) -> Column:
        return entry.windows.isin(
            F.get(sorted_windows, i - 1).windows, F.get(sorted_windows, i + 1).windows
        )

    last_start = F.size(words) - WINDOW_WORDS
    has_duplicates = F.size(F.array_distinct(windows)) < F.size(windows)
    sort_expr = F.sort_array(F.arrays_zip("windows", "starts"))
    return (
        rows.withColumn(
            "starts",
            evaluate_once(F.when(last_start >= 0, F.sequence(F.lit(0), last_start))),
        )
        .withColumn("windows", evaluate_once(F.transform("starts", hash_window)))
        .withColumn("ordered", evaluate_once(F.when(has_duplicates, sort_expr)))
        .withColumn(
            "repeat_starts",
            evaluate_once(F.sort_array(F.filter(sorted_windows, is_duplicate).starts)),
        )
    )


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by the windows at ``starts``, counting overlaps once."""
    window_size = F.lit(WINDOW_WORDS)
    increments = F.transform(
        starts, lambda start, i: F.least(start - F.get(starts, i - 1), window_size)
    )
    return F.zeroifnull(
        F.aggregate(increments, F.lit(0), lambda acc, count: acc + count)
    )
