"""Word-based language identification with character n-gram backoff (Jauhiainen et al. 2016).

A word found in any language profile is scored by its log frequency in each language. An
out-of-vocabulary word is scored by its longest character n-grams found in the profiles. A text's
score is the mean over its words, which are lower-cased runs of letters and combining marks.

Common words use a broadcast lookup. All other words, and the n-grams, are looked up with joins.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlake.llm.batches import map_batches, split_batches, with_text_columns
from reviewlake.llm.frames import restore_columns, stash_columns
from reviewlake.llm.words import Words, ngrams
from reviewlake.operators.joins import find_hot_keys_from_counts, lookup_join
from reviewlake.sources.scratch import Materializer, materialize, workspace

UNDETERMINED = "und"

_WHOLE_WORD_LENGTH = 0


def fit_profiles(
    docs: DataFrame, max_ngram_length: int = 5, min_frequency: float = 0.0
) -> DataFrame:
    """Compute the relative ``frequency`` of hashed words and n-grams per ``lang`` and ``length``.

    All texts with a language label are counted; whole words have length 0. Features below
    ``min_frequency`` are dropped; by default all are kept.
    """
    labelled = docs.where(F.col("lang").isNotNull()).select("lang", "text")
    word_counts = (
        map_batches(labelled, "lang string, text string, count bigint", _count_words)
        .groupBy("lang", "text")
        .agg(F.sum("count").alias("count"))
    )
    schema = "lang string, length int, feature bigint, count bigint"
    features = (
        map_batches(
            word_counts,
            schema,
            lambda batches: _count_features(batches, max_ngram_length),
        )
        .groupBy("lang", "length", "feature")
        .agg(F.sum("count").alias("count"))
    )
    with workspace(docs.sparkSession, "language-counts") as store:
        counts = store(features).withColumn("kind", F.struct("lang", "length"))
        totals = store(counts.groupBy("kind").agg(F.sum("count").alias("total")))
        frequency = (F.col("count") / F.col("total")).alias("frequency")
        profiles = lookup_join(counts, totals, "kind").select(
            "lang", "length", "feature", frequency
        )
        return materialize(
            profiles.where(F.col("frequency") >= min_frequency), "languages"
        )


def identify_languages(
    docs: DataFrame,
    profiles: DataFrame,
    floor: float = 1e-7,
    broadcast_gains: int = 16_000_000,
) -> DataFrame:
    """Add ``lang_pred`` and its ``score``, the per-word likelihood normalised across languages.

    A known feature missing from a language's profile gets the frequency ``floor``, or half the
    minimum frequency in the profiles if that is lower, so a missing feature never outscores an
    observed one. Ties are broken by language name. Null texts, texts with no letters, and all texts
    when the profiles are empty are ``UNDETERMINED`` with score 0.

    ``broadcast_gains`` caps the number of values broadcast and does not affect results.
    """
    min_frequencies = dict(profiles.groupBy("lang").agg(F.min("frequency")).collect())
    rows = stash_columns(docs, _text_hash())
    language = F.lit(UNDETERMINED)
    confidence = F.lit(0.0)
    if languages := sorted(min_frequencies):
        gain = F.log(F.col("frequency") / min(floor, min(min_frequencies.values()) / 2))
        gains = (
            F.zeroifnull(F.max(F.when(F.col("lang") == name, gain)))
            for name in languages
        )
        features = profiles.groupBy("length", "feature").agg(
            F.array(*gains).alias("gains"),
            (F.max("frequency") * broadcast_gains >= len(languages) ** 2).alias(
                "is_common"
            ),
        )
        scored = _score_texts(docs, features, len(languages))
        hot_keys = find_hot_keys_from_counts(scored, "whole")
        rows = lookup_join(rows, scored.drop("count"), "whole", hot_keys=hot_keys)

        best_score = F.array_max("scores")
        best_index = F.array_position("scores", best_score).cast("int") - 1
        sum_exp = F.aggregate(
            "scores", F.lit(0.0), lambda total, score: total + F.exp(score - best_score)
        )
        language = F.coalesce(F.get(F.lit(languages), best_index), language)
        confidence = F.coalesce(1 / sum_exp, confidence)
    return restore_columns(
        rows.withColumns({"lang_pred": language, "score": confidence}),
        "lang_pred",
        "score",
    )


def _score_texts(docs: DataFrame, features: DataFrame, n_languages: int) -> DataFrame:
    """Return the ``count`` and mean word gains (``scores``) of each distinct text with a letter.

    A feature's ``gains`` are its log frequencies relative to the floor, one per language.
    """
    with workspace(docs.sparkSession, "language-words") as store:
        features = store(features)
        words = features.where(F.col("length") == _WHOLE_WORD_LENGTH).withColumnRenamed(
            "feature", "word"
        )
        common_words = docs.sparkSession.sparkContext.broadcast(
            _CommonWords.of(
                words.where("is_common").select("word", "gains").toArrow(), n_languages
            )
        )
        schema = """has_letter boolean, n_words bigint, gains array<double>,
            rare array<struct<word: bigint, text: string>>"""
        partial_scores = with_text_columns(
            docs.select(_text_hash(), "text"),
            schema,
            lambda texts: common_words.value.read(texts),
        )
        first_aggs = (
            F.first(name).alias(name) for name in ("n_words", "gains", "rare")
        )
        count = F.count("*").alias("count")
        texts = store(
            partial_scores.where("has_letter").groupBy("whole").agg(count, *first_aggs)
        )

        occurrences = texts.select("whole", F.inline("rare"))
        rare_words = words.where("NOT is_common")
        oov_words = (
            occurrences.select("word", "text")
            .distinct()
            .join(rare_words, "word", "left_anti")
        )
        backoff_gains = _back_off_to_ngrams(
            oov_words,
            features.where(F.col("length") != _WHOLE_WORD_LENGTH),
            n_languages,
            store,
        )
        word_gains = store(
            rare_words.select("word", "gains").unionByName(backoff_gains)
        )
        occurrence_gains = lookup_join(
            occurrences.drop("text"), word_gains, "word", "inner"
        ).drop("word")
        mean_gains = _aggregate_per_language(
            n_languages, lambda gain: F.sum(gain) / F.max("n_words")
        )
        scores = (
            texts.drop("rare")
            .unionByName(occurrence_gains, allowMissingColumns=True)
            .groupBy("whole")
            .agg(F.max("count").alias("count"), mean_gains.alias("scores"))
        )
        return materialize(scores, "language-scores")


def _back_off_to_ngrams(
    oov_words: DataFrame, ngram_gains: DataFrame, n_languages: int, store: Materializer
) -> DataFrame:
    """Return each out-of-vocabulary ``word`` with the mean ``gains`` of its longest known n-grams."""
    max_ngram_length = ngram_gains.agg(F.max("length")).first()[0] or 0
    char_ngrams = map_batches(
        oov_words,
        "word bigint, feature bigint",
        lambda batches: _extract_char_ngrams(batches, max_ngram_length),
    )
    return (
        lookup_join(store(char_ngrams), ngram_gains, "feature", "inner")
        .groupBy("word", "length")
        .agg(_aggregate_per_language(n_languages, F.avg).alias("gains"))
        .groupBy("word")
        .agg(F.max_by("gains", "length").alias("gains"))
    )


@dataclass(frozen=True)
class _CommonWords:
    """Broadcast lookup table from common word ``hashes`` to their rows of ``gains``."""

    hashes: pd.Index
    gains: np.ndarray

    @classmethod
    def of(cls, words: pa.Table, n_languages: int) -> _CommonWords:
        gains = (
            pc.list_flatten(words["gains"]).to_numpy().reshape(len(words), n_languages)
        )
        return cls(pd.Index(words["word"].to_numpy().view(np.uint64)), gains)

    def read(self, texts: pa.Array) -> tuple:
        """Return each text's has-letter flag, word count, summed common-word gains and other words."""
        words = _extract_words(texts)
        codes, distinct_indices = words.distinct()
        hashes = words.hashes.values[distinct_indices]
        lookup_indices = self.hashes.get_indexer(hashes)
        is_rare = lookup_indices < 0

        common = words.hashes.holding(lookup_indices[codes]).where(~is_rare[codes])
        sums = np.column_stack(
            [common.holding(gains[common.values]).sums() for gains in self.gains.T]
        )
        rare = words.hashes.holding(codes).where(is_rare[codes])
        spellings = pa.array(words.spellings(distinct_indices[is_rare]), pa.string())
        entries = pa.StructArray.from_arrays(
            [pa.array(hashes[is_rare].view(np.int64)), spellings], ["word", "text"]
        ).take(np.cumsum(is_rare)[rare.values] - 1)
        return (
            pc.match_substring_regex(texts, r"\pL").fill_null(False),
            words.counts,
            pa.ListArray.from_arrays(
                np.arange(len(texts) + 1) * sums.shape[1], sums.ravel()
            ),
            pa.ListArray.from_arrays(rare.offsets, entries),
        )


def _text_hash() -> Column:
    return F.xxhash64("text").alias("whole")


def _aggregate_per_language(
    n_languages: int, agg_func: Callable[[Column], Column]
) -> Column:
    return F.array(*(agg_func(F.col("gains")[i]) for i in range(n_languages)))


def _extract_words(texts: pa.Array) -> Words:
    return Words(pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pM ]+", " "))


def _count_words(labelled: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in split_batches(labelled):
        words = _extract_words(batch["text"])
        codes, distinct_indices = words.distinct(
            batch["lang"].dictionary_encode().indices.to_numpy()
        )
        yield {
            "lang": batch["lang"].take(words.hashes.owners[distinct_indices]),
            "text": words.spellings(distinct_indices),
            "count": np.bincount(codes),
        }


def _count_features(
    word_counts: Iterator[pa.RecordBatch], max_ngram_length: int
) -> Iterator[dict]:
    """Count words and n-grams, extracting each distinct word's n-grams once, weighted by its count."""
    for batch in split_batches(word_counts):
        words = Words(batch["text"])
        characters = words.characters(np.arange(len(batch)))
        for length in range(max_ngram_length + 1):
            features = (
                words.hashes
                if length == _WHOLE_WORD_LENGTH
                else ngrams(characters, length)
            )
            rows = pa.table(batch.select(["lang", "count"]).take(features.owners))
            rows = rows.append_column(
                "feature", pa.array(features.values.view(np.int64))
            )
            groups = rows.group_by(["lang", "feature"], use_threads=False)
            sums = groups.aggregate([("count", "sum")])
            yield {
                "lang": sums["lang"].combine_chunks(),
                "length": np.full(len(sums), length),
                "feature": sums["feature"].to_numpy(),
                "count": sums["count_sum"].to_numpy(),
            }


def _extract_char_ngrams(
    words: Iterator[pa.RecordBatch], max_ngram_length: int
) -> Iterator[dict]:
    for batch in split_batches(words):
        characters = Words(batch["text"]).characters(np.arange(len(batch)))
        for length in range(1, max_ngram_length + 1):
            char_ngrams = ngrams(characters, length)
            yield {
                "word": batch["word"].take(char_ngrams.owners),
                "feature": char_ngrams.values.view(np.int64),
            }
