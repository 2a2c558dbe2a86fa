"""Score texts with an n-gram model using deleted interpolation (Jelinek and Mercer 1980).

A token's probability is a mixture of the uniform distribution and the maximum-likelihood estimates
of each order. The weights depend on the token's bucket, defined by the length of its longest
observed context and the log2 bin of that context's count. They are fitted by
expectation-maximisation on a tuning fold of the training texts, using counts that exclude that fold.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlake.llm import ngram_counts
from reviewlake.llm.batches import bucket_count
from reviewlake.llm.frames import uniform_hash
from reviewlake.llm.lists import RaggedArray
from reviewlake.llm.ngram_counts import BYTES_PER_NGRAM, COUNTED, TUNING, UNSEEN
from reviewlake.operators.joins import union_all
from reviewlake.sources.scratch import materialize, workspace

FREQUENCY_CLASSES = 64

_MAX_EM_STEPS = 200
_EM_TOLERANCE = 1e-6
# Tuning tokens are grouped by their estimates, quantised to this many steps per power of two. This
# keeps the histogram size polylogarithmic in the corpus size.
_STEPS_PER_DOUBLING = 2


def score_documents(
    docs: DataFrame, training: Column, order: int = 3, tuning_share: float = 0.1
) -> DataFrame:
    """Train on the rows where ``training`` is true, then score all rows.

    Tokens are the words, with A to Z lower-cased, plus an end-of-text token; a null or empty text
    has only that token. Returns ``doc_id``, ``held_out`` (excluded from training), ``n_tokens``,
    ``n_known`` (tokens seen in training), ``train_tokens``, and two log10 probabilities of the text:
    ``base_score`` under a unigram model with add-0.5 smoothing, and ``score`` under the interpolated
    model. Out-of-vocabulary words share one token.

    Duplicate rows are each counted and scored, and identical texts get the same score. With no
    training rows both scores are 0. Other columns are ignored.
    """
    if order < 1:
        raise ValueError("The order must be at least 1")
    fold = F.when(uniform_hash("doc_id", "text") < tuning_share, TUNING).otherwise(
        COUNTED
    )
    texts = docs.select(
        "doc_id", "text", F.when(training, fold).otherwise(UNSEEN).alias("role")
    )

    with workspace(docs.sparkSession, "language-model") as store:
        blocks = ngram_counts.store_blocks(texts, store)
        role_totals = (
            blocks.groupBy("role").agg(F.sum("texts"), F.sum("tokens")).collect()
        )
        n_buckets = bucket_count(
            docs, BYTES_PER_NGRAM * sum(tokens for *_, tokens in role_totals)
        )
        # Materialize one order at a time, so that only one order's shuffle files are on disk.
        counts_by_order = [
            store(ngram_counts.lookup_ngram_counts(blocks, n + 1, n_buckets))
            for n in range(order)
        ]
        vocab_size = counts_by_order[0].agg(F.sum("types")).first()[0] or 0
        counts_df = union_all(counts_by_order)

        def get_corpus_stats(*roles: str) -> _CorpusStats:
            totals = (
                sum(row[i] for row in role_totals if row.role in roles) for i in (1, 2)
            )
            return _CorpusStats(order, n_buckets, vocab_size, *totals)

        tuning = blocks.where(F.col("role") == TUNING)
        weights = _learn_weights(
            tuning, counts_df.where("deleted"), get_corpus_stats(COUNTED)
        )
        train_stats = get_corpus_stats(COUNTED, TUNING)
        id_type = docs.select("doc_id").dtypes[0][1]
        scores = _score(
            blocks, counts_df.where("NOT deleted"), train_stats, weights, id_type
        )
        return materialize(scores, "scores")


def fit_weights(
    buckets: np.ndarray, estimates: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Fit the per-bucket mixture weights that maximise the likelihood of the token histogram.

    ``estimates`` has one row for the uniform distribution and one per order. Each bucket is smoothed
    with one pseudo-count, distributed like the pooled buckets of the same context length. Empty
    buckets thus fall back to the pooled weights, and no weight usable by an observed context is 0.
    """
    n_components = len(estimates)
    usable_mask = np.tri(n_components)[:, None, :]
    expected_counts = np.zeros((n_components, FREQUENCY_CLASSES, n_components))
    log_likelihood = -np.inf
    for _ in range(_MAX_EM_STEPS):
        pooled = _normalise_weights(
            expected_counts.sum(axis=1, keepdims=True) + usable_mask
        )
        weights = _normalise_weights(expected_counts + pooled).reshape(-1, n_components)
        joint_probs = weights[buckets].T * estimates
        mixture_probs = joint_probs.sum(axis=0)
        previous = log_likelihood
        log_likelihood = counts @ np.log(mixture_probs)
        if log_likelihood - previous <= _EM_TOLERANCE * counts.sum():
            break
        component_counts = [
            np.bincount(buckets, probs * counts / mixture_probs, len(weights))
            for probs in joint_probs
        ]
        expected_counts = np.transpose(component_counts).reshape(expected_counts.shape)
    return weights


@dataclass(frozen=True)
class _CorpusStats:
    """Corpus totals needed to turn a block's n-gram counts into probability estimates."""

    order: int
    buckets: int
    vocabulary: int
    texts: int
    tokens: int

    def estimate(
        self, tokens: RaggedArray, block_counts: pa.Table
    ) -> tuple[np.ndarray, ...]:
        """Return each token's unigram count, weight bucket, and uniform and n-gram estimates."""
        n_tokens = len(tokens.values)
        estimates = np.full((self.order + 1, n_tokens), 1 / (self.vocabulary + 1))
        unigram_counts = counts = ngram_counts.token_counts(
            tokens, block_counts, 1, self.buckets
        )
        estimates[1] = counts / max(self.tokens, 1)
        buckets = np.full(n_tokens, FREQUENCY_CLASSES if self.tokens else 0)
        for order in range(2, self.order + 1):
            # A context is the (n-1)-gram ending at the previous token, or the start of a text.
            context_counts = np.roll(counts, 1)
            context_counts[tokens.heads] = self.texts
            counts = ngram_counts.token_counts(
                tokens, block_counts, order, self.buckets
            )
            estimates[order] = counts / np.maximum(context_counts, 1)
            exponents = np.frexp(context_counts)[1]
            buckets = np.where(
                context_counts > 0, order * FREQUENCY_CLASSES + exponents, buckets
            )
        return unigram_counts, buckets, estimates


def _learn_weights(
    tuning: DataFrame, counts_df: DataFrame, stats: _CorpusStats
) -> np.ndarray:
    estimate_cols = [f"estimate_{order}" for order in range(stats.order + 1)]

    def build_histogram(block: pa.Table, block_counts: pa.Table) -> pa.Table:
        _, tokens = ngram_counts.decode_block(block["content"][0])
        _, buckets, estimates = stats.estimate(tokens, block_counts)
        mantissas, exponents = np.frexp(estimates[1:])
        steps = 2 * _STEPS_PER_DOUBLING
        estimates[1:] = np.ldexp(np.round(mantissas * steps) / steps, exponents)
        rounded = pa.table([buckets, *estimates], ["bucket", *estimate_cols])
        groups = rounded.group_by(rounded.column_names, use_threads=False)
        return groups.aggregate([([], "count_all")])

    schema = ", ".join(
        [
            "bucket bigint",
            *(f"{name} double" for name in estimate_cols),
            "count_all bigint",
        ]
    )
    histogram = (
        ngram_counts.map_blocks_with_counts(tuning, counts_df, build_histogram, schema)
        .groupBy("bucket", *estimate_cols)
        .agg(F.sum("count_all").alias("tokens"))
        .toArrow()
    )
    histogram = histogram.sort_by(
        [(name, "ascending") for name in histogram.column_names]
    )
    estimates = np.array([histogram[name].to_numpy() for name in estimate_cols])
    return fit_weights(
        histogram["bucket"].to_numpy(), estimates, histogram["tokens"].to_numpy()
    )


def _score(
    blocks: DataFrame,
    counts_df: DataFrame,
    stats: _CorpusStats,
    weights: np.ndarray,
    id_type: str,
) -> DataFrame:
    def score_block(block: pa.Table, block_counts: pa.Table) -> pa.Table:
        rows, tokens = ngram_counts.decode_block(block["content"][0])
        counts, buckets, estimates = stats.estimate(tokens, block_counts)
        mixture_probs = sum(
            weight[buckets] * estimate for weight, estimate in zip(weights.T, estimates)
        )
        unigram_probs = (counts + 0.5) / (stats.tokens + 0.5 * (stats.vocabulary + 1))
        return pa.table(
            {
                "doc_id": rows["doc_id"],
                "held_out": np.full(len(rows), block["role"][0].as_py() == UNSEEN),
                "n_tokens": tokens.sizes,
                "n_known": tokens.holding(counts > 0).sums(np.int64),
                "train_tokens": np.full(len(rows), stats.tokens),
                "base_score": tokens.holding(np.log10(unigram_probs)).sums(),
                "score": tokens.holding(np.log10(mixture_probs)).sums(),
            }
        )

    schema = (
        f"doc_id {id_type}, held_out boolean, n_tokens bigint, n_known bigint, "
        "train_tokens bigint, base_score double, score double"
    )
    return ngram_counts.map_blocks_with_counts(blocks, counts_df, score_block, schema)


def _normalise_weights(weights: np.ndarray) -> np.ndarray:
    return weights / weights.sum(axis=-1, keepdims=True)
