"""A quality classifier based on subword embeddings (Joulin et al. 2017; Bojanowski et al. 2017).

Each text is represented by the mean embedding of its hashed words, word bigrams and character
n-grams, and a softmax layer classifies it as good or bad. Training runs stochastic gradient descent
on shards of the examples in parallel and averages their parameters after each epoch.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.llm.batches import ship_library, slice_by_bytes, with_text_columns
from reviewlake.llm.frames import broadcast_if_small, uniform_hash
from reviewlake.llm.lists import RaggedArray
from reviewlake.llm.words import Words, ngrams
from reviewlake.sources.scratch import workspace

HASH_BITS = 17
CHARACTER_NGRAMS = (3, 4, 5)

_PARAMETER_CHUNKS = 64


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. At most ``max_examples`` labelled ids are sampled by hash.

    Each shard runs at least ``min_steps`` steps per epoch, repeating examples if it has too few.
    """

    max_examples: int = 16_000
    examples_per_shard: int = 2_000
    passes: int = 3
    min_steps: int = 2_000
    learning_rate: float = 0.2
    dimensions: int = 8
    seed: int = 0


@dataclass(frozen=True)
class SubwordModel:
    """A model stored as one flat ``parameters`` array, the only state to persist or broadcast."""

    parameters: np.ndarray

    @property
    def layers(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Views of the hash bucket embeddings and the two classes' output weights and biases."""
        vectors = self.parameters[:-2].reshape((1 << HASH_BITS) + 2, -1)
        return vectors[:-2], vectors[-2:], self.parameters[-2:]


def train_classifier(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> SubwordModel:
    """Train on documents joined to ``labels`` by ``doc_id``, with a ``label`` of 1 (good) or 0.

    Null ids and other labels are ignored, and an id with both labels counts as good. Rows are
    deduplicated by id. Without examples, the model scores every text 0.5. The result does
    not depend on row order or partitioning.
    """
    num_params = ((1 << HASH_BITS) + 2) * config.dimensions + 2
    model = SubwordModel(np.zeros(num_params, np.float32))
    weights = model.layers[1]
    weights[:] = np.random.default_rng(config.seed).normal(size=weights.shape)
    weights /= np.linalg.norm(weights)

    with workspace(docs.sparkSession, "examples") as store:
        sampled_labels = store(_sample_labels(docs, labels, config))
        num_shards = math.ceil(sampled_labels.count() / config.examples_per_shard)
        if not num_shards:
            return model
        examples = store(
            docs.select("doc_id", "text")
            .join(broadcast_if_small(sampled_labels), "doc_id")
            .groupBy("doc_id", "label")
            .agg(F.max("text").alias("text"))
            .withColumn("shard", F.pmod(F.hash("doc_id"), F.lit(num_shards)))
        )
        ship_library(docs.sparkSession)
        for epoch in range(config.passes):
            model = _train_epoch(
                examples.repartitionById(num_shards, "shard"), model, config, epoch
            )
    return model


def classify_quality(
    docs: DataFrame, model: SubwordModel, threshold: float = 0.3
) -> DataFrame:
    """Add ``score``, the probability of label 1, and ``predicted``, 1 if ``score >= threshold``.

    A text without words has a zero embedding, so its score depends only on the biases.
    """
    embeddings, weights, biases = model.layers
    # Mean pooling and the output layer are both linear, so embeddings can be projected up front.
    margins_bc = docs.sparkSession.sparkContext.broadcast(
        embeddings @ (weights[1] - weights[0])
    )
    bias = float(biases[1] - biases[0])

    def score(texts: pa.Array) -> tuple:
        probability = (
            1 + np.tanh((_Subwords(texts).means(margins_bc.value) + bias) / 2)
        ) / 2
        return probability, (probability >= threshold).astype(np.int32)

    return with_text_columns(docs, "score double, predicted int", score)


class _Subwords:
    """Hashed features for a batch of texts. Subwords are extracted once per distinct word."""

    def __init__(self, texts: pa.Array):
        words = Words(texts)
        hashes = words.hashes
        codes, distinct_indices = words.distinct()
        characters = words.characters(distinct_indices)
        unigrams = RaggedArray(
            hashes.values[distinct_indices], np.arange(len(distinct_indices) + 1)
        )
        feature_groups = [
            unigrams,
            *(ngrams(characters, size) for size in CHARACTER_NGRAMS),
        ]
        # A bigram hashes to the difference of its word hashes, so doubled words share one feature.
        bigrams = hashes.values - np.roll(hashes.values, 1)
        bigrams[hashes.heads] = ~hashes.values[hashes.heads]

        self._words = hashes.holding(codes)
        self._pairs = hashes.holding(_bucket(bigrams))
        self._parts = [group.holding(_bucket(group.values)) for group in feature_groups]

    def of_text(self, text_index: int) -> np.ndarray:
        """Return all features of one text, including duplicates."""
        word_features = [
            group.take(self._words[text_index]).values for group in self._parts
        ]
        return np.concatenate([self._pairs[text_index], *word_features])

    def means(self, values: np.ndarray) -> np.ndarray:
        """Return the mean feature value for each text, or 0 if it has no features."""
        sums = sum(
            group.holding(values[group.values]).sums(np.float64)
            for group in self._parts
        )
        sizes = sum(group.sizes for group in self._parts)
        words = self._words
        totals = words.holding(sums[words.values] + values[self._pairs.values]).sums()
        return totals / np.maximum(words.holding(sizes[words.values] + 1).sums(), 1)


def _bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> (64 - HASH_BITS)).view(np.int64)


def _sample_labels(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig
) -> DataFrame:
    """Sample the labels with the lowest id hashes among those that match a document."""
    valid_labels = (
        labels.where(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("label").cast("int").alias("label"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    sample_key = uniform_hash("doc_id", F.lit(config.seed))
    # Prefilter so that only about twice the sample size has to be sorted.
    candidates = valid_labels.where(
        sample_key * valid_labels.count() < 2 * config.max_examples
    )
    return candidates.orderBy(sample_key, "doc_id").limit(config.max_examples)


def _iter_feature_bags(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each text's distinct features and their relative frequencies."""
    for batch_slice in slice_by_bytes(texts):
        subwords = _Subwords(texts[batch_slice])
        for text_index in range(batch_slice.stop - batch_slice.start):
            all_features = subwords.of_text(text_index).astype(np.int32)
            features, counts = np.unique(all_features, return_counts=True)
            yield features, (counts / len(all_features)).astype(np.float32)


def _train_epoch(
    examples: DataFrame, model: SubwordModel, config: TrainingConfig, epoch: int
) -> SubwordModel:
    """Train each shard and average parameter chunks on executors so only one model is collected."""
    params_bc = examples.sparkSession.sparkContext.broadcast(model.parameters)

    def train_shard(shard: pa.Table) -> pa.Table:
        replica = SubwordModel(params_bc.value.copy())
        _run_sgd_epoch(replica, shard.sort_by("doc_id"), config, epoch)
        chunks = [
            chunk.tobytes()
            for chunk in np.array_split(replica.parameters, _PARAMETER_CHUNKS)
        ]
        shard_ids = pa.repeat(shard["shard"][0], len(chunks))
        return pa.table(
            {"shard": shard_ids, "piece": np.arange(len(chunks)), "values": chunks}
        )

    def average_chunks(chunks: pa.Table) -> pa.Table:
        values = RaggedArray.from_binary(
            chunks.sort_by("shard")["values"], np.float32
        ).values
        mean = sum(values.reshape(len(chunks), -1)) / len(chunks)
        return pa.table({"piece": chunks["piece"][:1], "values": [mean.tobytes()]})

    means = (
        examples.groupBy("shard")
        .applyInArrow(train_shard, "shard int, piece bigint, values binary")
        .groupBy("piece")
        .applyInArrow(average_chunks, "piece bigint, values binary")
        .collect()
    )
    params_bc.destroy()
    return SubwordModel(
        np.frombuffer(b"".join(values for _, values in sorted(means)), np.float32)
    )


def _run_sgd_epoch(
    model: SubwordModel, shard: pa.Table, config: TrainingConfig, epoch: int
) -> None:
    """Run one SGD epoch on cross-entropy loss. The learning rate decays to 0 over all epochs."""
    embeddings, weights, biases = model.layers
    bags = list(_iter_feature_bags(shard["text"].combine_chunks()))
    labels = shard["label"].to_numpy()
    num_steps = max(len(shard), config.min_steps)
    order = np.random.default_rng([config.seed, epoch]).permutation(num_steps) % len(
        shard
    )
    for step, example_index in enumerate(order):
        lr = config.learning_rate * (1 - (epoch + step / num_steps) / config.passes)
        features, frequencies = bags[example_index]
        vectors = embeddings.take(features, axis=0)
        mean = frequencies @ vectors
        logits = weights @ mean + biases
        grad_logits = np.exp(logits - np.logaddexp.reduce(logits))
        grad_logits[labels[example_index]] -= 1
        # Scale the update so the mean embedding moves equally far regardless of text length.
        update_scale = frequencies / (frequencies @ frequencies or 1)
        embeddings[features] = vectors - np.outer(
            update_scale, lr * grad_logits @ weights
        )
        weights -= lr * np.outer(grad_logits, mean) / (1 + mean @ mean)
        biases -= lr * grad_logits
