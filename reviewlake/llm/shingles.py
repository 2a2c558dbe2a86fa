"""Shingle sets and candidate neighbourhoods for a set similarity join.

A single tree over the whole corpus would not fit in one task, so the sets are first grouped by
prefix filtering, which loses no pairs: with shingles ordered from rare to common, two similar sets
share a shingle in their prefixes. Shingles unique to one set also occupy prefix positions, which
prunes most sets immediately. Widely quoted passages sort last, so they do not generate candidates
on their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlake.llm import batches
from reviewlake.llm.count_tree import meets_jaccard_threshold
from reviewlake.llm.frames import group_by_dense_id
from reviewlake.llm.lists import RaggedArray
from reviewlake.llm.words import LOWER_CASE, Words, ngrams, mix64
from reviewlake.operators.joins import lookup_join

# Memory needed per shingle when counting a bucket.
_BYTES_PER_POSTING = 50


def shingle_sets(texts: pa.Array, shingle_size: int) -> RaggedArray:
    """Return each text's distinct shingle hashes in ascending order.

    A text with fewer than ``shingle_size`` words has one shingle, or none if it has no words.
    """
    ngram_hashes = ngrams(
        Words(texts, LOWER_CASE).hashes, shingle_size, keep_short=True
    )
    shingles = ngram_hashes.holding(mix64(ngram_hashes.values))
    for i in range(len(shingles)):
        shingles[i].sort()
    return shingles.where(_is_run_start(shingles))


def set_ids(sets: RaggedArray) -> np.ndarray:
    """Return a content hash for each set, so that equal sets have the same id."""
    return sets.sums().view(np.int64)


def find_shared_shingles(
    docs: DataFrame, shingle_size: int, total_shingles: int
) -> DataFrame:
    """Return ``set_id``, ``token`` and ``frequency`` for each token a set shares with other sets.

    A token combines a shingle's bucket with half of its hash. Collisions only inflate frequencies,
    which can add candidates but never drop any. ``total_shingles`` is the total size of all
    distinct sets.
    """
    n_buckets = batches.bucket_count(docs, total_shingles * _BYTES_PER_POSTING)

    def emit_postings(text_batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        seen_ids: set[int] = set()
        for batch in batches.split_batches(text_batches):
            sets = shingle_sets(batch["text"], shingle_size)
            ids = set_ids(sets)
            unseen = {
                set_id: i
                for i, set_id in enumerate(ids.tolist())
                if set_id not in seen_ids
            }
            seen_ids.update(unseen)
            new_indices = np.fromiter(unseen.values(), np.int64)
            yield _build_postings(sets.take(new_indices), ids[new_indices], n_buckets)

    schema = "bucket int, keys binary, owners binary, sizes binary"
    postings = group_by_dense_id(
        batches.map_batches(docs.select("text"), schema, emit_postings), "bucket"
    )
    return postings.applyInArrow(
        _count_bucket, "set_id bigint, token bigint, frequency bigint"
    )


def select_prefix_tokens(
    shared_shingles: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Select each set's prefix: the tokens that could be its first match with a similar set.

    ``remaining`` counts the set's shingles from that token on, an upper bound on the overlap.
    ``typicality`` is highest for a set with no rare shingles, such as the original in a group of
    near-duplicates.
    """
    set_window = Window.partitionBy("set_id")
    frequency_window = set_window.orderBy(F.desc("frequency"), F.desc("token"))
    size = F.col("size")
    typicality = F.struct(
        F.max("remaining").over(set_window) / size, F.min("frequency").over(set_window)
    )
    return (
        shared_shingles.withColumn(
            "remaining", F.row_number().over(frequency_window).cast("bigint")
        )
        .join(sets.hint("merge"), "set_id")
        .where(
            meets_jaccard_threshold(
                threshold, F.col("remaining"), size, F.col("remaining")
            )
        )
        .select("token", "node", "size", "remaining", typicality.alias("typicality"))
    )


def build_neighbourhoods(prefix_tokens: DataFrame, threshold: Fraction) -> DataFrame:
    """Pair each ``hub`` with its neighbouring sets, so that every similar pair shares a hub.

    A token's hub is the set with the highest typicality among those that share it. Near-duplicates
    mostly get the same hub for all their tokens, so a set belongs to few neighbourhoods. A set is
    pruned from a token if it cannot meet the threshold even against the smallest set eligible to
    be the smaller side of a pair for that token.
    """
    remaining = F.col("remaining")
    size = F.col("size")
    token_hubs = prefix_tokens.groupBy("token").agg(
        F.max_by("node", F.struct("typicality", "node")).alias("hub"),
        F.min(
            F.when(meets_jaccard_threshold(threshold, remaining, size, size), size)
        ).alias("smallest"),
    )
    return (
        lookup_join(prefix_tokens, token_hubs, "token", "inner")
        .where(meets_jaccard_threshold(threshold, remaining, size, F.col("smallest")))
        .where(F.col("node") != F.col("hub"))
        .groupBy("hub", "node", "size")
        .agg(F.max(remaining).alias("max_overlap"))
    )


def _is_run_start(lists: RaggedArray) -> np.ndarray:
    """Return a mask of the values that start a list or differ from the previous value."""
    is_start = lists.values != np.roll(lists.values, 1)
    is_start[lists.heads] = True
    return is_start


def _build_postings(sets: RaggedArray, ids: np.ndarray, n_buckets: int) -> dict:
    """Build each bucket's postings: shingle ``keys`` grouped by set, set ids and key counts."""
    bucket_ids, indices_by_bucket = batches.partition_hashes(sets.values, n_buckets)
    owner_ids = indices_by_bucket.holding(
        np.repeat(ids, sets.sizes)[indices_by_bucket.values]
    )
    is_start = _is_run_start(owner_ids)
    runs = owner_ids.where(is_start)
    run_lengths = np.diff(np.flatnonzero(is_start), append=len(is_start))
    return {
        "bucket": bucket_ids,
        "keys": batches.packed(indices_by_bucket, sets.values.astype(np.uint32)),
        "owners": runs.to_binary(),
        "sizes": runs.holding(run_lengths.astype(np.uint32)).to_binary(),
    }


def _count_bucket(postings: pa.Table) -> pa.Table:
    owner_ids = RaggedArray.from_binary(postings["owners"], np.int64).values
    sizes = RaggedArray.from_binary(postings["sizes"], np.uint32).values
    # Deduplicate by set id, since several tasks may have emitted the same set.
    is_first = ~pd.Index(owner_ids).duplicated()
    keys = RaggedArray.from_binary(postings["keys"], np.uint32).values[
        np.repeat(is_first, sizes)
    ]

    sorted_keys = np.sort(keys)
    shared_keys, duplicate_counts = np.unique(
        sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]], return_counts=True
    )
    key_indices = pd.Index(shared_keys).get_indexer(keys)
    shared_indices = RaggedArray.of_sizes(key_indices, sizes[is_first]).where(
        key_indices >= 0
    )
    return pa.table(
        {
            "set_id": np.repeat(owner_ids[is_first], shared_indices.sizes),
            "token": shared_keys[shared_indices.values].astype(np.int64)
            | postings["bucket"][0].as_py() << 32,
            "frequency": duplicate_counts[shared_indices.values] + 1,
        }
    )
