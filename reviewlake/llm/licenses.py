"""License notice detection using an exact set-similarity join between text blocks and templates.

Tokens are word bigrams. Containment is the fraction of a template's tokens present in a block,
which makes matching robust to line breaks, punctuation and small edits.
The join orders tokens by corpus frequency and applies the prefix, length and positional
filters of Xiao, Wang, Lin and Yu (2008), none of which introduces false negatives.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.functions.literals import typed_literal, create_literal_df
from reviewlake.llm.batches import with_text_columns
from reviewlake.llm.license_notices import PHRASES, TEMPLATES
from reviewlake.llm.lists import RaggedArray
from reviewlake.llm.words import NO_PUNCTUATION, Words, ngrams
from reviewlake.sources.scratch import materialize

_TOKEN_WORDS = 2
_POSITIONS_TYPE = "array<struct<start: bigint, entry: int>>"
_PREFIX_INDEX_SCHEMA = {
    "token": "int",
    "label": "string",
    "template_tokens": "array<int>",
    "template_left": "int",
    "needed": "int",
}


def scan_licenses(
    docs: DataFrame,
    templates: Mapping[str, str] = TEMPLATES,
    phrases: Mapping[str, str] = PHRASES,
    threshold: float = 0.8,
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``n_words``, ``mentions`` and ``matches``.

    ``mentions`` has the ``start`` and ``label`` of every exact phrase match. ``matches`` has
    ``start``, ``end``, ``label`` and ``containment`` for every block whose containment of a
    template is at least ``threshold``. Both are sorted, and empty for a text without words.
    Positions are zero-based word offsets. ASCII case and punctuation are ignored.

    Blocks are twice as long as the longest template and overlap by half, so each notice fits
    entirely in one. Rows with duplicate ids are scanned separately; other columns are ignored.
    """
    template_words = _word_hashes(templates)
    phrase_words = _word_hashes(phrases)
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    if (template_words.sizes < _TOKEN_WORDS).any() or (phrase_words.sizes < 1).any():
        raise ValueError("A template needs two words, and a phrase needs one")
    tokens = ngrams(template_words, _TOKEN_WORDS)
    vocabulary, entry_ids = np.unique(tokens.values, return_inverse=True)

    scanned = _find_positions(docs, vocabulary, phrase_words)
    scanned = materialize(
        scanned.withColumn("row", F.monotonically_increasing_id()), "licenses"
    )
    hits = scanned.select("row", F.inline("hits"))
    ranks = _rank_by_frequency(hits, len(vocabulary))
    index = _build_prefix_index(
        tokens.holding(ranks[entry_ids]), list(templates.values()), threshold
    )
    blocks = _build_blocks(hits, ranks, stride=int(template_words.sizes.max(initial=1)))
    matches = _containment_join(
        blocks, create_literal_df(docs.sparkSession, _PREFIX_INDEX_SCHEMA, index)
    )

    labels = typed_literal(list(phrases.values()), "array<string>")
    mentions = F.transform(
        "mentions",
        lambda pos: F.struct(
            pos.start.alias("start"), labels[pos.entry].alias("label")
        ),
    )
    return scanned.join(matches, "row", "left").select(
        "doc_id",
        "n_words",
        F.sort_array(mentions).alias("mentions"),
        F.coalesce("matches", F.array()).alias("matches"),
    )


def _word_hashes(texts: Mapping[str, str]) -> RaggedArray:
    return Words(pa.array(list(texts), pa.string()), NO_PUNCTUATION).hashes


def _find_positions(
    docs: DataFrame, vocabulary: np.ndarray, phrases: RaggedArray
) -> DataFrame:
    """Locate template tokens and phrases. Other tokens cannot contribute to an overlap."""
    sizes = phrases.sizes.tolist()
    phrase_hashes = [
        ngrams(phrases, size)[phrase_id][0] for phrase_id, size in enumerate(sizes)
    ]

    def scan_batch(texts: pa.Array) -> tuple:
        words = Words(texts, NO_PUNCTUATION).hashes
        grams = {size: ngrams(words, size) for size in {_TOKEN_WORDS, *sizes}}
        entry_ids = pd.Index(vocabulary).get_indexer(grams[_TOKEN_WORDS].values)
        hit_indices = np.flatnonzero(entry_ids >= 0)
        hits = [
            _locate_ngrams(grams[_TOKEN_WORDS], hit_indices, entry_ids[hit_indices])
        ]
        mentions = [
            _locate_ngrams(
                grams[size],
                np.flatnonzero(grams[size].values == phrase_hash),
                phrase_id,
            )
            for phrase_id, (size, phrase_hash) in enumerate(zip(sizes, phrase_hashes))
        ]
        return (
            words.sizes,
            _group_by_text(hits, len(texts)),
            _group_by_text(mentions, len(texts)),
        )

    schema = f"n_words bigint, hits {_POSITIONS_TYPE}, mentions {_POSITIONS_TYPE}"
    return with_text_columns(docs.select("doc_id", "text"), schema, scan_batch).drop(
        "text"
    )


def _locate_ngrams(
    grams: RaggedArray, indices: np.ndarray, entry_ids: np.ndarray | int
) -> np.ndarray:
    """Return a (3, n) array of the text index, start offset and entry id of each matched n-gram."""
    text_ids = np.searchsorted(grams.offsets, indices, "right") - 1
    return np.stack(
        np.broadcast_arrays(text_ids, indices - grams.offsets[text_ids], entry_ids)
    )


def _group_by_text(position_arrays: list[np.ndarray], num_texts: int) -> pa.Array:
    positions = np.hstack([np.empty((3, 0), np.int64), *position_arrays])
    text_ids, starts, entry_ids = positions[:, np.argsort(positions[0], kind="stable")]
    structs = pa.StructArray.from_arrays(
        [starts, entry_ids.astype(np.int32)], ["start", "entry"]
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(text_ids, np.arange(num_texts + 1)), structs
    )


def _rank_by_frequency(hits: DataFrame, vocabulary_size: int) -> np.ndarray:
    """Return each template token's rank by ascending corpus frequency."""
    counts = dict(hits.groupBy("entry").count().collect())
    frequencies = [counts.get(entry_id, 0) for entry_id in range(vocabulary_size)]
    return np.argsort(np.argsort(frequencies, kind="stable"))


def _build_prefix_index(
    templates: RaggedArray, labels: list[str], threshold: float
) -> list[tuple]:
    """Index each template by enough of its rarest tokens that any matching block contains one."""
    index = []
    for template_id, label in enumerate(labels):
        tokens = sorted(set(templates[template_id].tolist()))
        min_overlap = math.ceil(Fraction(str(threshold)) * len(tokens))
        for pos, token in enumerate(tokens[: len(tokens) - min_overlap + 1]):
            index.append((token, label, tokens, len(tokens) - pos, min_overlap))
    return index


def _build_blocks(hits: DataFrame, ranks: np.ndarray, stride: int) -> DataFrame:
    """Group hits into overlapping blocks with their positions and distinct tokens, rarest first."""
    last_block = F.floor(F.col("start") / stride)
    return (
        hits.withColumn(
            "token", typed_literal(ranks.tolist(), "array<int>")[F.col("entry")]
        )
        .withColumn(
            "block",
            F.explode(F.sequence(F.greatest(last_block - 1, F.lit(0)), last_block)),
        )
        .groupBy("row", "block")
        .agg(F.collect_list(F.struct("start", "token")).alias("places"))
        .withColumn("tokens", F.sort_array(F.array_distinct("places.token")))
    )


def _containment_join(blocks: DataFrame, index: DataFrame) -> DataFrame:
    """Join blocks to the prefix index and return the sorted ``matches`` for each matching row."""
    size = F.size("tokens")
    min_overlap = F.col("needed")
    length_filter = size >= min_overlap
    positional_filter = F.least(size - F.col("place"), "template_left") >= min_overlap
    is_first_shared = ~F.arrays_overlap(
        F.slice("tokens", 1, F.col("place")), "template_tokens"
    )
    candidates = (
        blocks.select("*", F.posexplode("tokens").alias("place", "token"))
        .join(F.broadcast(index), "token")
        .where(length_filter & positional_filter & is_first_shared)
    )
    overlap = F.size(F.array_intersect("tokens", "template_tokens"))
    starts = F.filter(
        "places", lambda pos: F.array_contains("template_tokens", pos.token)
    ).start
    match = F.struct(
        F.array_min(starts).alias("start"),
        (F.array_max(starts) + _TOKEN_WORDS).alias("end"),
        "label",
        (overlap / F.size("template_tokens")).alias("containment"),
    )
    verified = candidates.where(overlap >= min_overlap)
    return verified.groupBy("row").agg(
        F.sort_array(F.collect_set(match)).alias("matches")
    )
