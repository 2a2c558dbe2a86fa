"""Sequence packing that places similar documents in the same training context.

Each text's hashed word counts are reduced to a few dimensions by random projection. The texts are
range-sorted by the Hilbert curve index of their normalized vectors, concatenated in that order, and
split into fixed-length sequences. Only the final sequence can be shorter.
"""

from __future__ import annotations

from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlake.llm import tokenizing
from reviewlake.llm.batches import with_text_columns
from reviewlake.llm.frames import broadcast_if_small
from reviewlake.llm.hilbert import hilbert_keys
from reviewlake.llm.lists import RaggedArray
from reviewlake.llm.ranges import with_running_total
from reviewlake.llm.words import Words
from reviewlake.sources.scratch import materialize

SEQUENCE_TOKENS = 4096
DIMENSIONS = 6
BITS_PER_DIMENSION = 10
ID_TYPE = np.dtype("<u4")


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer file on the submitting machine and its end-of-document token id.

    Set ``drops_spaces`` if the tokenizer splits on ASCII whitespace and encodes each word
    independently, as end-of-word vocabularies do. Each distinct word is then encoded only once.
    """

    path: str
    end_id: int
    drops_spaces: bool = False


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    sequence_tokens: int = SEQUENCE_TOKENS,
    *,
    phase: Column | None = None,
    repeats_last: bool = False,
) -> DataFrame:
    """Pack documents in Hilbert order, returning one row per piece of a document in a sequence.

    A piece covers ``length`` of its document's ``doc_tokens`` tokens from ``start``, and is placed
    at ``offset`` in sequence ``sequence_id``; all indices are zero-based and contiguous. ``ids``
    holds little-endian 32-bit token ids, and ``curve_key`` is the document's Hilbert index.

    A null or empty text yields only the end token. Every row is packed, including duplicates. Ties
    are broken by ``doc_id`` and then text hash for determinism. Other columns are ignored.

    ``phase`` is an integer column, such as a curriculum stage. Phases are packed in ascending
    order, nulls first, with Hilbert ordering within each phase.

    Rows with the same id and text have the same Hilbert index, and training on adjacent duplicates
    teaches a model to copy. With ``repeats_last``, all but the first occurrence are deferred to a
    second pass in Hilbert order at the end of their phase.
    """
    if sequence_tokens < 1:
        raise ValueError("A sequence must hold at least one token")
    phase_cols = {} if phase is None else {"phase": phase.cast("bigint")}
    texts = docs.withColumns(phase_cols).select(*phase_cols, "doc_id", "text")
    tokenized = materialize(_tokenize(texts, vocabulary), "tokens")
    sort_keys = [*phase_cols, "curve_key", "doc_id", "hash", "row"]
    if repeats_last:
        tokenized = _flag_duplicates(tokenized, [*phase_cols, "doc_id", "hash"])
        sort_keys.insert(len(phase_cols), "repeat")
    doc_length = F.col("doc_tokens")
    doc_offset = F.col("before")
    with_offsets = with_running_total(tokenized, sort_keys, doc_length, "before")

    @F.arrow_udf("binary")
    def widen(ids: pa.Array, widths: pa.Array) -> pa.Array:
        narrow_ids = RaggedArray.from_binary(ids, np.dtype(f"u{widths[0]}"))
        return narrow_ids.holding(narrow_ids.values.astype(ID_TYPE)).to_binary()

    first_seq = F.expr(f"before DIV {sequence_tokens}")
    last_seq = F.expr(f"(before + doc_tokens - 1) DIV {sequence_tokens}")
    seq_start_in_doc = F.col("sequence_id") * sequence_tokens - doc_offset
    start = F.greatest(seq_start_in_doc, F.lit(0))
    length = F.least(seq_start_in_doc + sequence_tokens, doc_length) - start
    id_width = F.expr("length(ids) DIV doc_tokens")
    return with_offsets.withColumn(
        "sequence_id", F.explode(F.sequence(first_seq, last_seq))
    ).select(
        "doc_id",
        start.alias("start"),
        length.alias("length"),
        widen(
            F.substring("ids", start * id_width + 1, length * id_width), id_width
        ).alias("ids"),
        "doc_tokens",
        "sequence_id",
        (start - seq_start_in_doc).alias("offset"),
        "curve_key",
    )


def assemble_sequences(
    pieces: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS, pad_id: int = 0
) -> DataFrame:
    """Return the ``ids``, unpadded ``length`` and ``piece_offsets`` for each ``sequence_id``.

    A short sequence is padded to full length, unless its length is a power of two.
    """
    grouped = pieces.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces"),
        F.sum("length").alias("length"),
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece))
    padded_length = F.when(F.bit_count("length") == 1, F.col("length")).otherwise(
        sequence_tokens
    )
    padding = F.lit(np.array(pad_id, ID_TYPE).tobytes())
    return grouped.select(
        "sequence_id",
        F.rpad(ids, padded_length * ID_TYPE.itemsize, padding).alias("ids"),
        "length",
        F.col("pieces.offset").alias("piece_offsets"),
    )


def curve_keys(words: Words) -> np.ndarray:
    """Compute each text's Hilbert index, using word hash bytes as random projection vectors."""
    word_vectors = words.hashes.values.view(np.int8).reshape(-1, 8)[:, :DIMENSIONS] | 1
    text_vectors = words.hashes.holding(word_vectors).sums(np.int64)
    unit_vectors = text_vectors / np.maximum(
        np.linalg.norm(text_vectors, axis=1, keepdims=True), 1
    )
    cells = np.round((unit_vectors + 1) / 2 * ((1 << BITS_PER_DIMENSION) - 1))
    return hilbert_keys(cells, BITS_PER_DIMENSION)


def _flag_duplicates(tokenized: DataFrame, keys: list[str]) -> DataFrame:
    """Flag all but the first row per key as a ``repeat``. Joins on the row id to avoid skew."""
    first_rows = tokenized.groupBy(*keys).agg(F.min("row").alias("row"))
    first_rows = materialize(
        first_rows.select("row", F.lit(False).alias("repeat")), "first-readings"
    )
    return tokenized.join(broadcast_if_small(first_rows), "row", "left").fillna(
        {"repeat": True}
    )


def _tokenize(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(
        Path(vocabulary.path).read_bytes()
    )

    def tokenize(texts: pa.Array) -> tuple:
        encoder = tokenizing.worker_encoder(tokenizer_bc.value, vocabulary.end_id)
        words = Words(texts)
        ids = (
            encoder.encode_words(words)
            if vocabulary.drops_spaces
            else encoder.encode(texts)
        )
        ids = ids.ending_with(vocabulary.end_id)
        return curve_keys(words), ids.sizes, ids.to_binary()

    texts = docs.withColumn("hash", F.xxhash64("text"))
    tokens = with_text_columns(
        texts, "curve_key bigint, doc_tokens bigint, ids binary", tokenize
    )
    return tokens.drop("text").withColumn("row", F.monotonically_increasing_id())
