"""Word and n-gram hashing for batches of texts, used by operators that run on executors."""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash

from reviewlake.llm.lists import RaggedArray, span_indices

SPACE = ord(" ")

# Translation tables for UTF-8 bytes. Any byte mapped to a space is a word delimiter.
PRESERVE_CASE = bytes.maketrans(b"\t\n\v\f\r", b"     ")
LOWER_CASE = PRESERVE_CASE.lower()
NO_PUNCTUATION = bytes(b if b > 127 or chr(b).isalnum() else SPACE for b in LOWER_CASE)

# The odd multipliers of the SplitMix64 generator.
_STEP = 0x9E3779B97F4A7C15
_FIRST_MIX = 0xBF58476D1CE4E5B9
_SECOND_MIX = 0x94D049BB133111EB
# Hashing is vectorized, in 8-byte chunks, up to this many bytes; longer words are hashed in a loop.
_SHORT_WORD_LENGTH = 32


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective hash to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _FIRST_MIX
    values ^= values >> 27
    values *= _SECOND_MIX
    values ^= values >> 31
    return values


def trailing_ngrams(hashes: RaggedArray, size: int) -> RaggedArray:
    """Hash the n-gram of ``size`` items ending at each item, truncated at the start of a list."""
    ngram_hashes = hashes.values
    for _ in range(size - 1):
        ngram_hashes = np.roll(ngram_hashes, 1)
        ngram_hashes[hashes.heads] = 0
        ngram_hashes *= _STEP
        ngram_hashes += hashes.values
    return hashes.holding(ngram_hashes)


def ngrams(hashes: RaggedArray, size: int, keep_short: bool = False) -> RaggedArray:
    """Hash all n-grams of ``size`` items. With ``keep_short``, a shorter list is one n-gram."""
    keep_mask = np.ones(len(hashes.values), bool)
    partial_counts = np.clip(hashes.sizes - keep_short, 0, size - 1)
    keep_mask[span_indices(hashes.offsets[:-1], partial_counts)] = False
    return trailing_ngrams(hashes, size).where(keep_mask)


class Words:
    """The words in a batch of texts, indexed consecutively across the batch."""

    def __init__(self, texts: pa.Array, table: bytes = PRESERVE_CASE):
        encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        # Pad so that every word follows a space and 8-byte reads inside a word stay in bounds.
        self._bytes = np.frombuffer(
            b" ".join([b"", *encoded, b" " * 8]).translate(table), np.uint8
        )
        word_bounds = np.flatnonzero(np.diff(self._bytes == SPACE))
        self._starts = word_bounds[::2] + 1
        self._lengths = word_bounds[1::2] - word_bounds[::2]
        text_bounds = np.cumsum([0, *(len(text) + 1 for text in encoded)])
        self.offsets = np.searchsorted(self._starts, text_bounds)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @cached_property
    def hashes(self) -> RaggedArray:
        """The word hashes of each text."""
        chunks = np.ndarray(len(self._bytes) - 7, "<u8", self._bytes, strides=(1,))

        def read_chunks(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
            return chunks[starts] << (64 - 8 * np.minimum(lengths, 8)).view(np.uint64)

        starts, lengths = self._starts, self._lengths
        hashes = mix64(lengths.view(np.uint64) * _STEP + read_chunks(starts, lengths))
        for offset in range(8, _SHORT_WORD_LENGTH, 8):
            pending = np.flatnonzero(lengths > offset)
            hashes[pending] = mix64(
                hashes[pending]
                + read_chunks(starts[pending] + offset, lengths[pending] - offset)
            )
        for i in np.flatnonzero(lengths > _SHORT_WORD_LENGTH):
            hashes[i] = xxhash.xxh3_64_intdigest(self._bytes[starts[i] :][: lengths[i]])
        return RaggedArray(hashes, self.offsets)

    def distinct(
        self, salts: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Factorize the words into a code per word and one occurrence index per distinct word.

        If ``salts`` is given (one per text), equal words with different salts count as distinct.
        """
        keys = self.hashes.values
        if salts is not None:
            keys = keys + np.repeat(salts.astype(np.uint64), self.counts)
        codes, unique_keys = pd.factorize(keys)
        occurrences = np.empty(len(unique_keys), np.int64)
        occurrences[codes] = np.arange(len(codes))
        return codes, occurrences

    def spellings(self, indices: np.ndarray) -> list[str]:
        """Return the words at ``indices`` as strings."""
        return self._decode(self._starts[indices], self._lengths[indices] + 1).split(
            " "
        )[:-1]

    def characters(self, indices: np.ndarray) -> RaggedArray:
        """Hash the characters of the words at ``indices``, padded with a space on each side."""
        padded = self._decode(self._starts[indices] - 1, self._lengths[indices] + 2)
        code_points = np.frombuffer(padded.encode("utf-32-le"), "<u4")
        offsets = np.append(np.flatnonzero(code_points == SPACE)[::2], len(code_points))
        return RaggedArray(mix64(code_points.astype(np.uint64) + 1), offsets)

    def _decode(self, starts: np.ndarray, lengths: np.ndarray) -> str:
        return (
            self._bytes[span_indices(starts, lengths)]
            .tobytes()
            .decode(errors="replace")
        )
