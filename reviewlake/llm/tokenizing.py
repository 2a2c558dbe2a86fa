"""Encode texts as token ids, using a tokenizer file from the ``tokenizers`` library."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from reviewlake.llm.lists import RaggedArray
from reviewlake.llm.words import Words

# About 60 MB. The cache is cleared when full, which costs time but does not affect the ids.
MAX_REMEMBERED_WORDS = 2_000_000
_WORDS_PER_CALL = 200


class Encoder:
    """A tokenizer with special tokens, truncation and padding disabled.

    Ids use the smallest dtype that fits the whole vocabulary and ``end_id``.
    """

    def __init__(self, definition: str, end_id: int = 0):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._dtype = np.min_scalar_type(
            max(end_id, *self._tokenizer.get_vocab().values())
        )
        self._forget()

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return the token ids of each text. A null text has none."""
        ids = [
            np.array(
                self._tokenizer.encode(text or "", add_special_tokens=False).ids,
                self._dtype,
            )
            for text in texts.to_pylist()
        ]
        return RaggedArray.of_sizes(
            np.concatenate(ids), [len(token_ids) for token_ids in ids]
        )

    def encode_words(self, words: Words) -> RaggedArray:
        """Like ``encode``, for tokenizers that drop whitespace and encode words independently.

        Each word is tokenized on first use and then cached, which is many times faster.
        """
        if len(self._hashes) > MAX_REMEMBERED_WORDS:
            self._forget()
        codes, unique_indices = words.distinct()
        sort_order = np.argsort(words.hashes.values[unique_indices])
        hashes = words.hashes.values[unique_indices[sort_order]]
        positions = np.searchsorted(self._hashes, hashes)
        is_new = positions == np.searchsorted(self._hashes, hashes, "right")

        new_entries = len(self._ids) + np.arange(is_new.sum())
        self._hashes = np.insert(self._hashes, positions[is_new], hashes[is_new])
        self._entries = np.insert(self._entries, positions[is_new], new_entries)
        self._learn(words.spellings(unique_indices[sort_order[is_new]]))

        entries = np.empty(len(unique_indices), np.int64)
        entries[sort_order] = self._entries[positions + np.cumsum(is_new) - is_new]
        ids_by_word = self._ids.take(entries).take(codes)
        return RaggedArray(ids_by_word.values, ids_by_word.offsets[words.offsets])

    def _learn(self, new_words: list[str]) -> None:
        ids = [self._ids.values]
        offsets = [self._ids.offsets]
        for start in range(0, len(new_words), _WORDS_PER_CALL):
            batch = new_words[start : start + _WORDS_PER_CALL]
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            sizes = np.bincount(
                np.array(encoding.word_ids, np.int64), minlength=len(batch)
            )
            ids.append(np.array(encoding.ids, self._dtype))
            offsets.append(offsets[-1][-1] + np.cumsum(sizes))
        self._ids = RaggedArray(np.concatenate(ids), np.concatenate(offsets))

    def _forget(self) -> None:
        """Reset the cache. ``_hashes`` is sorted; ``_entries`` maps each to its ``_ids`` index."""
        self._hashes = np.empty(0, np.uint64)
        self._entries = np.empty(0, np.int32)
        self._ids = RaggedArray.of_sizes(np.empty(0, self._dtype), [])


@lru_cache(maxsize=1)
def worker_encoder(definition: bytes, end_id: int) -> Encoder:
    """Return an ``Encoder`` that is cached per Python worker and reused across tasks."""
    return Encoder(definition.decode(), end_id)
