"""Ragged arrays: variable-length numeric lists in one flat array for vectorized batch processing."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa


def span_indices(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of all ``[start, start + size)`` spans."""
    ends = np.cumsum(sizes)
    return np.repeat(starts - (ends - sizes), sizes) + np.arange(
        ends[-1] if len(ends) else 0
    )


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length lists, where list ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_sizes(cls, values: np.ndarray, sizes: np.ndarray) -> RaggedArray:
        """Split the values into consecutive lists of the given sizes."""
        return cls(values, np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]))

    @classmethod
    def from_binary(
        cls, column: pa.Array | pa.ChunkedArray, dtype: np.dtype
    ) -> RaggedArray:
        """Deserialize a binary column produced by ``to_binary``."""
        column = column.cast(pa.large_binary())
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64)[column.offset :][: len(column) + 1]
        values = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]].view(dtype)
        return cls(values, (bounds - bounds[0]) // values.itemsize)

    def to_binary(self) -> pa.Array:
        """Serialize each list to one binary value to avoid per-element overhead in Spark."""
        offsets = self.offsets.astype(np.int64) * self.values.itemsize
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    @cached_property
    def sizes(self) -> np.ndarray:
        """The length of each list."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of each value's parent list."""
        return np.repeat(np.arange(len(self)), self.sizes)

    @property
    def heads(self) -> np.ndarray:
        """The start offset of each non-empty list."""
        return self.offsets[:-1][self.sizes > 0]

    def holding(self, values: np.ndarray) -> RaggedArray:
        """Return a ragged array with the same offsets and the given values."""
        return RaggedArray(values, self.offsets)

    def take(self, indices: np.ndarray) -> RaggedArray:
        """Select the lists at the given indices, which may repeat."""
        starts = self.offsets[indices]
        sizes = self.offsets[indices + 1] - starts
        return RaggedArray.of_sizes(self.values[span_indices(starts, sizes)], sizes)

    def where(self, mask: np.ndarray) -> RaggedArray:
        """Filter each list using a boolean mask over the flat values."""
        indices = np.flatnonzero(mask)
        return RaggedArray(self.values[indices], np.searchsorted(indices, self.offsets))

    def ending_with(self, value: int) -> RaggedArray:
        """Return a copy with ``value`` appended to each list."""
        return RaggedArray.of_sizes(
            np.insert(self.values, self.offsets[1:], value), self.sizes + 1
        )

    def sums(self, dtype: np.dtype | None = None) -> np.ndarray:
        """Return the sum of each list, or 0 if empty. Equal lists give exactly equal sums."""
        sums = np.zeros((len(self), *self.values.shape[1:]), dtype or self.values.dtype)
        sums[self.sizes > 0] = np.add.reduceat(
            self.values, self.heads, dtype=sums.dtype
        )
        return sums
