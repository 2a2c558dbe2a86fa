"""Hilbert curve indices, computed with the algorithm of Skilling (2004)."""

from __future__ import annotations

import numpy as np


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of integer coordinates below 2 ** ``bits``.

    Supports at most 63 bits across all dimensions. Consecutive indices map to adjacent cells, so
    points that are close in this order are also close in space.
    """
    axes = cells.T.astype(np.int64)
    # From the coarsest level down, invert or swap the lower bits to match the curve's orientation.
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_bit_set = (axis >> level) & 1 == 1
            swap_mask = np.where(is_bit_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_bit_set, low_mask, swap_mask)
            axis ^= swap_mask

    # The interleaved bits now form the Gray code of the Hilbert index.
    keys = np.zeros(len(cells), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            keys = (keys << 1) | ((keys ^ (axis >> level)) & 1)
    return keys
