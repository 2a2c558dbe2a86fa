"""An R-tree over count vectors that finds candidates for set similarity search.

A set's count vector holds the number of its tokens that hash into each of a few buckets. Within a
bucket, two sets share at most the smaller of their counts, so the sum of the minima is an upper
bound on their overlap. The bound computed for a bounding box's upper corner holds for every set
inside that box (Zhang, Wu, Wang and Xing 2020).
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np

FANOUT = 16


def meets_jaccard_threshold(threshold: Fraction, overlap, size, other_size):
    """Check whether sets with the given sizes and overlap meet the Jaccard similarity threshold.

    Uses integer arithmetic. The overlap and sizes may be scalars, arrays or Spark columns.
    """
    return (
        overlap * threshold.denominator
        >= (size + other_size - overlap) * threshold.numerator
    )


class CountTree:
    """A bulk-loaded R-tree. Each node stores its box's upper corner and its minimum set size."""

    def __init__(self, points: np.ndarray):
        self._order = _bulk_load_order(points, np.arange(len(points)))
        corners = points[self._order]
        sizes = corners.sum(axis=1)
        self._levels = [(corners, sizes)]
        while len(corners) > FANOUT:
            starts = np.arange(0, len(corners), FANOUT)
            corners = np.maximum.reduceat(corners, starts)
            sizes = np.minimum.reduceat(sizes, starts)
            self._levels.insert(0, (corners, sizes))

    def search(
        self, point: np.ndarray, max_overlap: int, threshold: Fraction
    ) -> np.ndarray:
        """Return the indices of all points whose sets may meet the threshold, most likely first."""
        nodes, size = np.zeros(1, np.int64), point.sum()
        for corners, sizes in self._levels:
            nodes = (nodes[:, None] * FANOUT + np.arange(FANOUT)).ravel()
            nodes = nodes[nodes < len(corners)]
            bounds = np.minimum(
                np.minimum(corners[nodes], point).sum(axis=1), max_overlap
            )
            is_candidate = meets_jaccard_threshold(
                threshold, bounds, size, np.maximum(sizes[nodes], bounds)
            )
            nodes = nodes[is_candidate]
            bounds = bounds[is_candidate]
        return self._order[nodes[np.argsort(sizes[nodes] - 2 * bounds, kind="stable")]]


def _bulk_load_order(points: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return the indices in leaf order, recursively splitting along the widest dimension."""
    if len(indices) <= FANOUT:
        return indices
    widest_dim = np.ptp(points[indices], axis=0).argmax()
    indices = indices[np.argsort(points[indices, widest_dim], kind="stable")]
    capacity = FANOUT
    while capacity * FANOUT < len(indices):
        capacity *= FANOUT
    subtrees = np.split(indices, range(capacity, len(indices), capacity))
    return np.concatenate([_bulk_load_order(points, subtree) for subtree in subtrees])
