"""Top-k inner product search on one shard with the no-random-access (NRA) algorithm (Fagin, Lotem and Naor, 2001).

Each dimension has a list of the vectors sorted by that component. The lists are scanned from both ends, since query
weights may be positive or negative. An unseen component lies between the two scan positions, which gives every vector
a lower and an upper bound on its score. A query terminates once no vector outside its top k has an upper bound that
reaches the k-th best lower bound.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Each scan round shrinks the unread part of the lists by this factor before the bounds are checked again.
_UNREAD_SHRINK_FACTOR = 3


class TopKResult(NamedTuple):
    """A query's index, its top rows and their scores, and the scan depth reached from each end of the lists."""

    query: int
    rows: np.ndarray
    scores: np.ndarray
    depth: int


class SortedListIndex:
    """Index over a shard of integer vectors. Vectors must be sorted by id, since row order breaks ties."""

    def __init__(self, vectors: np.ndarray):
        self._vectors = vectors
        self._owners = np.argsort(vectors, axis=0, kind="stable")
        self._values = np.take_along_axis(vectors, self._owners, axis=0)
        self._depths = [0]
        # The scan round in which each component was read. All queries share one scan.
        self._met_at = np.full(vectors.shape, np.iinfo(np.int8).max, np.int8)

    def top(
        self, queries: np.ndarray, allowed: np.ndarray, k: int
    ) -> Iterator[TopKResult]:
        """Yield each query's top-k result as soon as it is final.

        Args:
            allowed: boolean mask of shape ``(n_queries, n_rows)`` marking the rows that each query may return.
        """
        queries = queries.astype(float if self._fits_double(queries) else object)
        pending = np.arange(len(queries))
        rows = np.arange(len(self._vectors))
        candidates = allowed
        scan_round = 0
        while len(pending):
            scan_round += 1
            lower, upper = self._bounds(queries[pending], rows, scan_round)
            if len(rows) > k:
                kth_best = np.partition(
                    np.where(candidates, lower, -np.inf), -k, axis=1
                )[:, -k]
                candidates = candidates & (upper >= kth_best[:, None])
            # Once the lists are exhausted, any candidates beyond the top k are ties.
            is_done = (candidates.sum(axis=1) <= k) | (
                2 * self._depths[scan_round] >= len(self._vectors)
            )
            for query_id, mask in zip(pending[is_done], candidates[is_done]):
                yield TopKResult(
                    query_id,
                    *self._resolve(queries[query_id], rows[mask], k),
                    self._depths[scan_round],
                )
            pending = pending[~is_done]
            candidates = candidates[~is_done]
            is_needed = candidates.any(axis=0)
            if not is_needed.all():
                rows = rows[is_needed]
                candidates = candidates[:, is_needed]

    def _fits_double(self, queries: np.ndarray) -> bool:
        """Check whether all bounds are exact in float64, which multiplies much faster than Python integers."""
        max_abs = np.abs(self._values[[0, -1]]).max(axis=0).astype(float)
        return bool((np.abs(queries) @ max_abs < 2**50).all())

    def _read_on(self) -> None:
        size = len(self._vectors)
        prev_depth = self._depths[-1]
        depth = (size + 1 - (size - 2 * prev_depth) // _UNREAD_SHRINK_FACTOR) // 2
        for row_indices in (
            self._owners[prev_depth:depth],
            self._owners[size - depth : size - prev_depth],
        ):
            np.put_along_axis(self._met_at, row_indices, len(self._depths), axis=0)
        self._depths.append(depth)

    def _bounds(
        self, queries: np.ndarray, rows: np.ndarray, scan_round: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the lower and upper score bounds, both doubled, using only entries read up to ``scan_round``."""
        if scan_round == len(self._depths):
            self._read_on()
        low, high = np.sort(
            self._values[[self._depths[scan_round] - 1, -self._depths[scan_round]]],
            axis=0,
        )
        unread = self._met_at[rows] > scan_round
        midpoint = (
            queries
            @ np.where(unread, low + high, 2 * self._vectors[rows])
            .astype(queries.dtype)
            .T
        )
        margin = (np.abs(queries) * (high - low)) @ unread.astype(queries.dtype).T
        return midpoint - margin, midpoint + margin

    def _resolve(
        self, query: np.ndarray, candidate_rows: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        exact_scores = self._vectors[candidate_rows].astype(query.dtype) @ query
        scores = np.clip(exact_scores, -(2**63 - 1), 2**63 - 1).astype(np.int64)
        top_indices = np.argsort(-scores, kind="stable")[:k]
        return candidate_rows[top_indices], scores[top_indices]
