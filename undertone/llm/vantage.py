"""Vantage-point trees (Yianilos, 1993) over 64-bit fingerprints under Hamming distance.

Each node splits its points at their median distance from a vantage point. By the triangle inequality, two points'
distances to the vantage point differ by at most their distance from each other, so only points near the boundary can
have a neighbour on the other side.

Over all 64 bits, two thirds of the points lie within distance four of any boundary. However, a matching pair differs by
at most one bit in some block of bits, where the boundary margin holds half as many points. One tree is therefore built
per block. It splits on that block's distance while this still separates the points, then falls back to all 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np

_ALL_BITS = 2**64 - 1
# Brute-force comparison of this many pairs costs about as much as splitting them further.
_LEAF_PAIRS = 1 << 15
# Fall back to all bits when a block's best split leaves less than this fraction of the points on the smaller side.
_MIN_SPLIT_FRACTION = 1 / 8


class HammingConstraint(NamedTuple):
    """A bit mask and the maximum Hamming distance (``reach``) that a matching pair may have on those bits."""

    mask: int
    reach: int

    def distances(
        self, points: np.ndarray, others: np.ndarray | np.uint64
    ) -> np.ndarray:
        """Return the Hamming distances between unsigned fingerprints over the masked bits."""
        diff_bits = points ^ others
        return np.bitwise_count(
            diff_bits if self.mask == _ALL_BITS else diff_bits & self.mask
        ).view(np.int8)


class Split(NamedTuple):
    """An internal node of a vantage-point tree."""

    ruler: HammingConstraint
    vantage: np.uint64
    boundary: int

    def beyond(self, points: np.ndarray) -> np.ndarray:
        """Return each point's signed distance from the boundary; zero or less means inside."""
        return self.ruler.distances(points, self.vantage) - self.boundary


@dataclass(frozen=True)
class RadiusSearch:
    """A single-tree search for the pairs within ``radius`` that also satisfy the ``block`` constraint."""

    block: HammingConstraint
    radius: int

    @classmethod
    def covering(cls, radius: int) -> list[RadiusSearch]:
        """Return searches that together find all pairs within ``radius``.

        By the pigeonhole principle, violating every block's constraint takes at least ``radius + 1`` differing bits.
        """
        limits = [*[1] * (radius // 2), radius % 2]
        bounds = pairwise(64 * i // len(limits) for i in range(len(limits) + 1))
        return [
            cls(HammingConstraint((1 << high) - (1 << low), limit), radius)
            for (low, high), limit in zip(bounds, limits)
        ]

    @property
    def whole(self) -> HammingConstraint:
        return HammingConstraint(_ALL_BITS, self.radius)

    def split(self, points: np.ndarray) -> Split:
        """Pick a vantage point and return a node that splits the points as evenly as their distances to it allow."""
        vantage = points[len(points) // 2] if len(points) else np.uint64(0)
        for constraint in (self.block, self.whole):
            n_inside = np.cumsum(
                np.bincount(constraint.distances(points, vantage), minlength=1)
            )
            smaller_side_sizes = np.minimum(n_inside, len(points) - n_inside)
            if smaller_side_sizes.max() >= _MIN_SPLIT_FRACTION * len(points):
                break
        return Split(constraint, vantage, int(smaller_side_sizes.argmax()))

    def close_pairs(
        self, points: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield, per leaf, the index pairs between ``left`` and ``right`` whose points are within the radius.

        Both sets traverse the tree together, and it is built on the fly (Jacox and Samet, 2008). Each pair covered by
        this search is yielded once, even if both sets are the same array. The points within a set must be distinct.
        """
        stack = [(left, right)]
        while stack:
            larger, smaller = sorted(stack.pop(), key=len, reverse=True)
            if len(larger) * len(smaller) <= _LEAF_PAIRS:
                matches = np.flatnonzero(
                    self.whole.distances(points[smaller, None], points[larger])
                    <= self.radius
                )
                if len(matches):
                    pairs = np.stack(
                        [larger[matches % len(larger)], smaller[matches // len(larger)]]
                    )
                    yield pairs[:, pairs[0] < pairs[1]] if larger is smaller else pairs
                continue
            split = self.split(points[larger])
            inside, inner_margin, outer_margin, outside = _partition_by_boundary(
                points, larger, split
            )
            if larger is smaller:
                stack += [
                    (inside, inside),
                    (outside, outside),
                    (inner_margin, outer_margin),
                ]
            else:
                stack += zip(
                    (inside, outer_margin, inner_margin, outside),
                    _partition_by_boundary(points, smaller, split),
                )


def _partition_by_boundary(
    points: np.ndarray, indices: np.ndarray, split: Split
) -> list[np.ndarray]:
    """Return the indices inside the boundary, in its inner margin, in its outer margin, and outside it."""
    signed_dist = split.beyond(points[indices])
    margin = split.ruler.reach
    inside = signed_dist <= 0
    return [
        indices[mask]
        for mask in (
            inside,
            inside & (signed_dist > -margin),
            ~inside & (signed_dist <= margin),
            ~inside,
        )
    ]


@dataclass(frozen=True)
class ShardTree:
    """The top levels of a tree, with shards as leaves. Node ``i`` (1-based) has children ``2i`` and ``2i + 1``."""

    splits: dict[int, Split]

    @classmethod
    def fit(cls, search: RadiusSearch, sample: np.ndarray, depth: int) -> ShardTree:
        """Fit ``2 ** depth`` balanced shards to a sample. The sample affects only the balance, never the results."""
        splits, points_by_node = {}, {1: sample}
        for node in range(1, 1 << depth):
            points = points_by_node.pop(node)
            splits[node] = search.split(points)
            outside = splits[node].beyond(points) > 0
            points_by_node |= {
                2 * node: points[~outside],
                2 * node + 1: points[outside],
            }
        return cls(splits)

    def route(self, points: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each shard with its own points and the points replicated to it because they may have a neighbour there.

        Between any two shards, points are replicated in one direction only. The direction alternates to avoid skew.
        """
        primary_shards = np.empty(len(points), np.int64)
        for shard, indices in self._descend(points, overlapping=False):
            primary_shards[indices] = shard
        for shard, candidates in self._descend(points, overlapping=True):
            primary = primary_shards[candidates]
            is_replica = (primary != shard) & (
                (primary < shard) == ((primary + shard) % 2 == 0)
            )
            yield shard, points[candidates[primary == shard]], points[
                candidates[is_replica]
            ]

    def _descend(
        self, points: np.ndarray, *, overlapping: bool
    ) -> Iterator[tuple[int, np.ndarray]]:
        stack = [(1, np.arange(len(points)))]
        while stack:
            node, indices = stack.pop()
            if node not in self.splits:
                yield node - len(self.splits) - 1, indices
            elif len(indices):
                signed_dist = self.splits[node].beyond(points[indices])
                margin = overlapping * self.splits[node].ruler.reach
                stack += [
                    (2 * node, indices[signed_dist <= margin]),
                    (2 * node + 1, indices[signed_dist > -margin]),
                ]


class UnionFind:
    """Vectorised union-find that reduces any number of pairs to at most one edge per point."""

    def __init__(self, size: int):
        self._parents = np.arange(size)

    def join(self, pairs: np.ndarray) -> None:
        """Merge the sets of the two indices in each column of ``pairs``."""
        while pairs.size:
            roots = self._roots(pairs)
            pairs = roots[:, roots[0] != roots[1]]
            np.minimum.at(self._parents, pairs.max(axis=0), pairs.min(axis=0))

    def links(self) -> np.ndarray:
        """Return an array with the non-root indices in the first row and their roots in the second."""
        indices = np.arange(len(self._parents))
        roots = self._roots(indices)
        return np.stack([indices, roots])[:, indices != roots]

    def _roots(self, indices: np.ndarray) -> np.ndarray:
        parents = self._parents[indices]
        while not np.array_equal(parents, grandparents := self._parents[parents]):
            self._parents[indices] = parents = grandparents
        return parents
