"""BPE merges (Sennrich, Haddow and Birch, 2016): merge the lowest-ranked pair first, taking the leftmost on ties."""

from __future__ import annotations

import heapq
from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from undertone.llm.words import interleave, build_list_array

# Vectorized merging is quadratic in word length, so longer words are merged individually using a heap.
_LONG_WORD_THRESHOLD = 64
# 2 ** 64 divided by the golden ratio, for multiplicative hashing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class MergeTable:
    """BPE merge rules in rank order, each a ``(left, right, result)`` tuple of token ids."""

    def __init__(self, rules: Sequence[tuple[int, int, int]]):
        self._rank_of = {
            left << 32 | right: rank for rank, (left, right, _) in enumerate(rules)
        }
        self._results = np.array([result for _, _, result in rules], np.int32)
        self._never = len(rules)
        entries = [
            *sorted(self._rank_of.items()),
            (np.iinfo(np.int64).max, self._never),
        ]
        self._pairs, self._ranks = (
            np.array(column, np.int64) for column in zip(*entries)
        )
        # Sparse hash table mapping each pair to its index. The few slots with collisions hold -1.
        self._slot_bits = len(entries).bit_length() + 4
        self._places, slots = np.zeros(1 << self._slot_bits, np.int32), self._slots_of(
            self._pairs
        )
        self._places[slots] = np.where(
            np.bincount(slots)[slots] > 1, -1, np.arange(len(slots))
        )

    def merge(self, words: pa.ListArray) -> pa.ListArray:
        """Apply merges to each word, a non-empty list of symbols, until no rule matches."""
        is_long = words.value_lengths().to_numpy() > _LONG_WORD_THRESHOLD
        long_words = pa.array(
            [self._merge_alone(word) for word in words.filter(is_long).to_pylist()],
            words.type,
        )
        return interleave(
            is_long, long_words, self._merge_in_step(words.filter(~is_long))
        )

    def _slots_of(self, pairs: np.ndarray) -> np.ndarray:
        return (
            (pairs.view(np.uint64) * _HASH_MULTIPLIER) >> 64 - self._slot_bits
        ).view(np.int64)

    def _ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left.astype(np.int64) << 32 | right
        indices = self._places.take(self._slots_of(pairs)).astype(np.int64)
        collisions = np.flatnonzero(indices < 0)
        indices[collisions] = np.searchsorted(self._pairs, pairs[collisions])
        return np.where(
            self._pairs.take(indices) == pairs, self._ranks.take(indices), self._never
        ).astype(np.int32)

    def _merge_in_step(self, words: pa.ListArray) -> pa.ListArray:
        """Merge words in vectorized passes, from longest to shortest.

        Each pass applies one merge to the longest unfinished words, which are then batched with the words one symbol
        shorter. The words in a pass form the columns of a matrix, each ending in a sentinel that matches no rule.
        """
        sizes = words.value_lengths().to_numpy()
        input_ids = np.insert(words.flatten().to_numpy(), np.cumsum(sizes), -1)
        input_ranks = self._ranks_of(input_ids, np.roll(input_ids, -1))
        starts = np.cumsum(sizes + 1) - sizes - 1
        merged = np.full_like(input_ids, -1)
        merged_sizes = np.zeros_like(sizes)
        max_size = sizes.max(initial=0)
        word_idx, (symbols, ranks) = np.empty(0, np.int64), np.empty(
            (2, max_size + 1, 0), np.int32
        )
        for size in range(max_size, 0, -1):
            positions = np.arange(size + 1)[:, None]
            new_word_idx = np.flatnonzero(sizes == size)
            word_idx = np.append(word_idx, new_word_idx)
            flat_idx = starts[new_word_idx] + positions
            symbols, ranks = np.hstack([symbols, input_ids.take(flat_idx)]), np.hstack(
                [ranks, input_ranks.take(flat_idx)]
            )
            min_ranks = ranks.min(axis=0)
            merge_pos = ranks.argmin(axis=0)
            done, active = np.flatnonzero(min_ranks == self._never), np.flatnonzero(
                min_ranks < self._never
            )
            merged[starts[word_idx[done]] + positions], merged_sizes[word_idx[done]] = (
                symbols.take(done, axis=1),
                size,
            )

            in_prefix = positions[:-1] < merge_pos
            symbols, ranks = (
                np.where(in_prefix, matrix[:-1], matrix[1:]).take(active, axis=1)
                for matrix in (symbols, ranks)
            )
            word_idx = word_idx[active]
            merge_pos = merge_pos[active]
            new_ids = self._results[min_ranks[active]]
            cols = np.arange(len(active))
            symbols[merge_pos, cols] = new_ids
            ranks[merge_pos - 1, cols] = self._ranks_of(
                symbols[merge_pos - 1, cols], new_ids
            )
            ranks[merge_pos, cols] = self._ranks_of(
                new_ids, symbols[merge_pos + 1, cols]
            )
        return build_list_array(merged[merged >= 0], merged_sizes)

    def _merge_alone(self, word: list[int]) -> list[int]:
        """Merge a single word using a linked list and a min-heap, skipping stale heap entries."""
        symbols = [*word, -1]
        prev_pos = list(range(-1, len(word)))
        next_pos = [*range(1, len(word) + 1), 0]

        def get_rank(pos: int) -> int:
            return self._rank_of.get(
                symbols[pos] << 32 | symbols[next_pos[pos]], self._never
            )

        heap = sorted((get_rank(pos), pos) for pos in range(len(word)))
        while heap[0][0] < self._never:
            rank, pos = heapq.heappop(heap)
            if rank == get_rank(pos):
                symbols[pos], symbols[next_pos[pos]] = int(self._results[rank]), -1
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                heapq.heappush(heap, (get_rank(pos), pos))
                heapq.heappush(heap, (get_rank(prev_pos[pos]), prev_pos[pos]))
        return [symbol for symbol in symbols if symbol >= 0]
