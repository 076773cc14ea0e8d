"""A hash table mapping short words to their token ids, with vectorized lookups."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from undertone.llm.words import pack_token_ids, unpack_token_ids, get_string_buffers

_SLOT_BITS = 21
_KEY_BYTES = 16
# Bit masks, indexed by word length, that select a word's bytes in the low and high halves of its key.
_LOW_BITS, _HIGH_BITS = (
    np.array(
        [
            (1 << 8 * min(max(length - offset, 0), 8)) - 1
            for length in range(_KEY_BYTES + 1)
        ],
        np.uint64,
    )
    for offset in (0, 8)
)
# 2 ** 64 divided by the golden ratio, for multiplicative hashing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class IdCache:
    """Cache of token ids for words under 16 bytes, cleared when it grows beyond ``max_words``.

    Each key packs the word itself and its length into two integers, so hash collisions never cause false hits. Each
    slot points to the word most recently stored in it. Longer words are computed once per call.
    """

    def __init__(
        self,
        compute: Callable[[pa.StringArray], pa.ListArray],
        max_words: int = 1 << 19,
    ):
        self._compute = compute
        self._max_words = max_words
        self._clear()

    def __call__(self, words: pa.StringArray) -> pa.ListArray:
        """Return the token ids for each word, computing them on a cache miss."""
        low, high, is_long = _keys(words)
        slots = (
            ((low * _HASH_MULTIPLIER + high) * _HASH_MULTIPLIER) >> 64 - _SLOT_BITS
        ).view(np.int64)
        entry_indices = self._places.take(slots).astype(np.int64)
        miss_indices = np.flatnonzero(
            (self._low.take(entry_indices) != low)
            | (self._high.take(entry_indices) != high)
            | is_long
        )

        misses = words.take(miss_indices).dictionary_encode()
        entry_indices[miss_indices] = len(self._ids) + misses.indices.to_numpy()
        unique_indices = np.empty(len(misses.dictionary), np.int64)
        unique_indices[misses.indices.to_numpy()] = miss_indices
        self._low, self._high = np.append(self._low, low[unique_indices]), np.append(
            self._high, high[unique_indices]
        )
        self._ids = pa.concat_arrays(
            [self._ids, pack_token_ids(self._compute(misses.dictionary))]
        )
        cacheable_indices = unique_indices[~is_long[unique_indices]]
        self._places[slots[cacheable_indices]] = entry_indices[cacheable_indices]

        ids = unpack_token_ids(self._ids.take(entry_indices))
        if (
            len(self._ids) > self._max_words
            or self._ids.nbytes > self._max_words * 4 * _KEY_BYTES
        ):
            self._clear()
        return ids

    def _clear(self) -> None:
        """Reset the cache so that every slot points to the empty-string entry."""
        self._places = np.zeros(1 << _SLOT_BITS, np.int32)
        self._low, self._high, self._ids = (
            np.zeros(1, np.uint64),
            np.zeros(1, np.uint64),
            pa.array([b""]),
        )


def _keys(words: pa.StringArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each word's low key (bytes 0-7), high key (bytes 8-14 and length), and whether it is too long to fit."""
    data, offsets = get_string_buffers(words)
    padded = np.append(data, np.zeros(_KEY_BYTES, np.uint8))
    sliding_view = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
    starts = offsets[:-1].astype(np.int64)
    lengths = np.minimum(np.diff(offsets), _KEY_BYTES, dtype=np.int64)
    low = sliding_view[starts] & _LOW_BITS.take(lengths)
    high = sliding_view[8:][starts] & _HIGH_BITS.take(lengths)
    return low, high | lengths.view(np.uint64) << 56, lengths == _KEY_BYTES
