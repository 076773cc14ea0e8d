"""Word-level operations on Arrow arrays. Words repeat across texts, so each distinct word is processed only once."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Common trailing punctuation and markup. Brackets and pipes are excluded because special tokens use them.
PUNCTUATION_MARKS = '.,;:!?")*#$%&'

_SPACE, _LINE_BREAK = b" \n"
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])
_IS_PUNCTUATION = bytes(chr(byte) in PUNCTUATION_MARKS for byte in range(256))
# Second-to-last bytes of the UTF-8 encodings of all non-ASCII whitespace characters.
_SPACE_PENULTIMATE_BYTES = (0x80, 0x81, 0x9A, 0xC2)
_CACHE_BYTES = 48 << 20


def get_string_buffers(strings: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the array's UTF-8 data and the string offsets into that view."""
    if not len(strings):
        return np.empty(0, np.uint8), np.zeros(1, np.int32)
    _, offsets_buffer, data_buffer = strings.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int32, len(strings) + 1, 4 * strings.offset
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_list_array(
    values: np.ndarray | pa.Array, lengths: np.ndarray
) -> pa.ListArray:
    """Group flat values into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), values
    )


def pack_token_ids(ids: pa.ListArray) -> pa.BinaryArray:
    """Pack each list of token IDs into a binary value of little-endian 32-bit integers."""
    offsets = ids.offsets.to_numpy()
    values = np.asarray(ids.flatten(), "<i4")
    return pa.Array.from_buffers(
        pa.binary(),
        len(ids),
        [None, *map(pa.py_buffer, (4 * (offsets - offsets[0]), values))],
    )


def unpack_token_ids(packed_ids: pa.BinaryArray) -> pa.ListArray:
    """Unpack the output of :func:`pack_token_ids` into lists of token IDs."""
    data, offsets = get_string_buffers(packed_ids)
    return pa.ListArray.from_arrays(offsets // 4, data.view("<i4"))


def concat_lists_by_group(lists: pa.ListArray, groups: pa.ListArray) -> pa.ListArray:
    """Concatenate the lists in each group. ``lists`` must have one entry per flattened element of ``groups``."""
    return pa.ListArray.from_arrays(lists.offsets.take(groups.offsets), lists.values)


def interleave(mask: np.ndarray, first: pa.Array, second: pa.Array) -> pa.Array:
    """Recombine a split array, taking the next item from ``first`` where ``mask`` is true, else from ``second``."""
    indices = np.where(mask, np.cumsum(mask), len(first) + np.cumsum(~mask)) - 1
    return pa.concat_arrays([first, second]).take(indices)


def split_words(texts: pa.Array, *, at_marks: bool = False) -> pa.ListArray:
    """Split each text before spaces known to follow non-whitespace. Concatenating the words restores the text.

    Args:
        at_marks: also split between a letter and a punctuation mark, and between a single newline and a letter. This
            reduces the number of distinct words.
    """
    data, offsets = get_string_buffers(texts.cast(pa.string()))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[_find_after_non_space(data, _SPACE)] = is_boundary[offsets] = True
    if at_marks:
        punctuation = np.flatnonzero(
            np.frombuffer(data.tobytes().translate(_IS_PUNCTUATION), bool)
        )
        newlines = _find_after_non_space(data[:-1], _LINE_BREAK)
        is_boundary[punctuation[_IS_LETTER[data[punctuation - 1]]]] = is_boundary[
            newlines[_IS_LETTER[data[newlines + 1]]] + 1
        ] = True
    word_offsets = np.flatnonzero(is_boundary).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
    )
    return build_list_array(words, np.diff(np.searchsorted(word_offsets, offsets)))


def _find_after_non_space(data: np.ndarray, byte: int) -> np.ndarray:
    indices = np.flatnonzero(data[2:] == byte) + 2
    previous = data[indices - 1]
    return indices[
        (previous > _SPACE)
        & ~((previous >= 0x80) & np.isin(data[indices - 2], _SPACE_PENULTIMATE_BYTES))
    ]


class WordCache:
    """Caches per-word results up to a byte limit, with least-frequently-used (LFU) eviction."""

    def __init__(
        self, compute: Callable[[list[str]], pa.Array], max_bytes: int = _CACHE_BYTES
    ):
        self._compute = compute
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.string())
        self._values = compute([])
        self._uses = np.empty(0, np.int32)

    def __call__(self, words: pa.StringArray) -> pa.Array:
        """Return the value for each word, computing only the cache misses."""
        encoded = words.dictionary_encode()
        dict_indices = (
            pc.index_in(self._words, encoded.dictionary).fill_null(-1).to_numpy()
        )
        hit_indices = np.flatnonzero(dict_indices >= 0)
        cache_indices = np.full(len(encoded.dictionary), -1)
        cache_indices[dict_indices[hit_indices]] = hit_indices
        new_words = encoded.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))

        values = pa.concat_arrays([self._values, self._compute(new_words.to_pylist())])
        use_counts = np.concatenate(
            [self._uses + (dict_indices >= 0), np.ones(len(new_words), np.int32)]
        )
        self._keep(pa.concat_arrays([self._words, new_words]), values, use_counts)
        return values.take(cache_indices).take(encoded.indices)

    def _keep(self, words: pa.Array, values: pa.Array, use_counts: np.ndarray) -> None:
        while (
            len(words)
            and words.nbytes + values.nbytes + use_counts.nbytes > self._max_bytes
        ):
            top_indices = np.sort(
                np.argsort(-use_counts, kind="stable")[: len(use_counts) * 3 // 4]
            )
            # Decay the counts so that words that are no longer frequent can be evicted.
            words = words.take(top_indices)
            values = values.take(top_indices)
            use_counts = (use_counts[top_indices] + 1) // 2
        self._words, self._values, self._uses = words, values, use_counts
