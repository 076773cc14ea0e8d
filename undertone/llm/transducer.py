"""A minimal acyclic transducer from words to token ids (Mihov and Maurel, 2001), stored in a memory-mapped file.

Each token id is emitted on the earliest arc that determines it. Words with a common suffix then often have the same
remaining output, which lets them share states.

The file is an array of little-endian 32-bit integers: the number of arcs, the start state, the sorted arc keys
(``256 * state + byte``), the arcs' target states, their output offsets, and the token ids that those offsets index.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import chain, groupby

import numpy as np
import pyarrow as pa

from undertone.llm.words import (
    get_string_buffers,
    concat_lists_by_group,
    build_list_array,
)

MAX_WORD_BYTES = 64

# Sentinel arc label that terminates a word. This byte never occurs in valid UTF-8.
_END_OF_WORD = 0xFF
_FILE_DTYPE = np.dtype("<u4")

_TokenIds = tuple[int, ...]
_Arc = tuple[int, _TokenIds, int]


def compile_transducer(lexicon: Mapping[str, Sequence[int]]) -> bytes:
    """Compile a lexicon into a serialised transducer. Words must be at most ``MAX_WORD_BYTES`` bytes long."""
    states: dict[tuple[_Arc, ...], int] = {(): 0}

    def build_state(
        entries: list[tuple[bytes, _TokenIds]], depth: int, n_emitted: int
    ) -> int:
        """Get or create the unique state that accepts these words' suffixes and emits their remaining token ids."""
        arcs = []
        for label, group in groupby(entries, lambda entry: entry[0][depth]):
            branch = list(group)
            prefix = _common_prefix([ids for _, ids in branch])
            arcs.append(
                (
                    label,
                    prefix[n_emitted:],
                    (
                        0
                        if label == _END_OF_WORD
                        else build_state(branch, depth + 1, len(prefix))
                    ),
                )
            )
        return states.setdefault(tuple(arcs), len(states))

    start = build_state(
        sorted(
            (word.encode() + bytes([_END_OF_WORD]), tuple(ids))
            for word, ids in lexicon.items()
        ),
        0,
        0,
    )
    keys = [
        256 * state + label for arcs, state in states.items() for label, _, _ in arcs
    ]
    targets = [target for arcs in states for _, _, target in arcs]
    outputs = [output for arcs in states for _, output, _ in arcs]
    offsets = np.cumsum([0, *map(len, outputs)]).tolist()
    return np.array(
        [len(keys), start, *keys, *targets, *offsets, *chain.from_iterable(outputs)],
        _FILE_DTYPE,
    ).tobytes()


def _common_prefix(sequences: list[_TokenIds]) -> _TokenIds:
    prefix = min(sequences)
    max_sequence = max(sequences)
    while max_sequence[: len(prefix)] != prefix:
        prefix = prefix[:-1]
    return prefix


class Transducer:
    """A compiled lexicon. The file is memory-mapped, so all workers on a machine share its pages."""

    def __init__(self, path: str):
        data = np.asarray(np.memmap(path, _FILE_DTYPE, mode="r"))
        self.n_arcs, self._start = map(int, data[:2])
        section_ends = np.cumsum([self.n_arcs, self.n_arcs, self.n_arcs + 1])
        self._keys, self._targets, offsets, token_ids = np.split(data[2:], section_ends)
        self._outputs = pa.ListArray.from_arrays(
            offsets.view(np.int32), token_ids.view(np.int32)
        )

    def look_up(self, words: pa.StringArray) -> tuple[np.ndarray, pa.ListArray]:
        """Look up all words in one vectorised traversal. Return a mask of the words found, and their token ids."""
        data, offsets = get_string_buffers(words)
        labels = np.insert(data, offsets[1:], _END_OF_WORD)
        lengths = np.diff(offsets) + 1
        arc_indices = np.zeros(len(labels), np.int32)
        in_lexicon = np.zeros(len(words), bool)

        active = np.arange(len(words) if self.n_arcs else 0)
        positions = offsets[active] + active
        states = np.full(len(active), self._start, _FILE_DTYPE)
        while len(active):
            lookup_keys = 256 * states + labels[positions]
            arcs = np.searchsorted(self._keys[:-1], lookup_keys)
            has_arc = self._keys[arcs] == lookup_keys
            is_last = labels[positions] == _END_OF_WORD
            arc_indices[positions] = arcs
            in_lexicon[active[has_arc & is_last]] = True
            has_next = has_arc & ~is_last
            active = active[has_next]
            positions = positions[has_next] + 1
            states = self._targets[arcs[has_next]]

        paths = build_list_array(
            arc_indices[np.repeat(in_lexicon, lengths)], lengths[in_lexicon]
        )
        return in_lexicon, concat_lists_by_group(
            self._outputs.take(paths.values), paths
        )
