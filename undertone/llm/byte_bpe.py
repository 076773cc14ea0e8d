"""Detection of byte-level BPE tokenizer variants, and vectorized encoding of words with their merge rules."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from undertone.llm.merges import MergeTable
from undertone.llm.words import get_string_buffers, build_list_array

_LOWERCASE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
# Bytes that map to themselves in byte-level vocabularies. The rest map to consecutive code points starting at 256.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
# Latin, Greek and Cyrillic letters that are already normalized and lowercase to a single letter.
_PLAIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-įı-ſΑ-ΡΣ-ώЀ-џ]+$"
# The standard pre-tokenizer pattern for vocabularies with an end-of-word suffix. It never splits a run of letters.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


class ByteLevelBpe:
    """Encoder for already normalized and pre-tokenized words, built from the ``model`` section of a tokenizer JSON."""

    def __init__(self, model: dict):
        vocab = model["vocab"]
        suffix = model["end_of_word_suffix"] or ""
        self._merges = MergeTable(
            [
                (vocab[left], vocab[right], vocab[left + right])
                for left, right in model["merges"]
            ]
        )
        self._inner_ids = np.array(
            [vocab[char] for char in _build_byte_alphabet()], np.int32
        )
        self._final_ids = np.array(
            [vocab[char + suffix] for char in _build_byte_alphabet()], np.int32
        )

    def __call__(self, words: pa.StringArray) -> pa.ListArray:
        """Return the token ids for each word. Words must be non-empty."""
        data, offsets = get_string_buffers(words)
        symbols = self._inner_ids[data]
        last_indices = offsets[1:] - 1
        symbols[last_indices] = self._final_ids[data[last_indices]]
        return self._merges.merge(build_list_array(symbols, np.diff(offsets)))


def plain_word_mask(words: pa.StringArray) -> np.ndarray:
    """Return a boolean mask of plain words: a single run of common letters with an optional leading space."""
    return pc.match_substring_regex(words, _PLAIN_WORD_PATTERN).to_numpy(
        zero_copy_only=False
    )


def normalize_plain_words(words: pa.StringArray) -> pa.StringArray:
    """Lowercase plain words and strip the leading space, as tokenizers with an end-of-word suffix do."""
    return pc.utf8_lower(pc.ascii_ltrim(words, " "))


def preserves_plain_words(settings: dict) -> bool:
    """Return whether the tokenizer passes every plain word to the BPE model without splitting it."""
    if any(token["content"].strip().isalpha() for token in settings["added_tokens"]):
        return False
    if uses_end_of_word_suffix(settings):
        return settings["pre_tokenizer"]["pretokenizers"][0]["pattern"] == {
            "Regex": _WORD_PATTERN
        }
    return _keeps_leading_spaces(settings)


def uses_end_of_word_suffix(settings: dict) -> bool:
    """Return whether the tokenizer lowercases, keeps only pattern matches, and adds an end-of-word suffix to each."""
    pre_tokenizers = (settings["pre_tokenizer"] or {}).get("pretokenizers", [])
    return (
        _is_byte_level_bpe(settings)
        and bool(settings["model"]["end_of_word_suffix"])
        and settings["normalizer"]
        == {"type": "Sequence", "normalizers": _LOWERCASE_NORMALIZERS}
        and len(pre_tokenizers) == 2
        and _matches_settings(
            pre_tokenizers[0], type="Split", behavior="Removed", invert=True
        )
        and _matches_settings(
            pre_tokenizers[1], type="ByteLevel", add_prefix_space=False, use_regex=False
        )
    )


def _keeps_leading_spaces(settings: dict) -> bool:
    """Return whether the tokenizer skips normalization and encodes each word together with its leading space."""
    return (
        _is_byte_level_bpe(settings)
        and settings["normalizer"] is None
        and _matches_settings(
            settings["pre_tokenizer"] or {},
            type="ByteLevel",
            add_prefix_space=False,
            use_regex=True,
        )
    )


def _is_byte_level_bpe(settings: dict) -> bool:
    model = settings["model"]
    exact_match_flags = dict.fromkeys(
        ("single_word", "lstrip", "rstrip", "normalized"), False
    )
    suffixes = {"", model.get("end_of_word_suffix") or ""}
    return (
        _matches_settings(
            model,
            type="BPE",
            dropout=None,
            continuing_subword_prefix=None,
            ignore_merges=False,
        )
        and all(
            char + suffix in model["vocab"]
            for char in _build_byte_alphabet()
            for suffix in suffixes
        )
        and all(
            _matches_settings(token, **exact_match_flags)
            for token in settings["added_tokens"]
        )
    )


def _build_byte_alphabet() -> list[str]:
    extra_code_points = iter(range(256, 512))
    return [
        chr(byte if byte in _PRINTABLE_BYTES else next(extra_code_points))
        for byte in range(256)
    ]


def _matches_settings(section: dict, **expected: object) -> bool:
    return all(section.get(name) == value for name, value in expected.items())
