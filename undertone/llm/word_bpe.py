"""A BPE tokenizer, loaded from JSON, that lowercases text, drops whitespace and uses end-of-word suffixes."""

from __future__ import annotations

import json
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

from undertone.llm.byte_bpe import (
    ByteLevelBpe,
    plain_word_mask,
    preserves_plain_words,
    normalize_plain_words,
    uses_end_of_word_suffix,
)
from undertone.llm.encoding import ID_LIST_TYPE
from undertone.llm.words import (
    PUNCTUATION_MARKS,
    interleave,
    build_list_array,
    split_words,
)

# Latin letters and common punctuation are already normalized, with the same case and category in all Unicode versions.
_NON_LATIN_PATTERN = regex.compile(r"[^\x00-ɏ‐-‧]")


class WordBpeTokenizer:
    """BPE tokenizer whose pre-tokenization, merging and decoding match the ``tokenizers`` library.

    Raises:
        ValueError: if the file describes an unsupported tokenizer type.
    """

    def __init__(self, path: str | Path):
        self._library = Tokenizer.from_file(str(path))
        config = json.loads(self._library.to_str())
        if not uses_end_of_word_suffix(config) or config["decoder"]:
            raise ValueError(
                f"{path} is not a lower-casing byte-level BPE with word ends"
            )
        model = config["model"]
        vocab = config["model"]["vocab"]
        self._word = regex.compile(
            config["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        )
        self._splitter = self._library.pre_tokenizer[0]
        self._merge_bytes = ByteLevelBpe(model)

        special_vocab = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        special_pattern = "|".join(
            map(regex.escape, sorted(special_vocab, key=len, reverse=True))
        )
        self._special = regex.compile(f"({special_pattern or '(?!)'})")
        self._special_tokens = pa.array(list(special_vocab), pa.string())
        self._special_ids = pa.array(
            [[token_id] for token_id in special_vocab.values()], ID_LIST_TYPE
        )
        id_to_token = {
            token_id: token for token, token_id in (vocab | special_vocab).items()
        }
        self._tokens = pa.array(
            [id_to_token[token_id] for token_id in range(len(id_to_token))], pa.string()
        )
        self._may_cut = preserves_plain_words(config) and set(
            f" \n{PUNCTUATION_MARKS}"
        ).isdisjoint("".join(special_vocab))

    def fragments(self, texts: pa.StringArray) -> pa.ListArray:
        """Split texts at safe word boundaries. Fragments repeat, leaving few distinct inputs for :meth:`words_of`."""
        return (
            split_words(texts, at_marks=True)
            if self._may_cut
            else build_list_array(texts, np.ones(len(texts), int))
        )

    def words_of(self, fragments: pa.StringArray) -> pa.ListArray:
        """Pre-tokenize each fragment; the batch equivalent of :meth:`words`."""
        is_plain = plain_word_mask(fragments) & self._may_cut
        plain_words = normalize_plain_words(fragments.filter(is_plain))
        other_words = pa.array(
            map(self.words, fragments.filter(~is_plain).to_pylist()),
            pa.list_(pa.string()),
        )
        return interleave(
            is_plain,
            build_list_array(plain_words, np.ones(len(plain_words), int)),
            other_words,
        )

    def words(self, text: str) -> list[str]:
        """Pre-tokenize text into normalized words, digits, punctuation runs and special tokens, to merge separately."""
        pre_tokens = []
        for index, part in enumerate(self._special.split(text)):
            if index % 2:
                pre_tokens.append(part)
            elif _NON_LATIN_PATTERN.search(part):
                # Python's Unicode tables differ from the library's for some rare characters.
                normalized = self._library.normalizer.normalize_str(part)
                pre_tokens += [
                    word for word, _ in self._splitter.pre_tokenize_str(normalized)
                ]
            else:
                pre_tokens += self._word.findall(part.lower())
        return pre_tokens

    def merge(self, words: pa.StringArray) -> pa.ListArray:
        """Encode each pre-token from :meth:`words` as token IDs, applying only the merge rules."""
        special_indices = pc.index_in(words, self._special_tokens)
        is_special = special_indices.is_valid().to_numpy(zero_copy_only=False)
        merged_ids = self._merge_bytes(words.filter(~is_special))
        return interleave(
            is_special, self._special_ids.take(special_indices.drop_null()), merged_ids
        )

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        """Decode each ID list to space-separated tokens, keeping special tokens and skipping null or unknown IDs."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        in_vocab = (flat_ids >= 0) & (flat_ids < len(self._tokens))
        row_indices = np.repeat(
            np.arange(len(ids), dtype=np.int32),
            ids.value_lengths().fill_null(0).to_numpy(),
        )
        tokens = build_list_array(
            self._tokens.take(flat_ids[in_vocab]),
            np.bincount(row_indices[in_vocab], minlength=len(ids)),
        )
        return pc.binary_join(tokens, " ")
