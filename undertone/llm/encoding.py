"""Encode text with the ``tokenizers`` library, for the operators that pack and store token ids."""

from __future__ import annotations

import json
import os
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from undertone.llm.byte_bpe import (
    ByteLevelBpe,
    plain_word_mask,
    preserves_plain_words,
    normalize_plain_words,
    uses_end_of_word_suffix,
)
from undertone.llm.id_cache import IdCache
from undertone.llm.words import (
    PUNCTUATION_MARKS,
    WordCache,
    interleave,
    concat_lists_by_group,
    build_list_array,
    split_words,
)
from undertone.llm.workers import distribute_file

ID_LIST_TYPE = pa.list_(pa.int32())

_TEXTS_PER_CALL = 4096
# Covers every kind of word boundary, to check whether splitting there changes a tokenizer's output.
_PROBE_TEXT = "One of the  two: it's 12 345, isn't it?\n\n New York \t(été), i.e. a.m.\nAnd so\non; yes!No a*b#c$d%e&f\" "


def resolve_tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path of a tokenizer file in ``directory``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name)


@dataclass(frozen=True)
class DocumentEncoder:
    """Encodes whole texts on executors, without special tokens, truncation or padding, and appends ``end_id``."""

    file_name: str
    end_id: int

    @classmethod
    def load(
        cls, spark: SparkSession, path: str | Path, end_id: int
    ) -> DocumentEncoder:
        """Distribute a tokenizer JSON file to the executors and return an encoder for it."""
        return cls(distribute_file(spark, Path(path).read_bytes()), end_id)

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        ids = _load_worker_tokenizer(self.file_name).encode(texts)
        lengths = ids.value_lengths().to_numpy()
        return build_list_array(
            np.insert(ids.flatten().to_numpy(), np.cumsum(lengths), self.end_id),
            lengths + 1,
        )


class CachingTokenizer:
    """Tokenizer wrapper that caches token ids per word, or encodes whole texts if tokenization spans word boundaries.

    Most cache misses are plain runs of letters. For the two common byte-level BPE variants these only need BPE merges,
    which are several times faster vectorized than with one library call per word.
    """

    def __init__(self, tokenizer: Tokenizer):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        settings = json.loads(tokenizer.to_str())
        if preserves_plain_words(settings):
            self._merge_bytes = ByteLevelBpe(settings["model"])
            self._lower_cases = uses_end_of_word_suffix(settings)
            self._cache = IdCache(self._encode_new)
        else:
            self._cache = WordCache(self._encode_each)
        self.works_by_word = self._keeps_words_apart()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids for each text."""
        return (
            self._encode_by_word(texts)
            if self.works_by_word
            else self._encode_each(texts.to_pylist())
        )

    def _encode_by_word(self, texts: pa.Array) -> pa.ListArray:
        words = split_words(texts, at_marks=True)
        return concat_lists_by_group(self._cache(words.values), words)

    def _encode_new(self, words: pa.StringArray) -> pa.ListArray:
        is_plain = plain_word_mask(words)
        plain_words = words.filter(is_plain)
        plain_ids = self._merge_bytes(
            normalize_plain_words(plain_words) if self._lower_cases else plain_words
        )
        return interleave(
            is_plain, plain_ids, self._encode_each(words.filter(~is_plain).to_pylist())
        )

    def _encode_each(self, texts: list[str]) -> pa.ListArray:
        chunks = [pa.array([], ID_LIST_TYPE)]
        for start in range(0, len(texts), _TEXTS_PER_CALL):
            encodings = self._tokenizer.encode_batch_fast(
                texts[start : start + _TEXTS_PER_CALL], add_special_tokens=False
            )
            chunks.append(
                pa.array([encoding.ids for encoding in encodings], ID_LIST_TYPE)
            )
        return pa.concat_arrays(chunks)

    def _keeps_words_apart(self) -> bool:
        pre_tokenizer = self._tokenizer.pre_tokenizer
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        return (
            pre_tokenizer is not None
            and len(pre_tokenizer.pre_tokenize_str("two words")) > 1
            and not any(
                set(token.content) & set(f" \n{PUNCTUATION_MARKS}")
                or token.lstrip
                or token.rstrip
                for token in added_tokens
            )
            and self._encode_by_word(pa.array([_PROBE_TEXT]))
            == self._encode_each([_PROBE_TEXT])
        )


@lru_cache(maxsize=1)
def _load_worker_tokenizer(file_name: str) -> CachingTokenizer:
    # Spark allocates one core per task, so the library should not start a thread for every core on the machine.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return CachingTokenizer(Tokenizer.from_file(SparkFiles.get(file_name)))
