"""Per-document text statistics, computed in a single SQL expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    concat_ws,
    get,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
)

from undertone.functions.expressions import array_sum, if_else, let, let_all

WINDOW_WORDS = 8

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOL_PATTERN = r"[#*$%&|<>]"
_NON_LETTER_PATTERN = r"[^\p{L}\p{M}\x20\x09-\x0D]"
# Spaces and lowercase or caseless letters. These make up most text and never count as symbols, capitals or non-letters.
_PLAIN_TEXT_PATTERN = r"[a-z\x20]+|\p{Ll}+|\p{Lo}+"


def text_statistics(text: Column) -> Column:
    """Return a struct of bigint counts for non-null text. Words are delimited by ASCII whitespace.

    - ``n_words``, ``n_distinct_words`` and ``word_chars`` (code points in words).
    - ``n_symbols`` (``#*$%&|<>``), ``n_capitals`` and ``n_non_letters`` (excluding whitespace).
    - ``n_lines`` (non-blank lines) and ``n_dup_lines`` (non-blank lines that duplicate an earlier line).
    - ``n_repeat_words`` (words covered by any eight-word window that occurs more than once).
    """

    def build_counts(special_chars: Column, words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(special_chars, lit(_SYMBOL_PATTERN)),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": if_else(
                size(words) > WINDOW_WORDS, _count_repeated_words(words), 0
            ),
            "n_distinct_words": size(array_distinct(words)),
            "n_capitals": regexp_count(special_chars, lit(r"\p{Lu}")),
            "n_non_letters": regexp_count(special_chars, lit(_NON_LETTER_PATTERN)),
            "n_lines": size(lines),
        }
        return struct(
            *(count.cast("bigint").alias(name) for name, count in counts.items())
        )

    def compute_statistics(full_text: Column) -> Column:
        all_words = regexp_extract_all(full_text, lit(_WORD_PATTERN), 0)
        all_lines = F.filter(
            split(full_text, "\n"), lambda line: line.rlike(_WORD_PATTERN)
        )
        return let_all(
            [regexp_replace(full_text, _PLAIN_TEXT_PATTERN, ""), all_words, all_lines],
            build_counts,
        )

    return let(text, compute_statistics)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated windows.

    A hash prefilter eliminates nearly all windows and short-circuits most texts. The rest are compared by exact text.
    """

    def key_by_text(start: Column) -> Column:
        return _keyed_window(
            concat_ws(" ", F.slice(words, start + 1, WINDOW_WORDS)), start
        )

    def count_covered_words(starts: Column) -> Column:
        gaps = transform(
            starts,
            lambda start, i: least(get(starts, i + 1) - start, lit(WINDOW_WORDS)),
        )
        return array_sum(gaps, 0)

    def count_from_hashes(hashes: Column) -> Column:
        candidates = _duplicate_window_starts(transform(hashes, _keyed_window))
        repeated = sort_array(
            _duplicate_window_starts(transform(candidates, key_by_text))
        )
        return if_else(
            size(array_distinct(hashes)) == size(hashes),
            0,
            let(repeated, count_covered_words),
        )

    return let(_window_hashes(words), count_from_hashes)


def _window_hashes(words: Column) -> Column:
    """Hash each sliding window by combining hashes pairwise, doubling the width until it spans the window."""

    def hash_pairs(halves: Column, width: int) -> Column:
        return let(
            halves,
            lambda parts: transform(
                parts, lambda part, i: xxhash64(part, get(parts, i + width))
            ),
        )

    hashes = words
    for level in range(WINDOW_WORDS.bit_length() - 1):
        hashes = hash_pairs(hashes, 1 << level)
    return F.slice(hashes, 1, size(words) - WINDOW_WORDS + 1)


def _keyed_window(key: Column, start: Column) -> Column:
    return struct(key.alias("key"), start.alias("start"))


def _duplicate_window_starts(windows: Column) -> Column:
    """Return the start offsets of windows with duplicate keys. Sorting makes duplicates adjacent."""

    def find_duplicate_starts(ordered: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            return (window.key == get(ordered, i - 1).key) | (
                window.key == get(ordered, i + 1).key
            )

        return F.filter(ordered, is_duplicate).start

    return let(sort_array(windows), find_duplicate_starts)
