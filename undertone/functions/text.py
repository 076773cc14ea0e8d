"""Text preprocessing for scoring: split sentences, mask emoticons, tokenize, expand slang, drop ignored punctuation.

Word boundaries use ``\\w`` lookarounds because the meaning of ``\\b`` differs between Java versions.
Repeated groups are possessive, since Java matches greedy ones recursively and a long text would overflow the stack.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence, Set

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    btrim,
    coalesce,
    concat,
    concat_ws,
    exists,
    flatten,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    when,
)

from undertone.functions.dictionaries import Dictionaries, build_word_lookup
from undertone.functions.expressions import Lookup, array_count, if_else, let

# This control character is stripped from all input, so it is safe to use as the sentence delimiter.
IGNORED_CHARACTER = _CUT = "\x1f"
_WHITESPACE = " \t\n\x0b\f\r" + _CUT

# A period ends a sentence only if it follows a non-period character that the previous match did not consume.
_SENTENCE_END_PATTERN = r"""([.!?](?<!\G\.|\.\.)["')\]]*)\s+"""
_ABBREVIATION_SPLIT_PATTERN = r"\x1f(?<=(?<!\w)(?:Mr|Mrs|Ms|Dr|St|vs|e\.g|i\.e)\.\x1f)"

# Matches the "n't" in "isn't" and the "not" in "cannot". A letter may take two UTF-16 code units, hence the {1,2}.
_ATTACHED_NEGATION_PATTERN = (
    r"(?i)n(?:'t(?<=\pL{1,2}n't)(?!\w)|ot(?<=(?<!\w)cannot)(?=(?:n't)?(?!\w)))"
)

# Alternatives are tried in order; any unmatched character becomes its own token.
_MULTI_CHAR_TOKEN_PATTERN = "|".join(
    [
        r"(?i:n't|'(?:s|m|d|re|ve|ll))(?!\w)",  # clitics
        r"\d+(?:[.,:]\d+)++",  # prices and times
        r"[\pL\pN]+(?:[-/][\pL\pN]+)*+",  # words, including compounds with hyphens or slashes
        r"[!?]+",
        r"\.{3,}",
    ]
)

# Punctuation that carries no sentiment and does not count towards a word's lookback window.
IGNORED_PUNCTUATION = ".,:;-_=^$%&/()|£+<>#§[]{}°*"


def has_sentence(text: Column) -> Column:
    """Return whether the text contains a non-whitespace character, or null for null input."""
    return text.rlike(r"[^\s\x1f]")


def text_state(text: Column) -> Column:
    """Classify the text as "null", "empty", "blank" or "ok"."""
    return (
        when(text.isNull(), "null")
        .when(text == "", "empty")
        .when(has_sentence(text), "ok")
        .otherwise("blank")
    )


def sentences(text: Column) -> Column:
    """Split a text into trimmed sentences, in order. Null or blank text yields an empty array."""
    delimited = regexp_replace(
        replace(text, lit(_CUT)), _SENTENCE_END_PATTERN, "$1" + _CUT
    )
    delimited = regexp_replace(delimited, _ABBREVIATION_SPLIT_PATTERN, " ")
    return when(
        has_sentence(text), split(btrim(delimited, lit(_WHITESPACE)), _CUT)
    ).otherwise(array())


def split_on_spaces(sentence: Column) -> Column:
    """Split a sentence on spaces. An emoticon is recognized only as an entire space-delimited token."""
    return split(sentence, " ")


def mask_emoticons(sentence: Column, dictionaries: Dictionaries) -> Column:
    """Replace each emoticon in the sentence with its placeholder."""
    masked = transform(
        split_on_spaces(sentence),
        lambda token: coalesce(dictionaries.placeholder_of.get(token), token),
    )
    # A single regex search is much cheaper than splitting the sentence, and most sentences have no emoticon.
    has_emoticon = concat(lit(" "), sentence).rlike(
        rf" {build_trie_regex(dictionaries.emoticons)}(?: |\z)"
    )
    return if_else(has_emoticon, concat_ws(" ", masked), sentence)


def count_emoticons(sentence: Column, dictionaries: Dictionaries) -> Column:
    """Count the emoticons that :func:`mask_emoticons` replaces."""
    return array_count(split_on_spaces(sentence), dictionaries.placeholder_of.has)


def count_character(text: Column, character: str) -> Column:
    """Count the occurrences of an ASCII character."""
    return octet_length(text) - octet_length(replace(text, lit(character)))


def tokenize(sentence: Column, skip: str = "") -> Column:
    """Tokenize Treebank-style: preserve case, split off clitics and punctuation, and omit punctuation in ``skip``."""
    detached = regexp_replace(sentence, _ATTACHED_NEGATION_PATTERN, " $0")
    return regexp_extract_all(
        detached, lit(rf"({_MULTI_CHAR_TOKEN_PATTERN}|[^\s{re.escape(skip)}]) *"), 1
    )


def expand_slang(tokens: Column, slang: Mapping[str, Sequence[str]]) -> Column:
    """Replace each slang abbreviation with its expansion, non-recursively."""
    slang_lookup = Lookup(slang, "array<string>")

    def expand_token(token: Column) -> Column:
        return coalesce(slang_lookup.get(token), array_repeat(token, 1))

    def expand_tokens(original: Column) -> Column:
        # Flattening is expensive and few sentences need it.
        return if_else(
            exists(original, slang_lookup.has),
            flatten(transform(original, expand_token)),
            original,
        )

    return let(tokens, expand_tokens)


def drop_ignored_punctuation(tokens: Column) -> Column:
    """Filter out the tokens listed in ``IGNORED_PUNCTUATION``."""
    return F.filter(tokens, lambda token: ~token.isin(*IGNORED_PUNCTUATION))


def scoring_tokens(masked: Column, dictionaries: Dictionaries) -> Column:
    """Tokenize and expand slang, skipping ignored punctuation up front. Equivalent to filtering it out afterwards."""
    ignored = set(IGNORED_PUNCTUATION)
    slang = {
        token: [word for word in words if word not in ignored]
        for token, words in dictionaries.slang.items()
    }
    return expand_slang(
        tokenize(masked, skip="".join(sorted(ignored - slang.keys()))), slang
    )


def tokenize_text_for_scoring(text: Column, dictionaries: Dictionaries) -> Column:
    """Return the scoring tokens of all sentences in a text as one flat array."""
    masked = transform(
        sentences(text), lambda sentence: mask_emoticons(sentence, dictionaries)
    )
    return scoring_tokens(concat_ws(" ", masked), dictionaries)


def lowercase_tokens(tokens: Column) -> Column:
    """Convert each token to lowercase."""
    return transform(tokens, lambda token: lower(token))


def is_upper(token: Column) -> Column:
    """Return whether all letters in the token are uppercase. Also true for tokens with no letters, like "!" or "5"."""
    # Fast path: most tokens start with a lowercase ASCII letter, which avoids the regex search.
    starts_lowercase = (token >= "a") & (token < "{")
    return ~(starts_lowercase | token.rlike(r"[\p{Ll}\p{Lt}\p{Lm}\p{Lo}]"))


def is_word(token: Column, excluding: Set[str] = frozenset()) -> Column:
    """Return whether the token is alphabetic and not in ``excluding``."""
    return ~build_word_lookup(excluding).has(token) & token.rlike(r"\A\pL+\z")


def build_trie_regex(strings: Iterable[str]) -> str:
    """Build a regex that matches any of the strings, factoring out common prefixes for performance."""
    suffix_map = defaultdict(list)
    for string in sorted(strings):
        suffix_map[string[:1]].append(string[1:])
    if not suffix_map:
        return "(?!)"
    branches = "|".join(
        re.escape(prefix)
        + (build_trie_regex(suffixes) if len(suffixes) > 1 else re.escape(suffixes[0]))
        for prefix, suffixes in suffix_map.items()
    )
    lookahead = "" if "" in suffix_map else f"(?=[{re.escape(''.join(suffix_map))}])"
    return f"{lookahead}(?:{branches})"
