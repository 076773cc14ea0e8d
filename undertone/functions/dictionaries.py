"""The five dictionaries used for sentiment scoring, and their lookup expressions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence, Set
from dataclasses import dataclass, field, replace
from functools import cached_property

from undertone.functions.expressions import Lookup

PLACEHOLDER_PREFIX = "EMOTICON"


@dataclass(frozen=True)
class Dictionaries:
    """Vocabulary for sentiment scoring. Tokens are used as is, without trimming or lowercasing.

    Attributes:
        lexicon: valence of each sentiment word, usually between -4 and 4.
        emoticons: valence of each emoticon.
        modifiers: 1 for a booster such as "very", -1 for a dampener such as "slightly".
        slang: expansion of each abbreviation.
        negators: words that invert the sentiment of the words that follow.
        caseless: lexicon words exempt from capitalization emphasis.
    """

    lexicon: Mapping[str, float]
    emoticons: Mapping[str, float] = field(default_factory=dict)
    modifiers: Mapping[str, int] = field(default_factory=dict)
    slang: Mapping[str, Sequence[str]] = field(default_factory=dict)
    negators: Set[str] = frozenset()
    caseless: Set[str] = frozenset()

    def __hash__(self) -> int:
        return hash(frozenset(self.lexicon.items()))

    @cached_property
    def placeholders(self) -> dict[str, str]:
        """Mapping from each emoticon to a placeholder that the tokenizer will not split."""
        return {
            token: f"{PLACEHOLDER_PREFIX}{index}"
            for index, token in enumerate(sorted(self.emoticons))
        }

    def with_patch(self, overrides: Mapping[str, float]) -> Dictionaries:
        """Return a copy with the given lexicon entries added or overwritten."""
        return replace(self, lexicon={**self.lexicon, **overrides})

    def with_scored_emoticons(self) -> Dictionaries:
        """Return a copy with emoticon placeholders added to the lexicon; by default they are neutral."""
        valences = {
            self.placeholders[token].lower(): valence
            for token, valence in self.emoticons.items()
        }
        return replace(self.with_patch(valences), caseless=frozenset(valences))

    def without_slang(self) -> Dictionaries:
        """Return a copy with slang expansion disabled."""
        return replace(self, slang={})

    @cached_property
    def placeholder_of(self) -> Lookup:
        """Emoticon-to-placeholder lookup for use in column expressions."""
        return Lookup(self.placeholders, "string")

    @cached_property
    def cue_words(self) -> frozenset[str]:
        """Modifiers and negators, which adjust the valence of sentiment words."""
        return frozenset({*self.modifiers, *self.negators})

    @cached_property
    def listed_words(self) -> frozenset[str]:
        """All lexicon words, modifiers and negators."""
        return self.cue_words.union(self.lexicon)


def build_word_lookup(words: Set[str]) -> Lookup:
    """Build a lookup for testing membership in ``words``."""
    return Lookup(dict.fromkeys(sorted(words), True), "boolean")
