"""Finds the sentiment words in a sentence and extracts their context features.

A *hit* is a struct holding the features of one lexicon match. It is independent of the scoring weights, so a corpus
can be parsed once and then scored under many configurations:

- ``pos`` and ``base``: the word's token index and its lexicon valence;
- ``shouted``: whether the word is uppercase in a sentence that is not all uppercase;
- ``clause``: -1 before the sentence's first "but", 1 after it, otherwise 0;
- ``cues``: those of the three preceding tokens that may affect it, nearest first. Each has a ``distance``, a modifier
  ``direction`` (or null), a ``shouted`` flag, and a ``negation`` type (or null).
"""

from __future__ import annotations

from collections import defaultdict
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_position,
    coalesce,
    exists,
    get,
    lit,
    lower,
    signum,
    struct,
    transform,
    when,
)

from undertone.functions.dictionaries import Dictionaries
from undertone.functions.expressions import Lookup, if_else, let, let_all
from undertone.functions.text import is_upper

CUE_DISTANCES = (1, 2, 3)

# Negation types: "not good" flips the valence, "never so good" intensifies it.
DIRECTION_FLIP = -1
DIRECTION_BOOST = 1

# Keywords hardcoded in the scoring rules, independent of the dictionaries.
CONTRAST_WORD = "but"
NEGATIVE_CLITIC = "n't"
_BUT, _SO, _NEVER, _WITHOUT, _DOUBT = range(5)
_KEYWORDS = {
    CONTRAST_WORD: _BUT,
    "so": _SO,
    "this": _SO,
    "never": _NEVER,
    "without": _WITHOUT,
    "doubt": _DOUBT,
}

_TOKEN_ROLE_SCHEMA = """struct<
    valence: double, direction: int, negator: boolean, caseless: boolean, keyword: int,
    modifier_spellings: array<string>
>"""


class _SentenceContext(NamedTuple):
    """Values computed once per sentence. ``but_place`` is the 1-based position of the first "but", or 0 if absent."""

    tokens: Column
    roles: Column
    but_place: Column
    has_lower_case: Column

    def role(self, pos: Column) -> Column:
        return get(self.roles, pos)

    def is_shouted(self, pos: Column) -> Column:
        return self.has_lower_case & is_upper(get(self.tokens, pos))


def has_lower_case(tokens: Column) -> Column:
    """Return whether any token is not uppercase. Uppercase only counts as emphasis in such sentences."""
    return exists(tokens, lambda token: ~is_upper(token))


def has_mixed_case(tokens: Column) -> Column:
    """Return whether some, but not all, tokens are uppercase."""
    return has_lower_case(tokens) & exists(tokens, is_upper)


def find_hits(tokens: Column, dictionaries: Dictionaries) -> Column:
    """Return a sentence's hits in order. ``tokens`` is evaluated repeatedly, so pass a column or a bound variable."""

    def build_hits(roles: Column, but_position: Column, has_lower: Column) -> Column:
        context = _SentenceContext(tokens, roles, but_position, has_lower)
        return array_compact(
            transform(roles, lambda role, pos: _hit_at(context, role, pos))
        )

    def extract_hits(roles: Column) -> Column:
        return let_all(
            [array_position(roles.keyword, _BUT), has_lower_case(tokens)],
            partial(build_hits, roles),
        )

    role_lookup = _build_role_lookup(dictionaries)
    return let(
        transform(tokens, lambda token: let(lower(token), role_lookup.get)),
        extract_hits,
    )


def _build_role_lookup(dictionaries: Dictionaries) -> Lookup:
    """Map each lowercase word to all of its scoring attributes, so that each token needs only one lookup."""
    attributes = {
        "valence": dictionaries.lexicon,
        "direction": dictionaries.modifiers,
        "negator": dict.fromkeys(
            [*sorted(dictionaries.negators), NEGATIVE_CLITIC], True
        ),
        "caseless": dict.fromkeys(sorted(dictionaries.caseless), True),
        "keyword": _KEYWORDS,
    }
    roles: dict[str, dict] = defaultdict(dict)
    for attribute, values in attributes.items():
        for word, value in values.items():
            roles[word][attribute] = value
    for spelling in dictionaries.modifiers:
        if spelling.lower() in dictionaries.lexicon:
            roles[spelling.lower()].setdefault("modifier_spellings", []).append(
                spelling
            )
    return Lookup(roles, _TOKEN_ROLE_SCHEMA)


def _hit_at(context: _SentenceContext, role: Column, pos: Column) -> Column:
    """Return the hit at ``pos``, or null if there is none."""
    clause = signum(pos + 1 - context.but_place).cast("int")
    follows_known_word = coalesce(
        *(context.role(pos - distance) for distance in CUE_DISTANCES)
    ).isNotNull()
    cues = array_compact(
        transform(
            lit(list(CUE_DISTANCES)), lambda distance: _cue_at(context, pos, distance)
        )
    )
    hit = struct(
        pos.alias("pos"),
        role.valence.alias("base"),
        (context.is_shouted(pos) & role.caseless.isNull()).alias("shouted"),
        if_else(context.but_place == 0, 0, clause).alias("clause"),
        if_else(follows_known_word, cues, array()).alias("cues"),
    )
    # A word in both the lexicon and the modifier list counts as a modifier only on a case-sensitive match.
    spellings = role.modifier_spellings
    is_modifier = spellings.isNotNull() & array_contains(
        spellings, get(context.tokens, pos)
    )
    return if_else(role.valence.isNotNull() & ~is_modifier, hit)


def _cue_at(context: _SentenceContext, pos: Column, distance: Column) -> Column:
    """Return the cue ``distance`` tokens before ``pos``, or null. A sentiment word is never a cue."""
    role = context.role(pos - distance)
    after_cue = context.role(pos - distance + 1).keyword
    before_hit = context.role(pos - 1).keyword
    is_never_so = (role.keyword == _NEVER) & (distance > 1) & (after_cue == _SO)
    # "So good" and "this good" are emphatic even without "never" if at least three tokens precede the hit.
    is_bare_so = (
        (distance == CUE_DISTANCES[-1]) & (pos >= distance) & before_hit.eqNullSafe(_SO)
    )
    is_without_doubt = (
        (role.keyword == _WITHOUT)
        & (distance > 1)
        & ((after_cue == _DOUBT) | (before_hit == _DOUBT))
    )
    negation = (
        when(is_never_so | is_bare_so, DIRECTION_BOOST)
        .when(is_without_doubt, None)
        .when(role.negator, DIRECTION_FLIP)
    )
    cue = struct(
        distance.alias("distance"),
        role.direction.alias("direction"),
        context.is_shouted(pos - distance).alias("shouted"),
        negation.alias("negation"),
    )
    return if_else((role.isNotNull() | is_bare_so) & role.valence.isNull(), cue)
