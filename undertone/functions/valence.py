"""Valence calculations that turn the features of each sentiment word into a sentence score."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass, fields

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    element_at,
    least,
    lit,
    signum,
    sqrt,
)

from undertone.functions.expressions import nested_literal, if_else, let
from undertone.functions.hits import DIRECTION_FLIP

# Fraction of a modifier's effect applied at a distance of one, two and three tokens.
MODIFIER_DECAY = (1.0, 0.95, 0.9)

# Punctuation emphasis: per "!" up to a cap; per "?" if there are at least two, with a flat amount above the cap.
PER_EXCLAMATION, MAX_EXCLAMATIONS = 0.292, 4
PER_QUESTION = 0.18
MAX_QUESTIONS = 3
MANY_QUESTIONS = 0.96

# Sums and means are compared at this many decimal places, so floating-point error never decides a sign or a tie.
DECIMALS = 9


@dataclass(frozen=True)
class Weights:
    """Tunable scoring parameters.

    Attributes:
        caps_boost: magnitude added to an uppercase word or modifier.
        modifier_step: how far a booster shifts a word's valence away from zero, or a dampener towards it.
        negation_factor: multiplier for a negated word.
        emphatic_factor: multiplier for a word after "never so" and similar phrases.
        before_contrast: multiplier for words before "but".
        after_contrast: multiplier for words after "but".
        modifier_gain: multiplier for the total effect of modifiers; 0 disables them.
        punctuation_gain: multiplier for the emphasis from "!" and "?"; 0 disables it.
        alpha: normalization constant; larger values make a sentence's score approach -1 or 1 more slowly.
    """

    caps_boost: float = 0.733
    modifier_step: float = 0.293
    negation_factor: float = -0.74
    emphatic_factor: float = 1.25
    before_contrast: float = 0.5
    after_contrast: float = 1.5
    modifier_gain: float = 1.0
    punctuation_gain: float = 1.0
    alpha: float = 15.0


DEFAULT_WEIGHTS = Weights()

# Weights are accessed by attribute, so a struct column with the same fields also works.
AnyWeights = Weights | Column


def weights_array(configs: Sequence[Weights]) -> Column:
    """Build an array literal of weight configurations, to score a text under all of them in one pass."""
    fields_ddl = ", ".join(f"{field.name}: double" for field in fields(Weights))
    return nested_literal(
        [asdict(weights) for weights in configs], f"array<struct<{fields_ddl}>>"
    )


def settled(value: Column | str) -> Column:
    """Round the value to remove floating-point noise before a comparison."""
    return F.round(value, DECIMALS)


def emphasized_valence(hit: Column, weights: AnyWeights) -> Column:
    """Return a hit's lexicon valence, adjusted for its own uppercase emphasis."""
    return hit.base + _caps_emphasis(hit.shouted, hit.base, weights)


def negation_factor(negation: Column, weights: AnyWeights) -> Column:
    """Return the multiplier for a cue's negation type, or 1 if it has none."""
    return if_else(
        negation.isNull(),
        1.0,
        if_else(
            negation == DIRECTION_FLIP, weights.negation_factor, weights.emphatic_factor
        ),
    )


def modified_valence(hit: Column, weights: AnyWeights) -> Column:
    """Apply a hit's cues to its valence, nearest first. Each cue uses the sign of the valence accumulated so far."""

    def apply_cue(valence: Column, cue: Column) -> Column:
        step = (
            if_else(valence < 0.0, -cue.direction, cue.direction)
            * weights.modifier_step
        )
        scale = (
            element_at(lit(list(MODIFIER_DECAY)), cue.distance) * weights.modifier_gain
        )
        shift = coalesce(
            (step + _caps_emphasis(cue.shouted, valence, weights)) * scale, lit(0.0)
        )
        return (valence + shift) * negation_factor(cue.negation, weights)

    return aggregate(hit.cues, emphasized_valence(hit, weights), apply_cue)


def contrast_weight(hit: Column, weights: AnyWeights) -> Column:
    """Return the multiplier for a hit before or after "but", or 1 if the sentence has no "but"."""
    return if_else(
        hit.clause == 0,
        1.0,
        if_else(hit.clause < 0, weights.before_contrast, weights.after_contrast),
    )


def hit_score(hit: Column, weights: AnyWeights) -> Column:
    """Return a hit's final contribution to the sentence's net valence."""
    return contrast_weight(hit, weights) * modified_valence(hit, weights)


def amplifier(n_exclamations: Column, n_questions: Column) -> Column:
    """Compute a sentence's emphasis from its exclamation and question mark counts."""
    question_boost = if_else(
        n_questions > MAX_QUESTIONS, MANY_QUESTIONS, n_questions * PER_QUESTION
    )
    return least(n_exclamations, lit(MAX_EXCLAMATIONS)) * PER_EXCLAMATION + if_else(
        n_questions > 1, question_boost, 0.0
    )


def net_valence(hits: Column, weights: AnyWeights) -> Column:
    """Sum the hit scores, rounding so that the result is exactly zero if they cancel out."""
    return aggregate(
        hits, lit(0.0), lambda total, hit: total + hit_score(hit, weights), settled
    )


def sentence_total(net: Column, emphasis: Column, weights: AnyWeights) -> Column:
    """Increase the magnitude of the net valence by the punctuation emphasis."""
    return net + signum(net) * emphasis * weights.punctuation_gain


def normalize(total: Column, weights: AnyWeights) -> Column:
    """Normalize a sentence total to [-1, 1]."""
    return let(total, lambda value: value / sqrt(value * value + weights.alpha))


def polarity_to_stars(polarity: Column) -> Column:
    """Rescale a polarity in [-1, 1] to a rating of 1 to 5 stars."""
    return polarity * 2 + 3


def _caps_emphasis(is_all_caps: Column, valence: Column, weights: AnyWeights) -> Column:
    return if_else(
        is_all_caps,
        if_else(valence > 0.0, weights.caps_boost, -weights.caps_boost),
        0.0,
    )
