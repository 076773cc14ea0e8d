"""Exposes the scoring stages as DataFrames with one row per sentiment word. No stage requires a shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    get,
    inline,
    lit,
    nullif,
    struct,
    transform,
)

from undertone.functions import text, valence
from undertone.functions.dictionaries import Dictionaries
from undertone.functions.expressions import array_count
from undertone.functions.hits import CONTRAST_WORD, CUE_DISTANCES, has_mixed_case
from undertone.functions.valence import DEFAULT_WEIGHTS, Weights
from undertone.operators.sentences import with_sentiment_hits


def sentiment_words(prepared: DataFrame, dictionaries: Dictionaries) -> DataFrame:
    """Explode prepared sentences into one row per lexicon match.

    Adds the word's ``pos``, ``token``, ``previous_token`` and lexicon valence ``base``; the sentence's mixed-case flag
    ``cap_diff`` and ``but_pos``; and the ``hit`` struct that the operators below take as input.
    """
    tokens = col("tokens")
    but_position = array_position(text.lowercase_tokens(tokens), CONTRAST_WORD).cast(
        "int"
    )
    sentences = with_sentiment_hits(prepared, dictionaries).withColumns(
        {"cap_diff": has_mixed_case(tokens), "but_pos": but_position}
    )
    words = transform(
        "hits",
        lambda hit: struct(
            hit.pos.alias("pos"),
            get(tokens, hit.pos).alias("token"),
            get(tokens, hit.pos - 1).alias("previous_token"),
            hit.base.alias("base"),
            hit.alias("hit"),
        ),
    )
    exploded = sentences.select("*", inline(words)).drop(
        "sentence", "masked", "tokens", "hits"
    )
    return exploded.withColumn("but_pos", nullif("but_pos", lit(0)) - 1)


def apply_caps_emphasis(
    words: DataFrame, weights: Weights = DEFAULT_WEIGHTS
) -> DataFrame:
    """Set ``valence`` to the lexicon valence adjusted for all-caps emphasis."""
    return words.withColumn("valence", valence.emphasized_valence(col("hit"), weights))


def with_negation_factors(
    words: DataFrame, weights: Weights = DEFAULT_WEIGHTS
) -> DataFrame:
    """Add ``factor_1`` to ``factor_3``: how the token that many positions earlier negates or intensifies the word."""

    def get_factor(distance: int) -> Column:
        cue = get(F.filter("hit.cues", lambda x: x.distance == distance), 0)
        return valence.negation_factor(cue.negation, weights)

    return words.withColumns(
        {f"factor_{distance}": get_factor(distance) for distance in CUE_DISTANCES}
    )


def apply_degree_modifiers(
    words: DataFrame, weights: Weights = DEFAULT_WEIGHTS
) -> DataFrame:
    """Set ``valence`` after applying all-caps emphasis, degree modifiers and negation, and add ``n_modifiers``."""
    return words.withColumns(
        {
            "n_modifiers": array_count(
                col("hit.cues"), lambda cue: cue.direction.isNotNull()
            ),
            "valence": valence.modified_valence(col("hit"), weights),
        }
    )


def apply_contrast_shift(
    words: DataFrame, weights: Weights = DEFAULT_WEIGHTS
) -> DataFrame:
    """Add the word's contrast ``weight``, based on its position relative to "but", and its final ``score``."""
    hit = col("hit")
    return words.withColumns(
        {
            "weight": valence.contrast_weight(hit, weights),
            "score": valence.hit_score(hit, weights),
        }
    )
