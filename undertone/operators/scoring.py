"""Computes sentiment scores for texts and reviews.

Each row is scored independently with built-in expressions. No shuffle, state or key is needed, so these operators
preserve all other columns, are unaffected by key skew, and support both batch and streaming DataFrames.

The scoring expressions take about a second to build, so they are cached per set of dictionaries.
"""

from __future__ import annotations

from collections.abc import Mapping, Set
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    coalesce,
    col,
    concat,
    concat_ws,
    exists,
    flatten,
    get,
    greatest,
    least,
    lit,
    lower,
    size,
    struct,
    try_divide,
    when,
)

from undertone.functions import polarity, text
from undertone.functions.dictionaries import Dictionaries, build_word_lookup
from undertone.functions.expressions import array_count, array_sum, let
from undertone.functions.statistics import SCORE_TOLERANCE, clamp
from undertone.functions.valence import DEFAULT_WEIGHTS, Weights
from undertone.plans.reuse import with_computed_column, with_computed_fields

# Polarity differences at or below this threshold are treated as no change.
MIN_CHANGE = 1e-8


def is_scorable(title: str = "title", body: str = "reviewtext") -> Column:
    """Check whether a review can be scored: both its title and its body must contain a sentence."""
    return text.has_sentence(col(title)) & text.has_sentence(col(body))


def unscorable_reviews(reviews: DataFrame) -> DataFrame:
    """Return reviews that cannot be scored, with their body and title states and whether they had a polarity."""
    states = reviews.select(
        "id",
        "asin",
        text.text_state(col("reviewtext")).alias("text_state"),
        text.text_state(col("title")).alias("title_state"),
        col("polarity").isNotNull().alias("had_polarity"),
    )
    return states.filter("text_state != 'ok' OR title_state != 'ok'")


def with_polarity(
    reviews: DataFrame,
    dictionaries: Dictionaries,
    *,
    title: str = "title",
    body: str = "reviewtext",
    weights: Weights = DEFAULT_WEIGHTS,
) -> DataFrame:
    """Add or replace ``title_score``, ``body_score`` and their mean, ``polarity``. Blank text gets a null score."""
    return with_computed_fields(
        reviews, _review_scores(dictionaries, title, body, weights)
    )


def score_reviews(
    reviews: DataFrame,
    dictionaries: Dictionaries,
    *,
    title: str = "title",
    body: str = "reviewtext",
    weights: Weights = DEFAULT_WEIGHTS,
) -> DataFrame:
    """Filter to scorable reviews and apply :func:`with_polarity`."""
    scorable = reviews.filter(is_scorable(title, body))
    return with_polarity(
        scorable, dictionaries, title=title, body=body, weights=weights
    )


def score_texts(
    rows: DataFrame,
    column: str,
    dictionaries: Dictionaries,
    weights: Weights = DEFAULT_WEIGHTS,
) -> DataFrame:
    """Score a text column as the mean of its sentence scores.

    Adds ``score``, ``min_score`` and ``max_score``, which are null for blank text, and the counts ``n_sentences``,
    ``n_positive``, ``n_negative`` and ``n_hits``.
    """
    return with_computed_fields(rows, _text_summary(dictionaries, column, weights))


def score_titles(
    rows: DataFrame,
    column: str,
    dictionaries: Dictionaries,
    weights: Weights = DEFAULT_WEIGHTS,
) -> DataFrame:
    """Score each title by its first sentence, adding ``first_sentence``, ``n_hits`` and ``title_score``."""
    summary = let(
        _weighted_text(dictionaries, column, weights),
        lambda weighted: struct(
            get(text.sentences(col(column)), 0).alias("first_sentence"),
            coalesce(get(weighted, 0).n_hits, lit(0)).alias("n_hits"),
            polarity.title_score(weighted, weights).alias("title_score"),
        ),
    )
    return with_computed_fields(rows, summary)


def score_with_emoticons(reviews: DataFrame, dictionaries: Dictionaries) -> DataFrame:
    """Return scorable reviews with ``polarity``, ``n_emoticons`` and the emoticon-aware ``emoticon_polarity``."""
    revised = dictionaries.with_scored_emoticons()
    scored_sentences = concat(
        F.slice(text.sentences(col("title")), 1, 1), text.sentences(col("reviewtext"))
    )
    n_emoticons = text.count_emoticons(concat_ws(" ", scored_sentences), dictionaries)
    scored = _score_with_both_lexicons(reviews, dictionaries, revised, revised.caseless)
    return scored.withColumn(
        "n_emoticons", when(col("affected"), n_emoticons).otherwise(0)
    ).select(
        *reviews.drop("polarity").columns,
        "n_emoticons",
        "polarity",
        col("revised").alias("emoticon_polarity"),
    )


def rescore_with_patch(
    reviews: DataFrame, dictionaries: Dictionaries, patch: Mapping[str, float]
) -> DataFrame:
    """Return the reviews whose polarity changes under a lexicon patch, with the old and new values."""
    changed_words = frozenset(
        word
        for word, valence in patch.items()
        if dictionaries.lexicon.get(word) != valence
    )
    old, new = col("polarity"), col("revised")
    return (
        _score_with_both_lexicons(
            reviews, dictionaries, dictionaries.with_patch(patch), changed_words
        )
        .filter(F.abs(new - old) > MIN_CHANGE)
        .select(
            "id",
            "asin",
            old.alias("old_polarity"),
            new.alias("new_polarity"),
            (
                (greatest(old, new) > SCORE_TOLERANCE)
                & (least(old, new) < -SCORE_TOLERANCE)
            ).alias("sign_flipped"),
        )
    )


def _score_with_both_lexicons(
    reviews: DataFrame,
    current: Dictionaries,
    revised: Dictionaries,
    changed_words: Set[str],
) -> DataFrame:
    """Add ``polarity`` and ``revised``. Reviews are tokenized once and rescored only if they contain a changed word."""
    prepared = col("_prepared")
    is_changed = build_word_lookup(changed_words).has
    is_affected = exists(
        flatten(flatten(prepared).tokens), lambda token: is_changed(lower(token))
    )
    df = with_computed_column(
        reviews.filter(is_scorable()),
        "_prepared",
        _prepared_review(current, "title", "reviewtext"),
    )
    df = with_computed_fields(
        df,
        struct(
            _prepared_polarity(current).alias("polarity"), is_affected.alias("affected")
        ),
    )
    revised_polarity = when(col("affected"), _prepared_polarity(revised)).otherwise(
        col("polarity")
    )
    return with_computed_column(df, "revised", revised_polarity).drop("_prepared")


@lru_cache(maxsize=8)
def _prepared_review(dictionaries: Dictionaries, title: str, body: str) -> Column:
    return polarity.prepare_review(col(title), col(body), dictionaries)


@lru_cache(maxsize=8)
def _prepared_polarity(dictionaries: Dictionaries) -> Column:
    weighted = polarity.apply_review_step(
        col("_prepared"),
        polarity.make_parse_and_weight_step(dictionaries, DEFAULT_WEIGHTS),
    )
    return polarity.review_scores(weighted, DEFAULT_WEIGHTS).polarity


@lru_cache(maxsize=8)
def _review_scores(
    dictionaries: Dictionaries, title: str, body: str, weights: Weights
) -> Column:
    step = polarity.make_parse_and_weight_step(dictionaries, weights)
    weighted = polarity.prepare_review(col(title), col(body), dictionaries, step)
    return polarity.review_scores(weighted, weights)


@lru_cache(maxsize=8)
def _weighted_text(dictionaries: Dictionaries, column: str, weights: Weights) -> Column:
    return polarity.prepare_text(
        col(column),
        dictionaries,
        polarity.make_parse_and_weight_step(dictionaries, weights),
    )


@lru_cache(maxsize=8)
def _text_summary(dictionaries: Dictionaries, column: str, weights: Weights) -> Column:
    def summarize(weighted: Column, scores: Column) -> Column:
        min_score = array_min(scores)
        max_score = array_max(scores)
        mean = try_divide(array_sum(scores), size(scores))
        return struct(
            size(scores).alias("n_sentences"),
            array_count(scores, lambda score: score > 0).alias("n_positive"),
            array_count(scores, lambda score: score < 0).alias("n_negative"),
            array_sum(weighted.n_hits, 0).alias("n_hits"),
            let(mean, lambda value: clamp(value, min_score, max_score)).alias("score"),
            min_score.alias("min_score"),
            max_score.alias("max_score"),
        )

    return let(
        _weighted_text(dictionaries, column, weights),
        lambda weighted: let(
            polarity.sentence_scores(weighted, weights),
            lambda scores: summarize(weighted, scores),
        ),
    )
