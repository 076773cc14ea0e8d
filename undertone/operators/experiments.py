"""Scores a corpus under several configurations at once to measure the effect of each rule and weight."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    avg,
    coalesce,
    col,
    concat_ws,
    count_if,
    explode,
    lit,
    map_from_arrays,
    transform,
    when,
)

from undertone.functions import polarity, text
from undertone.functions.dictionaries import Dictionaries
from undertone.functions.statistics import pearson
from undertone.functions.valence import DEFAULT_WEIGHTS, Weights, weights_array
from undertone.operators.scoring import MIN_CHANGE, is_scorable, with_polarity
from undertone.plans.reuse import with_computed_column

_NO_SLANG = "no_slang"
_ABLATION_WEIGHTS = {
    "full": DEFAULT_WEIGHTS,
    "no_capitals": replace(DEFAULT_WEIGHTS, caps_boost=0.0),
    "no_modifiers": replace(DEFAULT_WEIGHTS, modifier_gain=0.0),
    "no_negation": replace(DEFAULT_WEIGHTS, negation_factor=1.0, emphatic_factor=1.0),
    "no_contrast": replace(DEFAULT_WEIGHTS, before_contrast=1.0, after_contrast=1.0),
    "no_punctuation": replace(DEFAULT_WEIGHTS, punctuation_gain=0.0),
}


def extract_review_features(
    reviews: DataFrame, dictionaries: Dictionaries
) -> DataFrame:
    """Return the scorable reviews with their weight-independent text features in a ``reading`` column."""
    return with_computed_column(
        reviews.filter(is_scorable()), "reading", _review_features(dictionaries)
    )


def with_polarities(
    features: DataFrame, weight_configs: Sequence[Weights]
) -> DataFrame:
    """Add ``polarities``, an array with the review's polarity under each weight configuration."""
    features_with_weights = features.withColumn(
        "_settings", weights_array(weight_configs)
    )
    return with_computed_column(
        features_with_weights, "polarities", _polarities()
    ).drop("_settings")


def rule_ablation(reviews: DataFrame, dictionaries: Dictionaries) -> DataFrame:
    """Disable each rule in turn and report the number of changed scores, mean polarity and rating correlation."""
    df = with_polarities(
        extract_review_features(reviews, dictionaries), list(_ABLATION_WEIGHTS.values())
    )

    # Slang changes the tokens themselves, so reviews that may contain it are rescored without the slang dictionary.
    full_text = F.replace(
        concat_ws(" ", "title", "reviewtext"), lit(text.IGNORED_CHARACTER)
    )
    df = df.withColumn(
        "_slangy", full_text.rlike(text.build_trie_regex(dictionaries.slang))
    )
    df = df.withColumns(
        {name: when(col("_slangy"), col(name)) for name in ("title", "reviewtext")}
    )
    df = with_polarity(df, dictionaries.without_slang())

    variant_names = lit([*_ABLATION_WEIGHTS, _NO_SLANG])
    baseline = col("polarities")[0]
    variants = map_from_arrays(
        variant_names, array_append("polarities", coalesce("polarity", baseline))
    )
    scores = df.select(
        "overall",
        baseline.alias("full"),
        explode(variants).alias("variant_name", "polarity"),
    )
    all_variants = reviews.sparkSession.range(1, numPartitions=1).select(
        explode(variant_names).alias("variant_name")
    )
    return (
        scores.unionByName(all_variants, allowMissingColumns=True)
        .groupBy("variant_name")
        .agg(
            count_if(F.abs(col("polarity") - col("full")) > MIN_CHANGE).alias(
                "n_changed"
            ),
            avg("polarity").alias("mean_polarity"),
            pearson("polarity").alias("pearson"),
        )
    )


@lru_cache(maxsize=8)
def _review_features(dictionaries: Dictionaries) -> Column:
    return polarity.prepare_review(
        col("title"), col("reviewtext"), dictionaries, polarity.read(dictionaries)
    )


@lru_cache(maxsize=1)
def _polarities() -> Column:
    def compute_polarity(weights: Column) -> Column:
        weighted_features = polarity.apply_review_step(
            col("reading"), polarity.make_weighting_step(weights)
        )
        return polarity.review_scores(weighted_features, weights).polarity

    return transform("_settings", compute_polarity)
