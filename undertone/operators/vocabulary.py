"""Measures dictionary coverage of a corpus: which entries match, and which words and phrases are missing.

Words are deduplicated within each review's row, so reviews can be counted without shuffling review ids.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    create_map,
    explode,
    get,
    inline_outer,
    lit,
    lower,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
)

from undertone.functions import text
from undertone.functions.dictionaries import Dictionaries, build_word_lookup
from undertone.functions.expressions import let
from undertone.operators.correlation import filter_valid_ratings, rating_baseline
from undertone.plans.reuse import checkpoint_with_metrics

# A word is positive or negative if its mean rating is at least this many standard errors from the overall mean.
_Z_THRESHOLD = 3
_Z_DECIMALS = 6


def dictionary_usage(
    reviews: DataFrame, entries: DataFrame, dictionaries: Dictionaries
) -> DataFrame:
    """Count the matches and matching reviews for each dictionary entry (``file_name``, ``token``)."""
    # Entries match single tokens, so sentence boundaries do not matter here.
    texts = reviews.select(
        concat_ws(" ", text.sentences(col("reviewtext"))).alias("text")
    )
    texts = texts.withColumn(
        "written", text.tokenize(text.mask_emoticons(col("text"), dictionaries))
    )
    raw_tokens = col("written")
    in_dictionary = build_word_lookup(dictionaries.listed_words).has
    matches = F.filter(
        text.expand_slang(raw_tokens, dictionaries.slang),
        lambda token: in_dictionary(lower(token)),
    )
    texts = texts.withColumn("listed", text.drop_ignored_punctuation(matches))

    is_modifier = build_word_lookup(dictionaries.modifiers.keys()).has
    words = text.lowercase_tokens(col("listed"))
    candidates = {
        "emoticons": F.filter(
            text.split_on_spaces(col("text")), dictionaries.placeholder_of.has
        ),
        "slang": F.filter(raw_tokens, build_word_lookup(dictionaries.slang.keys()).has),
        "lexicon": text.lowercase_tokens(
            F.filter("listed", lambda token: ~is_modifier(token))
        ),
        "modifiers": words,
        "negators": words,
    }
    uses_by_file = create_map(
        *(
            part
            for name, tokens in candidates.items()
            for part in (lit(name), _uses(tokens))
        )
    )
    counts = (
        texts.select(explode(uses_by_file).alias("file_name", "uses"))
        .select("file_name", inline_outer("uses"))
        .groupBy("file_name", "token")
        .agg(count("*").alias("n_uses"), count_if("is_first").alias("n_reviews"))
    )
    return (
        entries.select("file_name", "token")
        .join(counts, ["file_name", "token"], "left")
        .fillna(0)
    )


def find_lexicon_gaps(
    reviews: DataFrame, dictionaries: Dictionaries, min_reviews: int = 10
) -> DataFrame:
    """Find out-of-vocabulary words in rated reviews and classify each by the z-score of its mean rating."""
    corpus = filter_valid_ratings(reviews).filter(text.has_sentence(col("reviewtext")))
    mean, stddev = rating_baseline(corpus)
    words = array_distinct(
        text.lowercase_tokens(
            text.tokenize_text_for_scoring(col("reviewtext"), dictionaries)
        )
    )
    word_stats = (
        corpus.select("overall", explode(words).alias("word"))
        .filter(text.is_word(col("word"), excluding=dictionaries.listed_words))
        .groupBy("word")
        .agg(count("*").alias("n_reviews"), avg("overall").alias("mean_rating"))
        .filter(col("n_reviews") >= min_reviews)
    )
    scaled_diff = (col("mean_rating") - mean) * sqrt("n_reviews")
    z_score = F.round(try_divide(scaled_diff, lit(stddev)), _Z_DECIMALS)
    label = (
        when(z_score >= _Z_THRESHOLD, "positive")
        .when(z_score <= -_Z_THRESHOLD, "negative")
        .otherwise("none")
    )
    return word_stats.withColumn("leaning", label)


def frequent_phrases(words: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return the bigrams ending in a sentiment word that account for at least ``min_share`` of all such bigrams.

    Partial aggregation before the shuffle makes exact counts as cheap as a sketch.
    """
    bigram = concat(lower("previous_token"), lit(" "), lower("token")).alias("phrase")
    counts, metrics = checkpoint_with_metrics(
        words.filter("pos > 0").groupBy(bigram).agg(count("*").alias("n_estimate")),
        total=F.sum("n_estimate"),
    )
    n_total = metrics["total"] or 0
    frequent = counts.filter(
        col("n_estimate") >= math.ceil(round(min_share * n_total, 6))
    )
    return frequent.withColumn("n_total", lit(n_total).cast("bigint"))


def _uses(tokens: Column) -> Column:
    """Sort the tokens and flag the first occurrence of each with ``is_first``."""

    def flag_first_occurrences(sorted_tokens: Column) -> Column:
        def flag_token(token: Column, index: Column) -> Column:
            return struct(
                token.alias("token"),
                (~token.eqNullSafe(get(sorted_tokens, index - 1))).alias("is_first"),
            )

        return transform(sorted_tokens, flag_token)

    return let(sort_array(tokens), flag_first_occurrences)
