"""Breaks down each product's sentiment by the words, sentences and terms in its reviews."""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    col,
    concat,
    count,
    count_if,
    explode,
    flatten,
    inline,
    lit,
    lower,
    row_number,
    struct,
    when,
)

from undertone.functions import polarity, text
from undertone.functions.dictionaries import Dictionaries
from undertone.functions.expressions import let
from undertone.functions.valence import DEFAULT_WEIGHTS, settled


def top_driver_words(scored_words: DataFrame, size: int = 3) -> DataFrame:
    """Return the words with the highest ("raises") and lowest ("lowers") total score for each product."""
    totals = (
        scored_words.filter("asin IS NOT NULL")
        .groupBy("asin", lower("token").alias("word"))
        .agg(count("*").alias("n_hits"), F.sum("score").alias("total_score"))
    )
    total_score = settled("total_score")
    rank_window = Window.partitionBy("asin", "side").orderBy(
        F.abs(total_score).desc(), "word"
    )
    return (
        totals.filter(total_score != 0)
        .withColumn("side", when(total_score > 0, "raises").otherwise("lowers"))
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= size)
        .select("asin", "side", "place", "word", "n_hits", "total_score")
    )


def highlight_sentences(scored_sentences: DataFrame, products: DataFrame) -> DataFrame:
    """Return the most positive and most negative sentence per product in ``products``. Ties go to the earliest."""
    score = settled("score")
    top_sentence = F.min(
        struct((-F.abs(score)).alias("rank"), "id", "sentence_no", "sentence", "score")
    )
    return (
        scored_sentences.filter(score != 0)
        .groupBy(
            "asin",
            when(col("score") > 0, "praise").otherwise("complaint").alias("side"),
        )
        .agg(top_sentence.alias("pick"))
        .join(products.selectExpr("id AS asin"), "asin", "left_semi")
        .select(
            "asin", "side", "pick.id", "pick.sentence_no", "pick.sentence", "pick.score"
        )
    )


def term_sentiment(
    reviews: DataFrame, dictionaries: Dictionaries, min_reviews: int = 5
) -> DataFrame:
    """Aggregate sentence scores by product and term, keeping pairs that occur in at least ``min_reviews`` reviews.

    A term is a word that is not in any dictionary.
    """
    score = col("score")
    return (
        reviews.filter("asin IS NOT NULL")
        .select("asin", inline(_sentence_mentions(dictionaries)))
        .select("asin", "score", explode("words").alias("term"))
        .filter(text.is_word(col("term"), excluding=dictionaries.listed_words))
        .groupBy("asin", "term")
        .agg(
            count_if(score.isNull()).alias("n_reviews"),
            count(score).alias("n_sentences"),
            count_if(score > 0).alias("n_positive"),
            count_if(score < 0).alias("n_negative"),
            avg(score).alias("mean_score"),
        )
        .filter(col("n_reviews") >= min_reviews)
    )


@lru_cache(maxsize=8)
def _sentence_mentions(dictionaries: Dictionaries) -> Column:
    """Build an array of each sentence's distinct words and score, plus a review-level entry with a null score.

    The review-level entry lets one aggregation count both reviews and sentences without shuffling review ids.
    """

    def build_sentence_entry(sentence: polarity.Sentence) -> Column:
        weighted = polarity.make_parse_and_weight_step(dictionaries, DEFAULT_WEIGHTS)(
            sentence
        )
        return struct(
            array_distinct(text.lowercase_tokens(sentence.tokens)).alias("words"),
            let(weighted, lambda x: polarity.sentence_score(x, DEFAULT_WEIGHTS)).alias(
                "score"
            ),
        )

    def append_review_entry(sentences: Column) -> Column:
        words = array_distinct(flatten(sentences.words))
        return concat(
            sentences,
            array(
                struct(words.alias("words"), lit(None).cast("double").alias("score"))
            ),
        )

    return let(
        polarity.prepare_text(col("reviewtext"), dictionaries, build_sentence_entry),
        append_review_entry,
    )
