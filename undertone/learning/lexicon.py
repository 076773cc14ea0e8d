"""Induces a lexicon from the corpus, by label propagation over conjunctions or from star ratings alone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    coalesce,
    col,
    count,
    create_map,
    explode,
    expr,
    flatten,
    get,
    inline,
    lit,
    nvl2,
    posexplode,
    struct,
    tanh,
    transform,
    try_divide,
    when,
)

from undertone.functions import polarity, text
from undertone.functions.dictionaries import Dictionaries, build_word_lookup
from undertone.functions.expressions import Lookup, if_else, let
from undertone.functions.hits import CONTRAST_WORD, CUE_DISTANCES, NEGATIVE_CLITIC
from undertone.functions.statistics import SCORE_TOLERANCE
from undertone.operators.correlation import filter_valid_ratings, rating_baseline
from undertone.plans.graphs import propagate_values
from undertone.plans.reuse import checkpoint
from undertone.plans.skew import lookup_join

MAX_VALENCE = 4.0

_VALENCE_DECIMALS = 4


def propagate_lexicon(
    prepared: DataFrame,
    dictionaries: Dictionaries,
    steps: int = 10,
    damping: float = 0.8,
    min_links: int = 3,
) -> DataFrame:
    """Infer valences for out-of-lexicon words from conjoined words: "and" keeps the sign and "but" flips it.

    Each step sets every out-of-lexicon word to the damped mean over its links (Hatzivassiloglou and McKeown, 1997).
    """
    valence_lookup = Lookup(dictionaries.lexicon, "double")
    links = _count_conjoined_pairs(prepared, dictionaries).filter(
        ~valence_lookup.has(col("node"))
    )
    links = checkpoint(links.withColumn("known", valence_lookup.get(col("neighbour"))))
    link_counts = links.groupBy("node").agg(
        F.sum("n").alias("n_links"),
        F.sum(nvl2("known", "n", lit(0))).alias("n_lexicon_links"),
    )
    weight = (damping * col("net_sign") / col("n_links")).alias("weight")
    edges = lookup_join(links, link_counts, "node", scatter_by="neighbour").select(
        "node", "neighbour", "known", weight
    )
    propagated = propagate_values(
        edges.filter("known IS NULL").drop("known"),
        edges.filter("known IS NOT NULL").selectExpr("node", "weight * known AS value"),
        steps=steps,
    )
    valence = when(F.abs("value") > SCORE_TOLERANCE, col("value")).otherwise(0.0)
    return (
        link_counts.filter(col("n_links") >= min_links)
        .join(propagated, "node", "left")
        .select(
            col("node").alias("word"),
            "n_links",
            "n_lexicon_links",
            valence.alias("valence"),
        )
    )


def learn_lexicon(
    reviews: DataFrame,
    dictionaries: Dictionaries,
    min_reviews: int = 20,
    shrinkage: float = 10.0,
) -> DataFrame:
    """Estimate each frequent word's valence from how far its reviews' ratings deviate from the corpus mean.

    A review in which the word follows a negator counts with the opposite sign. The existing lexicon is not used.

    Args:
        shrinkage: pseudo-count of neutral reviews added to every word, which shrinks rare words towards zero.
    """
    corpus = filter_valid_ratings(reviews).filter(text.has_sentence(col("reviewtext")))
    mean, stddev = rating_baseline(corpus)
    word_stats = (
        corpus.select(
            "overall",
            explode(_group_words_by_sign(dictionaries)).alias("sign", "words"),
        )
        .select("overall", "sign", explode("words").alias("word"))
        .filter(text.is_word(col("word"), excluding=dictionaries.cue_words))
        .groupBy("word")
        .agg(
            count("*").alias("n_reviews"),
            expr("sum(sign) AS signs"),
            expr("sum(sign * overall) AS ratings"),
        )
        .filter(col("n_reviews") >= min_reviews)
    )
    effect = (col("ratings") - col("signs") * mean) / (col("n_reviews") + shrinkage)
    valence = MAX_VALENCE * tanh(coalesce(try_divide(effect, lit(stddev)), lit(0.0)))
    return word_stats.select(
        "word", "n_reviews", F.round(valence, _VALENCE_DECIMALS).alias("valence")
    )


def _count_conjoined_pairs(
    prepared: DataFrame, dictionaries: Dictionaries
) -> DataFrame:
    """Count the conjunctions linking each ordered word pair (``n``) and sum their signs (``net_sign``)."""
    words = col("words")

    def build_link(word: Column, pos: Column) -> Column:
        pair = array(get(words, pos - 1), get(words, pos + 1)).alias("ends")
        return if_else(
            word.isin("and", CONTRAST_WORD),
            struct(pair, if_else(word == "and", 1, -1).alias("sign")),
        )

    node = col("node")
    neighbour = col("neighbour")
    return (
        prepared.select(text.lowercase_tokens(col("tokens")).alias("words"))
        .select(inline(array_compact(transform(words, build_link))))
        .select("sign", "ends", posexplode("ends").alias("side", "node"))
        .withColumn("neighbour", get("ends", 1 - col("side")))
        .filter(node != neighbour)
        .filter(
            text.is_word(node, dictionaries.cue_words)
            & text.is_word(neighbour, dictionaries.cue_words)
        )
        .groupBy(node, neighbour)
        .agg(count("*").alias("n"), F.sum("sign").alias("net_sign"))
    )


def _group_words_by_sign(dictionaries: Dictionaries) -> Column:
    """Build a map of a review's distinct words keyed by sign: -1 for negated words, 1 for all others."""
    is_negator = build_word_lookup(dictionaries.negators | {NEGATIVE_CLITIC}).has

    def with_negated_words(words: Column) -> Column:
        scopes = transform(
            words,
            lambda word, pos: if_else(
                is_negator(word), F.slice(words, pos + 2, CUE_DISTANCES[-1])
            ),
        )
        return struct(
            words.alias("words"), flatten(array_compact(scopes)).alias("negated")
        )

    def build_sign_map(sentences: Column) -> Column:
        words = flatten(sentences.words)
        negated = flatten(sentences.negated)
        return create_map(
            lit(1), array_except(words, negated), lit(-1), array_distinct(negated)
        )

    def extract_words(sentence: polarity.Sentence) -> Column:
        return let(text.lowercase_tokens(sentence.tokens), with_negated_words)

    return let(
        polarity.prepare_text(col("reviewtext"), dictionaries, extract_words),
        build_sign_map,
    )
