"""Extracts recurring topics from negative sentences and finds the products affected by each.

Terms that describe a defect recur across a product's complaints, while filler words are equally likely for any product.
Each term is weighted by this recurrence, and each sentence is assigned to the topic of its highest-weighted term. Terms
and topics stay in DataFrames, so neither the vocabulary size nor the number of topics is limited.
"""

from __future__ import annotations

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    greatest,
    lit,
    log,
    log1p,
    row_number,
    sort_array,
    struct,
)

from undertone.functions import text
from undertone.functions.dictionaries import Dictionaries
from undertone.plans.ranges import RangePartitioner
from undertone.plans.reuse import stage, staged
from undertone.plans.skew import lookup_join

NO_TOPIC = -1

_TERMS_PER_LABEL = 6
# Minimum fraction of a topic's sentences that must contain a term for it to be added to the label.
_LABEL_SHARE = 0.2
# Pseudo-count added to observed and expected recurrences, so that a rare term cannot get a high weight by chance.
_PRIOR_RECURRENCES = 5
# Multiplier on log frequency for a term that recurs no more often than expected by chance.
_BASE_WEIGHT = 0.1


def complaint_topics(
    scored_sentences: DataFrame, dictionaries: Dictionaries
) -> DataFrame:
    """Aggregate negative sentences into one row per product and topic.

    Returns:
        ``asin``; ``topic``, numbered from 0 by descending weight, or -1 for sentences with no terms; ``topic_terms``,
        the topic's main term and its top co-occurring terms; ``recurrence``, a lift of about 1 for generic complaints
        and much higher for a defect; ``n_sentences`` and their ``share`` of the product's complaints; their
        ``mean_score``; and the most negative sentence as an ``example``.
    """
    with staged(
        _extract_complaints(scored_sentences, dictionaries)
    ) as complaints, staged(_assign_themes(complaints)) as assigned:
        topics = _label_topics(assigned.filter("theme IS NOT NULL"))
        product_topics = stage(
            assigned.groupBy("asin", "theme").agg(
                count("*").alias("n_sentences"),
                avg("score").alias("mean_score"),
                F.min(struct("score", "sentence")).sentence.alias("example"),
            )
        )
    # A popular product can have any number of topics, so join its total instead of using a skew-prone window.
    totals = product_topics.groupBy("asin").agg(F.sum("n_sentences").alias("total"))
    with_totals = lookup_join(product_topics, totals, "asin", scatter_by="theme")
    return lookup_join(
        with_totals, topics, "theme", scatter_by="asin", how="left"
    ).select(
        "asin",
        coalesce("topic", lit(NO_TOPIC)).alias("topic"),
        coalesce("topic_terms", array()).alias("topic_terms"),
        "recurrence",
        "n_sentences",
        (col("n_sentences") / col("total")).alias("share"),
        "mean_score",
        "example",
    )


def _extract_complaints(
    scored_sentences: DataFrame, dictionaries: Dictionaries
) -> DataFrame:
    """Return the negative sentences with their ``terms``, excluding dictionary words and stop words."""
    excluded_words = dictionaries.listed_words.union(
        StopWordsRemover.loadDefaultStopWords("english")
    )
    words = array_distinct(text.lowercase_tokens(col("tokens")))
    terms = F.filter(words, lambda word: text.is_word(word, excluding=excluded_words))
    negative_sentences = scored_sentences.filter("score < 0 AND asin IS NOT NULL")
    return negative_sentences.select(
        "id", "sentence_no", "asin", "sentence", "score", terms.alias("terms")
    )


def _assign_themes(complaints: DataFrame) -> DataFrame:
    """Add each sentence's highest-weighted term as ``theme``, with that term's ``weight`` and ``recurrence``."""
    sentence_terms = complaints.select(
        "id", "sentence_no", explode("terms").alias("term")
    )
    weighted_terms = lookup_join(
        sentence_terms, _compute_term_weights(complaints), "term", scatter_by="id"
    )
    top_term = expr("max(struct(weight, term AS theme, recurrence)) AS best")
    themes = (
        weighted_terms.groupBy("id", "sentence_no")
        .agg(top_term)
        .select("id", "sentence_no", "best.*")
    )
    return complaints.join(themes, ["id", "sentence_no"], "left")


def _compute_term_weights(complaints: DataFrame) -> DataFrame:
    """Weight each term by frequency and lift: its rate in the same product's other complaints over its overall rate."""
    term_counts = (
        complaints.select("asin", explode("terms").alias("term"))
        .groupBy("asin", "term")
        .count()
    )
    complaint_counts = complaints.groupBy("asin").agg(count("*").alias("size"))
    by_term = lookup_join(
        term_counts, complaint_counts, "asin", scatter_by="term"
    ).groupBy("term")
    term_stats = by_term.agg(
        F.sum("count").alias("n"),
        expr("sum((count - 1) / greatest(size - 1, 1) * count) AS seen"),
    )
    n = col("n")
    lift = (col("seen") + _PRIOR_RECURRENCES) / (
        n / max(complaints.count(), 1) * n + _PRIOR_RECURRENCES
    )
    weight = log1p(n) * (greatest(log(lift), lit(0)) + _BASE_WEIGHT)
    return term_stats.select(
        "term", F.round(weight, 9).alias("weight"), F.round(lift, 6).alias("recurrence")
    )


def _label_topics(assigned: DataFrame) -> DataFrame:
    """Number the topics by descending weight and label each with its top terms."""
    metric_exprs = [F.max(name).alias(name) for name in ("weight", "recurrence")]
    topic_stats = assigned.groupBy("theme").agg(count("*").alias("size"), *metric_exprs)
    cooccurrences = (
        assigned.select("theme", explode("terms").alias("term"))
        .groupBy("theme", "term")
        .count()
    )
    # Spark pushes the rank limit down into each task before the shuffle.
    window = Window.partitionBy("theme").orderBy(
        col("term") != col("theme"), desc("count"), "term"
    )
    top_terms = cooccurrences.withColumn("place", row_number().over(window)).filter(
        col("place") <= _TERMS_PER_LABEL
    )
    label_terms = top_terms.join(topic_stats, "theme").filter(
        col("count") >= _LABEL_SHARE * col("size")
    )
    label = sort_array(collect_list(struct("place", "term"))).term.alias("topic_terms")
    with staged(label_terms.groupBy("theme").agg(label, *metric_exprs)) as labelled:
        return stage(
            RangePartitioner(labelled, [-col("weight"), "theme"]).numbered("topic")
        )
