"""Queries that validate, profile and extend the sentiment dictionaries."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from undertone.learning import lexicon
from undertone.operators import scoring, vocabulary
from undertone.plans.reuse import checkpoint, new_scratch_folder
from undertone.queries.corpus import Corpus
from undertone.sources import dictionaries
from undertone.sources.layouts import DICTIONARY_LINES

log = logging.getLogger(__name__)


def dictionary_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and validate the entries of the five dictionaries. Malformed lines are logged and skipped."""
    lines = Corpus(spark, data_dir).read(DICTIONARY_LINES)
    dictionaries.validate_lines(lines)
    return dictionaries.get_latest_entries(lines)


def malformed_dictionary_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the malformed dictionary lines skipped during loading, so maintainers can fix them."""
    return dictionaries.find_malformed_lines(
        Corpus(spark, data_dir).read(DICTIONARY_LINES)
    )


def dictionary_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count corpus matches per dictionary entry to identify unused and dominant entries."""
    corpus = Corpus(spark, data_dir)
    entries = dictionaries.get_latest_entries(corpus.read(DICTIONARY_LINES))
    return vocabulary.dictionary_usage(corpus.reviews, entries, corpus.dictionaries)


def lexicon_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find words missing from the lexicon and their association with high or low ratings."""
    corpus = Corpus(spark, data_dir)
    return vocabulary.find_lexicon_gaps(corpus.reviews, corpus.dictionaries)


def approx_frequent_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent sentiment bigrams, as candidates for new modifiers, negators and idioms."""
    return vocabulary.frequent_phrases(Corpus(spark, data_dir).sentiment_words)


def lexicon_patch_rescore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reviews whose polarity would change under the proposed lexicon patch."""
    corpus = Corpus(spark, data_dir)
    patch = dictionaries.patch_from_lines(corpus.read(DICTIONARY_LINES))
    return scoring.rescore_with_patch(corpus.reviews, corpus.dictionaries, patch)


def lexicon_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate valences from lexicon words to out-of-vocabulary words linked by "and" or "but"."""
    corpus = Corpus(spark, data_dir)
    return lexicon.propagate_lexicon(corpus.prepared_sentences, corpus.dictionaries)


def learn_lexicon_from_ratings(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Learn a lexicon for a new domain from star ratings alone, write it to ``target`` and return it."""
    corpus = Corpus(spark, data_dir)
    lexicon_df = checkpoint(lexicon.learn_lexicon(corpus.reviews, corpus.dictionaries))
    path = target or new_scratch_folder(spark, "lexicon")
    dictionaries.write_lexicon(lexicon_df, path)
    log.info("Wrote the learned lexicon to %s", path)
    return lexicon_df
