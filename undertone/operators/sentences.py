"""Exposes the scoring stages as DataFrames with one row per sentence, to explain how a text was scored.

Each operator adds columns to the output of an earlier stage and preserves the rest. None requires a shuffle.
"""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, posexplode, size

from undertone.functions import text, valence
from undertone.functions.dictionaries import Dictionaries, build_word_lookup
from undertone.functions.expressions import array_count
from undertone.functions.hits import find_hits
from undertone.functions.valence import DEFAULT_WEIGHTS, Weights
from undertone.plans.reuse import with_computed_column


def split_sentences(df: DataFrame, column: str) -> DataFrame:
    """Explode a text column into a zero-based ``sentence_no`` and ``sentence``. Null or blank text yields no rows."""
    sentences = posexplode(text.sentences(col(column))).alias("sentence_no", "sentence")
    return df.select(*df.drop(column).columns, sentences)


def mask_emoticons(sentences: DataFrame, dictionaries: Dictionaries) -> DataFrame:
    """Add ``masked``, the sentence with emoticons replaced by placeholders, and ``n_emoticons``."""
    sentence = col("sentence")
    return sentences.withColumns(
        {
            "masked": text.mask_emoticons(sentence, dictionaries),
            "n_emoticons": text.count_emoticons(sentence, dictionaries),
        }
    )


def tokenize(masked: DataFrame) -> DataFrame:
    """Add the ``tokens`` of each masked sentence."""
    return masked.withColumn("tokens", text.tokenize(col("masked")))


def expand_slang(tokenized: DataFrame, dictionaries: Dictionaries) -> DataFrame:
    """Expand slang abbreviations in ``tokens`` and add their count as ``n_slang``."""
    tokens = col("tokens")
    return tokenized.withColumns(
        {
            "tokens": text.expand_slang(tokens, dictionaries.slang),
            "n_slang": array_count(
                tokens, build_word_lookup(dictionaries.slang.keys()).has
            ),
        }
    )


def drop_punctuation(tokenized: DataFrame) -> DataFrame:
    """Remove ignored punctuation from ``tokens`` and add the number of removed tokens as ``n_dropped``."""
    filtered = tokenized.withColumns(
        {
            "tokens": text.drop_ignored_punctuation(col("tokens")),
            "n_dropped": size("tokens"),
        }
    )
    return filtered.withColumn("n_dropped", col("n_dropped") - size("tokens"))


def prepare_sentences(
    df: DataFrame, column: str, dictionaries: Dictionaries
) -> DataFrame:
    """Run all the preprocessing stages above, omitting the slang and punctuation counts."""
    masked = mask_emoticons(split_sentences(df, column), dictionaries)
    return masked.withColumn("tokens", text.scoring_tokens(col("masked"), dictionaries))


def punctuation_emphasis(masked: DataFrame) -> DataFrame:
    """Add ``n_exclamations``, ``n_questions`` and the resulting ``amplifier``."""
    marks = {"n_exclamations": "!", "n_questions": "?"}
    counts = masked.withColumns(
        {
            name: text.count_character(col("masked"), mark)
            for name, mark in marks.items()
        }
    )
    return counts.withColumn("amplifier", valence.amplifier(*map(col, marks)))


def with_sentiment_hits(prepared: DataFrame, dictionaries: Dictionaries) -> DataFrame:
    """Add ``hits``, the sentiment words found in ``tokens``."""
    return prepared.withColumn("hits", _sentiment_hits(dictionaries))


def score_sentences(
    prepared: DataFrame, dictionaries: Dictionaries, weights: Weights = DEFAULT_WEIGHTS
) -> DataFrame:
    """Add ``n_hits``, the amplified valence ``total``, and the ``score`` normalized to [-1, 1]."""
    sentences = punctuation_emphasis(
        with_sentiment_hits(prepared, dictionaries)
    ).withColumn("n_hits", size("hits"))
    sentences = with_computed_column(
        sentences, "net", valence.net_valence(col("hits"), weights)
    )
    with_totals = sentences.withColumn(
        "total", valence.sentence_total(col("net"), col("amplifier"), weights)
    )
    return with_totals.withColumn(
        "score", valence.normalize(col("total"), weights)
    ).drop("hits", "net")


@lru_cache(maxsize=8)
def _sentiment_hits(dictionaries: Dictionaries) -> Column:
    return find_hits(col("tokens"), dictionaries)
