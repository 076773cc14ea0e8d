"""Queries for each stage of sentiment scoring, from sentence splitting to review polarity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from undertone.functions.valence import polarity_to_stars
from undertone.operators import scoring, sentences, valences
from undertone.queries.corpus import Corpus
from undertone.sources.layouts import LONG_TEXTS, REVIEWS

_SENTENCE_COLUMNS = ("id", "sentence_no")
_WORD_COLUMNS = (*_SENTENCE_COLUMNS, "pos", "token")


def review_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each review text into ordered sentences, the unit of scoring."""
    return _split_review_sentences(Corpus(spark, data_dir))


def masked_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the emoticons in each sentence with placeholders that tokenization preserves."""
    return _mask_review_sentences(Corpus(spark, data_dir)).select(
        *_SENTENCE_COLUMNS, "masked", "n_emoticons"
    )


def sentence_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each sentence, splitting clitics and punctuation into separate tokens."""
    return sentences.tokenize(_mask_review_sentences(Corpus(spark, data_dir))).select(
        *_SENTENCE_COLUMNS, "tokens"
    )


def scoring_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tokens used for scoring, with slang expanded and non-scoring punctuation removed."""
    corpus = Corpus(spark, data_dir)
    expanded_df = sentences.expand_slang(
        sentences.tokenize(_mask_review_sentences(corpus)), corpus.dictionaries
    )
    return sentences.drop_punctuation(expanded_df).select(
        *_SENTENCE_COLUMNS, "tokens", "n_slang", "n_dropped"
    )


def token_valences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sentiment word's lexicon valence before and after capitalization emphasis."""
    words_df = valences.apply_caps_emphasis(Corpus(spark, data_dir).sentiment_words)
    return words_df.select(*_WORD_COLUMNS, "cap_diff", "base", "valence")


def negation_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the factors by which the three tokens before each sentiment word negate or amplify it."""
    words_df = valences.with_negation_factors(Corpus(spark, data_dir).sentiment_words)
    return words_df.select(*_WORD_COLUMNS, "factor_1", "factor_2", "factor_3")


def modified_valences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sentiment word's valence after applying boosters, dampeners and negation."""
    return valences.apply_degree_modifiers(
        Corpus(spark, data_dir).sentiment_words
    ).select(*_WORD_COLUMNS, "n_modifiers", "valence")


def contrast_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sentiment word's final score, giving more weight to the clause after "but"."""
    words_df = valences.apply_contrast_shift(Corpus(spark, data_dir).sentiment_words)
    return words_df.select(*_WORD_COLUMNS, "but_pos", "weight", "score")


def punctuation_emphasis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the emphasis that exclamation and question marks add to each sentence."""
    emphasis_df = sentences.punctuation_emphasis(
        _mask_review_sentences(Corpus(spark, data_dir))
    )
    return emphasis_df.select(
        *_SENTENCE_COLUMNS, "n_exclamations", "n_questions", "amplifier"
    )


def sentence_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sentence's sentiment score, between -1 and 1."""
    return Corpus(spark, data_dir).scored_sentences.select(
        *_SENTENCE_COLUMNS, "n_hits", "total", "score"
    )


def body_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review text's mean sentence score and its total, positive and negative sentence counts."""
    corpus = Corpus(spark, data_dir)
    scored_df = scoring.score_texts(corpus.reviews, "reviewtext", corpus.dictionaries)
    return scored_df.selectExpr(
        "id", "n_sentences", "n_positive", "n_negative", "score AS body_score"
    )


def title_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each review title as a single sentence."""
    corpus = Corpus(spark, data_dir)
    scored_df = scoring.score_titles(corpus.reviews, "title", corpus.dictionaries)
    return scored_df.select("id", "first_sentence", "n_hits", "title_score")


def review_polarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's polarity and its star equivalent, both null if the title or text is blank."""
    corpus = Corpus(spark, data_dir)
    scored_df = scoring.with_polarity(corpus.reviews, corpus.dictionaries)
    return scored_df.select(
        "id",
        "asin",
        "overall",
        "polarity",
        polarity_to_stars(col("polarity")).alias("star_scale"),
    )


def unscorable_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reviews excluded from scoring, with the reason for each, for auditing."""
    return scoring.unscorable_reviews(Corpus(spark, data_dir).read(REVIEWS))


def emoticon_aware_polarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's polarity both with neutral emoticons (the default) and with emoticon valences."""
    corpus = Corpus(spark, data_dir)
    scored_df = scoring.score_with_emoticons(corpus.reviews, corpus.dictionaries)
    return scored_df.select("id", "n_emoticons", "polarity", "emoticon_polarity")


def long_text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the sentence scorer to the long texts in the ``documents`` table."""
    corpus = Corpus(spark, data_dir)
    scored_df = scoring.score_texts(
        corpus.balanced(LONG_TEXTS), "text", corpus.dictionaries
    )
    return scored_df.select(
        "doc_id", "n_sentences", "n_hits", "score", "min_score", "max_score"
    )


def _split_review_sentences(corpus: Corpus) -> DataFrame:
    return sentences.split_sentences(
        corpus.reviews.select("id", "reviewtext"), "reviewtext"
    )


def _mask_review_sentences(corpus: Corpus) -> DataFrame:
    return sentences.mask_emoticons(
        _split_review_sentences(corpus), corpus.dictionaries
    )
