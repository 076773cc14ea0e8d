"""Queries that evaluate, calibrate and tune the sentiment scorer against star ratings."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from undertone.learning import calibration, ratings, tuning
from undertone.operators import correlation, experiments, stars
from undertone.plans.reuse import new_scratch_folder
from undertone.queries.corpus import Corpus
from undertone.sources.layouts import REVIEWS

log = logging.getLogger(__name__)


def rating_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate star ratings with overall, text and title polarity."""
    return correlation.rating_correlation(Corpus(spark, data_dir).scored_reviews)


def segment_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the polarity-rating correlation by year, by text length and by product."""
    return correlation.segment_correlations(Corpus(spark, data_dir).scored_reviews)


def rank_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rank correlation between polarity and ratings, since ratings are ordinal and heavily tied."""
    return correlation.rank_correlation(Corpus(spark, data_dir).scored_reviews)


def sampled_rating_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate mean polarity and its correlation with ratings from a 1% random sample of reviews."""
    corpus = Corpus(spark, data_dir)
    return correlation.sampled_correlation(corpus.read(REVIEWS), corpus.dictionaries)


def correlation_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the polarity-rating correlation with a 95% bootstrap confidence interval (no normality assumption)."""
    return correlation.correlation_interval(Corpus(spark, data_dir).scored_reviews)


def polarity_by_stars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the polarity distribution per star rating, to show how well the scorer separates ratings."""
    return stars.polarity_by_stars(Corpus(spark, data_dir).scored_reviews)


def star_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a confusion matrix of actual versus sentiment-derived star ratings."""
    return stars.confusion_matrix(Corpus(spark, data_dir).scored_reviews)


def rating_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reviews whose sentiment contradicts their rating, for moderation or error analysis."""
    corpus = Corpus(spark, data_dir)
    return stars.find_rating_mismatches(corpus.scored_reviews, corpus.products)


def rule_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each rule's contribution by scoring the corpus with one rule disabled at a time."""
    corpus = Corpus(spark, data_dir)
    return experiments.rule_ablation(corpus.reviews, corpus.dictionaries)


def fit_title_body_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the text and title weights that best predict ratings and compare them with the 50/50 baseline."""
    return calibration.fit_title_body_weights(Corpus(spark, data_dir).scored_reviews)


def monotone_star_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an isotonic regression from polarity to expected rating, to replace the linear mapping."""
    return calibration.fit_isotonic_star_curve(Corpus(spark, data_dir).scored_reviews)


def tune_rule_constants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune four scoring parameters to maximize the polarity-rating correlation on this corpus."""
    corpus = Corpus(spark, data_dir)
    result = tuning.tune_weights(corpus.reviews, corpus.dictionaries)
    summary = {name: getattr(result.weights, name) for name in tuning.PARAM_RANGES}
    summary.update(
        pearson_default=result.pearson_default, pearson_tuned=result.pearson_tuned
    )
    return spark.range(1, numPartitions=1).select(
        lit(result.n_pairs).cast("bigint").alias("n_pairs"),
        *(lit(value).cast("double").alias(name) for name, value in summary.items()),
    )


def predict_ratings_from_text(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return an out-of-sample rating prediction from each review's text and save the model to ``target``."""
    result = ratings.train_rating_model(Corpus(spark, data_dir).reviews)
    path = target or new_scratch_folder(spark, "rating-model")
    result.model.save(spark, path)
    log.info(
        "Saved the rating model to %s; its held-out root mean squared error is %s",
        path,
        result.rmse,
    )
    return result.predictions
