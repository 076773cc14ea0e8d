"""Queries that replay the archived feeds through a streaming job in micro-batches and return its final table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from undertone.plans.reuse import new_scratch_folder
from undertone.queries.corpus import Corpus
from undertone.streaming.awaiting_products import AwaitingProducts
from undertone.streaming.corpus_profile import CorpusProfile
from undertone.streaming.daily_sentiment import DailySentiment
from undertone.streaming.negative_runs import NegativeRuns
from undertone.streaming.product_averages import ProductAverages
from undertone.streaming.rating_correlation import RatingCorrelation
from undertone.streaming.replay import replay
from undertone.streaming.scored_reviews import ScoredReviews


def stream_scored_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scorable message exactly once, with its polarity and product title."""
    corpus = Corpus(spark, data_dir)
    job = ScoredReviews(
        spark,
        new_scratch_folder(spark, "scored-reviews"),
        corpus.dictionaries,
        corpus.products,
    )
    return replay(job, corpus)


def stream_product_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's mean polarity over the latest versions of its streamed reviews."""
    corpus = Corpus(spark, data_dir)
    return replay(
        ProductAverages(
            spark, new_scratch_folder(spark, "product-averages"), corpus.dictionaries
        ),
        corpus,
    )


def stream_daily_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sentiment by product and review date, excluding messages more than a week early or late."""
    corpus = Corpus(spark, data_dir)
    return replay(
        DailySentiment(
            spark, new_scratch_folder(spark, "daily-sentiment"), corpus.dictionaries
        ),
        corpus,
    )


def stream_rating_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily and cumulative correlation between polarity and star rating by arrival date."""
    corpus = Corpus(spark, data_dir)
    return replay(
        RatingCorrelation(
            spark, new_scratch_folder(spark, "rating-correlation"), corpus.dictionaries
        ),
        corpus,
    )


def stream_negative_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per run of three or more consecutive negative reviews of a product."""
    corpus = Corpus(spark, data_dir)
    return replay(
        NegativeRuns(
            spark, new_scratch_folder(spark, "negative-runs"), corpus.dictionaries
        ),
        corpus,
    )


def stream_reviews_awaiting_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reviews of uncatalogued products and whether the feed delivered each product on time, late or never."""
    corpus = Corpus(spark, data_dir)
    return replay(
        AwaitingProducts(
            spark, new_scratch_folder(spark, "awaiting-products"), corpus.products
        ),
        corpus,
    )


def stream_corpus_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the corpus profile incrementally, one file at a time."""
    return replay(
        CorpusProfile(spark, new_scratch_folder(spark, "corpus-profile")),
        Corpus(spark, data_dir),
    )
