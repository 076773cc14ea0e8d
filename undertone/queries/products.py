"""Product sentiment queries over the relational tables: listings, averages, rankings, trends and drivers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from undertone.learning import segments, topics
from undertone.operators import listings, opinions, products, trends, valences, views
from undertone.queries.corpus import Corpus
from undertone.sources.layouts import REVIEWS


def product_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean polarity of each catalogue product with at least one scored review."""
    corpus = Corpus(spark, data_dir)
    return products.product_scores(corpus.scored_reviews, corpus.products)


def product_polarity_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean and range of polarity per reviewed product ID, including IDs missing from the catalogue."""
    return products.average_polarity(Corpus(spark, data_dir).scored_reviews)


def reviews_with_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join reviews to their product's title and description, dropping reviews with no catalogue match."""
    corpus = Corpus(spark, data_dir)
    joined = listings.join_products(
        corpus.read(REVIEWS), corpus.products.drop("polarityavg")
    )
    return joined.select(
        "id",
        "asin",
        "reviewername",
        "title",
        "reviewtext",
        "reviewtime",
        "overall",
        "product_title",
        "description",
    )


def reviews_nested_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nest reviews under each product, in pages of at most 2,000."""
    corpus = Corpus(spark, data_dir)
    return listings.nest_reviews_by_product(corpus.read(REVIEWS), corpus.products)


def review_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the middle page of reviews ordered by product, with product titles."""
    corpus = Corpus(spark, data_dir)
    reviews = corpus.read(REVIEWS)
    middle_offset = reviews.count() // (2 * listings.PAGE_SIZE) * listings.PAGE_SIZE
    page = listings.get_review_page(reviews, corpus.products, offset=middle_offset)
    return page.select(
        "id", "row_no", "asin", "title", "reviewtext", "overall", "product_title"
    )


def sql_product_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report actual and sentiment-derived ratings per product from the SQL views ``score_reviews`` and ``products``."""
    corpus = Corpus(spark, data_dir)
    return views.run_sql(
        corpus.scored_reviews, corpus.products, views.PRODUCT_REPORT_SQL
    )


def best_and_worst_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 and bottom 20 products among those with at least five scored reviews."""
    corpus = Corpus(spark, data_dir)
    return products.best_and_worst(corpus.scored_reviews, corpus.products)


def shrunken_product_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shrink product averages towards the prior mean so that products with few reviews can be ranked fairly."""
    return products.smoothed_averages(Corpus(spark, data_dir).scored_reviews)


def stale_product_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products whose stored average is missing or stale and needs an upsert."""
    corpus = Corpus(spark, data_dir)
    return products.find_stale_averages(corpus.scored_reviews, corpus.products)


def approx_polarity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each product's median polarity and spread, to distinguish polarizing products from average ones."""
    return products.polarity_quantiles(Corpus(spark, data_dir).scored_reviews)


def product_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly sentiment per product, with three-month rolling and all-time averages."""
    return trends.monthly_trend(Corpus(spark, data_dir).scored_reviews)


def product_sentiment_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the month of each product's largest sentiment shift, which may indicate a change in quality."""
    return trends.detect_sentiment_shifts(Corpus(spark, data_dir).scored_reviews)


def product_driver_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's top three positive and top three negative words by sentiment contribution."""
    return opinions.top_driver_words(
        valences.apply_contrast_shift(Corpus(spark, data_dir).sentiment_words)
    )


def product_highlight_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's most positive and most negative sentences, for use as quotes."""
    corpus = Corpus(spark, data_dir)
    return opinions.highlight_sentences(corpus.scored_sentences, corpus.products)


def product_term_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute aspect-level sentiment for terms mentioned in each product's reviews, such as "battery" or "lid"."""
    corpus = Corpus(spark, data_dir)
    return opinions.term_sentiment(corpus.reviews, corpus.dictionaries)


def product_sentiment_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster products into four segments by polarity, polarity spread and star rating."""
    return segments.product_segments(Corpus(spark, data_dir).scored_reviews)


def complaint_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract recurring topics from negative sentences and measure their prevalence per product."""
    corpus = Corpus(spark, data_dir)
    return topics.complaint_topics(corpus.scored_sentences, corpus.dictionaries)
