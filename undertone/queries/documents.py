"""Document collection queries: data profiling and sentiment by category, brand, product family and author."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from undertone.jobs.document_sentiment import quarantine_malformed_documents
from undertone.learning.effects import author_adjusted_scores
from undertone.operators import authors, catalogue, documents, profile
from undertone.plans.reuse import new_scratch_folder
from undertone.plans.unions import union_with_labels
from undertone.queries.corpus import Corpus
from undertone.sources.layouts import PRODUCT_DOCS, REVIEW_DOCS
from undertone.sources.stores import FolderStore


def conform_review_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform review documents to a typed schema, quarantining those that are not JSON objects."""
    corpus = Corpus(spark, data_dir)
    quarantine_malformed_documents(
        corpus, FolderStore(spark, new_scratch_folder(spark, "quarantine")), REVIEW_DOCS
    )
    return corpus.review_documents.select(
        "oid",
        "product_id",
        "reviewer_id",
        "reviewer_name",
        "title",
        "body",
        "rating",
        "reviewed_on",
        "other_fields",
    )


def document_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and JSON types found in the review and product collections."""
    corpus = Corpus(spark, data_dir)
    return union_with_labels(
        "collection_name",
        {
            table_spec.name: documents.profile_fields(
                documents.filter_valid_documents(corpus.balanced(table_spec))
            )
            for table_spec in (REVIEW_DOCS, PRODUCT_DOCS)
        },
    )


def corpus_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the corpus with counts of reviews, URL-only reviews, years and ratings, plus mean text lengths."""
    return profile.profile_corpus(Corpus(spark, data_dir).review_documents)


def url_only_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return review documents whose entire body looks like a URL."""
    url_only_df = profile.url_only_reviews(Corpus(spark, data_dir).review_documents)
    return url_only_df.selectExpr("oid", "product_id AS asin", "body")


def review_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review document's year, integer star rating and text lengths."""
    profiled_df = profile.with_profile_columns(Corpus(spark, data_dir).review_documents)
    return profiled_df.select("oid", "review_year", "stars", *profile.LENGTH_COLUMNS)


def year_star_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reviews by year and star rating, with subtotals and mean word counts."""
    return profile.year_star_histogram(Corpus(spark, data_dir).review_documents)


def approx_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of text and title length, to show the long tail that means hide."""
    return profile.length_quantiles(Corpus(spark, data_dir).review_documents)


def approx_distinct_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct author and product counts, per year and overall."""
    return profile.approx_distinct_counts(Corpus(spark, data_dir).review_documents)


def category_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up review sentiment through the category hierarchy."""
    corpus = Corpus(spark, data_dir)
    return catalogue.category_sentiment(
        corpus.scored_documents, corpus.product_documents
    )


def brand_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average brand sentiment over both reviews and products, so that one bestseller does not dominate."""
    corpus = Corpus(spark, data_dir)
    return catalogue.brand_sentiment(corpus.scored_documents, corpus.product_documents)


def product_family_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sentiment across all variants (sizes and editions) of a product."""
    corpus = Corpus(spark, data_dir)
    return catalogue.family_sentiment(corpus.scored_documents, corpus.product_documents)


def related_product_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate star ratings for unreviewed products from co-purchased products."""
    corpus = Corpus(spark, data_dir)
    return catalogue.related_product_estimates(
        corpus.scored_documents, corpus.product_documents
    )


def reviewer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each author's activity and compare their sentiment with other reviews of the same products."""
    return authors.author_profiles(Corpus(spark, data_dir).scored_documents)


def reviewer_adjusted_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's star rating adjusted for reviewer bias."""
    return author_adjusted_scores(Corpus(spark, data_dir).scored_documents)


def helpfulness_weighted_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's sentiment weighted by review helpfulness."""
    return authors.helpfulness_weighted_scores(Corpus(spark, data_dir).scored_documents)
