"""Validates rows against the key and length constraints of the relational schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, isnull, lit, when

from undertone.plans.reuse import checkpoint
from undertone.plans.skew import lookup_join
from undertone.sources.layouts import PRODUCTS, REVIEWS

LOADED = "loaded"


def find_key_violations(df: DataFrame, key: str) -> DataFrame:
    """Return null and duplicate primary key values as ``problem``, ``key_value`` and ``n_rows``."""
    counts = df.groupBy(key).agg(count("*").alias("n_rows"))
    return counts.filter(isnull(key) | (col("n_rows") > 1)).select(
        when(isnull(key), "null_id").otherwise("duplicate_id").alias("problem"),
        coalesce(col(key).cast("string"), lit("")).alias("key_value"),
        "n_rows",
    )


def find_unknown_products(reviews: DataFrame, product_ids: DataFrame) -> DataFrame:
    """Return ``asin`` values missing from the single-column ``product_ids`` table.

    The output has the same schema as :func:`find_key_violations`.
    """
    counts = (
        reviews.filter("asin IS NOT NULL")
        .groupBy("asin")
        .agg(count("*").alias("n_rows"))
    )
    unmatched = counts.join(product_ids.toDF("asin").distinct(), "asin", "left_anti")
    return unmatched.selectExpr(
        "'unknown_product' AS problem", "asin AS key_value", "n_rows"
    )


def validate_review_messages(
    messages: DataFrame, existing_reviews: DataFrame, products: DataFrame
) -> DataFrame:
    """Return the insert ``outcome`` for each ``feed_no``: "loaded", or the constraint it violates.

    Messages must already be deduplicated. They are evaluated in feed order; a rejected message does not reserve its ID.
    """
    rejection_reason = (
        when(isnull("id"), "null_id")
        .when(REVIEWS.too_long("reviewername"), "name_too_long")
        .when(REVIEWS.too_long("asin"), "asin_too_long")
    )
    messages = messages.select(
        "feed_no", "id", "asin", rejection_reason.alias("reason")
    )
    validated = checkpoint(flag_unknown_products(messages, products, row_key="feed_no"))
    accepted = (
        validated.filter("reason IS NULL")
        .groupBy("id")
        .agg(F.min("feed_no").alias("feed_no"))
        .join(existing_reviews.select("id"), "id", "left_anti")
        .select("feed_no", lit(LOADED).alias("accepted"))
    )
    outcome = coalesce("reason", "accepted", lit("duplicate_id"))
    return validated.join(accepted, "feed_no", "left").select(
        "feed_no", outcome.alias("outcome")
    )


def flag_unknown_products(
    reviews: DataFrame, products: DataFrame, row_key: str
) -> DataFrame:
    """Set ``reason`` to "unknown_product" where a non-null ``asin`` matches no product, keeping any existing reason."""
    known_products = products.selectExpr("id AS asin", "true AS is_known")
    rejection_reason = when(isnotnull("asin") & isnull("is_known"), "unknown_product")
    joined = lookup_join(
        reviews, known_products, "asin", scatter_by=row_key, how="left"
    )
    return joined.withColumn("reason", coalesce("reason", rejection_reason)).drop(
        "is_known"
    )


def validate_products(products: DataFrame) -> DataFrame:
    """Add a rejection ``reason`` for product IDs that are null or too long. Valid rows get null."""
    return products.withColumn(
        "reason",
        when(isnull("id"), "null_id").when(PRODUCTS.too_long("id"), "id_too_long"),
    )
