"""Compares each author's sentiment with other reviewers of the same products, and weights it by helpful votes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, expr, when

from undertone.functions.json_fields import get_number_field
from undertone.functions.measures import is_finite, is_valid_rating
from undertone.functions.statistics import to_exact_decimal, safe_mean
from undertone.plans.reuse import checkpoint
from undertone.plans.skew import lookup_join


def filter_attributed_reviews(scored_documents: DataFrame) -> DataFrame:
    """Return reviews with non-null reviewer and product IDs."""
    return scored_documents.filter("reviewer_id IS NOT NULL AND product_id IS NOT NULL")


def author_profiles(scored_documents: DataFrame) -> DataFrame:
    """Aggregate activity and sentiment per author.

    ``peer_polarity`` is the mean polarity of other authors' reviews of the same products. It is computed by
    subtracting the author's totals from each product's totals, which avoids a self-join on reviews.
    """
    rating = when(is_valid_rating(col("rating")), col("rating"))
    author_product_totals = checkpoint(
        filter_attributed_reviews(scored_documents)
        .groupBy("reviewer_id", "product_id")
        .agg(
            count("*").alias("n"),
            F.sum(to_exact_decimal(col("polarity"))).alias("total"),
            count(rating).alias("n_rated"),
            F.sum(rating).alias("rating_total"),
            F.min("reviewed_on").alias("first_on"),
            F.max("reviewed_on").alias("last_on"),
        )
    )
    product_totals = author_product_totals.groupBy("product_id").agg(
        F.sum("n").alias("product_n"), F.sum("total").alias("product_total")
    )
    n = col("n")
    peer_mean = safe_mean(col("product_total") - col("total"), col("product_n") - n)
    return (
        lookup_join(
            author_product_totals,
            product_totals,
            "product_id",
            scatter_by="reviewer_id",
        )
        .groupBy("reviewer_id")
        .agg(
            F.sum(n).alias("n_reviews"),
            count("*").alias("n_products"),
            F.min("first_on").alias("first_on"),
            F.max("last_on").alias("last_on"),
            safe_mean(F.sum("rating_total"), F.sum("n_rated")).alias("mean_rating"),
            safe_mean(F.sum("total"), F.sum(n)).alias("mean_polarity"),
            safe_mean(
                F.sum(peer_mean * n), F.sum(when(peer_mean.isNotNull(), n))
            ).alias("peer_polarity"),
        )
    )


def helpfulness_weighted_scores(scored_documents: DataFrame) -> DataFrame:
    """Compute each product's mean polarity, both unweighted and weighted by ``1 + votes`` per review.

    The vote count is the first element of ``helpful``. Anything other than a finite positive number counts as zero.
    """
    raw_votes = get_number_field(col("fields"), "helpful[0]")
    votes = when(is_finite(raw_votes) & (raw_votes > 0), raw_votes).otherwise(0.0)
    return (
        scored_documents.filter("asin IS NOT NULL")
        .withColumn("votes", votes)
        .groupBy("asin")
        .agg(
            count("*").alias("n_reviews"),
            count_if(col("votes") > 0).alias("n_endorsed"),
            avg("polarity").alias("mean_polarity"),
            expr("sum((1 + votes) * polarity) / sum(1 + votes)").alias(
                "weighted_polarity"
            ),
        )
    )
