"""Aggregates review polarity by product.

Reviews are always pre-aggregated to one row per product before joining the product table, so popular products do not
skew the joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    explode,
    lit,
    percentile_approx,
    row_number,
    struct,
    when,
)

from undertone.functions.statistics import SCORE_TOLERANCE, to_exact_decimal, safe_mean
from undertone.functions.valence import settled
from undertone.plans.reuse import checkpoint_with_metrics

_QUANTILE_ACCURACY = 1_000


def average_polarity(scored: DataFrame) -> DataFrame:
    """Compute the review count and mean, min and max polarity per product id, including unknown and null ids."""
    return scored.groupBy("asin").agg(
        count("*").alias("n_reviews"),
        avg("polarity").alias("mean_polarity"),
        F.min("polarity").alias("min_polarity"),
        F.max("polarity").alias("max_polarity"),
    )


def polarity_totals(scored: DataFrame, *extra_keys: str) -> DataFrame:
    """Compute ``n_reviews`` and ``polarity_sum`` per product id. The totals are additive across batches."""
    return (
        scored.filter("asin IS NOT NULL")
        .groupBy("asin", *extra_keys)
        .agg(
            count("*").alias("n_reviews"),
            F.sum(to_exact_decimal(col("polarity"))).alias("polarity_sum"),
        )
    )


def add_totals(totals: DataFrame, amounts: DataFrame) -> DataFrame:
    """Sum two tables of totals and recompute ``mean_polarity``. Products with no remaining reviews are dropped."""
    metric_columns = ("n_reviews", "polarity_sum")
    grouped = (
        totals.select(*amounts.columns)
        .union(amounts)
        .groupBy(*amounts.drop(*metric_columns).columns)
    )
    summed = grouped.agg(*(F.sum(name).alias(name) for name in metric_columns)).filter(
        "n_reviews > 0"
    )
    return summed.withColumn(
        "mean_polarity", safe_mean(col("polarity_sum"), col("n_reviews"))
    )


def enrich_products(products: DataFrame, averages: DataFrame) -> DataFrame:
    """Inner join products to their averages to set ``polarityavg``, preserving all other product columns."""
    means = averages.selectExpr("asin AS id", "mean_polarity AS polarityavg")
    return products.drop("polarityavg").join(means, "id")


def product_scores(scored: DataFrame, products: DataFrame) -> DataFrame:
    """Return the id, description, title and mean polarity of each reviewed product, deduplicating identical rows."""
    enriched = enrich_products(
        products.select("id", "description", "title"), average_polarity(scored)
    )
    return enriched.distinct()


def upsert_products(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Insert new products and update only ``polarityavg`` for existing ones. Both inputs must be unique by id."""
    old = current.select(
        "id", struct("title", "description", "polarityavg").alias("old")
    )
    new = updates.select(
        "id", struct("title", "description", "polarityavg").alias("new")
    )
    return old.join(new, "id", "full").selectExpr(
        "id",
        "coalesce(old, new).title AS title",
        "coalesce(old, new).description AS description",
        "coalesce(new, old).polarityavg AS polarityavg",
    )


def best_and_worst(
    scored: DataFrame, products: DataFrame, size: int = 20, min_reviews: int = 5
) -> DataFrame:
    """Return the top and bottom products by mean polarity. Ties are broken by higher review count, then lower id."""
    averages = (
        average_polarity(scored)
        .filter(col("n_reviews") >= min_reviews)
        .withColumnRenamed("asin", "id")
    )
    candidates = averages.join(products.select("id", "title"), "id")
    mean = settled("mean_polarity")
    rank_window = Window.partitionBy("side").orderBy(
        when(col("side") == "best", -mean).otherwise(mean), desc("n_reviews"), "id"
    )
    # Spark pushes the rank limit below the shuffle, so only each task's top rows reach the two window partitions.
    return (
        candidates.withColumn("side", explode(lit(["best", "worst"])))
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= size)
        .select("side", "place", "id", "title", "n_reviews", "mean_polarity")
    )


def smoothed_averages(scored: DataFrame, prior_reviews: float = 5.0) -> DataFrame:
    """Compute each product's Bayesian average polarity, using the mean of all product means as the prior.

    Sorting by ``shrunken_polarity`` keeps a product with one very positive review from outranking one with hundreds.
    """
    averages, metrics = checkpoint_with_metrics(
        average_polarity(scored.filter("asin IS NOT NULL")),
        typical=avg("mean_polarity"),
    )
    n_reviews = col("n_reviews")
    mean = col("mean_polarity")
    smoothed_mean = (mean * n_reviews + lit(metrics["typical"]) * prior_reviews) / (
        n_reviews + prior_reviews
    )
    return averages.select(
        "asin", n_reviews, mean, smoothed_mean.alias("shrunken_polarity")
    )


def find_stale_averages(
    scored: DataFrame, products: DataFrame, tolerance: float = 1e-6
) -> DataFrame:
    """Return products whose stored and recomputed averages differ, flagged "missing", "unfounded" or "outdated"."""
    averages = average_polarity(scored).selectExpr(
        "asin AS id", "mean_polarity AS fresh_average"
    )
    comparison = products.selectExpr("id", "polarityavg AS stored_average").join(
        averages, "id", "left"
    )
    stored = col("stored_average")
    recomputed = col("fresh_average")
    mismatch_type = (
        when(stored.isNull() & recomputed.isNotNull(), "missing")
        .when(stored.isNotNull() & recomputed.isNull(), "unfounded")
        .when(F.abs(stored - recomputed) > tolerance, "outdated")
    )
    return comparison.withColumn("problem", mismatch_type).filter("problem IS NOT NULL")


def polarity_quantiles(scored: DataFrame) -> DataFrame:
    """Estimate each product's 10th, 50th and 90th polarity percentiles using mergeable sketches."""
    deciles = percentile_approx("polarity", [0.1, 0.5, 0.9], _QUANTILE_ACCURACY)
    grouped = (
        scored.filter("asin IS NOT NULL")
        .groupBy("asin")
        .agg(count("*").alias("n_reviews"), deciles.alias("at"))
    )
    return grouped.selectExpr(
        "asin", "n_reviews", "at[0] AS p10", "at[1] AS p50", "at[2] AS p90"
    )


def reconcile_stores(scored_table: DataFrame, scored_documents: DataFrame) -> DataFrame:
    """Compare each product's scored review count and mean polarity between the table and document stores."""
    combined = scored_table.selectExpr("asin", "polarity AS in_table").unionByName(
        scored_documents.selectExpr("asin", "polarity AS in_docs"),
        allowMissingColumns=True,
    )
    comparison = (
        combined.filter("asin IS NOT NULL")
        .groupBy("asin")
        .agg(
            count("in_table").alias("n_table"),
            count("in_docs").alias("n_docs"),
            avg("in_table").alias("mean_table"),
            avg("in_docs").alias("mean_docs"),
        )
    )
    status = (
        when(col("n_docs") == 0, "table_only")
        .when(col("n_table") == 0, "docs_only")
        .when(col("n_table") != col("n_docs"), "count_differs")
        .when(
            F.abs(col("mean_table") - col("mean_docs")) > SCORE_TOLERANCE,
            "mean_differs",
        )
        .otherwise("equal")
    )
    return comparison.withColumn("verdict", status)
