"""Segments products by review sentiment and rating using k-means."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, avg, col, count, lit, stddev_pop

from undertone.operators.correlation import filter_valid_ratings
from undertone.plans.reuse import checkpoint
from undertone.plans.sizing import repartition_deterministically

FEATURE_COLUMNS = ["mean_polarity", "spread", "rating_level"]

_DECIMALS = 12
_PRODUCTS_PER_TASK = 50_000


def product_segments(
    scored: DataFrame, n_segments: int = 4, min_reviews: int = 5, seed: int = 0
) -> DataFrame:
    """Cluster products by polarity mean, polarity standard deviation and mean rating; segment 0 is the lowest rated."""
    products = (
        filter_valid_ratings(scored)
        .filter("asin IS NOT NULL")
        .groupBy("asin")
        .agg(
            count("*").alias("n_reviews"),
            avg("polarity").alias("mean_polarity"),
            stddev_pop("polarity").alias("spread"),
            ((avg("overall") - 3) / 2).alias("rating_level"),
        )
        .filter(col("n_reviews") >= min_reviews)
        .select(
            "asin", *(F.round(name, _DECIMALS).alias(name) for name in FEATURE_COLUMNS)
        )
    )
    products = checkpoint(products)
    if products.isEmpty():
        return products.withColumn("segment", lit(0))

    repartitioned = repartition_deterministically(products, "asin", _PRODUCTS_PER_TASK)
    featurized = checkpoint(
        VectorAssembler(inputCols=FEATURE_COLUMNS, outputCol="features").transform(
            repartitioned
        )
    )
    # One initialization step per segment finds enough distinct centroids even with only a few similar products.
    k_means = KMeans(
        k=n_segments, initSteps=n_segments, maxIter=100, tol=1e-3, seed=seed
    )
    clustered = k_means.fit(featurized).transform(featurized)

    cluster_ratings = (
        clustered.groupBy("prediction")
        .agg(avg("rating_level").alias("level"))
        .collect()
    )
    sorted_clusters = [
        row.prediction
        for row in sorted(cluster_ratings, key=lambda row: (row.level, row.prediction))
    ]
    segment = array_position(lit(sorted_clusters), col("prediction")).cast("int") - 1
    return clustered.select("asin", *FEATURE_COLUMNS, segment.alias("segment"))
