"""Exposes scored reviews and products as Spark SQL temporary views."""

from __future__ import annotations

from pyspark.sql import DataFrame

from undertone.sources.layouts import REVIEWS

PRODUCT_REPORT_SQL = """
WITH per_product AS (
    SELECT asin,
           count(*) AS n_reviews,
           count(*) FILTER (WHERE overall BETWEEN 1 AND 5) AS n_rated,
           avg(overall) FILTER (WHERE overall BETWEEN 1 AND 5) AS given_stars,
           avg(2 * polarity + 3) FILTER (WHERE overall BETWEEN 1 AND 5) AS written_stars
    FROM score_reviews
    GROUP BY asin
)
SELECT id, title, coalesce(n_reviews, 0) AS n_reviews, coalesce(n_rated, 0) AS n_rated, given_stars, written_stars
FROM products
LEFT JOIN per_product ON asin = id
"""


def register_views(scored: DataFrame, products: DataFrame) -> None:
    """Register the ``score_reviews`` and ``products`` temporary views for use with ``spark.sql``."""
    REVIEWS.conform(scored).createOrReplaceTempView("score_reviews")
    products.createOrReplaceTempView("products")


def run_sql(scored: DataFrame, products: DataFrame, query: str) -> DataFrame:
    """Register both views and run a SQL query against them."""
    register_views(scored, products)
    return scored.sparkSession.sql(query)
