"""Tracks each product's sentiment over time.

Reviews are pre-aggregated by product and month, so each window partition has at most one row per month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    least,
    month,
    row_number,
    trunc,
    year,
)

from undertone.functions.measures import utc_date
from undertone.functions.valence import settled


def monthly_trend(scored: DataFrame, recent_months: int = 3) -> DataFrame:
    """Compute each product's monthly, rolling (``recent_months`` calendar months) and cumulative mean polarity."""
    month_window = Window.partitionBy("asin").orderBy("month_no")
    monthly = _monthly_totals(scored).withColumn(
        "month_no", year("month_start") * 12 + month("month_start")
    )
    return monthly.select(
        "asin",
        "month_start",
        "n_reviews",
        (col("total") / col("n_reviews")).alias("mean_polarity"),
        _mean_over_window(
            month_window.rangeBetween(1 - recent_months, Window.currentRow)
        ).alias("recent_mean"),
        _mean_over_window(month_window).alias("running_mean"),
    )


def detect_sentiment_shifts(scored: DataFrame, min_reviews: int = 5) -> DataFrame:
    """Find each product's change point: the month with the strongest shift in mean polarity.

    A split needs ``min_reviews`` on each side. Its strength is the difference of the means, scaled as in a t-test.
    """
    product_window = Window.partitionBy("asin")
    preceding_window = product_window.orderBy("month_start").rowsBetween(
        Window.unboundedPreceding, -1
    )
    n_before = F.sum("n_reviews").over(preceding_window)
    total_before = F.sum("total").over(preceding_window)
    n_after = F.sum("n_reviews").over(product_window) - n_before
    total_after = F.sum("total").over(product_window) - total_before
    splits = _monthly_totals(scored).select(
        "asin",
        col("month_start").alias("shift_month"),
        n_before.alias("n_before"),
        n_after.alias("n_after"),
        (total_before / n_before).alias("mean_before"),
        (total_after / n_after).alias("mean_after"),
    )
    strength = expr(
        "abs(mean_after - mean_before) * sqrt(n_before / (n_before + n_after) * n_after)"
    )
    rank_window = product_window.orderBy(settled(strength).desc(), "shift_month")
    return (
        splits.filter(least("n_before", "n_after") >= min_reviews)
        .withColumn("place", row_number().over(rank_window))
        .filter("place = 1")
        .drop("place")
    )


def _monthly_totals(scored: DataFrame) -> DataFrame:
    return (
        scored.filter("asin IS NOT NULL AND reviewtime IS NOT NULL")
        .groupBy(
            "asin", trunc(utc_date(col("reviewtime")), "month").alias("month_start")
        )
        .agg(count("*").alias("n_reviews"), F.sum("polarity").alias("total"))
    )


def _mean_over_window(window: WindowSpec) -> Column:
    return F.sum("total").over(window) / F.sum("n_reviews").over(window)
