"""Compares reviewers' star ratings with the ratings implied by text polarity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    explode,
    floor,
    lit,
    sequence,
    sqrt,
    try_divide,
    when,
)

from undertone.functions.measures import MAX_STARS, MIN_STARS, truncate_rating
from undertone.functions.valence import settled, polarity_to_stars
from undertone.operators.correlation import filter_valid_ratings
from undertone.operators.listings import join_products
from undertone.plans.ranges import RangePartitioner
from undertone.plans.reuse import checkpoint

_QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def polarity_by_stars(scored: DataFrame) -> DataFrame:
    """Compute the count, mean, sample standard deviation and exact quartiles of polarity per integer star rating.

    Spark's built-in exact percentile would hold all values for a rating in one task. Instead, the distinct values are
    ranked across range partitions, and each quartile is interpolated between its two adjacent values.
    """
    n, polarity = col("n"), col("polarity")
    stars = truncate_rating(col("overall")).alias("stars")
    value_counts = checkpoint(
        filter_valid_ratings(scored).groupBy(stars, polarity).agg(count("*").alias("n"))
    )
    star_stats = value_counts.groupBy("stars").agg(
        F.sum(n).alias("n_reviews"),
        (F.sum(n * polarity) / F.sum(n)).alias("mean_polarity"),
    )
    sum_of_squares = F.sum(n * F.pow(polarity - col("mean_polarity"), 2))
    cumulative_counts = RangePartitioner(
        value_counts, ["polarity"], within=["stars"]
    ).running_totals(through=n)
    # Safe to broadcast: there are at most five star levels.
    return (
        cumulative_counts.join(broadcast(star_stats), "stars")
        .groupBy("stars", "n_reviews", "mean_polarity")
        .agg(
            sqrt(try_divide(sum_of_squares, col("n_reviews") - 1)).alias(
                "stddev_polarity"
            ),
            *(
                _interpolated_quantile(probability).alias(name)
                for name, probability in _QUARTILES.items()
            ),
        )
    )


def confusion_matrix(scored: DataFrame) -> DataFrame:
    """Count reviews for all 25 pairs of given and implied stars, with each pair's share of its given rating."""
    implied_stars = floor(settled(polarity_to_stars(col("polarity"))) + 0.5).cast("int")
    observed = filter_valid_ratings(scored).select(
        truncate_rating(col("overall")), implied_stars, lit(1)
    )
    star_levels = sequence(lit(MIN_STARS), lit(MAX_STARS))
    empty_cells = (
        scored.sparkSession.range(1, numPartitions=1)
        .select(explode(star_levels).alias("given_stars"))
        .select(
            "given_stars",
            explode(star_levels).alias("implied_stars"),
            lit(0).alias("n"),
        )
    )
    cells = (
        empty_cells.union(observed)
        .groupBy("given_stars", "implied_stars")
        .agg(F.sum("n").alias("n_reviews"))
    )
    level_total = F.sum("n_reviews").over(Window.partitionBy("given_stars"))
    return cells.withColumn("share", try_divide("n_reviews", level_total))


def find_rating_mismatches(
    scored: DataFrame, products: DataFrame, min_gap: float = 2.0
) -> DataFrame:
    """Return the reviews whose implied and given ratings differ by at least ``min_gap`` stars."""
    gap = settled(polarity_to_stars(col("polarity")) - col("overall"))
    direction = when(gap > 0, "words_warmer").otherwise("words_colder")
    mismatches = filter_valid_ratings(scored).filter(F.abs(gap) >= min_gap)
    mismatches = mismatches.select(
        "id",
        "asin",
        "title",
        "overall",
        "polarity",
        gap.alias("gap"),
        direction.alias("direction"),
    )
    joined = join_products(
        checkpoint(mismatches), products.select("id", "title"), "left"
    )
    return joined.select(
        "id",
        "asin",
        "product_title",
        "title",
        "overall",
        "polarity",
        "gap",
        "direction",
    )


def _interpolated_quantile(probability: float) -> Column:
    index = (col("n_reviews") - 1) * probability
    lower, upper = (
        F.min(when(col("through") > rank, col("polarity")))
        for rank in (floor(index), ceil(index))
    )
    return lower + (upper - lower) * (index - floor(index))
