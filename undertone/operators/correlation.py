"""Measures the correlation between polarity and star rating."""

from __future__ import annotations

import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    create_map,
    explode,
    expr,
    floor,
    lit,
    percentile,
    sequence,
    sqrt,
    stddev_pop,
    try_divide,
    when,
    year,
)

from undertone.functions.dictionaries import Dictionaries
from undertone.functions.measures import is_finite, is_valid_rating, utc_date
from undertone.functions.statistics import (
    clamp,
    aggregate_moments,
    pearson,
    pooled_pearson,
    uniform,
)
from undertone.functions.valence import settled, polarity_to_stars
from undertone.operators.scoring import is_scorable, with_polarity
from undertone.plans.ranges import RANGE_COLUMN, RangePartitioner
from undertone.plans.reuse import checkpoint

# Exclusive upper bounds, in code points, of the "short" and "medium" text length buckets.
_SHORT_TEXT, _MEDIUM_TEXT = 100, 1_000

# Ratings >= _HIGH_RATING are positive; ratings <= _LOW_RATING are negative.
_HIGH_RATING, _LOW_RATING = 4, 2

_BOOTSTRAP_GROUPS = 1_024
_MIN_BOOTSTRAP_PAIRS = 100


def filter_valid_ratings(reviews: DataFrame) -> DataFrame:
    """Return reviews with a rating from 1 to 5."""
    return reviews.filter(is_valid_rating(col("overall")))


def filter_finite_ratings(reviews: DataFrame) -> DataFrame:
    """Return reviews with a finite rating, regardless of range."""
    return reviews.filter(is_finite(col("overall")))


def rating_baseline(reviews: DataFrame) -> tuple[float, float]:
    """Return the mean and population standard deviation of the ratings, or zeros if there are none."""
    [(mean, stddev)] = reviews.agg(avg("overall"), stddev_pop("overall")).collect()
    return mean or 0.0, stddev or 0.0


def rating_correlation(scored_reviews: DataFrame) -> DataFrame:
    """Return one row with the rating's Pearson correlation to polarity, star-scaled polarity, body and title scores."""
    correlations = filter_finite_ratings(scored_reviews).agg(
        F.count("*").alias("n_pairs"),
        pearson("polarity").alias("pearson"),
        pearson("body_score").alias("pearson_body"),
        pearson("title_score").alias("pearson_title"),
    )
    # The star scale is an increasing linear transform of polarity, so the correlation is unchanged.
    return correlations.selectExpr(
        "n_pairs",
        "pearson",
        "pearson AS pearson_star_scale",
        "pearson_body",
        "pearson_title",
    )


def segment_correlations(scored_reviews: DataFrame) -> DataFrame:
    """Compute correlation and mean absolute error in stars by year, by text length and by product, in one pass."""
    length = F.length("reviewtext")
    segments = create_map(
        lit("year"),
        year(utc_date(col("reviewtime"))).cast("string"),
        lit("length"),
        when(length < _SHORT_TEXT, "short")
        .when(length < _MEDIUM_TEXT, "medium")
        .otherwise("long"),
        lit("product"),
        col("asin"),
    )
    polarity = col("polarity")
    rating = col("overall")
    return (
        filter_valid_ratings(scored_reviews)
        .select(polarity, rating, explode(segments).alias("segment_kind", "segment"))
        .filter("segment IS NOT NULL")
        .groupBy("segment_kind", "segment")
        .agg(
            F.count("*").alias("n_reviews"),
            avg(F.abs(polarity_to_stars(polarity) - rating)).alias("mean_error"),
            pearson("polarity").alias("pearson"),
        )
    )


def rank_correlation(scored_reviews: DataFrame) -> DataFrame:
    """Return one row with the exact Spearman correlation and exact ROC AUC for positive versus negative ratings.

    Reviews are pre-aggregated by (polarity, rating), so any number of tied reviews is ranked as a single row.
    """
    n, rating = col("n"), col("overall")
    by_rating = RangePartitioner(
        checkpoint(_polarity_ranks_by_rating(scored_reviews)), ["overall"]
    ).running_totals(through=n)
    y = col("through") - n / 2
    # Both ranks range from 0 to the review count, so both have a mean of half that count.
    mean_correction = F.pow(F.sum(n), 3) / 4
    sum_squares_x = F.sum("sum_xx") - mean_correction
    sum_squares_y = F.sum(n * y * y) - mean_correction
    spearman = try_divide(
        F.sum(col("sum_x") * y) - mean_correction, sqrt(sum_squares_x * sum_squares_y)
    )
    has_variance = (F.max("max_x") > F.min("min_x")) & (F.count("*") > 1)
    is_high = rating >= _HIGH_RATING
    n_comparisons = F.sum(when(is_high, n)).cast("double") * F.sum(
        when(rating <= _LOW_RATING, n)
    )
    return by_rating.agg(
        coalesce(F.sum(n), lit(0)).alias("n_reviews"),
        when(has_variance, clamp(spearman, -1.0, 1.0)).alias("spearman"),
        try_divide(F.sum(when(is_high, col("wins"))), n_comparisons).alias("auc"),
    )


def sampled_correlation(
    reviews: DataFrame,
    dictionaries: Dictionaries,
    fraction: float = 0.01,
    seed: int = 0,
) -> DataFrame:
    """Estimate mean polarity and its correlation with the rating by scoring only a random sample of reviews.

    Sampling uses a hash of the review ID, so it does not depend on row order or partitioning.
    """
    is_sampled = uniform(col("id"), seed=seed) < fraction
    eligible = filter_finite_ratings(reviews).filter(is_scorable())
    texts = eligible.select(
        "overall",
        *(when(is_sampled, col(name)).alias(name) for name in ("title", "reviewtext")),
    )
    return with_polarity(texts, dictionaries).agg(
        F.count("*").alias("n_eligible"),
        F.count("polarity").alias("n_sample"),
        avg("polarity").alias("mean_polarity"),
        pearson("polarity").alias("pearson"),
    )


def correlation_interval(
    scored_reviews: DataFrame,
    level: float = 0.95,
    n_resamples: int = 1_000,
    seed: int = 0,
) -> DataFrame:
    """Compute the Pearson correlation and a percentile bootstrap confidence interval in one pass over the reviews.

    Reviews are randomly assigned to a fixed number of groups, and the groups' moments are resampled with Poisson
    weights (Chamandy et al., 2012). The resampling cost is therefore independent of the number of reviews.
    """
    group = floor(uniform(col("id"), seed=seed) * _BOOTSTRAP_GROUPS).alias("group")
    group_moments = (
        filter_finite_ratings(scored_reviews)
        .groupBy(group)
        .agg(*aggregate_moments(col("polarity"), col("overall")))
    )
    resample = col("resample")
    weight = col("times")
    is_original = resample == 0
    weighted_groups = group_moments.withColumn(
        "resample", explode(sequence(lit(0), lit(n_resamples)))
    ).withColumn(
        "times",
        when(is_original, 1).otherwise(
            _poisson_quantile(uniform(col("group"), resample, seed=seed))
        ),
    )
    resamples = (
        weighted_groups.filter(weight > 0)
        .groupBy(resample)
        .agg(F.sum("n_pairs").alias("n_pairs"), pooled_pearson(weight).alias("pearson"))
    )
    tail = (1 - level) / 2
    summary = resamples.agg(
        coalesce(F.max(when(is_original, col("n_pairs"))), lit(0)).alias("n_pairs"),
        F.max(when(is_original, col("pearson"))).alias("pearson"),
        percentile(when(~is_original, col("pearson")), [tail, 1 - tail]).alias("ends"),
    )
    ci_bounds = when(
        col("pearson").isNotNull() & (col("n_pairs") >= _MIN_BOOTSTRAP_PAIRS),
        col("ends"),
    )
    return summary.select(
        "n_pairs",
        "pearson",
        ci_bounds[0].alias("ci_low"),
        ci_bounds[1].alias("ci_high"),
    )


def _polarity_ranks_by_rating(scored_reviews: DataFrame) -> DataFrame:
    """Aggregate the review count ``n`` and the sums, minimum and maximum of polarity ranks ``x`` per rating.

    ``wins`` counts the pairs in which a review outranks a negatively rated review, with ties counting as half.
    """
    n = col("n")
    n_low = when(col("overall") <= _LOW_RATING, n).otherwise(0)
    pair_counts = (
        filter_valid_ratings(scored_reviews)
        .groupBy(settled("polarity").alias("polarity"), "overall")
        .agg(F.count("*").alias("n"))
    )
    pair_counts = RangePartitioner(
        checkpoint(pair_counts), ["polarity"]
    ).running_totals(through=n, low_through=n_low)
    tie_window = Window.partitionBy(RANGE_COLUMN, "polarity")
    ranked = pair_counts.withColumns(
        {
            "x": col("through") - F.sum(n).over(tie_window) / 2,
            "lows_beaten": col("low_through") - F.sum(n_low).over(tie_window) / 2,
        }
    )
    return ranked.groupBy("overall").agg(
        expr("sum(n) AS n"),
        expr("sum(n * x) AS sum_x"),
        expr("sum(n * x * x) AS sum_xx"),
        expr("min(x) AS min_x"),
        expr("max(x) AS max_x"),
        expr("sum(n * lows_beaten) AS wins"),
    )


def _poisson_quantile(probability: Column) -> Column:
    """Evaluate the inverse CDF of the Poisson distribution with mean 1."""
    cdf = list(accumulate(math.exp(-1) / math.factorial(count) for count in range(12)))
    quantile = when(probability < cdf[0], 0)
    for count, threshold in enumerate(cdf[1:], 1):
        quantile = quantile.when(probability < threshold, count)
    return quantile.otherwise(len(cdf))
