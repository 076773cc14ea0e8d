"""Profiles a corpus of conformed review documents: row counts, URLs, years, ratings and text lengths."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    get,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    length,
    lit,
    map_from_arrays,
    percentile_approx,
    struct,
    when,
    xxhash64,
)

from undertone.functions import measures

LENGTH_COLUMNS = ("text_chars", "text_words", "title_chars", "title_words")

_PERCENTILES = (25, 50, 75, 90, 99)
_QUANTILE_ACCURACY = 10_000
# 2^14 HyperLogLog registers keep the standard error of a distinct count below 1%.
_SKETCH_BITS = 14


def url_only_reviews(reviews: DataFrame) -> DataFrame:
    """Return the reviews whose entire body looks like a URL."""
    return reviews.filter(measures.is_url(col("body")))


def with_profile_columns(reviews: DataFrame) -> DataFrame:
    """Add ``review_year``, integer ``stars``, and character and word counts for the body and title."""
    return reviews.withColumns(
        {
            "review_year": measures.extract_year(col("review_time")),
            "stars": measures.truncate_rating(col("rating")),
            "text_chars": length("body"),
            "text_words": measures.word_count(col("body")),
            "title_chars": length("title"),
            "title_words": measures.word_count(col("title")),
        }
    )


def profile_corpus(reviews: DataFrame) -> DataFrame:
    """Compute the profile as ``metric``, ``n`` and ``mean`` in a single scan. Supports streaming input.

    Metrics with a zero count are omitted, except the review count.
    """

    def build_metric(name: str, n: Column, mean: Column | None = None) -> Column:
        return struct(
            lit(name).alias("metric"),
            n.alias("n"),
            lit(mean).cast("double").alias("mean"),
        )

    metrics = array(
        build_metric("reviews", count("*")),
        build_metric("url", count_if(measures.is_url(col("body")))),
        build_metric("year", count("review_year")),
        build_metric("stars", count("rating")),
        *(
            build_metric(column.removesuffix("_chars"), count(column), avg(column))
            for column in LENGTH_COLUMNS
        ),
    )
    profile = (
        with_profile_columns(reviews)
        .agg(metrics.alias("metrics"))
        .select(inline("metrics"))
    )
    return profile.filter("n > 0 OR metric = 'reviews'")


def year_star_histogram(reviews: DataFrame) -> DataFrame:
    """Compute review count and mean word count by year and stars, with subtotals. ``grain`` names the grouping set."""
    grain = get(lit(["year_stars", "year", "stars", "all"]), grouping_id().cast("int"))
    return (
        with_profile_columns(reviews)
        .cube("review_year", "stars")
        .agg(
            grain.alias("grain"),
            count("*").alias("n_reviews"),
            avg("text_words").alias("mean_text_words"),
        )
        .select("grain", "review_year", "stars", "n_reviews", "mean_text_words")
    )


def length_quantiles(reviews: DataFrame) -> DataFrame:
    """Estimate the 25th, 50th, 75th, 90th and 99th percentiles of each length column."""
    lengths = (
        with_profile_columns(reviews)
        .select(*LENGTH_COLUMNS)
        .unpivot([], list(LENGTH_COLUMNS), "metric", "length")
    )
    estimates = percentile_approx(
        "length", [pct / 100 for pct in _PERCENTILES], _QUANTILE_ACCURACY
    )
    summaries = lengths.groupBy("metric").agg(
        count("length").alias("n"), estimates.alias("estimates")
    )
    by_percentile = map_from_arrays(lit(list(_PERCENTILES)), "estimates")
    return summaries.select(
        "metric", "n", explode(by_percentile).alias("pct", "estimate")
    ).select("metric", "pct", "n", "estimate")


def approx_distinct_counts(reviews: DataFrame) -> DataFrame:
    """Estimate distinct reviewers and products per year, merging the yearly HLL sketches for the "all" period."""
    source_columns = {"n_reviewers": "reviewer_id", "n_products": "product_id"}

    def build_sketch(column: str) -> Column:
        # Hash the values first, because the sketch would otherwise ignore empty strings.
        return hll_sketch_agg(when(isnotnull(column), xxhash64(column)), _SKETCH_BITS)

    year = coalesce(F.year("reviewed_on").cast("string"), lit("unknown")).alias("year")
    yearly_sketches = reviews.groupBy(year).agg(
        count("*").alias("n_reviews"),
        *(build_sketch(column).alias(name) for name, column in source_columns.items()),
    )
    return (
        yearly_sketches.withColumn("period", explode(array("year", lit("all"))))
        .unionByName(
            reviews.sparkSession.sql("SELECT 'all' AS period, 0 AS n_reviews"),
            allowMissingColumns=True,
        )
        .groupBy("period")
        .agg(
            F.sum("n_reviews").alias("n_reviews"),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in source_columns
            ),
        )
    )
