"""Aggregates for correlations and running means. An undefined result is null, never NaN or an error."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    covar_pop,
    isnotnull,
    lit,
    shiftrightunsigned,
    sqrt,
    try_divide,
    var_pop,
    when,
    xxhash64,
)

from undertone.functions.expressions import let
from undertone.functions.measures import is_finite

# Scores within this tolerance differ only by rounding error and are treated as constant.
SCORE_TOLERANCE = 1e-9

# Running sums use decimals, so that additions and retractions in any order cause no floating-point drift.
EXACT_SUM_TYPE = "decimal(38, 18)"

_MIDDLE_RATING = 3
_SUM_COLUMNS = ("n_pairs", "sum_x", "sum_y", "sum_xx", "sum_yy", "sum_xy")


def to_exact_decimal(score: Column) -> Column:
    """Cast a score to the decimal type used for running sums."""
    return score.cast(EXACT_SUM_TYPE)


def safe_mean(total: Column, count: Column) -> Column:
    """Divide a sum by its count, or return null if the count is 0."""
    return try_divide(total.cast("double"), count)


def uniform(*keys: Column, seed: int = 0) -> Column:
    """Hash the keys and seed to a pseudorandom number in [0, 1) that is deterministic across reruns."""
    return shiftrightunsigned(xxhash64(lit(seed), *keys), 11) / float(1 << 53)


@cache
def pearson(score: str, rating: str = "overall") -> Column:
    """Compute the Pearson correlation of two columns over rows with a non-null score and a finite rating."""
    is_valid_pair = is_finite(col(rating)) & isnotnull(score)
    x = when(is_valid_pair, col(score))
    y = when(is_valid_pair, col(rating))
    has_variance = (F.max(x) - F.min(x) > SCORE_TOLERANCE) & (F.max(y) > F.min(y))
    return _pearson_coefficient(has_variance, covar_pop(x, y), var_pop(x), var_pop(y))


def aggregate_moments(score: Column, rating: Column) -> list[Column]:
    """Aggregate complete pairs into sums, minimums and maximums that can be merged across groups and batches."""
    x, y = score, rating - _MIDDLE_RATING
    sums = [F.count("*"), F.sum(x), F.sum(y), F.sum(x * x), F.sum(y * y), F.sum(x * y)]
    return [
        *(total.alias(name) for name, total in zip(_SUM_COLUMNS, sums)),
        F.min(score).alias("min_x"),
        F.max(score).alias("max_x"),
        F.min(rating).alias("min_y"),
        F.max(rating).alias("max_y"),
    ]


def pooled_pearson(
    weight: Column | int = 1, window: WindowSpec | None = None
) -> Column:
    """Merge rows of :func:`aggregate_moments` into the Pearson correlation of all underlying pairs.

    Args:
        weight: frequency weight of each row; must be at least 1.
        window: window to aggregate over instead of a group, for a running correlation.
    """

    def apply_window(aggregate: Column) -> Column:
        return aggregate.over(window) if window else aggregate

    n, x, y, xx, yy, xy = (
        apply_window(F.sum(col(name) * weight)) for name in _SUM_COLUMNS
    )
    score_range = apply_window(F.max("max_x")) - apply_window(F.min("min_x"))
    has_variance = (score_range > SCORE_TOLERANCE) & (
        apply_window(F.max("max_y")) > apply_window(F.min("min_y"))
    )
    return _pearson_coefficient(
        has_variance, xy - x * y / n, xx - x * x / n, yy - y * y / n
    )


def _pearson_coefficient(
    has_variance: Column, covariance: Column, variance_x: Column, variance_y: Column
) -> Column:
    ratio = try_divide(covariance, sqrt(variance_x) * sqrt(variance_y))
    return let(
        when(has_variance, ratio),
        lambda value: when(is_finite(value), clamp(value, -1.0, 1.0)),
    )


def clamp(value: Column, low: Column | float, high: Column | float) -> Column:
    """Clamp the value to ``[low, high]``, preserving nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)
