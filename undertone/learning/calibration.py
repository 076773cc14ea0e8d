"""Calibrates sentiment scores against star ratings, as an alternative to the fixed conversion rules."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    floor,
    least,
    sqrt,
    var_pop,
    when,
)

from undertone.functions.statistics import SCORE_TOLERANCE, clamp
from undertone.functions.valence import polarity_to_stars
from undertone.operators.correlation import filter_valid_ratings
from undertone.plans.reuse import checkpoint

# The two scores count as collinear if their squared correlation is this close to 1.
_COLLINEARITY_TOLERANCE = 1e-12

_BINS_PER_UNIT = 100
_BIN_DECIMALS = 6


def fit_title_body_weights(scored: DataFrame) -> DataFrame:
    """Fit a least-squares regression of the rating on the body and title scores.

    Returns one row with the coefficients and the RMSE of both the fit and the fixed rule. With two features, the
    closed-form solution follows from the covariances, which are computed in a single pass.
    """
    body = col("body_score")
    title = col("title_score")
    rating = col("overall")
    var_body = var_pop(body)
    var_title = var_pop(title)
    cov_body_title = covar_pop(body, title)
    cov_body_rating = covar_pop(body, rating)
    cov_title_rating = covar_pop(title, rating)
    determinant = var_body * var_title - cov_body_title * cov_body_title
    is_full_rank = (least(var_body, var_title) > SCORE_TOLERANCE**2) & (
        determinant > _COLLINEARITY_TOLERANCE * var_body * var_title
    )
    body_weight = when(
        is_full_rank,
        (cov_body_rating * var_title - cov_title_rating * cov_body_title) / determinant,
    )
    title_weight = when(
        is_full_rank,
        (cov_title_rating * var_body - cov_body_rating * cov_body_title) / determinant,
    )

    rule_mse = avg(F.pow(polarity_to_stars(col("polarity")) - rating, 2))
    fitted_mse = (
        var_pop(rating)
        - body_weight * cov_body_rating
        - title_weight * cov_title_rating
    )
    return filter_valid_ratings(scored).agg(
        count("*").alias("n_reviews"),
        (avg(rating) - body_weight * avg(body) - title_weight * avg(title)).alias(
            "intercept"
        ),
        body_weight.alias("body_weight"),
        title_weight.alias("title_weight"),
        sqrt(clamp(fitted_mse, 0.0, rule_mse)).alias("rmse_fitted"),
        sqrt(rule_mse).alias("rmse_rule"),
    )


def fit_isotonic_star_curve(scored: DataFrame) -> DataFrame:
    """Fit an isotonic (non-decreasing) regression of the star rating on polarity bins of width 0.01."""
    bin_index = (
        floor(F.round(col("polarity") * _BINS_PER_UNIT, _BIN_DECIMALS))
        .cast("int")
        .alias("band")
    )
    bins = (
        filter_valid_ratings(scored)
        .groupBy(bin_index)
        .agg(count("*").alias("n_reviews"), avg("overall").alias("mean_rating"))
    )
    bins = checkpoint(bins.withColumn("position", col("band").cast("double")))
    if bins.isEmpty():
        return bins.withColumnRenamed("position", "fitted_stars")
    regression = IsotonicRegression(
        featuresCol="position",
        labelCol="mean_rating",
        weightCol="n_reviews",
        predictionCol="fitted_stars",
    )
    return regression.fit(bins).transform(bins).drop("position")
