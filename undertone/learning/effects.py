"""Separates product quality from author bias with an additive effects model."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from undertone.functions.valence import polarity_to_stars
from undertone.operators.authors import filter_attributed_reviews
from undertone.plans.reuse import checkpoint, checkpoint_with_metrics, release
from undertone.plans.skew import lookup_join, repeated_join

_MAX_ITERATIONS = 1_000


def author_adjusted_scores(
    scored_documents: DataFrame, penalty: float = 5.0, tolerance: float = 1e-7
) -> DataFrame:
    """Return each product's star score, both raw and adjusted for author bias.

    Every score is modelled as the corpus mean plus a product effect plus an author effect, with a ridge ``penalty`` on
    all effects. Eliminating the author effects leaves one linear equation per product.

    Args:
        tolerance: guaranteed upper bound on the absolute error of each product effect.
    """
    pairs = filter_attributed_reviews(scored_documents).groupBy(
        "product_id", "reviewer_id"
    )
    pairs, metrics = checkpoint_with_metrics(
        pairs.agg(count("*").alias("n"), F.sum("polarity").alias("total")),
        mean=F.sum("total") / F.sum("n"),
    )
    mean = metrics["mean"] or 0.0
    effects = _fit_product_effects(
        pairs.withColumn("excess", col("total") - col("n") * mean), penalty, tolerance
    )
    product_totals = pairs.groupBy("product_id").agg(
        F.sum("n").alias("n_reviews"), F.sum("total").alias("total")
    )
    return product_totals.join(effects, "product_id").select(
        "product_id",
        "n_reviews",
        polarity_to_stars(col("total") / col("n_reviews")).alias("raw_stars"),
        polarity_to_stars(col("effect") + mean).alias("adjusted_stars"),
    )


def _fit_product_effects(
    pairs: DataFrame, penalty: float, tolerance: float
) -> DataFrame:
    """Fit each product's ``effect`` from per-author review counts (``n``) and mean-centred score sums (``excess``).

    An author's effect is their total ``excess``, minus the effects of the products they reviewed, divided by their
    regularized count (``mass``: review count plus penalty). Substituting this into the product equations couples
    products that share an author. The coupling is applied per author, so product pairs are never materialized.
    """
    authors = pairs.groupBy("reviewer_id").agg(
        (F.sum("n") + penalty).alias("mass"), F.sum("excess").alias("habit")
    )
    n, share = col("n"), col("share")
    pairs = lookup_join(pairs, authors, "reviewer_id", scatter_by="product_id")
    pairs = checkpoint(pairs.withColumn("share", n / col("mass")))
    equations = pairs.groupBy("product_id").agg(
        F.sum(col("excess") - share * col("habit")).alias("residual"),
        (F.sum(n) + penalty).alias("mass"),
        (F.sum(n - share * n) + penalty).alias("diagonal"),
        ((F.sum(share) + 1) * penalty).alias("margin"),
    )
    counts, shares = (
        pairs.select("product_id", "reviewer_id", weight) for weight in (n, share)
    )
    with (
        repeated_join(counts, "product_id", scatter_by="reviewer_id") as join_products,
        repeated_join(shares, "reviewer_id", scatter_by="product_id") as join_authors,
    ):

        def apply_author_coupling(vector: DataFrame) -> DataFrame:
            author_sums = (
                join_products(vector)
                .groupBy("reviewer_id")
                .agg(expr("sum(n * value) AS value"))
            )
            return join_authors(author_sums).selectExpr(
                "product_id", "-share * value AS image"
            )

        effects = _solve_conjugate_gradient(equations, apply_author_coupling, tolerance)
    release(pairs)
    return effects


def _solve_conjugate_gradient(
    equations: DataFrame, coupling: Callable[[DataFrame], DataFrame], tolerance: float
) -> DataFrame:
    """Solve ``mass * effect + coupling(effect) = residual``, using ``diagonal`` as a Jacobi preconditioner.

    Uses the variant of Chronopoulos and Gear (1989), which computes all inner products in one job per iteration.
    Each equation is diagonally dominant by its ``margin``, so ``max(abs(residual) / margin)`` bounds the error.
    """
    zeros = dict.fromkeys(["effect", "direction", "direction_image"], lit(0.0))
    state = last_checkpoint = checkpoint(equations.withColumns(zeros))
    sum_exprs = [
        F.sum(name).alias(name) for name in (*state.drop("product_id").columns, "image")
    ]
    residual = col("residual")
    image = col("image")
    preconditioned = residual / col("diagonal")
    metric_exprs = {
        "energy": F.sum(residual * preconditioned),
        "curvature": F.sum(image * preconditioned),
        "error": F.max(F.abs(residual) / col("margin")),
    }
    gamma, alpha = math.inf, 1.0
    for _ in range(_MAX_ITERATIONS):
        coupled = coupling(state.select("product_id", preconditioned.alias("value")))
        terms = state.withColumn("image", col("mass") * preconditioned).unionByName(
            coupled, allowMissingColumns=True
        )
        state, metrics = checkpoint_with_metrics(
            terms.groupBy("product_id").agg(*sum_exprs), **metric_exprs
        )
        release(last_checkpoint)
        last_checkpoint = state
        if (metrics["error"] or 0.0) <= tolerance:
            return state.select("product_id", "effect")

        beta = metrics["energy"] / gamma
        gamma = metrics["energy"]
        alpha = gamma / (metrics["curvature"] - beta * gamma / alpha)
        direction = preconditioned + col("direction") * beta
        direction_image = image + col("direction_image") * beta
        state = state.withColumns(
            {
                "direction": direction,
                "direction_image": direction_image,
                "effect": col("effect") + direction * alpha,
                "residual": residual - direction_image * alpha,
            }
        )
    raise ArithmeticError(
        f"The product effects did not converge in {_MAX_ITERATIONS} iterations"
    )
