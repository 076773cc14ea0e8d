"""Aggregates sentiment across the product catalogue: by category, brand, variant family and related products."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    explode_outer,
    flatten,
    forall,
    inline,
    lit,
    lower,
    struct,
    transform,
    trim,
)

from undertone.functions import json_fields
from undertone.functions.measures import MAX_STARS, MIN_STARS
from undertone.functions.statistics import clamp, safe_mean
from undertone.functions.valence import settled, polarity_to_stars
from undertone.operators.documents import deduplicate_products, with_product_id
from undertone.operators.products import average_polarity, polarity_totals
from undertone.plans.graphs import connected_components, propagate_values
from undertone.plans.reuse import checkpoint, checkpoint_with_metrics, stage
from undertone.plans.skew import lookup_join

CATEGORY_SEPARATOR = " > "


def category_sentiment(
    scored_reviews: DataFrame, parsed_products: DataFrame
) -> DataFrame:
    """Compute product count, review count and mean polarity for every node of the category tree."""
    products = deduplicate_products(
        parsed_products, nodes=_category_path_prefixes(col("fields"))
    )
    return (
        products.join(polarity_totals(scored_reviews), "asin", "left")
        .select("n_reviews", "polarity_sum", inline("nodes"))
        .groupBy("depth", "category")
        .agg(
            count("*").alias("n_products"), *_pooled_review_aggregates("mean_polarity")
        )
    )


def brand_sentiment(scored_reviews: DataFrame, parsed_products: DataFrame) -> DataFrame:
    """Compute each brand's mean polarity over reviews and over reviewed products, and its lowest-scoring product."""
    brand = lower(trim(json_fields.get_string_field(col("fields"), "brand")))
    product_brands = deduplicate_products(parsed_products, brand=brand)
    n_reviews = col("n_reviews")
    mean = col("mean_polarity")
    return (
        product_brands.filter("brand != ''")
        .join(average_polarity(scored_reviews), "asin")
        .groupBy("brand")
        .agg(
            count("*").alias("n_products"),
            F.sum(n_reviews).alias("n_reviews"),
            (F.sum(mean * n_reviews) / F.sum(n_reviews)).alias("review_mean"),
            avg(mean).alias("product_mean"),
            F.min(struct(settled(mean), "asin")).asin.alias("worst_asin"),
        )
    )


def family_sentiment(
    scored_reviews: DataFrame, parsed_products: DataFrame
) -> DataFrame:
    """Return the pooled sentiment of each product's family, i.e. its connected component in the variant graph."""
    products, edges = _build_product_graph(parsed_products, "related.variants")
    members = products.join(connected_components(edges), "node", "left")
    members = checkpoint(
        members.selectExpr("node AS asin", "coalesce(component, node) AS component")
    )
    families = (
        members.join(polarity_totals(scored_reviews), "asin", "left")
        .groupBy("component")
        .agg(
            F.min("asin").alias("family"),
            count("*").alias("n_members"),
            *_pooled_review_aggregates("family_polarity"),
        )
    )
    return lookup_join(members, families, "component", scatter_by="asin").drop(
        "component"
    )


def related_product_estimates(
    scored_reviews: DataFrame,
    parsed_products: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-7,
) -> DataFrame:
    """Estimate each product's star rating from its own reviews, falling back to co-purchased products.

    An unreviewed product deviates from the corpus mean by ``damping`` times the mean deviation of its neighbours.
    These equations are solved iteratively until every polarity is within ``tolerance`` of the exact solution.
    """
    averages, metrics = checkpoint_with_metrics(
        average_polarity(scored_reviews),
        mean=F.sum(col("mean_polarity") * col("n_reviews")) / F.sum("n_reviews"),
    )
    corpus_mean = metrics["mean"] or 0.0
    deviation = (col("mean_polarity") - corpus_mean).alias("own")
    reviewed_products = averages.select(
        col("asin").alias("node"), "n_reviews", deviation
    )

    products, edges = _build_product_graph(parsed_products, "related.also_bought")
    edges = checkpoint(edges)
    degrees = edges.groupBy("node").agg(count("*").cast("int").alias("n_neighbours"))
    products = stage(
        products.join(degrees, "node", "left").join(reviewed_products, "node", "left")
    )
    estimates = _propagate_deviations(products, edges, damping, tolerance)
    stars = polarity_to_stars(coalesce("own", "value", lit(0.0)) + corpus_mean)
    return products.join(estimates, "node", "left").select(
        col("node").alias("asin"),
        coalesce("n_reviews", lit(0)).alias("n_reviews"),
        coalesce("n_neighbours", lit(0)).alias("n_neighbours"),
        clamp(stars, MIN_STARS, MAX_STARS).alias("stars"),
    )


def _propagate_deviations(
    products: DataFrame, edges: DataFrame, damping: float, tolerance: float
) -> DataFrame:
    """Estimate the deviation (``value``) of products with a null ``own``, iterating only over edges between them."""
    weights = products.filter("own IS NULL").select(
        "node", (damping / col("n_neighbours")).alias("weight")
    )
    known_deviations = products.filter("own IS NOT NULL").selectExpr(
        "node AS neighbour", "own"
    )
    weighted_edges = lookup_join(edges, weights, "node", scatter_by="neighbour")
    weighted_edges = checkpoint(
        lookup_join(
            weighted_edges, known_deviations, "neighbour", scatter_by="node", how="left"
        )
    )
    # Each iteration shrinks the error by the damping factor, so the last update bounds the remaining error.
    return propagate_values(
        weighted_edges.filter("own IS NULL").drop("own"),
        weighted_edges.filter("own IS NOT NULL").selectExpr(
            "node", "weight * own AS value"
        ),
        until=tolerance * (1 - damping) / damping,
    )


def _build_product_graph(
    parsed_products: DataFrame, field_path: str
) -> tuple[DataFrame, DataFrame]:
    """Return all products (``node``) and their distinct edges (``node``, ``neighbour``), excluding self-loops."""
    product_docs = with_product_id(parsed_products).filter("asin IS NOT NULL")
    neighbour = explode_outer(
        json_fields.get_string_array_field(col("fields"), field_path)
    ).alias("neighbour")
    candidate_edges = checkpoint(
        product_docs.select(col("asin").alias("node"), neighbour).distinct()
    )
    products = candidate_edges.select("node").distinct()
    edges = lookup_join(
        candidate_edges.filter("node != neighbour"),
        products.toDF("neighbour"),
        "neighbour",
        scatter_by="node",
        how="left_semi",
    )
    return products, edges


def _category_path_prefixes(fields: Column) -> Column:
    """Return the distinct prefixes of a product's category paths, ignoring paths with non-string elements."""

    def build_prefixes(path: Column) -> Column:
        return transform(
            path,
            lambda _, i: struct(
                (i + 1).alias("depth"),
                concat_ws(CATEGORY_SEPARATOR, F.slice(path, 1, i + 1)).alias(
                    "category"
                ),
            ),
        )

    raw_paths = json_fields.as_array(json_fields.get_field(fields, "categories"))
    paths = transform(
        raw_paths,
        lambda path: transform(json_fields.as_array(path), json_fields.as_string),
    )
    valid_paths = F.filter(
        paths, lambda path: forall(path, lambda name: name.isNotNull())
    )
    return array_distinct(flatten(transform(valid_paths, build_prefixes)))


def _pooled_review_aggregates(mean_alias: str) -> list[Column]:
    n_reviews = coalesce(F.sum("n_reviews"), lit(0))
    return [
        n_reviews.alias("n_reviews"),
        safe_mean(F.sum("polarity_sum"), n_reviews).alias(mean_alias),
    ]
