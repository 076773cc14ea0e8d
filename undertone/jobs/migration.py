"""Migrates reviews between document and relational stores, and exports them in sorted order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    monotonically_increasing_id,
    when,
)

from undertone.functions.json_fields import get_string_field
from undertone.functions.measures import utc_midnight_epoch
from undertone.operators import documents
from undertone.operators.constraints import flag_unknown_products, validate_products
from undertone.operators.documents import NOT_AN_OBJECT
from undertone.operators.listings import sort_by_product
from undertone.plans.reuse import stage
from undertone.plans.sizing import get_shuffle_partitions, spread
from undertone.plans.unions import union_with_labels
from undertone.sources.layouts import (
    PRODUCT_DOCS,
    PRODUCTS,
    REJECTED_DOCS,
    REVIEW_DOCS,
    REVIEWS,
    TableSpec,
)
from undertone.sources.stores import FolderStore, Store, fail_if_tables_exist

REVIEW_ORIGINS = TableSpec("review_origins", {"id": "bigint", "oid": "string"}, "id")
SORTED_REVIEWS = REVIEWS.named("sorted_reviews").with_columns(row_no="bigint")
EXPORTED_REVIEWS = TableSpec(
    REVIEW_DOCS.name,
    {
        "_id": "bigint",
        "asin": "string",
        "reviewerName": "string",
        "summary": "string",
        "reviewText": "string",
        "overall": "double",
        "score": "double",
        "reviewTime": "string",
    },
)

# Spark pads part file numbers to five digits; beyond that, file name order would not match range partition order.
_MAX_SORTED_FILES = 100_000


def documents_to_tables(
    source: Store,
    target: Store,
    review_docs: TableSpec = REVIEW_DOCS,
    product_docs: TableSpec = PRODUCT_DOCS,
) -> None:
    """Migrate the collections to the ``products`` and ``reviews`` tables, enforcing all table constraints.

    ``review_origins`` maps each new review id to its source document. Rejected documents are appended to
    ``rejected_docs`` with the rejection reason.
    """
    fail_if_tables_exist(target, PRODUCTS, REVIEWS, REVIEW_ORIGINS)
    products = _build_product_rows(source.read(product_docs))
    target.create(PRODUCTS, products.filter("reason IS NULL"))
    reviews = _build_review_rows(source.read(review_docs), target.read(PRODUCTS))
    target.create(REVIEWS, reviews.filter("reason IS NULL"))
    target.create(REVIEW_ORIGINS, reviews.filter("reason IS NULL"))
    rejected_by_collection = {
        product_docs.name: _get_rejected_documents(products, source.read(product_docs)),
        review_docs.name: _get_rejected_documents(reviews, source.read(review_docs)),
    }
    target.append(
        REJECTED_DOCS, union_with_labels("collection_name", rejected_by_collection)
    )


def tables_to_documents(source: Store, target: Store) -> None:
    """Export the reviews table to a new collection, omitting null fields."""
    target.create(
        EXPORTED_REVIEWS, documents.reviews_as_documents(source.read(REVIEWS))
    )


def export_sorted(source: Store, target: FolderStore) -> None:
    """Write ``sorted_reviews``, sorted by product and numbered from 0. File name order matches the sort order."""
    if get_shuffle_partitions(source.spark) > _MAX_SORTED_FILES:
        raise ValueError(
            f"A sorted export needs spark.sql.shuffle.partitions of at most {_MAX_SORTED_FILES:,}"
        )
    target.create(SORTED_REVIEWS, sort_by_product(source.read(REVIEWS)))


def _get_rejected_documents(validated: DataFrame, collection: DataFrame) -> DataFrame:
    return collection.join(
        validated.filter("reason IS NOT NULL").select("oid", "reason").distinct(), "oid"
    )


def _build_product_rows(collection: DataFrame) -> DataFrame:
    """Conform product documents to the product schema, with their ``oid`` and rejection ``reason`` (null if valid)."""
    fields = col("fields")
    parsed = documents.with_product_id(
        documents.parse(spread(collection))
    ).withColumnRenamed("asin", "id")
    text_cols = (
        get_string_field(fields, name).alias(name) for name in ("title", "description")
    )
    reason = when(fields.isNull(), NOT_AN_OBJECT).otherwise(col("reason"))
    candidates = stage(
        validate_products(parsed).select(
            "oid", "id", *text_cols, reason.alias("reason")
        )
    )
    first_oids = (
        candidates.groupBy("id")
        .agg(F.min("oid").alias("oid"))
        .selectExpr("oid", "true AS is_first")
    )
    flagged = candidates.dropDuplicates(["oid"]).join(first_oids, "oid", "left")
    duplicate_reason = when(isnull("is_first"), "duplicate_id")
    return flagged.withColumns(
        {"reason": coalesce("reason", duplicate_reason), "polarityavg": lit(None)}
    )


def _build_review_rows(collection: DataFrame, products: DataFrame) -> DataFrame:
    """Conform review documents to the review schema, with their ``oid`` and rejection ``reason`` (null if valid).

    The rows are staged so that the generated ids are stable across later reads.
    """
    reason = when(isnull("fields"), NOT_AN_OBJECT).when(
        REVIEWS.too_long("reviewername", col("reviewer_name")), "name_too_long"
    )
    candidates = documents.conform_reviews(documents.parse(spread(collection))).select(
        "oid",
        monotonically_increasing_id().alias("id"),
        col("reviewer_name").alias("reviewername"),
        col("body").alias("reviewtext"),
        "title",
        utc_midnight_epoch(col("reviewed_on")).alias("reviewtime"),
        col("product_id").alias("asin"),
        col("rating").alias("overall"),
        reason.alias("reason"),
    )
    return flag_unknown_products(stage(candidates), products, row_key="oid").withColumn(
        "polarity", lit(None)
    )
