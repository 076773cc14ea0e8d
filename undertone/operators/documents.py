"""Reads schemaless collections as typed columns, and updates individual fields while preserving the rest.

A collection has the columns ``oid`` and ``doc``. :func:`parse` adds the ``fields`` column used by the other operators.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    coalesce,
    col,
    count,
    count_if,
    lit,
    posexplode_outer,
    size,
    sort_array,
    struct,
    when,
)

from undertone.functions import json_fields, measures
from undertone.functions.dictionaries import Dictionaries
from undertone.operators.scoring import score_reviews
from undertone.plans.reuse import checkpoint_with_metrics, with_computed_column

# Maps output column names to the string fields of a review document.
_REVIEW_STRING_FIELDS = {
    "product_id": "asin",
    "reviewer_id": "reviewerID",
    "reviewer_name": "reviewerName",
    "title": "summary",
    "body": "reviewText",
    "review_time": "reviewTime",
}
_RATING_FIELD = "overall"

SCORE_FIELD = "score"
AVERAGE_FIELD = "score_average"

NOT_AN_OBJECT = "not_an_object"


def parse(collection: DataFrame) -> DataFrame:
    """Parse ``doc`` into a ``fields`` column, which is null unless the text is a single complete JSON object."""
    return with_computed_column(
        collection, "fields", json_fields.parse_object(col("doc"))
    )


def filter_valid_documents(collection: DataFrame) -> DataFrame:
    """Parse the collection and keep the documents that are JSON objects."""
    return parse(collection).filter("fields IS NOT NULL")


def filter_invalid_documents(collection: DataFrame) -> DataFrame:
    """Return the documents that are not JSON objects, with a rejection ``reason``."""
    return (
        parse(collection)
        .filter("fields IS NULL")
        .select("oid", "doc", lit(NOT_AN_OBJECT).alias("reason"))
    )


def conform_reviews(parsed_docs: DataFrame) -> DataFrame:
    """Add the typed review columns, and list the remaining field names in ``other_fields``."""
    return parsed_docs.withColumns(_review_columns())


def score_documents(parsed_docs: DataFrame, dictionaries: Dictionaries) -> DataFrame:
    """Conform and score the scorable review documents, adding ``polarity`` and copying ``product_id`` to ``asin``."""
    scored_docs = score_reviews(
        conform_reviews(parsed_docs), dictionaries, title="title", body="body"
    )
    return scored_docs.withColumn("asin", col("product_id"))


def with_product_id(parsed_docs: DataFrame) -> DataFrame:
    """Add the ``asin`` column, which is null unless the field is a JSON string."""
    return with_computed_column(
        parsed_docs, "asin", json_fields.get_string_field(col("fields"), "asin")
    )


def deduplicate_products(parsed_products: DataFrame, **columns: Column) -> DataFrame:
    """Deduplicate by ``asin``, keeping the lowest ``oid`` and the given columns from that document."""
    record = struct("oid", *(value.alias(name) for name, value in columns.items()))
    products = (
        with_product_id(parsed_products)
        .filter("asin IS NOT NULL")
        .select("asin", record.alias("first"))
    )
    return (
        products.groupBy("asin")
        .agg(F.min("first").alias("first"))
        .select("asin", "first.*")
    )


def has_field(name: str) -> Column:
    """Check whether a parsed document has a top-level field, even if its value is JSON null."""
    return json_fields.get_field(col("fields"), name).isNotNull()


def set_numeric_field(
    collection: DataFrame, name: str, value: Column, is_present: Column | None = None
) -> DataFrame:
    """Add or replace a numeric top-level field in every document.

    Args:
        is_present: whether a document already has the field. If omitted, the collection must already be parsed.
    """
    is_present = has_field(name) if is_present is None else is_present
    updated_doc = json_fields.set_field(
        col("doc"), name, value.cast("string"), is_present
    )
    return collection.select("oid", updated_doc.alias("doc"))


def summarize_documents(collection: DataFrame, numeric_field: str) -> DataFrame:
    """Return each valid document with its product ID, the given numeric field and its field count."""
    fields = col("fields")
    return with_product_id(filter_valid_documents(collection)).select(
        "oid",
        "asin",
        json_fields.get_number_field(fields, numeric_field).alias(numeric_field),
        size(json_fields.get_field_names(fields)).alias("n_fields"),
        "doc",
    )


def reviews_as_documents(reviews: DataFrame) -> DataFrame:
    """Convert relational reviews to the field names and date format used by review documents."""
    date = measures.format_document_date(measures.utc_date(col("reviewtime")))
    rating, score = (
        when(measures.is_finite(col(name)), col(name))
        for name in ("overall", "polarity")
    )
    return reviews.select(
        col("id").alias("_id"),
        "asin",
        col("reviewername").alias("reviewerName"),
        col("title").alias("summary"),
        col("reviewtext").alias("reviewText"),
        rating.alias(_RATING_FIELD),
        score.alias(SCORE_FIELD),
        date.alias("reviewTime"),
    )


def profile_fields(parsed_docs: DataFrame) -> DataFrame:
    """Compute the document count, share of documents and lowest ``oid`` per top-level field name and JSON type."""
    # Each document yields exactly one row at position 0, or one with a null position if the document is empty.
    members = posexplode_outer(json_fields.members(col("fields")))
    fields = parsed_docs.select("oid", members.alias("pos", "field_name", "value"))
    counts = fields.groupBy(
        "field_name", json_fields.json_type(col("value")).alias("json_type")
    ).agg(
        count("*").alias("n_docs"),
        count_if(coalesce("pos", lit(0)) == 0).alias("n_leading"),
        F.min("oid").alias("first_oid"),
    )
    counts, metrics = checkpoint_with_metrics(counts, n_objects=F.sum("n_leading"))
    share = col("n_docs") / lit(metrics["n_objects"]).cast("bigint")
    return counts.filter("field_name IS NOT NULL").select(
        "field_name", "json_type", "n_docs", share.alias("share"), "first_oid"
    )


@cache
def _review_columns() -> dict[str, Column]:
    fields = col("fields")
    string_columns = {
        column: json_fields.get_string_field(fields, name)
        for column, name in _REVIEW_STRING_FIELDS.items()
    }
    other_fields = array_except(
        json_fields.get_field_names(fields),
        lit([*_REVIEW_STRING_FIELDS.values(), _RATING_FIELD]),
    )
    return {
        **string_columns,
        "rating": json_fields.get_number_field(fields, _RATING_FIELD),
        "reviewed_on": measures.parse_document_date(string_columns["review_time"]),
        "other_fields": sort_array(other_fields),
    }
