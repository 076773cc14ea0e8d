"""Scores a collection of review documents and adds the mean score to the product documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, lit

from undertone.functions.dictionaries import Dictionaries
from undertone.jobs.report import ScoringReport
from undertone.operators import documents
from undertone.operators.documents import AVERAGE_FIELD, NOT_AN_OBJECT, SCORE_FIELD
from undertone.operators.products import average_polarity
from undertone.operators.scoring import with_polarity
from undertone.plans.reuse import staged
from undertone.plans.sizing import spread
from undertone.plans.skew import lookup_join
from undertone.plans.unions import union_with_labels
from undertone.sources.layouts import (
    PRODUCT_DOCS,
    REJECTED_DOCS,
    REVIEW_DOCS,
    TableSpec,
)
from undertone.sources.stores import Store, fail_if_tables_exist

SCORES = REVIEW_DOCS.named("scores")
PRODUCTS_SCORE = PRODUCT_DOCS.named("products_score")


def run(
    source: Store,
    target: Store,
    dictionaries: Dictionaries,
    reviews: TableSpec = REVIEW_DOCS,
    products: TableSpec = PRODUCT_DOCS,
) -> ScoringReport:
    """Create the ``scores`` and ``products_score`` collections and quarantine malformed documents in ``rejected_docs``.

    Each source collection is scanned and parsed once. All outputs derive from the documents and metadata staged in
    that pass.

    Raises:
        FileExistsError: if either output collection already exists. Raised before anything is written.
    """
    fail_if_tables_exist(target, SCORES, PRODUCTS_SCORE)
    conformed = documents.conform_reviews(documents.parse(spread(source.read(reviews))))
    enriched = with_polarity(conformed, dictionaries, title="title", body="body")
    with (
        staged(
            _with_field_metadata(
                enriched, SCORE_FIELD, "polarity", col("rating").alias("overall")
            )
        ) as staged_reviews,
        staged(
            _with_field_metadata(documents.parse(source.read(products)), AVERAGE_FIELD)
        ) as staged_products,
    ):
        staged_by_name = {reviews.name: staged_reviews, products.name: staged_products}
        malformed = {
            name: df.filter("unreadable").select("oid", "doc")
            for name, df in staged_by_name.items()
        }
        rejected = union_with_labels("collection_name", malformed).withColumn(
            "reason", lit(NOT_AN_OBJECT)
        )
        target.append(REJECTED_DOCS, rejected)

        scored_reviews = staged_reviews.filter("polarity IS NOT NULL")
        field_exists = col("has_old")
        target.append(
            SCORES,
            documents.set_numeric_field(
                scored_reviews, SCORE_FIELD, col("polarity"), field_exists
            ),
        )
        scored_products = lookup_join(
            staged_products, average_polarity(scored_reviews), "asin", scatter_by="oid"
        )
        target.create(
            PRODUCTS_SCORE,
            documents.set_numeric_field(
                scored_products, AVERAGE_FIELD, col("mean_polarity"), field_exists
            ),
        )
        return ScoringReport.of(scored_reviews)


def _with_field_metadata(
    parsed: DataFrame, score_field: str, *extra_columns: Column | str
) -> DataFrame:
    """Select the documents with their product ID, malformed and existing-score flags, and any extra columns."""
    flags = [
        isnull("fields").alias("unreadable"),
        documents.has_field(score_field).alias("has_old"),
    ]
    return documents.with_product_id(parsed).select(
        "oid", "doc", "asin", *flags, *extra_columns
    )


def append_scores(
    review_docs: DataFrame, target: Store, dictionaries: Dictionaries
) -> None:
    """Append each scorable review document to ``scores`` with its ``score``, preserving its ID and other fields."""
    scored_reviews = documents.score_documents(
        documents.filter_valid_documents(spread(review_docs)), dictionaries
    )
    target.append(
        SCORES,
        documents.set_numeric_field(scored_reviews, SCORE_FIELD, col("polarity")),
    )


def quarantine_malformed_documents(
    source: Store, target: Store, *collections: TableSpec
) -> None:
    """Append documents that are not valid JSON objects to ``rejected_docs``."""
    malformed = {
        spec.name: documents.filter_invalid_documents(source.read(spec))
        for spec in collections
    }
    target.append(REJECTED_DOCS, union_with_labels("collection_name", malformed))
