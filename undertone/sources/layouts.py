"""Table schemas and the constraints that relational stores enforce on them."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import length

from undertone.functions.statistics import EXACT_SUM_TYPE


@dataclass(frozen=True)
class TableSpec:
    """A table definition: name, columns and their SQL types, key, and maximum string lengths."""

    name: str
    columns: Mapping[str, str]
    key: str | None = None
    max_lengths: Mapping[str, int] = field(default_factory=dict)

    @property
    def schema(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )

    @property
    def is_collection(self) -> bool:
        """Whether the table stores schemaless documents as IDs and JSON strings."""
        return list(self.columns) == ["oid", "doc"]

    def named(self, name: str) -> TableSpec:
        """Return a copy of this spec with a different table name."""
        return replace(self, name=name)

    def with_columns(self, **columns: str) -> TableSpec:
        """Return a copy of this spec with columns added or their types overridden."""
        return replace(self, columns={**self.columns, **columns})

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the declared columns in schema order and cast them to their declared types."""
        return df.selectExpr(
            *(
                f"CAST({name} AS {data_type}) AS {name}"
                for name, data_type in self.columns.items()
            )
        )

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with this schema."""
        return self.conform(
            spark.range(0).selectExpr(*(f"NULL AS {name}" for name in self.columns))
        ).limit(0)

    def too_long(self, column: str, value: Column | None = None) -> Column:
        """Check whether ``value`` (by default the column itself) exceeds the column's length limit in code points."""
        return length(column if value is None else value) > self.max_lengths[column]


_REVIEW_COLUMNS = {
    "id": "bigint",
    "reviewername": "string",
    "reviewtext": "string",
    "title": "string",
    "reviewtime": "int",
    "asin": "string",
    "overall": "double",
}
_PRODUCT_COLUMNS = {
    "id": "string",
    "title": "string",
    "description": "string",
    "polarityavg": "double",
}
_ENVELOPE_COLUMNS = {"feed_no": "bigint", "received_at": "timestamp_ntz"}

REVIEWS = TableSpec(
    "reviews",
    {**_REVIEW_COLUMNS, "polarity": "double"},
    "id",
    {"reviewername": 50, "asin": 20},
)
REVIEWS_SCORE = REVIEWS.named("reviews_score")
PRODUCTS = TableSpec("products", _PRODUCT_COLUMNS, "id", {"id": 20})
PRODUCTS_SCORE = PRODUCTS.named("products_score")
PRODUCT_AVERAGES = TableSpec(
    "product_averages",
    {
        "asin": "string",
        "n_reviews": "bigint",
        "mean_polarity": "double",
        "polarity_sum": EXACT_SUM_TYPE,
    },
    "asin",
)

# Feeds use at-least-once delivery, so a feed_no may be duplicated. Duplicates always have identical content.
REVIEW_FEED = TableSpec(
    "review_feed", {**_ENVELOPE_COLUMNS, **_REVIEW_COLUMNS}, "feed_no"
)
PRODUCT_FEED = TableSpec(
    "product_feed", {**_ENVELOPE_COLUMNS, **_PRODUCT_COLUMNS}, "feed_no"
)

REVIEW_DOCS = TableSpec("review_docs", {"oid": "string", "doc": "string"}, "oid")
PRODUCT_DOCS = REVIEW_DOCS.named("product_docs")
REJECTED_DOCS = TableSpec(
    "rejected_docs",
    {"collection_name": "string", "oid": "string", "doc": "string", "reason": "string"},
)

DICTIONARY_LINES = TableSpec(
    "dictionary_lines",
    {"line_no": "bigint", "file_name": "string", "line_text": "string"},
)
LONG_TEXTS = TableSpec("documents", {"doc_id": "bigint", "text": "string"}, "doc_id")
