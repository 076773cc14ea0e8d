"""Score reviews as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from undertone.functions.dictionaries import Dictionaries
from undertone.operators.listings import join_products
from undertone.operators.scoring import score_reviews
from undertone.plans.probes import prefilter_by_keys
from undertone.sources.layouts import TableSpec
from undertone.sources.versioned import VersionedTable
from undertone.streaming.base import StreamJob

SCORED_MESSAGES = TableSpec(
    "scored_messages",
    {
        "feed_no": "bigint",
        "id": "bigint",
        "asin": "string",
        "overall": "double",
        "polarity": "double",
        "product_title": "string",
    },
)


class ScoredReviews(StreamJob):
    """Append each scorable message exactly once, enriched with its product title.

    Messages can be redelivered at any time, so the deduplication state retains every ``feed_no`` and nothing else.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        dictionaries: Dictionaries,
        products: DataFrame,
    ):
        super().__init__(spark, folder)
        self.dictionaries = dictionaries
        self.products = products.select("id", "title")
        self.table = VersionedTable(spark, folder, SCORED_MESSAGES)

    def transform(self, messages: DataFrame) -> DataFrame:
        # Score before deduplicating to avoid shuffling the review text.
        scored = score_reviews(messages, self.dictionaries).select(
            "feed_no", "id", "asin", "overall", "polarity"
        )
        return scored.dropDuplicates(["feed_no"])

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        products = prefilter_by_keys(self.products, "id", batch.select("asin"))
        self.table.append(
            batch_id, join_products(batch, products, "left", review_key="feed_no")
        )

    def result(self) -> DataFrame:
        return self.table.read()
