"""Buffer reviews of unknown products until the product arrives on the product feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from undertone.plans.probes import prefilter_by_keys
from undertone.plans.reuse import cached
from undertone.plans.skew import lookup_join
from undertone.sources.keyed import HashBucketedTable
from undertone.sources.layouts import PRODUCT_FEED, REVIEW_FEED, TableSpec
from undertone.sources.versioned import VersionedTable
from undertone.streaming.base import StreamJob

_MESSAGE_COLUMNS = {
    "feed_no": "bigint",
    "received_at": "timestamp_ntz",
    "id": "bigint",
    "asin": "string",
}
_LISTING_COLUMNS = {
    "listed_at": "timestamp_ntz",
    "listing_no": "bigint",
    "product_title": "string",
}

LISTINGS = TableSpec("listings", {"asin": "string", **_LISTING_COLUMNS})
PENDING = TableSpec("pending_reviews", _MESSAGE_COLUMNS)
RELEASED = TableSpec("released_reviews", _MESSAGE_COLUMNS)


class AwaitingProducts(StreamJob):
    """Join the review feed to the product feed with no time bound on late-arriving products.

    Spark's stream-stream join would need a time bound to emit unmatched rows. Instead, a review stays in
    ``pending_reviews`` until its product is in ``listings``, then moves permanently to ``released_reviews``. A
    product's listing is its earliest message; if an earlier one arrives late, only that listing row is updated.
    """

    feeds = (REVIEW_FEED, PRODUCT_FEED)

    def __init__(self, spark: SparkSession, folder: str, products: DataFrame):
        super().__init__(spark, folder)
        self.catalogue = products.select(col("id").alias("asin"))
        self.listings = HashBucketedTable(spark, folder, LISTINGS, ["asin"])
        self.pending = HashBucketedTable(
            spark, folder, PENDING, ["feed_no"], bucket_by="asin"
        )
        self.released = VersionedTable(spark, folder, RELEASED)

    def transform(self, reviews: DataFrame, products: DataFrame) -> DataFrame:
        listing_expr = "struct(received_at AS listed_at, feed_no AS listing_no, title AS product_title) AS listing"
        listings = products.filter("id IS NOT NULL").selectExpr(
            "id AS asin", listing_expr
        )
        messages = (
            reviews.filter("asin IS NOT NULL")
            .select(*_MESSAGE_COLUMNS)
            .dropDuplicates(["feed_no"])
        )
        return messages.unionByName(listings, allowMissingColumns=True)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        new_listings = batch.filter("listing IS NOT NULL").select("asin", "listing.*")
        self.listings.merge(batch_id, new_listings, _get_earliest_listings)

        messages = batch.filter("listing IS NULL").select(*_MESSAGE_COLUMNS)
        catalogue = prefilter_by_keys(self.catalogue, "asin", messages.select("asin"))
        unmatched = lookup_join(
            messages, catalogue, "asin", scatter_by="feed_no", how="left_anti"
        )
        with cached(unmatched):
            listings = self.listings.near(
                new_listings.select("asin").union(unmatched.select("asin"))
            )
            candidates = self.pending.near(new_listings).unionByName(unmatched)
            with cached(
                lookup_join(
                    candidates, listings, "asin", scatter_by="feed_no", how="left"
                )
            ) as joined:
                self.released.append(batch_id, joined.filter("listing_no IS NOT NULL"))
                self.pending.upsert(batch_id, joined, keep="listing_no IS NULL")

    def result(self) -> DataFrame:
        outcome = when(col("listed_at") > col("received_at"), "waited").otherwise(
            "ready"
        )
        released = lookup_join(
            self.released.read(), self.listings.read(), "asin", scatter_by="feed_no"
        )
        pending = self.pending.read().withColumn("outcome", lit("pending"))
        combined = released.withColumn("outcome", outcome).unionByName(
            pending, allowMissingColumns=True
        )
        return combined.select(
            "feed_no", "id", "asin", "outcome", "listing_no", "product_title"
        )


def _get_earliest_listings(known: DataFrame, offered: DataFrame) -> DataFrame:
    earliest = (
        known.unionByName(offered)
        .groupBy("asin")
        .agg(F.min(struct(*_LISTING_COLUMNS)).alias("listing"))
    )
    return earliest.select("asin", "listing.*")
