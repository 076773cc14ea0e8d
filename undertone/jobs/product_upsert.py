"""Upserts a feed of product messages into the product score table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, count_distinct, isnull, lit, when

from undertone.operators.constraints import validate_products
from undertone.operators.feeds import net_product_updates
from undertone.operators.products import upsert_products
from undertone.sources.layouts import PRODUCT_FEED, PRODUCTS, PRODUCTS_SCORE
from undertone.sources.versioned import VersionedTable


class ProductUpsert:
    """Maintains the ``products_score`` and ``rejected_products`` tables in a directory.

    The merged table replaces the old one atomically. Runs are idempotent: replaying a feed writes nothing.
    """

    def __init__(self, spark: SparkSession, target: str):
        self.products = VersionedTable(spark, target, PRODUCTS_SCORE)
        self.quarantine = VersionedTable(
            spark,
            target,
            PRODUCT_FEED.named("rejected_products").with_columns(reason="string"),
        )

    def run(self, initial: DataFrame, feed: DataFrame) -> DataFrame:
        """Upsert the feed and return the stored table with each product's ``n_messages`` and ``outcome``.

        Args:
            initial: rows used to seed the table if it does not exist yet. Outcomes are relative to these rows.
        """
        is_rerun = self.products.next_version > 1
        self.products.replace(0, initial)
        validated = validate_products(feed)
        rejected = validated.filter("reason IS NOT NULL").distinct()
        newly_rejected = rejected.join(
            self.quarantine.read().select("feed_no"), "feed_no", "left_anti"
        )
        if not (is_rerun and newly_rejected.isEmpty()):
            self.quarantine.append(self.quarantine.next_version, newly_rejected)

        valid_messages = validated.filter("reason IS NULL")
        existing = self.products.read()
        updates = net_product_updates(valid_messages)
        changes = updates.select("id", "polarityavg").subtract(
            existing.select("id", "polarityavg")
        )
        if not (is_rerun and changes.isEmpty()):
            self.products.replace(
                self.products.next_version, upsert_products(existing, updates)
            )

        message_counts = valid_messages.groupBy("id").agg(
            count_distinct("feed_no").alias("n_messages")
        )
        outcome = (
            when(isnull("existed"), "inserted")
            .when(isnull("n_messages"), "kept")
            .otherwise("updated")
        )
        return (
            self.products.read()
            .join(message_counts, "id", "left")
            .join(initial.selectExpr("id", "true AS existed"), "id", "left")
            .select(
                *PRODUCTS.columns,
                coalesce("n_messages", lit(0)).alias("n_messages"),
                outcome.alias("outcome"),
            )
        )
