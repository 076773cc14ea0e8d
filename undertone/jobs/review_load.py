"""Loads a feed of reviews into the review table, enforcing the table's constraints."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from undertone.operators.constraints import LOADED, validate_review_messages
from undertone.sources.layouts import REVIEW_FEED, REVIEWS
from undertone.sources.versioned import VersionedTable

_LOAD_DECISIONS = REVIEW_FEED.with_columns(outcome="string")


class ReviewLoader:
    """Maintains the ``reviews``, ``rejected_reviews`` and ``load_log`` tables in a directory.

    ``load_log`` is a write-ahead log: each new message is logged with its outcome before being copied to one of the
    other two tables. The next run completes an interrupted load, and logged messages are never revalidated.
    """

    def __init__(self, spark: SparkSession, target: str):
        self.reviews = VersionedTable(spark, target, REVIEWS)
        self.quarantine = VersionedTable(
            spark, target, _LOAD_DECISIONS.named("rejected_reviews")
        )
        self.log = VersionedTable(spark, target, _LOAD_DECISIONS.named("load_log"))

    def run(
        self, initial: DataFrame, feed: DataFrame, products: DataFrame
    ) -> DataFrame:
        """Load new messages and return the ``outcome`` of every message processed so far.

        Args:
            initial: rows used to seed the table if it does not exist yet. They are not validated.
        """
        self.reviews.append(0, initial)
        self._carry_out()
        messages = feed.select("feed_no", "id", "asin", "reviewername").distinct()
        new_messages = messages.join(
            self.log.read().select("feed_no"), "feed_no", "left_anti"
        )
        outcomes = validate_review_messages(new_messages, self.reviews.read(), products)
        self.log.append(
            self.reviews.next_version,
            feed.dropDuplicates(["feed_no"]).join(outcomes, "feed_no"),
        )
        self._carry_out()
        return self.log.read().select("feed_no", "id", "asin", "outcome")

    def _carry_out(self) -> None:
        version = self.log.next_version - 1
        log_entries = self.log.appended_at(version)
        is_loaded = col("outcome") == LOADED
        self.quarantine.append(version, log_entries.filter(~is_loaded))
        self.reviews.append(
            version, log_entries.filter(is_loaded).withColumn("polarity", lit(None))
        )
