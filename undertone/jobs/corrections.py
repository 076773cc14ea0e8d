"""Incrementally upserts new and edited reviews into a table of review scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from undertone.functions.dictionaries import Dictionaries
from undertone.operators.scoring import score_reviews, with_polarity
from undertone.plans.sizing import choose_num_partitions, spread
from undertone.sources.keyed import HashBucketedTable
from undertone.sources.layouts import TableSpec

REVIEW_SCORES = TableSpec(
    "review_scores",
    {
        "id": "bigint",
        "asin": "string",
        "overall": "double",
        "polarity": "double",
        "feed_no": "bigint",
    },
    "id",
)


class ReviewScoresTable:
    """The ``review_scores`` table in a target directory. A merge scores only the messages that it upserts.

    A correction that cannot be scored is stored with a null polarity. The row acts as a tombstone: it hides the review
    from :meth:`read` and prevents a late-arriving older message from restoring it.
    """

    def __init__(self, spark: SparkSession, target: str, dictionaries: Dictionaries):
        self.table = HashBucketedTable(spark, target, REVIEW_SCORES, ["id"])
        self.dictionaries = dictionaries

    def initialize(self, reviews: DataFrame) -> None:
        """Score the existing reviews as the initial load, unless the table already exists."""
        scored_reviews = score_reviews(spread(reviews), self.dictionaries)
        self.table.upsert(0, scored_reviews.withColumn("feed_no", lit(None)))

    def merge(self, feed: DataFrame) -> None:
        """Upsert the latest message for each review if it is newer than the stored version."""
        latest_versions = (
            feed.filter("id IS NOT NULL")
            .groupBy("id")
            .agg(F.max("feed_no").alias("feed_no"))
        )
        stored_versions = self.table.near(feed).selectExpr("id", "feed_no AS stored_no")
        newer_versions = latest_versions.join(stored_versions, "id", "left").filter(
            "stored_no IS NULL OR feed_no > stored_no"
        )
        updates = feed.join(newer_versions, "feed_no", "left_semi").dropDuplicates(
            ["feed_no"]
        )
        # Repartition explicitly: AQE sizes partitions by bytes and would score a small feed in a single task.
        repartitioned = updates.repartition(
            choose_num_partitions(feed.sparkSession, feed.count())
        )
        self.table.upsert(
            self.table.next_version,
            REVIEW_SCORES.conform(with_polarity(repartitioned, self.dictionaries)),
        )

    def read(self) -> DataFrame:
        return self.table.read().filter("polarity IS NOT NULL")
