"""Maintain daily sentiment per product, grouped by review date (event time)."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, lit, struct, when

from undertone.functions.dictionaries import Dictionaries
from undertone.functions.measures import utc_date
from undertone.functions.statistics import EXACT_SUM_TYPE, to_exact_decimal, safe_mean
from undertone.operators.scoring import with_polarity
from undertone.sources.keyed import HashBucketedTable
from undertone.sources.layouts import REVIEW_FEED, TableSpec
from undertone.sources.versioned import VersionedTable
from undertone.streaming.base import StreamJob

_TOTALS_COLUMNS = {
    "n_messages": "bigint",
    "n_scored": "bigint",
    "polarity_sum": EXACT_SUM_TYPE,
}

DAILY_SENTIMENT = TableSpec(
    "daily_sentiment",
    {
        "asin": "string",
        "review_day": "date",
        **_TOTALS_COLUMNS,
        "mean_polarity": "double",
    },
)

_REVIEW_TIMESTAMP_SQL = (
    "TIMESTAMP_NTZ '1970-01-01 00:00:00' + reviewtime * INTERVAL 1 SECOND"
)


class DailySentiment(StreamJob):
    """Aggregate messages received within ``tolerance`` of their event time and quarantine the rest.

    Each message's event time is compared with its own arrival time. With a watermark, one future-dated review could
    cause others to be dropped. ``daily_sentiment`` is bucketed by day, so a batch rewrites only the affected days.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        dictionaries: Dictionaries,
        tolerance: timedelta = timedelta(days=7),
    ):
        super().__init__(spark, folder)
        self.dictionaries = dictionaries
        self.tolerance = tolerance
        self.days = HashBucketedTable(
            spark,
            folder,
            DAILY_SENTIMENT,
            ["asin", "review_day"],
            bucket_by="review_day",
        )
        self.untimely = VersionedTable(
            spark, folder, REVIEW_FEED.named("untimely_messages")
        )

    def transform(self, messages: DataFrame) -> DataFrame:
        is_on_time = F.abs(col("received_at") - expr(_REVIEW_TIMESTAMP_SQL)) <= lit(
            self.tolerance
        )
        quarantined = when(is_on_time, None).otherwise(struct(*REVIEW_FEED.columns))
        # Null out the text of messages excluded from the aggregates so they are not scored.
        valid_text = when(is_on_time & isnotnull("asin"), col("reviewtext"))
        return (
            with_polarity(
                messages.withColumns(
                    {"set_aside": quarantined, "reviewtext": valid_text}
                ),
                self.dictionaries,
            )
            .select("feed_no", "asin", "reviewtime", "polarity", "set_aside")
            .dropDuplicates(["feed_no"])
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.untimely.append(
            batch_id, batch.filter("set_aside IS NOT NULL").select("set_aside.*")
        )
        deltas = batch.filter("set_aside IS NULL AND asin IS NOT NULL").select(
            "asin",
            utc_date(col("reviewtime")).alias("review_day"),
            lit(1).alias("n_messages"),
            isnotnull("polarity").cast("int").alias("n_scored"),
            to_exact_decimal(col("polarity")).alias("polarity_sum"),
        )
        self.days.merge(batch_id, deltas, _aggregate_daily_totals)

    def result(self) -> DataFrame:
        return self.days.read().drop("polarity_sum")


def _aggregate_daily_totals(days: DataFrame, amounts: DataFrame) -> DataFrame:
    combined = days.drop("mean_polarity").unionByName(amounts)
    totals = combined.groupBy("asin", "review_day").agg(
        *(F.sum(name).alias(name) for name in _TOTALS_COLUMNS)
    )
    return totals.withColumn(
        "mean_polarity", safe_mean(col("polarity_sum"), col("n_scored"))
    )
