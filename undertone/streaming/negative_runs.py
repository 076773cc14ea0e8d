"""Raise an alert when a product receives several consecutive negative reviews."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, col, count_if, lit, when

from undertone.functions.dictionaries import Dictionaries
from undertone.functions.valence import settled
from undertone.operators.scoring import score_reviews
from undertone.plans.ranges import RangePartitioner
from undertone.plans.reuse import cached
from undertone.sources.keyed import HashBucketedTable
from undertone.sources.layouts import TableSpec
from undertone.sources.versioned import VersionedTable
from undertone.streaming.base import StreamJob

log = logging.getLogger(__name__)

_RUN_COLUMNS = {
    "first_feed_no": "bigint",
    "last_feed_no": "bigint",
    "n_messages": "bigint",
    "polarity_sum": "double",
}

ALERTS = TableSpec(
    "alerts",
    {"asin": "string", **_RUN_COLUMNS, "mean_polarity": "double", "ongoing": "boolean"},
)
OPEN_RUNS = TableSpec("open_runs", {"asin": "string", **_RUN_COLUMNS})
PROGRESS = TableSpec("progress", {"seen_through": "bigint"})


class NegativeRuns(StreamJob):
    """Maintain one alert per run of at least ``min_length`` negative messages, updating it as the run grows.

    Batches must arrive in ascending ``feed_no`` order. Messages at or below the high-water mark are skipped as
    duplicates and their count is logged. The state is one row per product whose latest message was negative.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        dictionaries: Dictionaries,
        min_length: int = 3,
    ):
        super().__init__(spark, folder)
        self.dictionaries = dictionaries
        self.min_length = min_length
        self.alerts = HashBucketedTable(
            spark, folder, ALERTS, ["asin", "first_feed_no"]
        )
        self.open_runs = HashBucketedTable(spark, folder, OPEN_RUNS, ["asin"])
        self.progress = VersionedTable(spark, folder, PROGRESS)

    def transform(self, messages: DataFrame) -> DataFrame:
        scored = score_reviews(messages.filter("asin IS NOT NULL"), self.dictionaries)
        return scored.select("asin", "feed_no", "polarity")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        high_water_mark = next(
            (row.seen_through for row in self.progress.read().collect()), None
        )
        is_new = (
            lit(True) if high_water_mark is None else col("feed_no") > high_water_mark
        )
        max_feed_no, n_seen = batch.agg(
            F.max(when(is_new, col("feed_no"))), count_if(~is_new)
        ).first()
        if n_seen:
            log.warning(
                "Batch %d: skipped %d messages up to feed_no %d as repeats",
                batch_id,
                n_seen,
                high_water_mark,
            )
        if max_feed_no is None:
            return
        with cached(self._stretches(batch.filter(is_new))) as segments, cached(
            _merge_segments_into_runs(segments)
        ) as runs:
            self.alerts.upsert(
                batch_id, runs.filter(col("n_messages") >= self.min_length)
            )
            self.open_runs.upsert(
                batch_id, runs.filter("n_breaks <= 1"), keep="ongoing"
            )
        self.progress.replace(
            batch_id,
            self.spark.range(1, numPartitions=1).select(
                lit(max_feed_no).alias("seen_through")
            ),
        )

    def result(self) -> DataFrame:
        return self.alerts.read().drop("polarity_sum")

    def _stretches(self, new_messages: DataFrame) -> DataFrame:
        """Return one segment per new message, plus one for each affected product's open run."""
        new_segments = new_messages.distinct().select(
            "asin",
            col("feed_no").alias("first_feed_no"),
            col("feed_no").alias("last_feed_no"),
            lit(1).alias("n_messages"),
            col("polarity").alias("polarity_sum"),
            (settled("polarity") < 0).alias("negative"),
        )
        open_runs = self.open_runs.near(new_messages).join(
            new_messages.select("asin").distinct(), "asin"
        )
        return new_segments.unionByName(
            open_runs.select("asin", *_RUN_COLUMNS, lit(True).alias("negative"))
        )


def _merge_segments_into_runs(segments: DataFrame) -> DataFrame:
    """Group each product's segments by the number of later non-negative messages. The run with none is ongoing."""
    is_negative = col("negative")
    latest_first = RangePartitioner(
        segments, [bitwise_not("first_feed_no")], within=["asin"]
    )
    aggregates = {
        "first_feed_no": F.min,
        "last_feed_no": F.max,
        "n_messages": F.sum,
        "polarity_sum": F.sum,
    }
    return (
        latest_first.running_totals(n_breaks=(~is_negative).cast("int"))
        .groupBy("asin", "n_breaks")
        .agg(
            *(
                aggregate(when(is_negative, col(name))).alias(name)
                for name, aggregate in aggregates.items()
            )
        )
        .withColumns(
            {
                "ongoing": col("n_breaks") == 0,
                "mean_polarity": col("polarity_sum") / col("n_messages"),
            }
        )
    )
