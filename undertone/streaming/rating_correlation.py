"""Monitor the correlation between polarity and star ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from undertone.functions.dictionaries import Dictionaries
from undertone.functions.statistics import aggregate_moments, pearson, pooled_pearson
from undertone.operators.correlation import filter_finite_ratings
from undertone.operators.scoring import score_reviews
from undertone.sources.layouts import TableSpec
from undertone.sources.versioned import VersionedTable
from undertone.streaming.base import StreamJob

DAILY_CORRELATION = TableSpec(
    "daily_correlation",
    {
        "received_day": "date",
        "n_pairs": "bigint",
        "pearson": "double",
        "n_to_date": "bigint",
        "pearson_to_date": "double",
    },
)


class RatingCorrelation(StreamJob):
    """Publish the daily and cumulative correlation by arrival date. The state has one row of moments per day."""

    output_mode = "complete"

    def __init__(self, spark: SparkSession, folder: str, dictionaries: Dictionaries):
        super().__init__(spark, folder)
        self.dictionaries = dictionaries
        self.table = VersionedTable(spark, folder, DAILY_CORRELATION)

    def transform(self, messages: DataFrame) -> DataFrame:
        return (
            score_reviews(filter_finite_ratings(messages), self.dictionaries)
            .select(
                "feed_no",
                col("received_at").cast("date").alias("received_day"),
                "polarity",
                "overall",
            )
            .dropDuplicates(["feed_no"])
            .groupBy("received_day")
            .agg(
                pearson("polarity").alias("pearson"),
                *aggregate_moments(col("polarity"), col("overall")),
            )
        )

    def apply(self, daily_stats: DataFrame, batch_id: int) -> None:
        # There is one row per day, so this unpartitioned window stays small regardless of review volume.
        running_window = Window.orderBy("received_day")
        correlations = daily_stats.withColumns(
            {
                "n_to_date": F.sum("n_pairs").over(running_window),
                "pearson_to_date": pooled_pearson(window=running_window),
            }
        )
        self.table.replace(batch_id, correlations)

    def result(self) -> DataFrame:
        return self.table.read()
