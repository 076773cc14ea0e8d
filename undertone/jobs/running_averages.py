"""Maintains each product's mean polarity incrementally, as a sum and a count, to avoid rescoring old reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from undertone.functions.dictionaries import Dictionaries
from undertone.operators.products import add_totals, polarity_totals
from undertone.operators.scoring import score_reviews
from undertone.plans.sizing import spread
from undertone.sources.keyed import HashBucketedTable
from undertone.sources.layouts import PRODUCT_AVERAGES


class RunningAverages:
    """Maintains the ``product_averages`` table in a directory."""

    def __init__(self, spark: SparkSession, target: str, dictionaries: Dictionaries):
        self.totals = HashBucketedTable(spark, target, PRODUCT_AVERAGES, ["asin"])
        self.dictionaries = dictionaries

    def fold(self, batch_name: str, reviews: DataFrame) -> None:
        """Score a batch of reviews and merge it into the totals, unless ``batch_name`` was already processed."""
        if not batch_name:
            raise ValueError("A batch needs a name")
        if not self.totals.has_label(batch_name):
            batch_totals = polarity_totals(
                score_reviews(spread(reviews), self.dictionaries)
            )
            self.totals.merge(
                self.totals.next_version, batch_totals, add_totals, label=batch_name
            )

    def read(self) -> DataFrame:
        """Return ``n_reviews`` and ``mean_polarity`` per product across all processed batches."""
        return self.totals.read().drop("polarity_sum")
