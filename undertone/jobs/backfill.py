"""Scores the reviews of catalog products in batches, so that a long backfill can be stopped and resumed."""

from __future__ import annotations

import logging
from bisect import bisect_left

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from undertone.functions.dictionaries import Dictionaries
from undertone.jobs.report import ScoringReport
from undertone.operators.products import add_totals, enrich_products, polarity_totals
from undertone.operators.scoring import score_reviews
from undertone.plans.ranges import RangePartitioner
from undertone.plans.sizing import spread
from undertone.plans.skew import lookup_join
from undertone.sources.files import HadoopFolder
from undertone.sources.keyed import BUCKET_COLUMN, BucketedTable
from undertone.sources.layouts import (
    PRODUCT_AVERAGES,
    PRODUCTS,
    PRODUCTS_SCORE,
    REVIEWS,
    REVIEWS_SCORE,
)
from undertone.sources.stores import Store, fail_if_tables_exist
from undertone.sources.versioned import write_atomically

log = logging.getLogger(__name__)

# Each task writes one file per batch. Above this many batches, a shuffle is cheaper than writing many small files.
_FILES_PER_TASK = 8


class Backfill:
    """Populates ``reviews_score``, ``product_averages`` and ``products_score`` in a target directory.

    The first run partitions the reviews and their products into batches and stages them, which avoids scanning the
    source for every batch. Later runs resume the same batches regardless of the requested batch size. A product that
    spans batches has the same text fields in each, so upserting it changes only its mean. Batch ``n`` is committed as
    version ``n`` of all three tables, so a partially committed batch is completed on resume.

    A product is stored in the bucket of its first batch. Batches are ordered by product, so at most one product is
    carried over, and a batch touches at most two buckets regardless of how many batches preceded it.
    """

    def __init__(self, source: Store, target: str, dictionaries: Dictionaries):
        self.source = source
        self.spark = source.spark
        self.backlog = HadoopFolder(self.spark, target) / "backlog"
        self.dictionaries = dictionaries
        self.reviews_score = BucketedTable(self.spark, target, REVIEWS_SCORE)
        self.totals = BucketedTable(self.spark, target, PRODUCT_AVERAGES)
        self.products_score = BucketedTable(self.spark, target, PRODUCTS_SCORE)

    def run(self, batch_size: int) -> ScoringReport:
        """Process the remaining batches of about ``batch_size`` reviews each."""
        if batch_size < 1:
            raise ValueError("The batch size must be at least 1")
        batch_ids = self._plan(batch_size)
        for batch_id in batch_ids[
            bisect_left(batch_ids, self.products_score.next_version) :
        ]:
            log.info("Scoring batch %d of %d", batch_id + 1, batch_ids[-1] + 1)
            self._apply(batch_id)
        return ScoringReport.of(self.reviews_score.read())

    def copy_to(self, store: Store) -> None:
        """Copy ``reviews_score`` and ``products_score`` to another store, failing if either already exists there."""
        fail_if_tables_exist(store, REVIEWS_SCORE, PRODUCTS_SCORE)
        store.create(PRODUCTS_SCORE, self.products_score.read())
        store.create(REVIEWS_SCORE, self.reviews_score.read())

    def _plan(self, batch_size: int) -> list[int]:
        """Stage the reviews and products of each batch, unless already staged, and return the sorted batch IDs."""
        reviews_dir = self.backlog / REVIEWS.name
        products_dir = self.backlog / PRODUCTS.name
        if not reviews_dir.exists():
            write_atomically(
                self._batched_reviews(batch_size),
                self.backlog,
                REVIEWS.name,
                partition_by=["batch"],
            )
        if not products_dir.exists():
            batch_keys = (
                self.spark.read.schema("asin string, batch int")
                .parquet(reviews_dir.path)
                .toDF("id", "batch")
            )
            bucketed_keys = batch_keys.distinct().withColumn(
                BUCKET_COLUMN, F.min("batch").over(Window.partitionBy("id"))
            )
            batched_products = (
                self.source.read(PRODUCTS)
                .join(bucketed_keys, "id")
                .hint("rebalance", "batch")
            )
            write_atomically(
                batched_products, self.backlog, PRODUCTS.name, partition_by=["batch"]
            )
        return sorted(int(name.removeprefix("batch=")) for name in reviews_dir.names())

    def _batched_reviews(self, batch_size: int) -> DataFrame:
        reviews = self.source.read(REVIEWS)
        partitioner = RangePartitioner(reviews, ["asin", "id"], range_size=batch_size)
        product_ids = self.source.read(PRODUCTS).select(col("id").alias("asin"))
        matched_reviews = lookup_join(
            spread(reviews), product_ids, "asin", scatter_by="id", how="left_semi"
        )
        batched_reviews = partitioner.assign(matched_reviews, "batch")
        return (
            batched_reviews
            if len(partitioner) <= _FILES_PER_TASK
            else batched_reviews.hint("rebalance", "batch")
        )

    def _apply(self, batch_id: int) -> None:
        reviews, products = (
            self.spark.read.schema(spec.schema).parquet(
                f"{self.backlog.path}/{spec.name}/batch={batch_id}"
            )
            for spec in (REVIEWS, PRODUCTS.with_columns(**{BUCKET_COLUMN: "int"}))
        )
        scored_reviews = score_reviews(spread(reviews), self.dictionaries)
        self.reviews_score.rewrite(
            batch_id,
            [batch_id],
            scored_reviews.withColumn(BUCKET_COLUMN, lit(batch_id)),
        )

        buckets = {batch_id, products.agg(F.min(BUCKET_COLUMN)).collect()[0][0]}
        batch_totals = polarity_totals(self.reviews_score.read_buckets([batch_id]))
        bucketed_totals = batch_totals.join(
            products.selectExpr("id AS asin", BUCKET_COLUMN), "asin"
        )
        self.totals.rewrite(
            batch_id,
            buckets,
            add_totals(self.totals.read_buckets(buckets), bucketed_totals),
        )

        existing_products = self.products_score.read_buckets(buckets)
        merged_products = existing_products.unionByName(
            products.join(existing_products, "id", "left_anti")
        )
        self.products_score.rewrite(
            batch_id,
            buckets,
            enrich_products(merged_products, self.totals.read_buckets(buckets)),
        )
