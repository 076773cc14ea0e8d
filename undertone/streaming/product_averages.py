"""Update each product's mean polarity incrementally as reviews are created and edited."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftright
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from undertone.functions.dictionaries import Dictionaries
from undertone.functions.statistics import to_exact_decimal
from undertone.operators.products import add_totals
from undertone.operators.scoring import with_polarity
from undertone.sources.keyed import HashBucketedTable
from undertone.sources.layouts import PRODUCT_AVERAGES
from undertone.streaming.base import StreamJob

# Bucket adjacent ids into one state row to avoid a Python call per review.
_ID_BUCKET_BITS = 9
_STATE_SCHEMA = "versions array<struct<id: bigint, feed_no: bigint, asin: string, polarity: double>>"


class ProductAverages(StreamJob):
    """Upsert changed products into the ``product_averages`` table.

    Spark's state store tracks each review's contribution so it can be retracted when a newer version arrives.
    """

    def __init__(self, spark: SparkSession, folder: str, dictionaries: Dictionaries):
        super().__init__(spark, folder)
        self.dictionaries = dictionaries
        self.averages = HashBucketedTable(spark, folder, PRODUCT_AVERAGES, ["asin"])

    def transform(self, messages: DataFrame) -> DataFrame:
        scored = with_polarity(messages.where("id IS NOT NULL"), self.dictionaries)
        return _compute_signed_deltas(
            scored.select("id", "feed_no", "asin", "polarity")
        ).dropna()

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        signed = to_exact_decimal(col("sign") * col("polarity"))
        deltas = batch.groupBy("asin").agg(
            F.sum("sign").alias("n_reviews"), F.sum(signed).alias("polarity_sum")
        )
        self.averages.merge(batch_id, deltas, add_totals)

    def result(self) -> DataFrame:
        return self.averages.read().drop("polarity_sum")


def _compute_signed_deltas(versions: DataFrame) -> DataFrame:
    """Return ``asin``, ``polarity`` and ``sign``: 1 for each new current version, -1 for the version it replaces.

    Each task deduplicates locally first, so a frequently edited review sends few rows to the stateful operator.
    """

    def deduplicate_chunks(chunks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return (
            chunk.sort_values("feed_no").drop_duplicates("id", keep="last")
            for chunk in chunks
        )

    def update_state(
        _: tuple, chunks: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        previous = {
            version[0]: tuple(version)
            for version in (state.get[0] if state.exists else ())
        }
        current = dict(previous)
        for chunk in chunks:
            for version in zip(
                *(
                    chunk[name].tolist()
                    for name in ("id", "feed_no", "asin", "polarity")
                )
            ):
                review_id, feed_no, *_ = version
                if review_id not in current or feed_no > current[review_id][1]:
                    current[review_id] = version
        state.update((list(current.values()),))
        changed = [
            review_id
            for review_id, version in current.items()
            if version is not previous.get(review_id)
        ]
        snapshots = ((1, current), (-1, previous))
        rows = [
            (*by_id[review_id][2:], sign)
            for sign, by_id in snapshots
            for review_id in changed
            if review_id in by_id
        ]
        yield pd.DataFrame(rows, columns=["asin", "polarity", "sign"])

    deduplicated = versions.mapInPandas(deduplicate_chunks, versions.schema)
    buckets = deduplicated.withColumn(
        "block", shiftright("id", _ID_BUCKET_BITS)
    ).groupBy("block")
    schema = "asin string, polarity double, sign int"
    return buckets.applyInPandasWithState(
        update_state, schema, _STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout
    )
