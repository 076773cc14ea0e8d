"""Salted joins for skewed join keys.

Adaptive query execution (AQE) splits a skewed partition only when both sides come directly from a shuffle. This does
not apply when one side is an aggregate or the next step requires the partitioning, so these joins salt hot keys.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from undertone.functions.expressions import Lookup
from undertone.plans.reuse import cached, staged
from undertone.plans.sizing import (
    fits_broadcast,
    choose_num_partitions,
    get_shuffle_partitions,
)

SALT_COLUMN = "_salt"

# Size each salt bucket at a quarter of an average partition, so several buckets can share a partition.
_SALTS_PER_PARTITION = 4


class HotKeys:
    """Join key values that would overload a shuffle partition, with the number of salt buckets for each."""

    def __init__(self, key: str, salt_counts: Mapping[str, int]):
        self.key = key
        self.slices = salt_counts
        self._slices = coalesce(
            Lookup(salt_counts, "int").get(self._label(key)), lit(1)
        )

    @classmethod
    def find(cls, df: DataFrame, key: str) -> HotKeys:
        """Detect hot keys by row count. There are fewer than four per shuffle partition, regardless of table size."""
        key_counts = df.groupBy(cls._label(key).alias("label")).count()
        total_salts = _SALTS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
        n_salts = ceil(
            col("count") / key_counts.agg(F.sum("count")).scalar() * total_salts
        )
        return cls(
            key,
            dict(
                key_counts.select("label", n_salts.alias("slices"))
                .filter("slices > 1")
                .collect()
            ),
        )

    @staticmethod
    def _label(key: str) -> Column:
        # Null can also be a hot key. Counting it with the empty string is safe: both just get more salt buckets.
        return coalesce(col(key).cast("string"), lit(""))

    @property
    def join_keys(self) -> list[str]:
        """The join key, plus the salt column if there are hot keys."""
        return [self.key, SALT_COLUMN] if self.slices else [self.key]

    def scatter(self, facts: DataFrame, scatter_by: str) -> DataFrame:
        """Salt the fact rows by hashing ``scatter_by``, which keeps salts deterministic across task retries."""
        return (
            facts.withColumn(
                SALT_COLUMN, pmod(xxhash64(scatter_by), self._slices).cast("int")
            )
            if self.slices
            else facts
        )

    def replicate(self, lookup: DataFrame) -> DataFrame:
        """Replicate each lookup row once per salt value of its key."""
        return (
            lookup.withColumn(SALT_COLUMN, explode(sequence(lit(0), self._slices - 1)))
            if self.slices
            else lookup
        )

    def join(
        self, salted_facts: DataFrame, lookup: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Replicate the lookup table per salt value and join it to the salted fact table."""
        return salted_facts.join(self.replicate(lookup), self.join_keys, how).drop(
            SALT_COLUMN
        )


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    key: str,
    *,
    scatter_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join a fact table with many rows per key to a lookup table with few rows per key.

    The lookup table is broadcast if it is small enough. Otherwise hot keys are detected and salted. Detection scans
    the fact table's key column, so that column should be cheap to read.

    Args:
        scatter_by: Fact column used to derive the salt. It should vary within a key, such as a row ID.
        how: Join type: "inner", "left", "left_semi" or "left_anti".
    """
    if fits_broadcast(lookup):
        return facts.join(broadcast(lookup), key, how)
    hot_keys = HotKeys.find(facts, key)
    return hot_keys.join(hot_keys.scatter(facts, scatter_by), lookup, how)


@contextmanager
def repeated_join(
    facts: DataFrame, key: str, *, scatter_by: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that joins ``facts`` to a lookup table, for loops in which only the lookup table changes.

    The fact table is materialized, salted, partitioned and sorted once, then cached. Neither side is broadcast,
    regardless of size, because that would collect the table to the driver on every iteration.
    """
    with staged(facts) as staged_facts:
        hot_keys = HotKeys.find(staged_facts, key)
        n_partitions = choose_num_partitions(facts.sparkSession, staged_facts.count())

        def copartition(df: DataFrame) -> DataFrame:
            return df.repartition(n_partitions, *hot_keys.join_keys)

        with cached(
            copartition(
                hot_keys.scatter(staged_facts, scatter_by)
            ).sortWithinPartitions(*hot_keys.join_keys)
        ) as cached_facts:
            yield lambda lookup: cached_facts.join(
                copartition(hot_keys.replicate(lookup)).hint("merge"),
                hot_keys.join_keys,
            ).drop(SALT_COLUMN)
