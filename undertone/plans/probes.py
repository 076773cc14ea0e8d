"""Prefilter a large table by join key without shuffling it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, xxhash64

from undertone.plans.sizing import fits_broadcast

_MAX_IN_LIST_KEYS = 1_000
_MAX_BROADCAST_KEYS = 4_000_000


def prefilter_by_keys(df: DataFrame, key: str, keys_df: DataFrame) -> DataFrame:
    """Return a superset of the rows whose key appears in the single-column ``keys_df``, filtering only when cheap.

    A small key set becomes an IN predicate that can be pushed down to the source. A larger one is hashed and broadcast
    for a semi join. If there are too many keys, or ``df`` itself can be broadcast, ``df`` is returned unchanged because
    prefiltering would not speed up the downstream join.
    """
    if fits_broadcast(df):
        return df
    distinct_keys = keys_df.toDF("wanted").dropna().distinct()
    n_keys = distinct_keys.count()
    if n_keys <= _MAX_IN_LIST_KEYS:
        return df.filter(col(key).isin([value for (value,) in distinct_keys.collect()]))
    if n_keys <= _MAX_BROADCAST_KEYS:
        key_hashes = broadcast(distinct_keys.select(xxhash64("wanted").alias("wanted")))
        return df.join(key_hashes, xxhash64(key) == col("wanted"), "left_semi")
    return df
