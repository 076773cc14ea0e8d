"""Size-based heuristics for partitioning and broadcast joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

# Input size thresholds per core. Below the first, Spark rarely splits files; above the second, there are enough splits
# for every core. In between, parallelism depends on the files' row groups.
_FEW_BYTES, _MANY_BYTES = 4 << 20, 256 << 20
# A task is a straggler if its row count exceeds this multiple of the average rows per core.
_STRAGGLER_FACTOR = 1.5

_UNKNOWN_SIZE_BYTES = 1 << 56
_ROWS_PER_PARTITION = 250_000


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate without running a job. It uses file sizes and is very large if unknown."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether the rows are within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(rows) <= threshold


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def choose_num_partitions(spark: SparkSession, n_rows: int) -> int:
    """Choose a partition count where AQE cannot coalesce: the session's shuffle setting, or fewer for small inputs."""
    return min(
        max(spark.sparkContext.defaultParallelism, n_rows // _ROWS_PER_PARTITION),
        get_shuffle_partitions(spark),
    )


def spread(rows: DataFrame) -> DataFrame:
    """Repartition a source table across all cores before expensive per-row work, unless its scan is already balanced.

    This helps with small files, single-row-group files and database sources. Tables known to be large are not shuffled.
    """
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows if _is_balanced(rows, n_cores) else rows.repartition(n_cores)


def repartition_deterministically(
    rows: DataFrame, key: str, rows_per_partition: int
) -> DataFrame:
    """Repartition and sort by a unique key so that models that sample rows by position are reproducible."""
    n_partitions = min(
        rows.count() // rows_per_partition + 1,
        get_shuffle_partitions(rows.sparkSession),
    )
    return rows.repartition(n_partitions, key).sortWithinPartitions(key)


def _is_balanced(rows: DataFrame, n_cores: int) -> bool:
    size_bytes = estimate_size_bytes(rows)
    if size_bytes >= _UNKNOWN_SIZE_BYTES:
        return rows.rdd.getNumPartitions() >= n_cores
    if size_bytes >= n_cores * _MANY_BYTES:
        return True
    if size_bytes < n_cores * _FEW_BYTES:
        return len(rows.inputFiles()) >= n_cores
    partition_counts = (
        rows.select(spark_partition_id().alias("task")).groupBy("task").count()
    )
    [(max_rows, total_rows)] = partition_counts.agg(
        F.max("count"), F.sum("count")
    ).collect()
    return not total_rows or max_rows <= _STRAGGLER_FACTOR * total_rows / n_cores
