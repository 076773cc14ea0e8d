"""Replay archived feeds through a streaming job to backfill its tables or test it."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from undertone.plans.ranges import RangePartitioner
from undertone.plans.reuse import new_scratch_folder
from undertone.plans.sizing import choose_num_partitions, spread
from undertone.sources.files import HadoopFolder
from undertone.sources.stores import Store
from undertone.streaming.base import StreamJob

_MIN_ROWS_PER_FILE = 2_000


def replay(job: StreamJob, archive: Store, n_batches: int = 3) -> DataFrame:
    """Replay the job's feeds unchanged, in batches of consecutive key ranges, and return its result.

    The job must have no existing checkpoint, because its input directories exist only for this replay.
    """
    workspace = HadoopFolder(job.spark, new_scratch_folder(job.spark, "replay"))
    feed_dirs = [
        (workspace / f"{feed.name}-waiting", workspace / f"{feed.name}-inbox")
        for feed in job.feeds
    ]
    n_rows = 0
    for feed, (staging_dir, input_dir) in zip(job.feeds, feed_dirs):
        n_rows += _write_micro_batches(
            archive.read(feed), feed.key, n_batches, staging_dir
        )
        input_dir.make()

    query = job.start(
        *(input_dir.path for _, input_dir in feed_dirs),
        partitions=choose_num_partitions(job.spark, n_rows),
    )
    try:
        for partition_name in (
            f"delivery={batch_index}" for batch_index in range(n_batches)
        ):
            for staging_dir, input_dir in feed_dirs:
                if (staging_dir / partition_name).exists():
                    (staging_dir / partition_name).move_to(input_dir / partition_name)
            query.processAllAvailable()
    finally:
        query.stop()
        workspace.remove()
    return job.result()


def _write_micro_batches(
    df: DataFrame, key: str, n_batches: int, staging_dir: HadoopFolder
) -> int:
    """Write one partition directory per batch, with enough files to use all cores, and return the row count."""
    partitioner = RangePartitioner(df, [key], n_ranges=n_batches)
    rows_per_core = partitioner.n_rows / (
        n_batches * df.sparkSession.sparkContext.defaultParallelism
    )
    writer = partitioner.assign(spread(df), "delivery").write.partitionBy("delivery")
    writer.option(
        "maxRecordsPerFile", max(_MIN_ROWS_PER_FILE, math.ceil(rows_per_core))
    ).parquet(staging_dir.path)
    return partitioner.n_rows
