"""Base class for streaming jobs with file sources, checkpointing and exactly-once table writes."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from undertone.plans.reuse import cached
from undertone.sources.collections import read_json_lines
from undertone.sources.layouts import REVIEW_FEED, TableSpec

_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint in one folder and resumes from it on restart.

    Subclasses write batch ``n`` as version ``n`` of their tables, and update a table only after updating all tables
    derived from its previous rows. This keeps writes idempotent when Spark retries a batch after a failure.
    """

    feeds: tuple[TableSpec, ...] = (REVIEW_FEED,)
    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder)

    @abstractmethod
    def transform(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming DataFrame from one input stream per entry in ``feeds``."""

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Update the tables with one micro-batch of the transformed stream."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output as of the latest batch."""

    def start(
        self,
        *input_dirs: str,
        file_format: str = "parquet",
        files_per_batch: int | None = None,
        partitions: int | None = None,
        **trigger: str | bool,
    ) -> StreamingQuery:
        """Start the streaming query, reading new files from one input directory per entry in ``feeds``.

        State is stored in RocksDB so it can exceed the heap, unless the session configures another state store.

        Args:
            file_format: "parquet" or "jsonl".
            partitions: Number of state and shuffle partitions. Defaults to the session's shuffle partitions.
            trigger: Keyword arguments for ``DataStreamWriter.trigger``, such as ``availableNow=True``.
        """
        streams = [
            self._follow(str(input_dir), feed, file_format, files_per_batch)
            for input_dir, feed in zip(input_dirs, self.feeds, strict=True)
        ]
        writer = (
            self.transform(*streams)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._process)
        )
        if trigger:
            writer = writer.trigger(**trigger)
        settings = {
            name: self.spark.conf.get(name, value)
            for name, value in _STATE_STORE_CONF.items()
        }
        if partitions:
            settings["spark.sql.shuffle.partitions"] = str(partitions)
        # A query copies the session config when it starts, so the original values can be restored immediately.
        with _override_spark_conf(self.spark, settings):
            return writer.start(checkpointLocation=f"{self.folder}/_checkpoint")

    def _follow(
        self,
        input_dir: str,
        feed: TableSpec,
        file_format: str,
        files_per_batch: int | None,
    ) -> DataFrame:
        reader = self.spark.readStream.option("recursiveFileLookup", True)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        if file_format == "jsonl":
            return read_json_lines(reader, feed, input_dir)
        return reader.load(input_dir, format=file_format, schema=feed.schema)

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            # Force evaluation even if all tables already have this batch: Spark commits state only when it is computed.
            batch.count()
            self.apply(batch, batch_id)


@contextmanager
def _override_spark_conf(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
