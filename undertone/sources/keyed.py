"""Bucketed Parquet tables with one row per key, where updates rewrite only the affected files.

The tables work with any Parquet reader. Spark's partition overwrite can lose a partition if interrupted and would
apply a retried batch twice. New files are therefore committed atomically to the hidden ``_log`` folder as a numbered
version, then moved into place. An interrupted job completes the move the next time it opens the table.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Collection, Sequence
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, pmod, substring_index, xxhash64

from undertone.plans.reuse import cached
from undertone.sources.files import HadoopFolder
from undertone.sources.layouts import TableSpec
from undertone.sources.versioned import (
    write_staging_folder,
    delete_or_archive,
    format_commit_name,
    parse_commit_version,
)

BUCKET_COLUMN = "bucket"
BUCKET_BYTES = 1 << 20


class BucketedTable:
    """A table at ``<folder>/<layout name>`` with files named ``<bucket>-<version>-...``. Unsafe for concurrent use."""

    def __init__(self, spark: SparkSession, folder: str, layout: TableSpec):
        self.spark = spark
        self.layout = layout
        self.folder = HadoopFolder(spark, folder) / layout.name
        self._with_bucket = layout.with_columns(**{BUCKET_COLUMN: "bigint"})
        self._log = self.folder / "_log"
        self._own: set[str] = set()
        self._own_step: str | None = None
        self._listing: dict[int, dict[str, int]] | None = None

    @property
    def next_version(self) -> int:
        """The next version number, or 0 if the table has never been written."""
        last_commit = self._own_step or max(self._log.names(), default=None)
        return parse_commit_version(last_commit) + 1 if last_commit else 0

    def has_label(self, label: str) -> bool:
        """Return whether any version was committed with this label."""
        return any(
            commit.partition("-")[2] == quote(label, safe="")
            for commit in self._log.names()
        )

    def has_reached(self, version: int) -> bool:
        """Complete any interrupted commit, then return whether the table has reached this version."""
        self._recover()
        return version < self.next_version

    def read(self) -> DataFrame:
        """Read the full table. As with any file scan, the result is valid only until the next write."""
        return self._scan([self.folder.path] if any(self._files.values()) else []).drop(
            BUCKET_COLUMN
        )

    def read_buckets(self, buckets: Collection[int]) -> DataFrame:
        """Read the given buckets, including ``BUCKET_COLUMN``, without listing or opening other files."""
        return self._scan(
            [
                f"{self.folder.path}/{name}"
                for bucket in buckets
                for name in self._files[bucket]
            ]
        )

    def rewrite(self, version: int, buckets: Collection[int], rows: DataFrame) -> None:
        """Clear the buckets and write the rows by ``BUCKET_COLUMN``, unless the table has reached this version."""
        if not self.has_reached(version):
            self._commit(version, buckets, self._draft(rows))

    def _draft(self, rows: DataFrame) -> HadoopFolder:
        return write_staging_folder(
            self._with_bucket.conform(rows), self._log, [BUCKET_COLUMN]
        )

    def _commit(
        self,
        version: int,
        buckets: Collection[int],
        staging_folder: HadoopFolder,
        label: str = "",
    ) -> None:
        for name in {f"{BUCKET_COLUMN}={bucket}" for bucket in buckets}.difference(
            staging_folder.names()
        ):
            (staging_folder / name).make()
        commit = format_commit_name(version, quote(label, safe=""))
        staging_folder.move_to(self._log / commit)
        previous_commit, self._own_step = self._own_step, commit
        self._move_into_place(commit)
        if previous_commit and not previous_commit.partition("-")[2]:
            (self._log / previous_commit).remove()

    @property
    def _files(self) -> dict[int, dict[str, int]]:
        """File sizes in bytes, keyed by bucket and then by file name."""
        self._recover()
        return self._listing

    def _recover(self) -> None:
        """Load the file listing and complete the latest commit, unless the listing is already cached."""
        if self._listing is None:
            self._listing = defaultdict(dict)
            for name, size in self.folder.sizes().items():
                self._listing[int(name.partition("-")[0])][name] = size
            for commit in self._log.names()[-1:]:
                self._move_into_place(commit)

    def _move_into_place(self, commit: str) -> None:
        # Invalidate the cached listing so that a partial failure triggers recovery on the next access.
        files_by_bucket, self._listing = self._listing, None
        for partition_name in (self._log / commit).names():
            bucket, source = (
                int(partition_name.partition("=")[2]),
                self._log / f"{commit}/{partition_name}",
            )
            prefix = f"{bucket}-{parse_commit_version(commit)}-"
            for name in [
                name for name in files_by_bucket[bucket] if not name.startswith(prefix)
            ]:
                delete_or_archive(self.folder, name, self._own)
                del files_by_bucket[bucket][name]
            for name, size in source.sizes().items():
                (source / name).move_to(self.folder / (prefix + name))
                files_by_bucket[bucket][prefix + name] = size
                if commit == self._own_step:
                    self._own.add(prefix + name)
        self._listing = files_by_bucket

    def _scan(self, paths: list[str]) -> DataFrame:
        if not paths:
            return self._with_bucket.empty(self.spark)
        bucket = substring_index(col("_metadata.file_name"), "-", 1).cast("bigint")
        return (
            self.spark.read.schema(self.layout.schema)
            .parquet(*paths)
            .withColumn(BUCKET_COLUMN, bucket)
        )


class HashBucketedTable(BucketedTable):
    """A hash-bucketed table with non-null keys.

    When a write pushes the average bucket size above ``BUCKET_BYTES``, the table is rebucketed into at least four
    times as many buckets. Other writes cost at most about ``BUCKET_BYTES`` per changed key, regardless of table size.

    Args:
        bucket_by: Column to hash. Defaults to the first column in ``keys``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        layout: TableSpec,
        keys: Sequence[str],
        bucket_by: str = "",
    ):
        super().__init__(spark, folder, layout)
        self.keys = list(keys)
        self.bucket_by = bucket_by or keys[0]

    def near(self, lookup_df: DataFrame) -> DataFrame:
        """Read all rows in the buckets that the ``bucket_by`` values in ``lookup_df`` hash to."""
        return self.read_buckets(self._buckets_of(lookup_df)).drop(BUCKET_COLUMN)

    def upsert(self, version: int, rows: DataFrame, keep: str = "true") -> None:
        """Delete rows with matching keys, then insert the rows that satisfy ``keep``. Inserted keys must be unique."""

        def apply_upsert(existing_df: DataFrame, changes_df: DataFrame) -> DataFrame:
            return existing_df.join(changes_df, self.keys, "left_anti").unionByName(
                self.layout.conform(changes_df.filter(keep))
            )

        self.merge(version, rows, apply_upsert)

    def merge(
        self,
        version: int,
        changes_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        label: str = "",
    ) -> None:
        """Rewrite the affected buckets with the result of calling ``merge_fn`` on their rows and ``changes_df``."""
        if self.has_reached(version):
            return
        with cached(changes_df):
            affected_buckets = self._buckets_of(changes_df)
            staging_folder = self._deal(
                merge_fn(
                    self.read_buckets(affected_buckets).drop(BUCKET_COLUMN), changes_df
                ),
                self._n_buckets,
            )
        unaffected_buckets = self._files.keys() - affected_buckets
        n_bytes = staging_folder.n_bytes() + sum(
            sum(self._files[bucket].values()) for bucket in unaffected_buckets
        )
        if n_bytes > self._n_buckets * BUCKET_BYTES:
            old_staging_folder = staging_folder
            reader = self.spark.read.schema(self._with_bucket.schema)
            table_df = reader.parquet(old_staging_folder.path).union(
                self.read_buckets(unaffected_buckets)
            )
            affected_buckets = [*affected_buckets, *unaffected_buckets]
            staging_folder = self._deal(
                table_df, 2 << (n_bytes // BUCKET_BYTES).bit_length()
            )
            old_staging_folder.remove()
        self._commit(version, affected_buckets, staging_folder, label)

    def _deal(self, rows: DataFrame, n_buckets: int) -> HadoopFolder:
        return self._draft(
            rows.withColumn(BUCKET_COLUMN, self._bucket(n_buckets)).hint(
                "rebalance", BUCKET_COLUMN
            )
        )

    @property
    def _n_buckets(self) -> int:
        return (
            1
            << next(
                (bucket for bucket, names in self._files.items() if names), 1
            ).bit_length()
            - 1
        )

    def _bucket(self, n_buckets: int) -> Column:
        """Compute the bucket ID. IDs start at ``n_buckets``, a power of two, so each file name encodes the count."""
        bucket_key = col(self.bucket_by).cast(self.layout.columns[self.bucket_by])
        return n_buckets + pmod(xxhash64(bucket_key), n_buckets)

    def _buckets_of(self, rows: DataFrame) -> list[int]:
        if self._n_buckets == 1:
            return [1]
        return [
            bucket
            for (bucket,) in rows.select(self._bucket(self._n_buckets))
            .distinct()
            .collect()
        ]
