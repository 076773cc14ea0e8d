"""Parquet tables with versioned appends and overwrites, so a job can be rerun safely after failing at any point.

Each commit is written to a hidden staging folder and renamed into place, which makes it atomic. Versions that are
already committed are skipped, which makes writes idempotent. Like a streaming checkpoint, this requires a single
writer and a file system with atomic renames.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from undertone.sources.files import HadoopFolder
from undertone.sources.layouts import TableSpec

# A commit contains either appended rows or a full snapshot of the table.
_PART, _WHOLE = "part", "whole"


def write_staging_folder(
    rows: DataFrame, parent: HadoopFolder, partition_by: Sequence[str] = ()
) -> HadoopFolder:
    """Write rows to a hidden Parquet staging folder that readers of the parent folder ignore."""
    staging_folder = parent / f"_draft-{uuid.uuid4().hex}"
    rows.write.partitionBy(*partition_by).parquet(staging_folder.path)
    return staging_folder


def write_atomically(
    rows: DataFrame, parent: HadoopFolder, name: str, partition_by: Sequence[str] = ()
) -> None:
    """Write a new Parquet folder atomically by staging it and then renaming it."""
    write_staging_folder(rows, parent, partition_by).move_to(parent / name)


def delete_or_archive(
    table_folder: HadoopFolder, name: str, owned_names: set[str]
) -> None:
    """Delete superseded data if the current run wrote it, otherwise archive it in ``_superseded``."""
    if name in owned_names:
        owned_names.remove(name)
        (table_folder / name).remove()
    else:
        archive_folder = table_folder / "_superseded"
        archive_folder.make()
        (table_folder / name).move_to(archive_folder / name)


def format_commit_name(version: int, suffix: str) -> str:
    """Return a commit's folder name, zero-padded so that names sort by version."""
    return f"step={version:010d}-{suffix}"


def parse_commit_version(commit: str) -> int:
    """Extract the version number from a commit's folder name."""
    return int(commit.removeprefix("step=").partition("-")[0])


class VersionedTable:
    """A table at ``<folder>/<layout name>``, consisting of the latest snapshot and all subsequent appends."""

    def __init__(self, spark: SparkSession, folder: str, layout: TableSpec):
        self.spark = spark
        self.layout = layout
        self.folder = HadoopFolder(spark, folder) / layout.name
        self._own: set[str] = set()
        self._last_written: str | None = None

    @property
    def next_version(self) -> int:
        """The next version number, or 0 for a new table. The writer caches its last commit to avoid a listing."""
        last_commit = self._last_written or max(self.folder.names(), default=None)
        return parse_commit_version(last_commit) + 1 if last_commit else 0

    def read(self) -> DataFrame:
        """Read the current table. The result is valid until the table is overwritten."""
        commits = self.folder.names()
        return self._scan(
            commits[
                max(
                    (i for i, commit in enumerate(commits) if commit.endswith(_WHOLE)),
                    default=0,
                ) :
            ]
        )

    def appended_at(self, version: int) -> DataFrame:
        """Read the rows appended in the given version."""
        commit = format_commit_name(version, _PART)
        return self._scan([commit] if (self.folder / commit).exists() else [])

    def append(self, version: int, rows: DataFrame) -> None:
        """Append rows, unless the table has already reached this version."""
        if version >= self.next_version:
            self._write(format_commit_name(version, _PART), rows)

    def replace(self, version: int, rows: DataFrame) -> None:
        """Overwrite the table unless it has already reached this version, then delete or archive earlier commits."""
        if version >= self.next_version:
            self._write(format_commit_name(version, _WHOLE), rows)
        for commit in self.folder.names():
            if parse_commit_version(commit) < version:
                delete_or_archive(self.folder, commit, self._own)

    def _scan(self, commits: list[str]) -> DataFrame:
        paths = [f"{self.folder.path}/{commit}" for commit in commits]
        return (
            self.spark.read.schema(self.layout.schema).parquet(*paths)
            if paths
            else self.layout.empty(self.spark)
        )

    def _write(self, commit: str, rows: DataFrame) -> None:
        write_atomically(self.layout.conform(rows), self.folder, commit)
        self._own.add(commit)
        self._last_written = commit
