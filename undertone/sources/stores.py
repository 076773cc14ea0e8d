"""Table stores backed by a Parquet folder, a relational database or the Spark catalog."""

from __future__ import annotations

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from undertone.sources.catalog import CatalogStore
from undertone.sources.database import DEFAULT_CONNECTIONS, Database
from undertone.sources.files import HadoopFolder
from undertone.sources.layouts import TableSpec


class Store(Protocol):
    """Interface for job sources and sinks. Tables are identified by the name in their spec."""

    spark: SparkSession

    def exists(self, layout: TableSpec) -> bool:
        """Return whether the table exists."""

    def read(self, layout: TableSpec) -> DataFrame:
        """Read the full table with its declared schema."""

    def create(self, layout: TableSpec, df: DataFrame) -> None:
        """Write a new table, failing if it already exists."""

    def append(self, layout: TableSpec, df: DataFrame) -> None:
        """Append rows to a table, creating it if it does not exist."""


class FolderStore:
    """A store that keeps each table as a Parquet file or folder named ``<name>.parquet``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def location(self, layout: TableSpec) -> str:
        """Return the table's path."""
        return f"{self.path}/{layout.name}.parquet"

    def exists(self, layout: TableSpec) -> bool:
        return HadoopFolder(self.spark, self.location(layout)).exists()

    def read(self, layout: TableSpec) -> DataFrame:
        return self.spark.read.schema(layout.schema).parquet(self.location(layout))

    def create(self, layout: TableSpec, df: DataFrame) -> None:
        self._write(layout, df, "errorifexists")

    def append(self, layout: TableSpec, df: DataFrame) -> None:
        self._write(layout, df, "append")

    def _write(self, layout: TableSpec, df: DataFrame, mode: str) -> None:
        layout.conform(df).write.parquet(self.location(layout), mode=mode)


def open_store(
    spark: SparkSession,
    location: str,
    user: str | None = None,
    password: str | None = None,
    connections: int = DEFAULT_CONNECTIONS,
) -> Store:
    """Return a database store for ``jdbc:...``, a catalog store for ``catalog:<name>``, otherwise a folder store."""
    if location.startswith("jdbc:"):
        return Database(spark, location, user, password, connections=connections)
    if location.startswith("catalog:"):
        return CatalogStore(spark, location.removeprefix("catalog:"))
    return FolderStore(spark, location)


def fail_if_tables_exist(store: Store, *layouts: TableSpec) -> None:
    """Raise ``FileExistsError`` if any output table already exists, so a job can fail fast."""
    existing_tables = [layout.name for layout in layouts if store.exists(layout)]
    if existing_tables:
        raise FileExistsError(f"Refusing to replace {', '.join(existing_tables)}")
