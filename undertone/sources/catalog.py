"""Spark catalog tables with the column length limits defined in their table specs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from undertone.sources.layouts import TableSpec


class CatalogStore:
    """A store backed by a catalog namespace. Spark rejects writes that exceed a column's length limit."""

    def __init__(self, spark: SparkSession, namespace: str):
        self.spark = spark
        self.namespace = namespace

    def exists(self, layout: TableSpec) -> bool:
        return self.spark.catalog.tableExists(self._table(layout))

    def read(self, layout: TableSpec) -> DataFrame:
        return layout.conform(self.spark.table(self._table(layout)))

    def create(self, layout: TableSpec, df: DataFrame) -> None:
        column_types = {
            **layout.columns,
            **{
                name: f"varchar({length})"
                for name, length in layout.max_lengths.items()
            },
        }
        columns_ddl = ", ".join(
            f"{name} {data_type}" for name, data_type in column_types.items()
        )
        self.spark.sql(
            f"CREATE TABLE IDENTIFIER(:name) ({columns_ddl}) USING parquet",
            args={"name": self._table(layout)},
        )
        self.append(layout, df)

    def append(self, layout: TableSpec, df: DataFrame) -> None:
        if self.exists(layout):
            layout.conform(df).write.insertInto(self._table(layout))
        else:
            self.create(layout, df)

    def _table(self, layout: TableSpec) -> str:
        return f"{self.namespace}.{layout.name}"
