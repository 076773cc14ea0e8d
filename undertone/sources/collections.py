"""Schemaless document stores. Collections are exposed as ``oid`` and ``doc`` columns to preserve every field."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    get_json_object,
    lit,
    map_keys,
    sha1,
    to_json,
    translate,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from undertone.functions import json_fields
from undertone.plans.reuse import staged, with_computed_column
from undertone.sources.layouts import TableSpec
from undertone.sources.stores import FolderStore, Store, fail_if_tables_exist

ID_FIELD = "_id"


def read_json_lines(
    reader: DataFrameReader | DataStreamReader, layout: TableSpec, path: str
) -> DataFrame:
    """Read JSON Lines in batch or streaming mode, using the declared schema or keeping raw JSON for collections.

    The document ID comes from ``_id``, as in document database exports. If it is missing, a hash of the line is
    used instead, so identical lines share an ID.
    """
    if not layout.is_collection:
        return reader.schema(layout.schema).json(path, mode="FAILFAST")
    oid = coalesce(
        get_json_object("value", f"$.{ID_FIELD}['$oid']"),
        get_json_object("value", f"$.{ID_FIELD}"),
        sha1("value"),
    )
    return reader.text(path).select(oid.alias("oid"), col("value").alias("doc"))


class JsonLinesStore(FolderStore):
    """A store that keeps each table as a JSON Lines file or folder named ``<name>.jsonl``."""

    def location(self, layout: TableSpec) -> str:
        return f"{self.path}/{layout.name}.jsonl"

    def read(self, layout: TableSpec) -> DataFrame:
        return read_json_lines(self.spark.read, layout, self.location(layout))

    def _write(self, layout: TableSpec, df: DataFrame, mode: str) -> None:
        if not layout.is_collection:
            layout.conform(df).write.json(
                self.location(layout), mode=mode, ignoreNullFields=True
            )
            return
        doc, fields = col("doc"), col("fields")
        doc_with_id = json_fields.set_field(
            doc, ID_FIELD, to_json(col("oid").cast("variant")), lit(False)
        )
        line = when(
            json_fields.get_field(fields, ID_FIELD).isNull(), doc_with_id
        ).otherwise(doc)
        lines_df = with_computed_column(
            df, "fields", json_fields.parse_object(doc)
        ).select(translate(line, "\r\n", "  "))
        lines_df.write.mode(mode).text(self.location(layout))


class MongoStore:
    """A store backed by MongoDB. Requires version 10 of the MongoDB Spark connector on the classpath.

    Reads prefer secondary replicas and writes use majority write concern. Writing an existing document replaces it.

    Args:
        max_field_names: Maximum distinct top-level field names per write, as the connector needs a column for each.
    """

    def __init__(self, spark: SparkSession, uri: str, max_field_names: int = 1_000):
        self.spark = spark
        self.max_field_names = max_field_names
        if "readPreference=" not in uri:
            uri += f"{'&' if '?' in uri else '?'}readPreference=secondaryPreferred"
        self.uri = uri

    def exists(self, layout: TableSpec) -> bool:
        return not self.read(layout).isEmpty()

    def read(self, layout: TableSpec) -> DataFrame:
        options = self._address(layout)
        if layout.is_collection:
            projection = {
                "$project": {
                    ID_FIELD: 0,
                    "oid": {"$toString": f"${ID_FIELD}"},
                    "doc": "$$ROOT",
                }
            }
            options["aggregation.pipeline"] = json.dumps([projection])
        return self.spark.read.load(format="mongodb", schema=layout.schema, **options)

    def create(self, layout: TableSpec, df: DataFrame) -> None:
        fail_if_tables_exist(self, layout)
        self.append(layout, df)

    def append(self, layout: TableSpec, df: DataFrame) -> None:
        options = {**self._address(layout), "writeConcern.w": "majority"}
        if not layout.is_collection:
            layout.conform(df).write.save(format="mongodb", mode="append", **options)
            return
        options.update(convertJson="any", ignoreNullValues="true")
        with staged(layout.conform(df)) as staged_df:
            _to_json_columns(staged_df, self.max_field_names).write.save(
                format="mongodb", mode="append", **options
            )

    def _address(self, layout: TableSpec) -> dict[str, str]:
        return {"connection.uri": self.uri, "collection": layout.name}


def open_document_store(
    spark: SparkSession, location: str, file_format: str = "parquet"
) -> Store:
    """Return a MongoDB store for a MongoDB URI, otherwise a folder store in "parquet" or "jsonl" format."""
    if location.startswith(("mongodb://", "mongodb+srv://")):
        return MongoStore(spark, location)
    return {"parquet": FolderStore, "jsonl": JsonLinesStore}[file_format](
        spark, location
    )


def _to_json_columns(documents_df: DataFrame, max_field_names: int) -> DataFrame:
    """Expand each top-level field into a JSON string column that is null only where the field is missing."""
    members_df = with_computed_column(
        documents_df,
        "members",
        json_fields.members(json_fields.parse_object(col("doc"))),
    )
    field_name_rows = (
        members_df.select(explode(map_keys("members")))
        .distinct()
        .limit(max_field_names + 1)
        .collect()
    )
    if len(field_name_rows) > max_field_names:
        raise ValueError(
            f"The documents have more than {max_field_names:,} different top-level fields"
        )
    field_values = {
        name: col("members")[name]
        for name in sorted(name for (name,) in field_name_rows)
    }
    field_values[ID_FIELD] = coalesce(
        col("members")[ID_FIELD], col("oid").cast("variant")
    )
    return members_df.select(
        *(to_json(value).alias(name) for name, value in field_values.items())
    )
