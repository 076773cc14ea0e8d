"""Tests for folder, catalog, in-process database and JSON Lines stores, and for job state tables."""

import json
import uuid

import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter
from pyspark.sql.functions import lit

from tests import samples
from tests.compare import (
    assert_same_rows,
    collect_by_key,
    read_parquet_rows,
    collect_rows,
)
from tests.failures import Stop, stop_after_moves
from undertone.plans.reuse import checkpoint
from undertone.sources import keyed
from undertone.sources.collections import JsonLinesStore, open_document_store
from undertone.sources.keyed import HashBucketedTable
from undertone.sources.layouts import PRODUCTS, REVIEW_DOCS, REVIEWS, TableSpec
from undertone.sources.stores import open_store
from undertone.sources.versioned import VersionedTable

COUNTS_LAYOUT = TableSpec("counts", {"key": "string", "n": "bigint"})


def make_counts_df(spark, **counts):
    return spark.sql(
        "VALUES " + ", ".join(f"('{key}', {n})" for key, n in counts.items())
    ).toDF("key", "n")


def test_catalog_store_enforces_column_length_limits(spark, tmp_path):
    namespace = f"shop_{uuid.uuid4().hex}"
    spark.sql(f"CREATE DATABASE {namespace} LOCATION '{tmp_path}'")
    store = open_store(spark, f"catalog:{namespace}")
    products_df = spark.range(1).selectExpr(
        "'A' AS id", "NULL AS title", "'null' AS description", "1 AS polarityavg"
    )
    store.append(PRODUCTS, products_df)
    with pytest.raises(Exception, match="EXCEED_LIMIT_LENGTH"):
        store.append(PRODUCTS, products_df.withColumn("id", lit("A" * 21)))
    assert collect_rows(store.read(PRODUCTS)) == [
        {"id": "A", "title": None, "description": "null", "polarityavg": 1.0}
    ]


def test_json_lines_store_embeds_ids_in_documents(spark, tmp_path):
    lines = ['{"_id": {"$oid": "ab12"}, "n": [1]}', '{"_id": 7}', '{"n": null}']
    (tmp_path / "review_docs.jsonl").write_text("\n".join(lines))
    store = JsonLinesStore(spark, tmp_path)
    ids = collect_by_key(store.read(REVIEW_DOCS), "doc", "oid")
    assert [ids[line] for line in lines[:2]] == ["ab12", "7"]

    copy_spec = REVIEW_DOCS.named("copy")
    store.create(copy_spec, store.read(REVIEW_DOCS))
    copied_docs = {
        oid: json.loads(doc)
        for oid, doc in collect_by_key(store.read(copy_spec), "oid", "doc").items()
    }
    assert copied_docs == {
        ids[line]: {"_id": ids[line], **json.loads(line)} for line in lines
    }


def test_mongodb_connector_receives_expected_options_and_rows(spark, monkeypatch):
    captured = {}
    monkeypatch.setattr(
        DataFrameReader, "load", lambda _, **options: captured.update(read=options)
    )
    monkeypatch.setattr(
        DataFrameWriter,
        "save",
        lambda writer, **options: captured.update(
            write=options, rows=collect_rows(writer._df)
        ),
    )
    # Dummy URI; no connection is opened.
    store = open_document_store(spark, "mongodb://router.test/shop")
    store.read(REVIEW_DOCS)
    docs = samples.make_collection(
        [{"_id": {"$oid": "ab12"}, "a.b": "5"}, {"a.b": None, "n": [1]}]
    )
    store.append(REVIEW_DOCS, spark.createDataFrame(docs, REVIEW_DOCS.schema))

    assert captured["read"]["connection.uri"].endswith(
        "/shop?readPreference=secondaryPreferred"
    )
    assert (captured["write"]["collection"], captured["write"]["writeConcern.w"]) == (
        "review_docs",
        "majority",
    )
    assert_same_rows(
        captured["rows"],
        [
            {"_id": '{"$oid":"ab12"}', "a.b": '"5"', "n": None},
            {"_id": f'"{1:024x}"', "a.b": "null", "n": "[1]"},
        ],
    )


def test_append_is_idempotent_and_replace_supersedes_earlier_versions(spark, tmp_path):
    table = VersionedTable(spark, tmp_path, COUNTS_LAYOUT)
    assert collect_rows(table.read()) == []
    table.append(0, make_counts_df(spark, a=1))
    table.append(0, make_counts_df(spark, a=9))
    table.append(3, make_counts_df(spark, b=2))
    assert collect_by_key(spark.read.parquet(table.folder.path), "key", "n") == {
        "a": 1,
        "b": 2,
    }
    table.replace(4, make_counts_df(spark, c=3))
    assert collect_by_key(table.read(), "key", "n") == {"c": 3}
    assert [path.name for path in (tmp_path / "counts").iterdir()] == [
        "step=0000000004-whole"
    ]
    VersionedTable(spark, tmp_path, COUNTS_LAYOUT).replace(
        5, make_counts_df(spark, d=4)
    )
    assert read_parquet_rows(tmp_path / "counts", "key") == [{"key": "d"}]
    assert (tmp_path / "counts" / "_superseded" / "step=0000000004-whole").exists()


def test_failed_write_preserves_previous_version(spark, tmp_path):
    table = VersionedTable(spark, tmp_path, COUNTS_LAYOUT)
    table.replace(0, make_counts_df(spark, a=1))
    with pytest.raises(Exception, match="boom"):
        table.replace(
            1,
            spark.range(8).selectExpr(
                "'a' AS key", "if(id = 7, raise_error('boom'), id) AS n"
            ),
        )
    assert (table.next_version, collect_by_key(table.read(), "key", "n")) == (
        1,
        {"a": 1},
    )


def test_upsert_reads_and_rewrites_only_affected_buckets(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed, "BUCKET_BYTES", 20_000)
    table = HashBucketedTable(spark, tmp_path, COUNTS_LAYOUT, ["key"])
    for version, (start, end) in enumerate([(0, 3_000), (3_000, 20_000)]):
        table.upsert(
            version, spark.range(start, end).selectExpr("string(id) AS key", "id AS n")
        )
    files_before = set(tmp_path.rglob("*.parquet"))

    changes_df = make_counts_df(spark, **{"a": 2, "7": -1})
    table.upsert(2, changes_df, keep="n > 0")
    files_after = set(tmp_path.rglob("*.parquet"))
    assert (
        len(files_before) == len(files_after) >= 16
        and len(files_after - files_before)
        == len(table.near(changes_df).inputFiles())
        == 2
    )
    expected = [
        {"key": "a", "n": 2},
        *({"key": str(n), "n": n} for n in range(20_000) if n != 7),
    ]
    assert_same_rows(read_parquet_rows(tmp_path / "counts"), expected)
    assert len(list((tmp_path / "counts" / "_log").iterdir())) == 1


@pytest.mark.parametrize("n_moves", [0, 1, 2])
def test_merge_retry_applies_exactly_once_after_failure_at_any_rename(
    spark, tmp_path, n_moves
):
    def merge_counts(version: int, **increments: int) -> HashBucketedTable:
        table = HashBucketedTable(spark, tmp_path, COUNTS_LAYOUT, ["key"])
        label = f"batch/{version}"
        changes_df = make_counts_df(spark, **increments)
        table.merge(
            version,
            changes_df,
            lambda existing_df, new_df: existing_df.union(new_df)
            .groupBy("key")
            .sum()
            .toDF("key", "n"),
            label,
        )
        return table

    merge_counts(0, a=1, b=1)
    with stop_after_moves(n_moves), pytest.raises(Stop):
        merge_counts(1, a=10)
    assert merge_counts(1, a=10).has_label("batch/0")
    assert_same_rows(
        read_parquet_rows(tmp_path / "counts"),
        [{"key": "a", "n": 11}, {"key": "b", "n": 1}],
    )
