"""Test batch job outputs and that jobs are safe to stop or rerun."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests import samples
from tests.compare import (
    assert_same_rows,
    read_parquet_rows,
    collect_rows,
    collect_sql_rows,
)
from undertone.jobs import migration, table_sentiment
from undertone.jobs.backfill import Backfill
from undertone.jobs.running_averages import RunningAverages
from undertone.operators import products
from undertone.sources.keyed import BucketedTable
from undertone.sources.layouts import (
    PRODUCT_FEED,
    PRODUCTS,
    PRODUCTS_SCORE,
    REVIEW_FEED,
    REVIEWS,
    REVIEWS_SCORE,
)
from undertone.sources.stores import FolderStore


@pytest.fixture(scope="module")
def source(spark, awkward_dir):
    return FolderStore(spark, awkward_dir)


def read_rows_in_file_order(location: str) -> list[dict]:
    return [
        row
        for path in sorted(Path(location).glob("*.parquet"))
        for row in pq.read_table(path).to_pylist()
    ]


def select_columns(rows: list[dict], *columns: str) -> list[dict]:
    return [{name: row[name] for name in columns} for row in rows]


def test_table_job_writes_reviews_unchanged_and_products_sorted(
    spark, source, dictionaries, tmp_path
):
    target = FolderStore(spark, tmp_path)
    table_sentiment.run(source, target, dictionaries)
    expected = select_columns(
        collect_sql_rows(source.path, "scored_reviews"), *REVIEWS.columns
    )
    assert_same_rows(collect_rows(target.read(table_sentiment.SCORE_REVIEWS)), expected)
    ids = [
        row["id"] for row in read_rows_in_file_order(target.location(PRODUCTS_SCORE))
    ]
    assert ids == sorted(ids)


def test_table_job_writes_nothing_if_any_output_exists(
    spark, source, dictionaries, tmp_path
):
    (tmp_path / "products_score.parquet").mkdir()
    with pytest.raises(FileExistsError, match="products_score"):
        table_sentiment.run(source, FolderStore(spark, tmp_path), dictionaries)
    assert [path.name for path in tmp_path.iterdir()] == ["products_score.parquet"]


def test_duplicate_products_are_each_enriched_but_scored_once(spark):
    scored_df = spark.sql("VALUES ('A', 0.5d), ('A', 0d), ('unlisted', 1d)").toDF(
        "asin", "polarity"
    )
    products_df = spark.sql(
        "VALUES ('A', 't', 'd', 9d), ('A', 't', 'd', 9d), ('B', 't', 'd', 9d)"
    ).toDF(*PRODUCTS.columns)
    row = {"id": "A", "title": "t", "description": "d", "polarityavg": 0.25}
    assert collect_rows(
        products.enrich_products(products_df, products.average_polarity(scored_df))
    ) == [row, row]
    assert collect_rows(products.product_scores(scored_df, products_df)) == [row]


def test_batched_backfill_matches_single_batch_and_limits_bucket_rewrites(
    source, dictionaries, tmp_path, monkeypatch
):
    rewritten_buckets = []
    rewrite = BucketedTable.rewrite
    monkeypatch.setattr(
        BucketedTable,
        "rewrite",
        lambda *args: rewritten_buckets.append(args[2]) or rewrite(*args),
    )
    Backfill(source, tmp_path / "many", dictionaries).run(batch_size=7)
    assert len(rewritten_buckets) >= 3 * 50 and max(map(len, rewritten_buckets)) == 2

    Backfill(source, tmp_path / "one", dictionaries).run(batch_size=1_000)
    for layout in (REVIEWS_SCORE, PRODUCTS_SCORE):
        actual = read_parquet_rows(tmp_path / "many" / layout.name)
        assert_same_rows(actual, read_parquet_rows(tmp_path / "one" / layout.name))
        assert list(actual[0]) == list(layout.columns) and len(
            {row["id"] for row in actual}
        ) == len(actual)


def test_running_averages_match_full_recompute_and_are_idempotent(
    spark, source, dictionaries, tmp_path
):
    batch_filters = {"late": "id >= 500", "early": "id < 500"}
    for name in ("late", "early", "late"):
        RunningAverages(spark, tmp_path, dictionaries).fold(
            name, source.read(REVIEWS).filter(batch_filters[name])
        )
    expected = [
        row
        for row in collect_sql_rows(source.path, "product_polarity_averages")
        if row["asin"] is not None
    ]
    averages_df = RunningAverages(spark, tmp_path, dictionaries).read()
    assert_same_rows(
        collect_rows(averages_df), select_columns(expected, *averages_df.columns)
    )


def test_export_is_globally_sorted_when_read_in_filename_order(spark, source, tmp_path):
    target = FolderStore(spark, tmp_path)
    migration.export_sorted(source, target)
    exported = read_rows_in_file_order(target.location(migration.SORTED_REVIEWS))
    assert [row.pop("row_no") for row in exported] == list(range(len(exported)))
    assert_same_rows(exported, samples.generate_edge_case_tables()["reviews"])
