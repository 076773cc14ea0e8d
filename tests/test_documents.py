"""Tests for typed reads and lossless writes of schemaless documents. The corrupted documents are synthetic."""

import json
import time
from datetime import date
from statistics import mean
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import lit, udf
from pytest import approx

from tests import samples
from tests.compare import collect_by_key, collect_rows, collect_sql_rows
from undertone.jobs import document_sentiment, migration
from undertone.operators import documents, profile
from undertone.sources.layouts import PRODUCT_DOCS, PRODUCTS, REJECTED_DOCS, REVIEW_DOCS
from undertone.sources.stores import FolderStore


def make_conformed_reviews(spark, docs):
    collection_df = spark.createDataFrame(
        samples.make_collection(docs), REVIEW_DOCS.schema
    )
    return documents.conform_reviews(
        documents.filter_valid_documents(collection_df)
    ).orderBy("oid")


def collect_column(df, column_name):
    return [row[column_name] for row in collect_rows(df.select(column_name))]


def load_json_documents(data_dir, collection_name):
    rows = collect_sql_rows(data_dir, "json_objects")
    return {
        row["oid"]: json.loads(row["doc"])
        for row in rows
        if row["collection_name"] == collection_name
    }


def test_accepts_only_well_formed_json_objects(spark):
    docs = [
        "{}",
        ' {"asin": "A"} ',
        "",
        "[]",
        "null",
        '{"asin": "A"',
        '{"asin": "A"} x',
        "{}{}",
        "{},1]",
        "{'a': 1}",
    ]
    assert collect_column(make_conformed_reviews(spark, docs), "product_id") == [
        None,
        "A",
    ]


def test_fields_with_wrong_type_or_case_are_read_as_null(spark):
    docs = [
        {"overall": "5.0", "summary": 5, "Summary": "x", "z": None},
        '{"overall": 4, "\\u0073ummary": " \\u00e9"}',
    ]
    assert collect_rows(
        make_conformed_reviews(spark, docs).select("rating", "title", "other_fields")
    ) == [
        {"rating": None, "title": None, "other_fields": ["Summary", "z"]},
        {"rating": 4.0, "title": " é", "other_fields": []},
    ]


def test_parses_years_leniently_and_dates_strictly(spark):
    expected = {
        "09 13, 2009": (2009, date(2009, 9, 13)),
        "2 30, 2009": (2009, None),
        "1 1, 0000": (0, None),
        "1 1, 2009\n": (2009, None),
        "2009": (None, None),
        "a, b": (None, None),
        "a, 1, 2": (None, None),
        ",99999999999": (None, None),
    }
    profiled_df = profile.with_profile_columns(
        make_conformed_reviews(spark, [{"reviewTime": text} for text in expected])
    )
    assert profiled_df.select("review_year", "reviewed_on").collect() == list(
        expected.values()
    )


def test_counts_space_delimited_words_and_code_points(spark):
    texts = ["", "  ", "a b  ", " a  b", "🙂\tx", None]
    profiled_df = profile.with_profile_columns(
        make_conformed_reviews(spark, [{"reviewText": text} for text in texts])
    )
    assert collect_column(profiled_df, "text_words") == [1, 0, 2, 4, 1, None]
    assert collect_column(profiled_df, "text_chars") == [0, 2, 5, 5, 3, None]


def test_stars_are_truncated_towards_zero(spark):
    profiled_df = profile.with_profile_columns(
        make_conformed_reviews(
            spark, [{"overall": rating} for rating in (4.7, -0.5, 1e12)]
        )
    )
    assert collect_column(profiled_df, "stars") == [4, 0, None]


def test_url_only_reviews_requires_full_text_match(spark):
    matching_texts = [
        "http://www.shop.test/item",
        "great.book",
        "a-b.test:80/x y\r\n",
        "a." * 50_000 + "test",
    ]
    non_matching_texts = [
        "see shop.test",
        "Shop.test",
        "shop.toolong",
        "shop.t3st",
        "a.b-test",
        "shop.test\n\n",
    ]
    reviews_df = make_conformed_reviews(
        spark, [{"reviewText": text} for text in matching_texts + non_matching_texts]
    )
    assert (
        collect_column(profile.url_only_reviews(reviews_df), "body") == matching_texts
    )


def test_profile_omits_zero_count_metrics(spark):
    assert collect_by_key(
        profile.profile_corpus(make_conformed_reviews(spark, [{}, {"overall": 1}])),
        "metric",
        "n",
    ) == {
        "reviews": 2,
        "stars": 1,
    }


def test_set_numeric_field_preserves_remaining_json_text(spark):
    expected = {
        '{"b": 5.00, "a": {"score": 1}} ': '{"b": 5.00, "a": {"score": 1},"score":0.5}',
        "{ }": '{ "score":0.5}',
        '{"score": {"old": [1, "]"], "n": 2}}': '{"score":0.5}',
        r'{"n": 1e999, "\u0073core": 1, "s": "\\\", {"}': r'{"n": 1e999, "s": "\\\", {","score":0.5}',
        '{"a": [{"x": 1, "score": 2}], "score": null}': '{"a": [{"x": 1, "score": 2}],"score":0.5}',
    }
    parsed_df = documents.filter_valid_documents(
        spark.createDataFrame(
            samples.make_collection(list(expected)), REVIEW_DOCS.schema
        )
    )
    assert collect_column(
        documents.set_numeric_field(parsed_df, "score", lit(0.5)).orderBy("oid"), "doc"
    ) == list(expected.values())


def test_document_job_quarantines_invalid_documents_and_never_overwrites(
    spark, dictionaries, tmp_path
):
    tables = {
        "review_docs": samples.make_collection(
            [{"asin": "A", "summary": "good", "reviewText": "good"}, "[1"]
        ),
        "product_docs": samples.make_collection(["null", {"asin": "A"}]),
    }
    source = FolderStore(spark, samples.write_tables(tmp_path, tables))
    target = FolderStore(spark, tmp_path / "out")
    assert document_sentiment.run(source, target, dictionaries) == (1, None)
    assert collect_by_key(target.read(REJECTED_DOCS), "collection_name", "doc") == {
        "review_docs": "[1",
        "product_docs": "null",
    }
    with pytest.raises(FileExistsError):
        document_sentiment.run(source, target, dictionaries)


def test_migration_quarantines_all_rejected_documents(spark, tmp_path):
    tables = {
        "review_docs": samples.make_collection(
            [{"asin": "A"}, "{", {"asin": "B"}, {"reviewerName": "n" * 51}]
        ),
        "product_docs": samples.make_collection(
            [{"asin": "A", "title": "first"}, {"asin": "A"}, {"asin": "B" * 21}, {}]
        ),
    }
    target = FolderStore(spark, tmp_path / "out")
    migration.documents_to_tables(
        FolderStore(spark, samples.write_tables(tmp_path, tables)), target
    )
    assert collect_by_key(target.read(PRODUCTS), "id", "title") == {"A": "first"}
    assert collect_by_key(target.read(REJECTED_DOCS), "reason", "collection_name") == {
        **dict.fromkeys(
            ["not_an_object", "unknown_product", "name_too_long"], REVIEW_DOCS.name
        ),
        **dict.fromkeys(["duplicate_id", "id_too_long", "null_id"], PRODUCT_DOCS.name),
    }


def test_replaces_field_in_large_document_in_linear_time(spark):
    doc = {
        "ids": [f"B{i:09}" for i in range(200_000)],
        "score": [{"score": 1}, ","],
        "last": None,
    }
    parsed_df = documents.parse(
        spark.createDataFrame(samples.make_collection([doc]), REVIEW_DOCS.schema)
    )
    start_time = time.monotonic()
    [updated_json] = collect_column(
        documents.set_numeric_field(parsed_df, "score", lit(0.5)), "doc"
    )
    # A quadratic implementation that copies the text for every fragment would take minutes.
    assert time.monotonic() - start_time < 20 and json.loads(updated_json) == {
        **doc,
        "score": 0.5,
    }


def test_document_job_scans_each_collection_once(
    spark, awkward_dir, dictionaries, tmp_path
):
    rows_read = spark.sparkContext.accumulator(0)
    count_reads_udf = udf(lambda doc: rows_read.add(1) or doc).asNondeterministic()
    store = FolderStore(spark, awkward_dir)
    source = SimpleNamespace(
        read=lambda table_spec: store.read(table_spec).withColumn(
            "doc", count_reads_udf("doc")
        )
    )
    document_sentiment.run(source, FolderStore(spark, tmp_path), dictionaries)
    assert (
        rows_read.value
        == store.read(REVIEW_DOCS).count() + store.read(PRODUCT_DOCS).count()
    )
