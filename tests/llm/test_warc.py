"""Tests for lossless WARC rewriting and random access to individual records. All pages are synthetic."""

import gzip
import json
import shutil

import duckdb
import pytest

from tests.compare import assert_same_rows, collect_by_key, collect_rows
from tests.llm.samples import with_conflicting_columns
from undertone.llm import sql, warc
from undertone.llm.warc_export import extract_pages, write_archives

PAGES_SCHEMA = "page_id bigint, url string, html string"


def make_warc_record(record_type: str, block: bytes) -> bytes:
    header = f"WARC/1.0\r\nwarc-type: {record_type}\r\nX-Note: one\r\n two\r\nCONTENT-LENGTH:{len(block)}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


BLOCKS = [
    b"",
    make_warc_record("nested", b"looks like a record"),
    bytes(range(256)) * 10_000,
    b"\r\n\r\n",
]
RECORDS = [make_warc_record("resource", block) for block in BLOCKS]


def normalize_and_get_report(spark, base_dir, **archives: bytes) -> dict[str, dict]:
    for name, content in archives.items():
        (base_dir / name).mkdir()
        (base_dir / name / "crawl.warc.gz").write_bytes(content)
    paths = [(str(base_dir / name / "crawl.warc.gz"),) for name in archives]
    report_df = warc.normalise_archives(
        spark.createDataFrame([*paths, *paths, (None,)], "path string"),
        str(base_dir / "out"),
    )
    return {
        source.split("/")[-2]: row
        for source, row in collect_by_key(report_df, "source").items()
    }


def test_writes_each_record_as_gzip_member_at_indexed_offset(spark, tmp_path):
    single_member = gzip.compress(b"".join(RECORDS))
    multi_member = b"".join(map(gzip.compress, RECORDS))
    for row in normalize_and_get_report(
        spark, tmp_path, whole=single_member, in_members=multi_member
    ).values():
        content = (tmp_path / "out" / row["archive"]).read_bytes()
        index = map(
            json.loads,
            (tmp_path / "out" / (row["archive"] + warc.INDEX_SUFFIX))
            .read_text()
            .splitlines(),
        )
        assert [
            gzip.decompress(content[entry["offset"] :][: entry["length"]])
            for entry in index
        ] == RECORDS
        assert (gzip.decompress(content), row["n_records"], row["damage"]) == (
            b"".join(RECORDS),
            4,
            None,
        )

    copy_dir = str(shutil.copytree(tmp_path / "out", tmp_path / "copy"))
    fetched_rows = warc.read_records(
        warc.read_index(spark, copy_dir).filter("offset > 0"), copy_dir
    ).collect()
    assert sorted(bytes(row.payload) for row in fetched_rows) == sorted(BLOCKS[1:] * 2)
    assert {row.fields["x-note"] for row in fetched_rows} == {"one two"}


def test_reports_corruption_and_keeps_preceding_records(spark, tmp_path):
    report = normalize_and_get_report(
        spark,
        tmp_path,
        cut_stream=gzip.compress(b"".join(RECORDS))[:-2_000],
        cut_record=gzip.compress(b"".join(RECORDS)[:1_000]),
        no_length=gzip.compress(RECORDS[0] + b"WARC/1.0\r\n\r\n"),
        not_gzip=b"plain text",
        empty=b"",
    )
    outcomes = {
        name: (row["n_records"], row["damage"] is not None)
        for name, row in report.items()
    }
    recoverable_counts = {
        "cut_stream": 2,
        "cut_record": 2,
        "no_length": 1,
        "not_gzip": 0,
    }
    assert outcomes == {
        "empty": (0, False),
        **{name: (count, True) for name, count in recoverable_counts.items()},
    }


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize("is_empty", [False, True])
def test_pages_round_trip_with_revisit_records(spark, tmp_path, is_empty):
    rows = [
        (page_id, f"http://shop.test/{page_id}", "é" * 50)
        for page_id in range(40, 0, -1)
    ]
    rows += [
        (50, "http://shop.test/\r\nWARC-Type: é", "x" * 99),
        (51, None, "x" * 99),
        (52, "", None),
        (53, "", ""),
    ]
    rows += [
        (-1, "", "\r\n\r\n" * 300_000),
        (60, "", "\r\n\r\n" * 300_000),
        (None, "", "é" * 50),
        rows[0],
        rows[39],
    ]
    pages_df = spark.createDataFrame([] if is_empty else rows, PAGES_SCHEMA)
    archives_df = write_archives(
        with_conflicting_columns(pages_df),
        str(tmp_path / "streams"),
        archive_bytes=5_000,
    )
    target_uri = (tmp_path / "out").as_uri()
    warc.normalise_archives(archives_df, target_uri)

    expected = (
        duckdb.from_arrow(pages_df.toArrow())
        .query("pages", sql.PAGE_RECORDS)
        .to_arrow_table()
        .to_pylist()
    )
    assert_same_rows(
        collect_rows(
            extract_pages(
                warc.read_records(warc.read_index(spark, target_uri), target_uri)
            )
        ),
        expected,
    )
    assert sum(row["record_type"] == "revisit" for row in expected) == (
        0 if is_empty else 42
    )
