"""Tests for streaming jobs with late and duplicate messages, restarts and mid-batch failures."""

from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from tests import samples
from tests.compare import (
    assert_same_rows,
    collect_by_key,
    read_parquet_rows,
    collect_rows,
    collect_sql_rows,
)
from tests.failures import fail_after_commits
from undertone.sources.layouts import PRODUCTS
from undertone.sources.stores import FolderStore
from undertone.streaming.awaiting_products import AwaitingProducts
from undertone.streaming.corpus_profile import CorpusProfile
from undertone.streaming.daily_sentiment import DailySentiment
from undertone.streaming.negative_runs import NegativeRuns
from undertone.streaming.product_averages import ProductAverages
from undertone.streaming.rating_correlation import RatingCorrelation
from undertone.streaming.scored_reviews import ScoredReviews

TABLES = samples.generate_edge_case_tables()


class StreamingJobHarness:
    """Writes files to a job's input directories and creates a new job instance for each run."""

    def __init__(self, spark, folder, job_class, *job_args):
        self.new_job = lambda: job_class(spark, folder / "job", *job_args)
        self.inboxes = [(feed, folder / feed.name) for feed in job_class.feeds]

    def land(self, *rows_per_feed: list[dict]) -> None:
        for (feed, input_dir), rows in zip(self.inboxes, rows_per_feed, strict=True):
            input_dir.mkdir(exist_ok=True)
            samples.write_rows(
                input_dir / f"{len(list(input_dir.iterdir()))}.parquet", feed, rows
            )

    def run(self):
        job = self.new_job()
        job.start(
            *(input_dir for _, input_dir in self.inboxes), availableNow=True
        ).awaitTermination()
        return job

    def run_with_failure(
        self, *rows_per_feed: list[dict], tables_written: int = 0, repeats: int = 30
    ):
        """Process each feed in two batches. The second includes duplicates, fails once and is retried."""
        self.land(*(rows[: len(rows) // 2] for rows in rows_per_feed))
        self.run()
        self.land(*(rows[len(rows) // 2 :] + rows[:repeats] for rows in rows_per_feed))
        with fail_after_commits(tables_written), pytest.raises(
            StreamingQueryException, match="Stop"
        ):
            self.run()
        return self.run()


def assert_table_matches(job, table_name: str, expected: list[dict]) -> None:
    assert_same_rows(collect_rows(job.result()), expected)
    assert_same_rows(
        read_parquet_rows(f"{job.folder}/{table_name}", *expected[0]), expected
    )


@pytest.fixture(scope="module")
def catalogue(spark, awkward_dir):
    return FolderStore(spark, awkward_dir).read(PRODUCTS)


@pytest.mark.usefixtures("no_broadcast")
def test_scored_reviews_appends_each_message_exactly_once(
    spark, tmp_path, awkward_dir, dictionaries, catalogue
):
    job = StreamingJobHarness(
        spark, tmp_path, ScoredReviews, dictionaries, catalogue
    ).run_with_failure(TABLES["review_feed"])
    assert_same_rows(
        collect_rows(job.result()),
        collect_sql_rows(awkward_dir, "stream_scored_reviews"),
    )


def test_product_averages_use_latest_review_versions(
    spark, tmp_path, awkward_dir, dictionaries
):
    harness = StreamingJobHarness(spark, tmp_path, ProductAverages, dictionaries)
    job = harness.run_with_failure(TABLES["review_feed"])
    assert_table_matches(
        job,
        "product_averages",
        collect_sql_rows(awkward_dir, "stream_product_averages"),
    )


def test_review_update_retracts_previous_version(spark, tmp_path, dictionaries):
    harness = StreamingJobHarness(spark, tmp_path, ProductAverages, dictionaries)
    review_id = 2**62 + 1
    steps = [
        (
            [
                samples.make_feed_message(1, None, id=review_id, asin=None),
                samples.make_feed_message(2, id=review_id + 1),
            ],
            {"A": 1},
        ),
        ([samples.make_feed_message(5, id=review_id, asin="B")], {"A": 1, "B": 1}),
        (
            [
                samples.make_feed_message(4, id=review_id),
                samples.make_feed_message(6, None, id=review_id + 1),
            ],
            {"B": 1},
        ),
    ]
    for messages, expected in steps:
        harness.land(messages)
        assert collect_by_key(harness.run().result(), "asin", "n_reviews") == expected


def test_daily_sentiment_counts_on_time_messages_and_quarantines_the_rest(
    spark, tmp_path, awkward_dir, dictionaries
):
    harness = StreamingJobHarness(spark, tmp_path, DailySentiment, dictionaries)
    job = harness.run_with_failure(TABLES["review_feed"], tables_written=1)
    assert_table_matches(
        job, "daily_sentiment", collect_sql_rows(awkward_dir, "stream_daily_sentiment")
    )

    def has_invalid_event_time(row: dict) -> bool:
        since_epoch = row["received_at"] - samples.EPOCH
        return row["reviewtime"] is None or abs(
            since_epoch - timedelta(seconds=row["reviewtime"])
        ) > timedelta(days=7)

    assert_same_rows(
        collect_rows(job.untimely.read()),
        [
            *filter(
                has_invalid_event_time, collect_sql_rows(awkward_dir, "review_messages")
            )
        ],
    )


def test_rating_correlation_counts_each_message_exactly_once(
    spark, tmp_path, awkward_dir, dictionaries
):
    job = StreamingJobHarness(
        spark, tmp_path, RatingCorrelation, dictionaries
    ).run_with_failure(TABLES["review_feed"])
    assert_same_rows(
        collect_rows(job.result()),
        collect_sql_rows(awkward_dir, "stream_rating_correlation"),
    )


@pytest.mark.parametrize("tables_written", [1, 2])
def test_negative_runs_persist_across_batches_and_failures(
    spark, tmp_path, awkward_dir, dictionaries, caplog, tables_written
):
    sorted_messages = sorted(TABLES["review_feed"], key=lambda row: row["feed_no"])
    harness = StreamingJobHarness(spark, tmp_path, NegativeRuns, dictionaries)
    job = harness.run_with_failure(sorted_messages, tables_written=tables_written)
    assert_table_matches(
        job, "alerts", collect_sql_rows(awkward_dir, "stream_negative_runs")
    )
    assert "as repeats" in caplog.text


def test_alert_extends_with_negative_run_and_closes_when_it_ends(
    spark, tmp_path, dictionaries
):
    harness = StreamingJobHarness(spark, tmp_path, NegativeRuns, dictionaries)
    steps = [
        ({1: "bad", 2: "bad"}, []),
        ({2: "bad", 3: None, 4: "bad"}, [(1, 4, 3, True)]),
        ({5: "bad", 6: "a lid", 7: "bad"}, [(1, 5, 4, False)]),
    ]
    for texts, expected in steps:
        harness.land(
            [
                samples.make_feed_message(feed_no, text)
                for feed_no, text in texts.items()
            ]
        )
        alerts_df = (
            harness.run()
            .result()
            .select("first_feed_no", "last_feed_no", "n_messages", "ongoing")
        )
        assert alerts_df.collect() == expected


@pytest.mark.usefixtures("no_broadcast")
def test_reviews_join_earliest_listing_regardless_of_arrival_order(
    spark, tmp_path, awkward_dir, catalogue
):
    listings_desc = sorted(
        TABLES["product_feed"], key=lambda row: row["received_at"], reverse=True
    )
    harness = StreamingJobHarness(spark, tmp_path, AwaitingProducts, catalogue)
    job = harness.run_with_failure(
        TABLES["review_feed"], listings_desc, tables_written=2
    )
    assert_same_rows(
        collect_rows(job.result()),
        collect_sql_rows(awkward_dir, "stream_reviews_awaiting_products"),
    )


def test_review_is_pending_until_product_is_listed(spark, tmp_path, catalogue):
    harness = StreamingJobHarness(spark, tmp_path, AwaitingProducts, catalogue)
    harness.land(
        [
            samples.make_feed_message(1, asin="SOON"),
            samples.make_feed_message(2, asin="NEVER"),
        ],
        [],
    )
    assert collect_by_key(harness.run().pending.read(), "feed_no", "asin") == {
        1: "SOON",
        2: "NEVER",
    }
    harness.land(
        [],
        [
            {
                "feed_no": 9,
                "received_at": samples.FEED_START + timedelta(days=400),
                "id": "SOON",
            }
        ],
    )
    assert collect_by_key(harness.run().result(), "feed_no", "outcome") == {
        1: "waited",
        2: "pending",
    }
    assert read_parquet_rows(tmp_path / "job" / "pending_reviews", "feed_no") == [
        {"feed_no": 2}
    ]


def test_corpus_profile_counts_each_file_exactly_once(spark, tmp_path, awkward_dir):
    job = StreamingJobHarness(spark, tmp_path, CorpusProfile).run_with_failure(
        TABLES["review_docs"], repeats=0
    )
    assert_same_rows(
        collect_rows(job.result()),
        collect_sql_rows(awkward_dir, "stream_corpus_profile"),
    )
