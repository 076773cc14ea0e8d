import pytest

from tests import samples
from tests.compare import collect_by_key
from undertone.cli import main
from undertone.sources.layouts import REVIEW_FEED


@pytest.fixture
def run(spark, dictionary_paths, capsys):
    def invoke_cli(*args, dictionaries: dict | None = dictionary_paths) -> str:
        dictionary_args = [
            arg
            for name, path in (dictionaries or {}).items()
            for arg in (f"--{name}", path)
        ]
        main([str(arg) for arg in (*args, *dictionary_args)])
        return capsys.readouterr().out

    return invoke_cli


@pytest.mark.parametrize(
    "command",
    ["score-tables", "score-documents", "backfill", "refresh-database", "profile"],
)
def test_missing_arguments_fail(command):
    with pytest.raises(SystemExit) as exc_info:
        main([command])
    assert exc_info.value.code == 2


def test_missing_dictionary_fails_before_writing_output(
    run, awkward_dir, dictionary_paths, tmp_path, capsys
):
    invalid_paths = {**dictionary_paths, "lexicon": tmp_path / "nowhere"}
    with pytest.raises(SystemExit):
        run(
            "score-tables",
            "--source",
            awkward_dir,
            "--target",
            tmp_path,
            dictionaries=invalid_paths,
        )
    assert "The lexicon dictionary is missing" in capsys.readouterr().err
    assert not list(tmp_path.iterdir())


def test_exported_documents_can_be_profiled(spark, run, awkward_dir, tmp_path):
    run(
        "tables-to-documents",
        "--source",
        awkward_dir,
        "--target",
        tmp_path,
        dictionaries=None,
    )
    run(
        "profile",
        "--source",
        tmp_path,
        "--format",
        "jsonl",
        "--output",
        tmp_path / "profile",
        dictionaries=None,
    )
    counts = collect_by_key(
        spark.read.parquet(str(tmp_path / "profile")), "metric", "n"
    )
    reviews = samples.generate_edge_case_tables()["reviews"]
    assert counts["reviews"] == len(reviews)
    assert counts["year"] == sum(row["reviewtime"] is not None for row in reviews)


@pytest.mark.parametrize(
    ("command", "needs_dictionaries", "output"),
    [
        ("score-documents", True, "products_score.parquet"),
        ("backfill --batch-size 1000", True, "products_score"),
        ("apply-corrections", True, "review_scores"),
        ("fold-averages reviews", True, "product_averages"),
        ("load-reviews", False, "rejected_reviews"),
        ("upsert-products", False, "products_score"),
        ("documents-to-tables", False, "reviews.parquet"),
        ("export-sorted", False, "sorted_reviews.parquet"),
    ],
)
def test_job_writes_output_to_target(
    run, awkward_dir, dictionary_paths, tmp_path, command, needs_dictionaries, output
):
    paths = dictionary_paths if needs_dictionaries else None
    run(
        *command.split(),
        "--source",
        awkward_dir,
        "--target",
        tmp_path,
        dictionaries=paths,
    )
    assert list((tmp_path / output).rglob("*part-*.parquet"))


def test_stream_stops_after_processing_available_data(spark, run, tmp_path):
    (tmp_path / "inbox").mkdir()
    samples.write_rows(
        tmp_path / "inbox" / "first.parquet",
        REVIEW_FEED,
        [samples.make_feed_message(1, ":)")],
    )
    path_args = [
        "--inbox",
        tmp_path / "inbox",
        "--target",
        tmp_path / "job",
        "--output",
        tmp_path / "out",
    ]
    run("stream-averages", *path_args, "--score-emoticons")
    assert (
        collect_by_key(
            spark.read.parquet(str(tmp_path / "out")), "asin", "mean_polarity"
        )["A"]
        > 0
    )


def test_stream_reads_json_lines(spark, run, tmp_path):
    (tmp_path / "inbox").mkdir()
    # The second document is deliberately truncated.
    (tmp_path / "inbox" / "first.jsonl").write_text('{"overall": 5}\n{"overall": \n')
    path_args = [
        "--inbox",
        tmp_path / "inbox",
        "--target",
        tmp_path / "job",
        "--output",
        tmp_path / "out",
    ]
    run("stream-profile", *path_args, "--format", "jsonl", dictionaries=None)
    assert collect_by_key(spark.read.parquet(str(tmp_path / "out")), "metric", "n") == {
        "reviews": 1,
        "stars": 1,
    }
