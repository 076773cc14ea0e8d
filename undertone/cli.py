"""Command-line interface: ``python -m undertone <command> --help``."""

from __future__ import annotations

import argparse
import inspect
import logging
import os
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from undertone.functions.dictionaries import Dictionaries
from undertone.jobs import (
    database_refresh,
    document_sentiment,
    migration,
    table_sentiment,
)
from undertone.jobs.backfill import Backfill
from undertone.jobs.corrections import ReviewScoresTable
from undertone.jobs.product_upsert import ProductUpsert
from undertone.jobs.report import ScoringReport
from undertone.jobs.review_load import ReviewLoader
from undertone.jobs.running_averages import RunningAverages
from undertone.operators import documents, profile, views
from undertone.operators.scoring import score_reviews
from undertone.plans.sizing import spread
from undertone.queries.index import all_queries
from undertone.sources.collections import JsonLinesStore, open_document_store
from undertone.sources.database import DEFAULT_CONNECTIONS, Database
from undertone.sources.dictionaries import FILE_NAMES, load_dictionaries
from undertone.sources.layouts import (
    PRODUCT_DOCS,
    PRODUCT_FEED,
    PRODUCTS,
    REVIEW_DOCS,
    REVIEW_FEED,
    REVIEWS,
)
from undertone.sources.stores import FolderStore, Store, open_store
from undertone.streaming.awaiting_products import AwaitingProducts
from undertone.streaming.base import StreamJob
from undertone.streaming.corpus_profile import CorpusProfile
from undertone.streaming.daily_sentiment import DailySentiment
from undertone.streaming.negative_runs import NegativeRuns
from undertone.streaming.product_averages import ProductAverages
from undertone.streaming.rating_correlation import RatingCorrelation
from undertone.streaming.scored_reviews import ScoredReviews

PASSWORD_ENV_VAR = "UNDERTONE_DB_PASSWORD"

Options = dict[str, dict]
Command = Callable[[SparkSession, Namespace], None]

_DICTIONARY_OPTIONS: Options = {
    **{f"--{name}": {"required": True, "metavar": "FILE"} for name in FILE_NAMES},
    "--score-emoticons": {
        "action": "store_true",
        "help": "let emoticons count; by default they are neutral",
    },
}
_TABLE_OPTIONS: Options = {
    "--source": {
        "required": True,
        "help": "a folder, a JDBC address or catalog:<namespace>",
    },
    "--user": {
        "help": f"the database user; the password is read from {PASSWORD_ENV_VAR}"
    },
    "--connections": {
        "type": int,
        "default": DEFAULT_CONNECTIONS,
        "help": "how many to open to a database at once",
    },
}
_FORMAT_OPTIONS: Options = {
    "--format": {
        "choices": ["parquet", "jsonl"],
        "default": "parquet",
        "help": "of the files",
    }
}
_COLLECTION_OPTIONS: Options = {
    "--source": {"required": True, "help": "a folder or a MongoDB address"},
    **_FORMAT_OPTIONS,
    "--reviews": {
        "type": REVIEW_DOCS.named,
        "default": REVIEW_DOCS,
        "help": "the name of the review collection",
    },
    "--products": {
        "type": PRODUCT_DOCS.named,
        "default": PRODUCT_DOCS,
        "help": "the name of the product collection",
    },
}
_TARGET_OPTIONS: Options = {"--target": {"required": True, "help": "where to write"}}
_BATCH_OPTIONS: Options = {
    "--batch-size": {"type": int, "required": True, "metavar": "REVIEWS"}
}
_COPY_OPTIONS: Options = {
    "--copy-to": {"help": "a database or folder in which to create the finished tables"}
}
_MODEL_OPTIONS: Options = {
    "--save-to": {"help": "a new folder for the lexicon or model that the query learns"}
}
_OUTPUT_OPTIONS: Options = {
    "--output": {
        "help": "a new Parquet folder for the result; without it, the first rows are shown"
    }
}
_STREAM_OPTIONS: Options = {
    **_TARGET_OPTIONS,
    **_OUTPUT_OPTIONS,
    **_FORMAT_OPTIONS,
    "--inbox": {
        "required": True,
        "nargs": "+",
        "help": "the growing folder of each feed that the job reads",
    },
    "--every": {
        "metavar": "INTERVAL",
        "help": "such as '1 minute'; without it, the job stops once it has caught up",
    },
    "--files-per-batch": {"type": int},
}

_COMMANDS: dict[str, tuple[Command, Options]] = {}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments, start a Spark session and run the selected subcommand."""
    parser = argparse.ArgumentParser(
        prog="undertone", description="Sentiment analytics for product reviews."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for flag, settings in options.items():
            subparser.add_argument(flag, **settings)
    arguments = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = SparkSession.builder.appName(f"undertone {arguments.command}").getOrCreate()
    handler, _ = _COMMANDS[arguments.command]
    try:
        handler(spark, arguments)
    except (FileExistsError, FileNotFoundError) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")


def _register_command(*option_groups: Options) -> Callable[[Command], Command]:
    """Register the decorated function as a subcommand named after it, with its docstring as the help text."""

    def register(handler: Command) -> Command:
        options = {
            flag: settings
            for group in option_groups
            for flag, settings in group.items()
        }
        _COMMANDS[handler.__name__.strip("_").replace("_", "-")] = (handler, options)
        return handler

    return register


@_register_command(_DICTIONARY_OPTIONS, _TABLE_OPTIONS, _TARGET_OPTIONS)
def _score_tables(spark: SparkSession, arguments: Namespace) -> None:
    """Score a review table, and store it with each product's mean polarity."""
    dictionaries = _load_dictionaries(spark, arguments)
    target = _open_store_from_args(spark, arguments, arguments.target)
    _print_report(
        table_sentiment.run(
            _open_store_from_args(spark, arguments), target, dictionaries
        )
    )


@_register_command(_DICTIONARY_OPTIONS, _COLLECTION_OPTIONS, _TARGET_OPTIONS)
def _score_documents(spark: SparkSession, arguments: Namespace) -> None:
    """Score a review collection, and add the mean score to the product documents."""
    dictionaries = _load_dictionaries(spark, arguments)
    source, target = (
        open_document_store(spark, path, arguments.format)
        for path in (arguments.source, arguments.target)
    )
    _print_report(
        document_sentiment.run(
            source, target, dictionaries, arguments.reviews, arguments.products
        )
    )


@_register_command(
    _DICTIONARY_OPTIONS, _TABLE_OPTIONS, _TARGET_OPTIONS, _BATCH_OPTIONS, _COPY_OPTIONS
)
def _backfill(spark: SparkSession, arguments: Namespace) -> None:
    """Score the catalogued reviews in batches into a folder. Run it again to resume."""
    backfill = Backfill(
        _open_store_from_args(spark, arguments),
        arguments.target,
        _load_dictionaries(spark, arguments),
    )
    _print_report(backfill.run(arguments.batch_size))
    if arguments.copy_to:
        backfill.copy_to(_open_store_from_args(spark, arguments, arguments.copy_to))


@_register_command(_DICTIONARY_OPTIONS, _TABLE_OPTIONS, _BATCH_OPTIONS)
def _refresh_database(spark: SparkSession, arguments: Namespace) -> None:
    """Score a database's new reviews, and bring its score tables up to date batch by batch."""
    database = _open_store_from_args(spark, arguments)
    if not isinstance(database, Database):
        raise SystemExit("The source must be a JDBC address")
    print(
        f"Appended reviews: {database_refresh.run(database, _load_dictionaries(spark, arguments), arguments.batch_size)}"
    )


@_register_command(_COLLECTION_OPTIONS, _OUTPUT_OPTIONS)
def _profile(spark: SparkSession, arguments: Namespace) -> None:
    """Count a collection's reviews, links, years and ratings, and measure its texts."""
    docs_df = open_document_store(spark, arguments.source, arguments.format).read(
        arguments.reviews
    )
    _write_or_show(
        profile.profile_corpus(
            documents.conform_reviews(documents.filter_valid_documents(docs_df))
        ),
        arguments,
    )


@_register_command(_TABLE_OPTIONS, _TARGET_OPTIONS)
def _load_reviews(spark: SparkSession, arguments: Namespace) -> None:
    """Load the review feed under the table's constraints, quarantining what they reject."""
    source = _open_store_from_args(spark, arguments)
    outcomes_df = ReviewLoader(spark, arguments.target).run(
        *map(source.read, (REVIEWS, REVIEW_FEED, PRODUCTS))
    )
    outcomes_df.groupBy("outcome").count().show()


@_register_command(_TABLE_OPTIONS, _TARGET_OPTIONS)
def _upsert_products(spark: SparkSession, arguments: Namespace) -> None:
    """Apply the product feed to the product score table."""
    source = _open_store_from_args(spark, arguments)
    outcomes_df = ProductUpsert(spark, arguments.target).run(
        source.read(PRODUCTS), source.read(PRODUCT_FEED)
    )
    outcomes_df.groupBy("outcome").count().show()


@_register_command(_DICTIONARY_OPTIONS, _TABLE_OPTIONS, _TARGET_OPTIONS)
def _apply_corrections(spark: SparkSession, arguments: Namespace) -> None:
    """Merge the review feed into a table of scores."""
    source = _open_store_from_args(spark, arguments)
    scores_table = ReviewScoresTable(
        spark, arguments.target, _load_dictionaries(spark, arguments)
    )
    scores_table.initialize(source.read(REVIEWS))
    scores_table.merge(source.read(REVIEW_FEED))


@_register_command(
    _DICTIONARY_OPTIONS,
    _TABLE_OPTIONS,
    _TARGET_OPTIONS,
    {"batch": {"help": "the name of a table of new reviews in the source"}},
)
def _fold_averages(spark: SparkSession, arguments: Namespace) -> None:
    """Add one batch of reviews to the stored product totals, once."""
    averages = RunningAverages(
        spark, arguments.target, _load_dictionaries(spark, arguments)
    )
    averages.fold(
        arguments.batch,
        _open_store_from_args(spark, arguments).read(REVIEWS.named(arguments.batch)),
    )


@_register_command(_TABLE_OPTIONS, _COLLECTION_OPTIONS, _TARGET_OPTIONS)
def _documents_to_tables(spark: SparkSession, arguments: Namespace) -> None:
    """Migrate both collections into the relational layouts."""
    source = open_document_store(spark, arguments.source, arguments.format)
    target = _open_store_from_args(spark, arguments, arguments.target)
    migration.documents_to_tables(source, target, arguments.reviews, arguments.products)


@_register_command(_TABLE_OPTIONS, _TARGET_OPTIONS)
def _tables_to_documents(spark: SparkSession, arguments: Namespace) -> None:
    """Export the review table as JSON lines."""
    migration.tables_to_documents(
        _open_store_from_args(spark, arguments), JsonLinesStore(spark, arguments.target)
    )


@_register_command(_TABLE_OPTIONS, _TARGET_OPTIONS)
def _export_sorted(spark: SparkSession, arguments: Namespace) -> None:
    """Export all reviews in product order."""
    migration.export_sorted(
        _open_store_from_args(spark, arguments), FolderStore(spark, arguments.target)
    )


@_register_command(
    _DICTIONARY_OPTIONS, _TABLE_OPTIONS, _OUTPUT_OPTIONS, {"statement": {}}
)
def _sql(spark: SparkSession, arguments: Namespace) -> None:
    """Run a SQL query over the views score_reviews and products."""
    source = _open_store_from_args(spark, arguments)
    scored_df = score_reviews(
        spread(source.read(REVIEWS)), _load_dictionaries(spark, arguments)
    )
    _write_or_show(
        views.run_sql(scored_df, source.read(PRODUCTS), arguments.statement), arguments
    )


@_register_command(
    {"name": {"choices": list(all_queries()), "metavar": "name"}, "folder": {}},
    _OUTPUT_OPTIONS,
    _MODEL_OPTIONS,
)
def _query(spark: SparkSession, arguments: Namespace) -> None:
    """Run one of the ready-made queries on a folder of Parquet tables."""
    query = all_queries()[arguments.name]
    options = {"target": arguments.save_to} if arguments.save_to else {}
    if not options.keys() <= inspect.signature(query).parameters.keys():
        raise SystemExit(f"{arguments.name} learns nothing that could be saved")
    _write_or_show(query(spark, arguments.folder, **options), arguments)


@_register_command(_DICTIONARY_OPTIONS, _TABLE_OPTIONS, _STREAM_OPTIONS)
def _stream_scores(spark: SparkSession, arguments: Namespace) -> None:
    """Score arriving reviews and append each once, with its title from the source's products."""
    products_df = _open_store_from_args(spark, arguments).read(PRODUCTS)
    _follow(
        ScoredReviews(
            spark, arguments.target, _load_dictionaries(spark, arguments), products_df
        ),
        arguments,
    )


@_register_command(_DICTIONARY_OPTIONS, _STREAM_OPTIONS)
def _stream_averages(spark: SparkSession, arguments: Namespace) -> None:
    """Keep each product's mean polarity current."""
    _follow(
        ProductAverages(spark, arguments.target, _load_dictionaries(spark, arguments)),
        arguments,
    )


@_register_command(_DICTIONARY_OPTIONS, _STREAM_OPTIONS)
def _stream_days(spark: SparkSession, arguments: Namespace) -> None:
    """Keep daily sentiment per product current."""
    _follow(
        DailySentiment(spark, arguments.target, _load_dictionaries(spark, arguments)),
        arguments,
    )


@_register_command(_DICTIONARY_OPTIONS, _STREAM_OPTIONS)
def _stream_correlation(spark: SparkSession, arguments: Namespace) -> None:
    """Keep the daily and cumulative correlation with stars current."""
    _follow(
        RatingCorrelation(
            spark, arguments.target, _load_dictionaries(spark, arguments)
        ),
        arguments,
    )


@_register_command(_DICTIONARY_OPTIONS, _STREAM_OPTIONS)
def _stream_alerts(spark: SparkSession, arguments: Namespace) -> None:
    """Keep an alert for every run of negative reviews."""
    _follow(
        NegativeRuns(spark, arguments.target, _load_dictionaries(spark, arguments)),
        arguments,
    )


@_register_command(_TABLE_OPTIONS, _STREAM_OPTIONS)
def _stream_listings(spark: SparkSession, arguments: Namespace) -> None:
    """Hold reviews until their product is listed. Takes the review inbox and then the product inbox."""
    _follow(
        AwaitingProducts(
            spark,
            arguments.target,
            _open_store_from_args(spark, arguments).read(PRODUCTS),
        ),
        arguments,
    )


@_register_command(_STREAM_OPTIONS)
def _stream_profile(spark: SparkSession, arguments: Namespace) -> None:
    """Keep the corpus profile current."""
    _follow(CorpusProfile(spark, arguments.target), arguments)


def _load_dictionaries(spark: SparkSession, arguments: Namespace) -> Dictionaries:
    dictionaries = load_dictionaries(
        spark, **{name: getattr(arguments, name) for name in FILE_NAMES}
    )
    return (
        dictionaries.with_scored_emoticons()
        if arguments.score_emoticons
        else dictionaries
    )


def _open_store_from_args(
    spark: SparkSession, arguments: Namespace, location: str | None = None
) -> Store:
    password = os.environ.get(PASSWORD_ENV_VAR)
    return open_store(
        spark,
        location or arguments.source,
        arguments.user,
        password,
        arguments.connections,
    )


def _print_report(report: ScoringReport) -> None:
    print(f"Scored reviews: {report.n_scored}")
    print(
        f"Correlation with stars: {'undefined' if report.pearson is None else f'{report.pearson:.6f}'}"
    )


def _write_or_show(result_df: DataFrame, arguments: Namespace) -> None:
    if arguments.output:
        result_df.write.parquet(arguments.output)
    else:
        result_df.show(truncate=60)


def _follow(job: StreamJob, arguments: Namespace) -> None:
    trigger = (
        {"processingTime": arguments.every}
        if arguments.every
        else {"availableNow": True}
    )
    read_options = {
        "file_format": arguments.format,
        "files_per_batch": arguments.files_per_batch,
    }
    job.start(*arguments.inbox, **read_options, **trigger).awaitTermination()
    _write_or_show(job.result(), arguments)
