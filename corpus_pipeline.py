"""Corpus preprocessing pipeline: filter toxic, low-quality and near-duplicate documents, then pack training sequences.

Each stage takes a SparkSession, the previous stage's output and the data directory. To run the full pipeline::

    spark-submit corpus_pipeline.py <data directory> <new output directory>
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from undertone.llm import quality, queries, simhash, toxicity
from undertone.plans.reuse import release, stage_result
from undertone.plans.sizing import spread


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a model trained on the labelled documents in ``sf_dir``."""
    return toxicity.drop_toxic(spread(docs), queries.toxicity_model(spark, sf_dir))


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive, or outliers for their language and source."""
    return quality.filter_by_quality(spread(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate with SimHash, keeping the document with the smallest ID in each near-duplicate group."""
    return simhash.drop_near_duplicates(
        spread(docs), simhash.SimHashConfig(shingle_words=4, max_distance=4)
    )


def pack(
    spark: SparkSession, docs: DataFrame, sf_dir: str, target: str | None = None
) -> DataFrame:
    """Write the documents as token sequences with power-of-two lengths and return one row per sequence."""
    return queries.pack_documents(spread(docs), target)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality_rules", drop_poor),
    ("simhash_near_dedup", drop_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet.

    Documents without text fail the quality rules, and repeated rows are deduplicated. IDs, languages and sources may
    be null, extra columns pass through the filters, and an empty table produces no sequences.

    Args:
        target: New output directory for the sequences' token IDs. Defaults to one under the shared directory.
    """
    df = spark.read.parquet(f"{sf_dir}/documents.parquet")
    *filter_stages, pack_stage = (stage_fn for _, stage_fn in STAGES)
    for stage_fn in (
        *filter_stages,
        partial(pack_stage, target=target) if target else pack_stage,
    ):
        previous_df = df
        df = stage_result(stage_fn, spark, df, sf_dir)
        release(previous_df)
    return df


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate and pack a corpus."
    )
    parser.add_argument(
        "data", help="a folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("target", help="a new folder for the sequences")
    arguments = parser.parse_args()
    session = SparkSession.builder.appName("corpus pipeline").getOrCreate()
    run(session, arguments.data, arguments.target).groupBy("length").count().orderBy(
        "length"
    ).show()
