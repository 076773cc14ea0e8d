"""Queries that run each operator on a full table with production settings and return verifiable results."""

from __future__ import annotations

import zlib
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lower, lpad

from undertone.llm import (
    bpe,
    chat,
    packing,
    quality,
    simhash,
    token_counts,
    token_store,
    top_k,
    toxicity,
    warc,
)
from undertone.llm.encoding import resolve_tokenizer_path
from undertone.llm.noisy_or import ToxicityModel
from undertone.llm.warc_export import extract_pages, write_archives
from undertone.llm.workers import Batches, map_batches
from undertone.plans.reuse import new_scratch_folder, stage
from undertone.plans.sizing import spread
from undertone.sources.files import HadoopFolder

EOS_TOKEN_ID = 2
WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table with enough partitions to use all cores, even if it is a single small file."""
    return spread(spark.read.parquet(f"{data_dir}/{name}.parquet"))


def archived_pages(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Archive ``pages`` as gzip streams, normalize them into ``target``, and read each record back by offset."""
    temp_dir = new_scratch_folder(spark, "warc-streams")
    target = target or new_scratch_folder(spark, "warc")
    report = warc.normalise_archives(
        write_archives(read_table(spark, data_dir, "pages"), temp_dir), target
    )
    if corrupt := report.filter("damage IS NOT NULL").first():
        raise OSError(f"{corrupt.source} is damaged: {corrupt.damage}")
    HadoopFolder(spark, temp_dir).remove()
    return extract_pages(warc.read_records(warc.read_index(spark, target), target))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return text statistics for all ``documents``, and whether each passes the base rules and the outlier check."""
    return quality.assess_quality(read_table(spark, data_dir, "documents"))


def audit_transcripts(turns: DataFrame) -> DataFrame:
    """Format conversations, materialize the transcripts, and return digests of the content parsed back from them."""
    return chat.audit_conversations(stage(chat.format_conversations(turns)))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hex SimHash of each row in ``documents`` and the smallest id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        read_table(spark, data_dir, "documents")
    )
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def pack_documents(
    docs: DataFrame, target: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write documents to ``target`` as sequences of up to 4,096 tokens, and return a manifest with checksums."""
    chunks = packing.chunk_documents(
        docs, resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir), end_id=EOS_TOKEN_ID
    )
    stored = packing.write_buckets(
        chunks, target or new_scratch_folder(docs.sparkSession, "sequences")
    )
    numbered = packing.assign_sequence_ids(
        stage(stored.withColumn("ids_crc32", crc32("ids")).drop("ids"))
    )
    return numbered.select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "batch_no",
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`pack_documents` on the ``documents`` table."""
    return pack_documents(read_table(spark, data_dir, "documents"))


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit a toxicity model on ``documents`` and ``labels``, holding out a quarter of the ids."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").filter(~_is_holdout())
    return toxicity.fit_model(read_table(spark, data_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the toxicity score, flagged sentences and holdout status of each row in ``documents``."""
    scored = toxicity.score_documents(
        read_table(spark, data_dir, "documents"), toxicity_model(spark, data_dir)
    )
    return scored.select(
        "doc_id", _is_holdout().alias("held_out"), "score", "predicted", "sentences"
    )


def unigram_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the tokens in the highest-scoring segmentation of each row in ``documents``."""
    model_path = resolve_tokenizer_path(PIECE_TOKENIZER, tokenizer_dir)
    return token_counts.count_tokens(
        read_table(spark, data_dir, "documents"), model_path
    )


def stored_tokens(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write tokenized ``documents`` to ``target`` as ORC, and read back each document's position, size and checksum."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    target = target or new_scratch_folder(spark, "tokens")
    token_store.write_tokens(
        docs,
        resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir),
        target,
        end_id=EOS_TOKEN_ID,
    )
    return _with_checksum(token_store.read_tokens(spark, target))


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode all ``documents``, returning token counts and digests of the token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    path = resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    return bpe.encode(
        docs, path, bpe.build_lexicon(docs, path), with_decoded=True
    ).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(concat_ws(' ', cast(ids AS array<string>)), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def best_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize ``embeddings`` to steps of 1/64 and return the top 20 other rows by inner product for every 20th id."""
    embeddings = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    vectors = embeddings.select(
        "vec_id", top_k.quantise(col("embedding"), 64).alias("vector")
    )
    return top_k.top_inner_products(vectors.filter("vec_id % 20 = 0"), vectors, 20)


def _is_holdout() -> Column:
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def _with_checksum(df: DataFrame) -> DataFrame:
    """Replace ``ids`` with ``ids_crc32``, the CRC-32 of the ids encoded as little-endian uint32 values."""

    def compute_checksums(batches: Batches) -> Batches:
        for batch in batches:
            ids, offsets = (
                np.asarray(batch["ids"].values, "<i4"),
                batch["ids"].offsets.to_pylist(),
            )
            checksums = pa.array(
                [zlib.crc32(ids[start:stop]) for start, stop in pairwise(offsets)],
                pa.int64(),
            )
            yield batch.drop_columns("ids").append_column("ids_crc32", checksums)

    passthrough_schema = ", ".join(
        f"{name} {dtype}" for name, dtype in df.drop("ids").dtypes
    )
    return map_batches(df, compute_checksums, f"{passthrough_schema}, ids_crc32 bigint")
