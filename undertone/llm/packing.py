"""Build training sequences by power-of-two decomposition (Pouransari et al., "Dataset Decomposition", 2024).

Each document is split into chunks according to the binary representation of its length, and chunks are bucketed by
length. Every chunk is its own sequence, so no sequence needs padding or crosses a document boundary.
"""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_count,
    call_function,
    col,
    lit,
    struct,
    to_json,
    xxhash64,
)

from undertone.llm.encoding import DocumentEncoder
from undertone.llm.rows import select_id_and_text, unique_column_name
from undertone.llm.words import pack_token_ids, build_list_array
from undertone.llm.workers import Batches, map_batches, slice_text_batches
from undertone.plans.ranges import RangePartitioner

CHUNKS_SCHEMA = (
    "doc_id bigint, start bigint, doc_tokens bigint, ids binary, length bigint"
)


def chunk_documents(
    docs: DataFrame, tokenizer_path: str | Path, *, end_id: int, max_length: int = 4096
) -> DataFrame:
    """Tokenize each document and split it into chunks of ``max_length``, then of decreasing powers of two.

    Null or empty text yields one chunk containing only ``end_id``. Rows with null or duplicate ids are processed too.
    Columns other than ``doc_id`` and ``text`` are ignored, and empty input yields no chunks.

    Returns:
        ``doc_id``, ``start`` (token offset within the document), ``doc_tokens``, ``ids`` and ``length``. Token ids are
        packed as little-endian uint32 values, so a data loader only needs ``numpy.frombuffer(ids, "<u4")``.
    """
    if max_length < 1 or max_length.bit_count() != 1:
        raise ValueError(f"max_length must be a power of two, not {max_length}")
    encode = DocumentEncoder.load(docs.sparkSession, tokenizer_path, end_id)

    def encode_and_chunk(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches):
            token_ids = encode(batch["text"])
            doc_lengths = token_ids.value_lengths().to_numpy().astype(np.int64)
            doc_indices, chunk_lengths = compute_power_of_two_chunks(
                doc_lengths, max_length
            )
            starts = (
                np.cumsum(chunk_lengths)
                - chunk_lengths
                - token_ids.offsets.to_numpy()[doc_indices]
            )
            chunks = pack_token_ids(build_list_array(token_ids.values, chunk_lengths))
            columns = [
                batch["doc_id"].take(doc_indices),
                starts,
                doc_lengths[doc_indices],
                chunks,
                chunk_lengths,
            ]
            yield pa.record_batch(
                columns, ["doc_id", "start", "doc_tokens", "ids", "length"]
            )

    return map_batches(select_id_and_text(docs), encode_and_chunk, CHUNKS_SCHEMA)


def compute_power_of_two_chunks(
    doc_lengths: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the document index (into ``doc_lengths``) and the length of every chunk, in order."""
    powers = max_length >> np.arange(max_length.bit_length())
    counts = doc_lengths[:, None] // powers
    counts[:, 1:] %= 2
    doc_indices, buckets = np.divmod(
        np.repeat(np.arange(counts.size), counts.ravel()), len(powers)
    )
    return doc_indices, powers[buckets]


def write_buckets(chunks: DataFrame, output_dir: str) -> DataFrame:
    """Write the chunks to a new Parquet table with one ``length=N`` partition per bucket, and return that table.

    Each task writes its own part of every bucket, so token ids are never shuffled, however skewed the buckets are.
    """
    chunks.write.partitionBy("length").option("compression", "zstd").parquet(output_dir)
    return chunks.sparkSession.read.schema(chunks.schema).parquet(output_dir)


def assign_sequence_ids(chunks: DataFrame, *, batch_tokens: int = 1 << 19) -> DataFrame:
    """Assign sequence ids and batch numbers to materialized chunks, independent of the input partitioning.

    Adds or replaces ``sequence_id`` (unique; 64 times the position in the bucket, plus ``log2(length)``), ``offset``
    (always 0) and ``batch_no``. Batches are numbered from 0 per bucket; all but the last have ``batch_tokens`` tokens.
    """
    other_cols = sorted(set(chunks.columns) - {"length", "doc_id", "start"})
    # Add the hash as a column: as a sort key expression it would be recomputed at every level of the range search.
    hash_col = unique_column_name(chunks, "content")
    hashed = chunks.withColumn(hash_col, xxhash64(to_json(struct(*other_cols))))
    partitioner = RangePartitioner(
        hashed, ["doc_id", "start", hash_col], within=["length"]
    )
    numbered = partitioner.offsets("sequence_id", lit(1)).drop(hash_col)
    position = col("sequence_id")
    length = col("length")
    return numbered.withColumns(
        {
            "sequence_id": position * 64 + bit_count(length - 1),
            "offset": lit(0).cast("bigint"),
            "batch_no": call_function("div", position * length, lit(batch_tokens)),
        }
    )
