"""Store a corpus's token ids in ORC files, sorted by document id.

The ``documents`` folder has one row per document, range-partitioned into shards by id. ORC run-length encodes the token
ids in stripes that tasks read independently; row indexes and Bloom filters on ``doc_id`` let a lookup skip nearly all
of them. Each row records its token offset within its shard, and the small ``shards`` table holds each shard's global
offset, so token ids are computed and written once and never shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from undertone.llm.encoding import DocumentEncoder
from undertone.llm.rows import select_id_and_text
from undertone.llm.workers import Batches, map_batches, slice_text_batches

_DOCUMENTS_SCHEMA = (
    "doc_id bigint, shard int, start_in_shard bigint, n_tokens bigint, ids array<int>"
)
_SHARDS_SCHEMA = "shard int, shard_start bigint"


@dataclass(frozen=True)
class OrcLayout:
    """ORC settings that control the granularity of input splits and data skipping.

    Attributes:
        stripe_bytes: the size of a stripe, which is the smallest unit a task reads.
        index_stride: the number of documents per row index entry and Bloom filter; ORC requires at least 1,000.
        false_positives: the false positive probability of the Bloom filters.
    """

    stripe_bytes: int = 32 << 20
    index_stride: int = 1_000
    false_positives: float = 0.01

    @property
    def options(self) -> dict[str, object]:
        """The ORC writer options. Format 0.12 enables version 2 of integer run-length encoding (RLEv2)."""
        return {
            "compression": "zstd",
            "orc.write.format": "0.12",
            "orc.stripe.size": self.stripe_bytes,
            "orc.rows.between.memory.checks": 1_000,
            "orc.create.index": True,
            "orc.row.index.stride": self.index_stride,
            "orc.bloom.filter.columns": "doc_id",
            "orc.bloom.filter.fpp": self.false_positives,
        }


def write_tokens(
    docs: DataFrame,
    tokenizer_path: str | Path,
    folder: str,
    *,
    end_id: int,
    layout: OrcLayout = OrcLayout(),
) -> None:
    """Encode every document, append ``end_id``, and write a new token store.

    A null or empty text is stored as ``end_id`` alone. No rows are dropped: null ids sort first, and rows with the same
    id are ordered by text hash. Columns other than ``doc_id`` and ``text`` are ignored, and empty input produces an
    empty store.
    """
    spark = docs.sparkSession
    encoder = DocumentEncoder.load(spark, tokenizer_path, end_id)

    def encode_shard(batches: Batches) -> Batches:
        tokens_written = 0
        for batch in slice_text_batches(batches):
            token_ids = encoder(batch["text"])
            offsets = tokens_written + token_ids.offsets.to_numpy().astype(np.int64)
            shard_ids = np.full(
                len(token_ids), TaskContext.get().partitionId(), np.int32
            )
            columns = [
                batch["doc_id"],
                shard_ids,
                offsets[:-1],
                np.diff(offsets),
                token_ids,
            ]
            yield pa.record_batch(
                columns, ["doc_id", "shard", "start_in_shard", "n_tokens", "ids"]
            )
            tokens_written = offsets[-1]

    sort_keys = [col("doc_id"), xxhash64("text")]
    sorted_docs = (
        select_id_and_text(docs)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    map_batches(sorted_docs, encode_shard, _DOCUMENTS_SCHEMA).write.options(
        **layout.options
    ).orc(f"{folder}/documents")

    # There is only one row per write task, which is small enough for an unpartitioned window and a broadcast on read.
    shard_sizes = (
        _read_documents(spark, folder)
        .groupBy("shard")
        .agg(F.sum("n_tokens").alias("size"))
    )
    shard_start = F.sum("size").over(Window.orderBy("shard")) - col("size")
    shard_sizes.select("shard", shard_start.alias("shard_start")).write.orc(
        f"{folder}/shards"
    )


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Read a token store as ``doc_id``, ``start`` (the document's global token offset), ``n_tokens`` and ``ids``.

    Filters on ``doc_id`` are pushed down to the ORC reader, which skips stripes and row groups using statistics and
    Bloom filters.
    """
    shards = spark.read.schema(_SHARDS_SCHEMA).orc(f"{folder}/shards")
    docs_with_offsets = _read_documents(spark, folder).join(broadcast(shards), "shard")
    return docs_with_offsets.selectExpr(
        "doc_id", "shard_start + start_in_shard AS start", "n_tokens", "ids"
    )


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_DOCUMENTS_SCHEMA).orc(f"{folder}/documents")
