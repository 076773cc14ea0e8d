"""Near-duplicate detection with SimHash (Charikar, 2002), using vantage-point trees to find all close pairs.

Fingerprints are deduplicated before the search. The top levels of each tree partition the distinct fingerprints into
shards and replicate those near a boundary to the adjacent shards. Each shard builds the rest of its tree and returns
a spanning forest of its matches. These forests are then merged into connected components.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, islice, repeat
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    row_number,
    struct,
    to_json,
    xxhash64,
)
from xxhash import xxh64_intdigest

from undertone.llm.rows import row_key, unique_column_name, clean_text
from undertone.llm.vantage import UnionFind, RadiusSearch, ShardTree
from undertone.llm.workers import Batches, map_batches, slice_text_batches
from undertone.plans.graphs import connected_components
from undertone.plans.reuse import stage, stage_result
from undertone.plans.skew import lookup_join

_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 16
_MIN_PROBE_BATCH_SIZE = 1 << 18
_SAMPLES_PER_SHARD = 64
_ROW_KEY_SCHEMA = "struct<doc_id: bigint, content: bigint>"
_PACKET_SCHEMA = "shard int, visiting boolean, points binary"


@dataclass(frozen=True)
class SimHashConfig:
    """Similarity and sharding settings. ``shard_size`` and ``sample_size`` never affect the result.

    Attributes:
        shingle_words: number of words per shingle.
        max_distance: maximum Hamming distance (inclusive) at which two fingerprints match.
        shard_size: target maximum number of distinct fingerprints per shard. There is at least one shard per core.
        sample_size: maximum number of fingerprints sampled to balance the top levels of the trees.
    """

    shingle_words: int = 4
    max_distance: int = 4
    shard_size: int = 4_000_000
    sample_size: int = 1_000_000


def compute_fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash: a strict bitwise majority vote over the XXH64 hashes of all shingles, including duplicates.

    Lowercasing and whitespace splitting are ASCII-only. Text with too few words is a single shingle; no words gives 0.
    """
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little")


def find_near_duplicate_groups(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (bigint) and ``component_id``, the smallest id in the connected component.

    Null, empty and blank texts have fingerprint 0 and are matched like any other. Every row is returned, even if its id
    is null or duplicated; a group with only null ids has a null ``component_id``. Other columns are ignored, and empty
    input yields no rows.
    """
    hashed = _compute_fingerprints(docs, config)
    lookup = stage_result(
        lambda: _find_representatives(hashed, config).filter(
            "n_rows > 1 OR leader != first"
        )
    )
    grouped = lookup_join(
        hashed,
        lookup.select("fingerprint", "leader"),
        "fingerprint",
        scatter_by="row",
        how="left",
    )
    return grouped.selectExpr(
        "row.doc_id", "fingerprint", "coalesce(leader.row, row).doc_id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, with all its columns: the one with the smallest id, nulls last.

    Ties between rows with the same id are broken by content hash, so the result is deterministic.
    """
    key = unique_column_name(docs, "key")
    rank = unique_column_name(docs, "place")
    canonical = stage_result(
        lambda: _find_representatives(
            _compute_fingerprints(docs, config), config
        ).filter("leader = first")
    )
    # Duplicate rows are reduced map-side before the shuffle. The join reuses that shuffle if its key needs no cast.
    tiebreaker = xxhash64(to_json(struct("*").dropFields("text")))
    keyed = docs.withColumns({key: row_key().cast(_ROW_KEY_SCHEMA), rank: tiebreaker})
    ranked = keyed.withColumn(
        rank, row_number().over(Window.partitionBy(key).orderBy(rank))
    )
    return (
        ranked.filter(col(rank) == 1)
        .join(canonical.select(col("first.row").alias(key)), key)
        .drop(key, rank)
    )


def build_fingerprint_edges(
    fingerprints: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return ``(node, neighbour)`` edges with the same connectivity as the graph of all close fingerprint pairs.

    The input must be materialized and distinct on ``fingerprint``. Each shard emits at most one edge per point it
    processes, regardless of the number of close pairs.
    """
    points = fingerprints.select("fingerprint")
    searches = RadiusSearch.covering(config.max_distance)
    n_points = points.count()
    n_cores = points.sparkSession.sparkContext.defaultParallelism
    depth = math.ceil(
        math.log2(max(n_points / config.shard_size, n_cores / len(searches), 2))
    )
    sample = _sample_points(
        points, n_points, min(config.sample_size, _SAMPLES_PER_SHARD << depth)
    )
    trees = [ShardTree.fit(search, sample, depth) for search in searches]

    def route_to_shards(batches: Batches) -> Batches:
        for batch in batches:
            for tree_index, tree in enumerate(trees):
                packets = [
                    (np.int32(tree_index << depth | shard), is_probe, members.tobytes())
                    for shard, *point_sets in tree.route(
                        batch[0].to_numpy().view(np.uint64)
                    )
                    for is_probe, members in zip((False, True), point_sets)
                    if len(members)
                ]
                yield pa.record_batch(
                    dict(zip(("shard", "visiting", "points"), zip(*packets)))
                )

    def find_edges(batches: Batches) -> Batches:
        packets = (packet for batch in batches for packet in batch.to_pylist())
        for shard, shard_packets in groupby(packets, itemgetter("shard")):
            for nodes, neighbours in _search_shard(
                shard_packets, searches[shard >> depth]
            ):
                yield pa.record_batch(
                    {
                        "node": nodes.view(np.int64),
                        "neighbour": neighbours.view(np.int64),
                    }
                )

    shards = map_batches(points, route_to_shards, _PACKET_SCHEMA).repartitionById(
        len(trees) << depth, "shard"
    )
    return map_batches(
        shards.sortWithinPartitions("shard", "visiting"),
        find_edges,
        "node bigint, neighbour bigint",
    )


def _compute_fingerprints(docs: DataFrame, config: SimHashConfig) -> DataFrame:
    def hash_texts(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches):
            texts = batch["text"].cast(pa.binary()).to_pylist()
            fingerprints = np.fromiter(
                (compute_fingerprint(text, config.shingle_words) for text in texts),
                np.uint64,
            )
            yield pa.record_batch(
                {"row": batch["row"], "fingerprint": fingerprints.view(np.int64)}
            )

    texts = docs.select(row_key().alias("row"), clean_text())
    return stage(
        map_batches(texts, hash_texts, f"row {_ROW_KEY_SCHEMA}, fingerprint bigint")
    )


def _find_representatives(hashed: DataFrame, config: SimHashConfig) -> DataFrame:
    """Return each fingerprint's ``n_rows``, its ``first`` row, and ``leader``, the first row of its component."""
    first_row = expr("min(struct(row.doc_id IS NULL AS nameless, row)) AS first")
    fingerprints = stage(
        hashed.groupBy("fingerprint").agg(first_row, count("*").alias("n_rows"))
    )
    components = connected_components(
        stage(build_fingerprint_edges(fingerprints, config))
    )
    members = stage(
        fingerprints.join(components.toDF("fingerprint", "component"), "fingerprint")
    )
    representatives = members.groupBy("component").agg(F.min("first").alias("leader"))
    with_representative = lookup_join(
        members, representatives, "component", scatter_by="fingerprint"
    )
    duplicates = with_representative.filter("leader != first").select(
        "fingerprint", "leader"
    )
    return fingerprints.join(duplicates, "fingerprint", "left").withColumn(
        "leader", coalesce("leader", "first")
    )


def _sample_points(points: DataFrame, n_points: int, sample_size: int) -> np.ndarray:
    sample_hash = xxhash64("fingerprint")
    sample = (
        points.filter(sample_hash % max(n_points // sample_size, 1) == 0)
        .orderBy(sample_hash)
        .limit(sample_size)
    )
    return sample.toArrow()[0].to_numpy().view(np.uint64)


def _search_shard(
    packets: Iterator[dict], search: RadiusSearch
) -> Iterator[np.ndarray]:
    """Match a shard's local points against bounded batches of probes from other shards, and against each other."""
    local, probes = bytearray(), bytearray()
    for packet in packets:
        (probes if packet["visiting"] else local).extend(packet["points"])
        if len(probes) >= max(len(local), 8 * _MIN_PROBE_BATCH_SIZE):
            yield _find_spanning_edges(local, probes, search, among_residents=False)
            probes.clear()
    yield _find_spanning_edges(local, probes, search, among_residents=True)


def _find_spanning_edges(
    local: bytearray, probes: bytearray, search: RadiusSearch, *, among_residents: bool
) -> np.ndarray:
    points = np.frombuffer(local + probes, np.uint64)
    local_indices, probe_indices = np.split(
        np.arange(len(points), dtype=np.int32), [len(local) // 8]
    )
    forest = UnionFind(len(points))
    for candidates in (
        (probe_indices, local_indices) if among_residents else (probe_indices,)
    ):
        for pairs in search.close_pairs(points, local_indices, candidates):
            forest.join(pairs)
    return np.ascontiguousarray(points[forest.links()])
