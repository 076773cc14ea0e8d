"""Exact maximum inner product search over integer vectors.

The corpus is hash-partitioned into shards and the queries into blocks, both of bounded size. Each task searches one
tile (a shard and a block) with :mod:`undertone.llm.sorted_lists`, and only each shard's top k per query are merged.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    least,
    lit,
    row_number,
    sequence,
    transform,
    when,
)

from undertone.llm.sorted_lists import SortedListIndex
from undertone.llm.workers import ship_library
from undertone.plans.reuse import stage

_QUERY_BATCH_SIZE = 64
_HITS_SCHEMA = pa.schema(
    dict.fromkeys(("query_id", "query_hash", "vec_id", "score"), pa.int64())
)


def quantise(embedding: Column, scale: float) -> Column:
    """Return ``floor(scale * x)`` for each component, as longs.

    The result is null if the vector is null or any scaled component is null, non-finite or above 2 ** 61 in magnitude.
    """
    scaled = transform(embedding, lambda x: x.cast("double") * scale)
    return when(
        forall(scaled, lambda x: F.abs(x) <= 2.0**61),
        transform(scaled, lambda x: floor(x)),
    )


def top_inner_products(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    *,
    shard_size: int = 16_384,
    block_size: int = 65_536,
) -> DataFrame:
    """Return the top k corpus rows by inner product for each query, or all of them if there are fewer than k.

    Both inputs need ``vec_id`` and a quantised ``vector``. Corpus rows with the query's own id are excluded, and ties
    go to the smaller id. Rows with a null id or vector are dropped from both inputs. Duplicate corpus rows are kept in
    the results, while duplicate queries are deduplicated; distinct query vectors that share an id are ranked
    separately. Shorter vectors are zero-padded. Other columns are ignored, and the result is empty if either input is.

    Returns:
        ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``. Scores are clamped to the range of a long.
    """
    if k < 1:
        raise ValueError(f"k must be positive, not {k}")
    spark = corpus.sparkSession
    # Cap duplicates at k, the most that one query can return, so that they cannot skew a shard.
    counts = _filter_valid_vectors(corpus).groupBy("vec_id", "vector").count()
    corpus = stage(
        counts.withColumn(
            "count", explode(sequence(lit(1), least("count", lit(k))))
        ).drop("count")
    )
    queries = stage(_filter_valid_vectors(queries).distinct())
    n_shards = max(math.ceil(corpus.count() / shard_size), 1)
    n_blocks = math.ceil(
        max(
            queries.count() / block_size,
            spark.sparkContext.defaultParallelism / n_shards,
        )
    )

    def assign_tiles(vectors: DataFrame, is_query: bool, tiles_expr: str) -> DataFrame:
        hashed = vectors.selectExpr(
            "*", f"{is_query} AS is_query", "xxhash64(vec_id, vector) AS hash"
        )
        return hashed.selectExpr(
            "*", f"explode(cast({tiles_expr} AS array<int>)) AS tile"
        )

    n_tiles = n_shards * n_blocks
    first_tile_expr = f"pmod(hash, {n_shards}) * {n_blocks}"
    shards = assign_tiles(
        corpus,
        False,
        f"sequence({first_tile_expr}, {first_tile_expr} + {n_blocks - 1})",
    )
    blocks = assign_tiles(
        queries, True, f"sequence(pmod(hash, {n_blocks}), {n_tiles - 1}, {n_blocks})"
    )
    tiles = shards.union(blocks).repartitionById(n_tiles, "tile").groupBy("tile")

    ship_library(spark)
    hits = tiles.applyInArrow(
        lambda tile: _search_tile(tile, k),
        ", ".join(f"{name} bigint" for name in _HITS_SCHEMA.names),
    )
    rank_window = Window.partitionBy("query_id", "query_hash").orderBy(
        desc("score"), "vec_id"
    )
    ranked = hits.withColumn("rank", row_number().over(rank_window)).filter(
        col("rank") <= k
    )
    return ranked.select("query_id", "rank", "vec_id", "score")


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    return vectors.selectExpr(
        "bigint(vec_id) AS vec_id", "cast(vector AS array<bigint>) AS vector"
    ).dropna()


def _search_tile(tile: pa.Table, k: int) -> pa.Table:
    queries = tile.filter(pc.field("is_query"))
    shard = tile.filter(~pc.field("is_query")).sort_by("vec_id")
    if not len(queries) or not len(shard):
        return _HITS_SCHEMA.empty_table()
    n_dims = pc.max(pc.list_value_length(tile["vector"])).as_py()
    index = SortedListIndex(_to_matrix(shard["vector"], n_dims))
    query_matrix = _to_matrix(queries["vector"], n_dims)
    query_ids = queries["vec_id"].to_numpy()
    row_ids = shard["vec_id"].to_numpy()
    hits = []
    for start in range(0, len(queries), _QUERY_BATCH_SIZE):
        batch = slice(start, start + _QUERY_BATCH_SIZE)
        for offset, top_indices, scores, _ in index.top(
            query_matrix[batch], query_ids[batch, None] != row_ids, k
        ):
            hits.append(
                np.stack(
                    [
                        np.full(len(top_indices), start + offset),
                        row_ids[top_indices],
                        scores,
                    ]
                )
            )
    query_idx, vec_ids, scores = np.concatenate(hits, axis=1)
    return pa.table(
        [query_ids[query_idx], queries["hash"].to_numpy()[query_idx], vec_ids, scores],
        _HITS_SCHEMA,
    )


def _to_matrix(vectors: pa.ChunkedArray, n_dims: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), n_dims), np.int64)
    matrix[np.arange(n_dims) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        pc.list_flatten(vectors).to_numpy()
    )
    return matrix
