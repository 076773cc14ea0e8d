"""Compare top-k inner product search with brute-force scoring of every pair."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.llm.samples import with_conflicting_columns
from undertone.llm.sorted_lists import SortedListIndex
from undertone.llm.top_k import quantise, top_inner_products

VECTORS_SCHEMA = "vec_id bigint, vector array<bigint>"


@pytest.mark.parametrize("largest", [1, 40, 2**29])
@pytest.mark.parametrize("size", [1, 2, 3, 6, 7, 200])
def test_index_search_matches_brute_force(size, largest):
    rng = np.random.default_rng(size)
    vectors, queries = (rng.integers(-largest, largest + 1, (n, 8)) for n in (size, 30))
    queries[0], allowed_mask = 0, rng.random((30, size)) < 0.9
    results = sorted(
        SortedListIndex(vectors).top(queries, allowed_mask, 5),
        key=lambda result: result.query,
    )
    for result, scores, is_allowed in zip(
        results, queries @ vectors.T, allowed_mask, strict=True
    ):
        expected_rows = sorted(
            np.flatnonzero(is_allowed), key=lambda row, scores=scores: -scores[row]
        )[:5]
        assert (result.rows.tolist(), result.scores.tolist()) == (
            expected_rows,
            scores[expected_rows].tolist(),
        )


def test_large_scores_are_exact_until_clamped_to_int64():
    vectors = np.array([[2**40, 0], [1, 2**60], [1, 2**60 + 1], [-(2**61), 0], [0, 0]])
    [result] = SortedListIndex(vectors).top(
        np.array([[2**40, 1]]), np.ones((1, 5), bool), 2
    )
    assert (result.rows.tolist(), result.scores.tolist()) == (
        [0, 2],
        [2**63 - 1, 2**60 + 2**40 + 1],
    )


def test_search_terminates_early_when_top_k_is_well_separated():
    vectors = np.random.default_rng(0).integers(-5, 6, (3_000, 4))
    vectors[[7, 70, 700]] = 100
    [result] = SortedListIndex(vectors).top(
        np.ones((1, 4), np.int64), np.ones((1, 3_000), bool), 3
    )
    assert result.rows.tolist() == [7, 70, 700] and 2 * result.depth < len(vectors)


def test_quantise_floors_values_and_returns_null_for_invalid_vectors(spark):
    invalid_embeddings = [None, [None, 1.0], [float("nan")], [float("-inf")], [1e30]]
    embeddings_df = spark.createDataFrame(
        enumerate([[0.999, -0.001, -1.0], [], *invalid_embeddings]),
        "n int, embedding array<float>",
    )
    vectors = (
        embeddings_df.orderBy("n").select(quantise(col("embedding"), 64)).collect()
    )
    assert [vector for (vector,) in vectors] == [
        [63, -1, -64],
        [],
        *[None] * len(invalid_embeddings),
    ]


@pytest.mark.parametrize("k", [4, 500])
def test_merges_shards_and_blocks_into_exact_ranking(spark, k):
    rng = random.Random(9)
    rows = [
        (vec_id, rng.choices(range(-2, 3), k=rng.choice([0, 2, 4, 4, 4])))
        for vec_id in range(-10, 100)
    ]
    rows += (
        [(vec_id, [2, 2, 2, 2]) for vec_id in range(100, 160)]
        + [(5, [3, 3, 0, 0])] * 7
        + [rows[0]]
    )
    vectors_df = with_conflicting_columns(
        spark.createDataFrame([*rows, (None, [9, 9]), (1_000, None)], VECTORS_SCHEMA)
    )

    expected = []
    for query_id, query in {
        vec_id: vector for vec_id, vector in rows if vec_id % 10 == 0
    }.items():
        negated_scores = [
            (-sum(map(int.__mul__, query, vector)), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        ]
        expected += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(negated_scores)[:k], 1)
        ]
    result_df = top_inner_products(
        vectors_df.filter("vec_id % 10 = 0"), vectors_df, k, shard_size=50, block_size=6
    )
    assert sorted(map(tuple, result_df.collect())) == expected


def test_empty_input_returns_no_matches(spark):
    empty_df = spark.createDataFrame([], VECTORS_SCHEMA)
    assert top_inner_products(empty_df, empty_df, 3).collect() == []
