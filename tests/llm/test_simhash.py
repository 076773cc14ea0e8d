"""Tests for SimHash fingerprints (against Spark's xxhash64) and vantage-point tree search (against brute force)."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit, xxhash64

from tests.compare import collect_rows
from tests.llm import samples
from undertone.llm import simhash, vantage
from undertone.llm.simhash import SimHashConfig, compute_fingerprint
from undertone.plans.reuse import stage


def generate_clustered_points(seed: int, size: int) -> np.ndarray:
    """Generate random points, chains of nearby points, and a dense cluster containing a third of the points."""
    rng = random.Random(seed)
    points = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(size // 3))]
    for i in range(2 * size // 3):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        points.append(flip_mask ^ (points[2] if i % 2 else rng.choice(points)))
    return np.unique(np.array(points, np.uint64))


def find_connected_components(n_nodes: int, edges) -> list[int]:
    """Label each node with the smallest node index in its connected component."""
    labels = np.arange(n_nodes)
    for src, dst in edges:
        if labels[src] != labels[dst]:
            labels[labels == max(labels[src], labels[dst])] = min(
                labels[src], labels[dst]
            )
    return labels.tolist()


def brute_force_close_pairs(points: np.ndarray, radius: int) -> list[tuple[int, int]]:
    return list(
        map(
            tuple,
            np.argwhere(
                np.triu(np.bitwise_count(points[:, None] ^ points) <= radius, 1)
            ).tolist(),
        )
    )


@pytest.mark.parametrize(
    ("text", "shingles"),
    [
        ("", []),
        (" \t\n", []),
        ("Two\x0bÉTÉS\xa0x ", ["two ÉtÉs\xa0x"]),
        ("a B  c\nd e", ["a b c d", "b c d e"]),
        ("a a a a a a b", ["a a a a"] * 3 + ["a a a b"]),
    ],
)
def test_fingerprint_bit_requires_strict_majority_of_shingles(spark, text, shingles):
    hashes = (
        spark.range(1)
        .select("id", *(xxhash64(lit(shingle)) for shingle in shingles))
        .first()[1:]
    )
    expected = sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )
    assert compute_fingerprint(text.encode(), 4) == expected


@pytest.mark.parametrize("radius", [0, 1, 4, 9])
@pytest.mark.parametrize("depth", [0, 4])
def test_sharded_tree_search_matches_brute_force(monkeypatch, radius, depth):
    monkeypatch.setattr(vantage, "_LEAF_PAIRS", 200)
    points = generate_clustered_points(radius, 1_200)
    all_found_pairs = set()
    for search in vantage.RadiusSearch.covering(radius):
        found_pairs = []
        for _, primary_points, replica_points in vantage.ShardTree.fit(
            search, points[::9], depth
        ).route(points):
            primary_indices = np.searchsorted(points, primary_points)
            replica_indices = np.searchsorted(points, replica_points)
            for candidate_indices in (primary_indices, replica_indices):
                for pairs in search.close_pairs(
                    points, primary_indices, candidate_indices
                ):
                    found_pairs += map(tuple, np.sort(pairs, axis=0).T.tolist())
        assert len(set(found_pairs)) == len(found_pairs)
        all_found_pairs.update(found_pairs)
    assert sorted(all_found_pairs) == brute_force_close_pairs(points, radius)


def test_triangle_inequality_prunes_most_comparisons(monkeypatch):
    points = np.random.default_rng(0).integers(0, 2**64, 30_000, np.uint64)
    comparison_counts = []
    all_indices = np.arange(len(points))
    original_distances = vantage.HammingConstraint.distances

    def spy_distances(*args):
        comparison_counts.append((result := original_distances(*args)).size)
        return result

    monkeypatch.setattr(vantage.HammingConstraint, "distances", spy_distances)
    for search in vantage.RadiusSearch.covering(4):
        list(search.close_pairs(points, all_indices, all_indices))
    assert sum(comparison_counts) < 0.1 * len(points) ** 2 / 2


def test_shards_stay_balanced_when_points_share_a_bit_block():
    points = np.random.default_rng(0).integers(0, 2**32, 16_000, np.uint64)
    tree = vantage.ShardTree.fit(
        vantage.RadiusSearch.covering(4)[-1], points[::16], depth=4
    )
    assert (
        max(len(primary_points) for _, primary_points, _ in tree.route(points)) < 2_500
    )


def test_sparse_edges_preserve_connected_components(spark):
    points = generate_clustered_points(1, 2_400)
    fingerprints_df = stage(
        spark.createDataFrame(zip(points.view(np.int64).tolist()), "fingerprint bigint")
    )
    edges = np.array(
        simhash.build_fingerprint_edges(
            fingerprints_df, SimHashConfig(shard_size=200)
        ).collect(),
        np.int64,
    ).view(np.uint64)
    pairs = brute_force_close_pairs(points, 4)
    assert find_connected_components(
        len(points), np.searchsorted(points, edges)
    ) == find_connected_components(len(points), pairs)
    assert len(edges) < len(pairs) / 4


@pytest.mark.usefixtures("no_broadcast")
def test_groups_near_duplicates_and_keeps_one_document_per_group(spark):
    rng = random.Random(7)
    vocabulary = samples.generate_vocabulary(rng)
    mutated_words, rows = (
        samples.generate_text(rng, vocabulary, 40).split(),
        samples.make_edge_case_rows(),
    )
    for doc_id in range(200, 100, -1):
        mutated_words[rng.randrange(len(mutated_words))] = rng.choice(vocabulary)
        rows += [
            (doc_id, " ".join(mutated_words)),
            (doc_id + 1_000, "THE same text in a third of the rows"),
        ]
    rows += [(None, "the same text in a third of the rows"), (None, "no id at all")]

    fingerprints = np.array(
        [compute_fingerprint((text or "").encode(), 4) for _, text in rows], np.uint64
    )
    labels = find_connected_components(
        len(rows), brute_force_close_pairs(fingerprints, 4)
    )
    group_doc_ids = [
        [
            row[0]
            for row, row_label in zip(rows, labels)
            if row_label == label and row[0] is not None
        ]
        for label in labels
    ]
    min_doc_ids = [min(doc_ids, default=None) for doc_ids in group_doc_ids]
    docs_df = stage(samples.make_documents_df(spark, rows))
    expected = Counter(
        zip((row[0] for row in rows), fingerprints.view(np.int64).tolist(), min_doc_ids)
    )
    assert (
        Counter(map(tuple, simhash.find_near_duplicate_groups(docs_df).collect()))
        == expected
    )

    deduplicated_rows = collect_rows(simhash.drop_near_duplicates(docs_df))
    input_rows = collect_rows(docs_df)
    assert Counter(row["doc_id"] for row in deduplicated_rows) == Counter(
        dict(zip(labels, min_doc_ids)).values()
    )
    assert all(
        row in input_rows and list(row) == docs_df.columns for row in deduplicated_rows
    )


@pytest.mark.usefixtures("no_broadcast")
def test_text_column_is_shuffled_once(no_docs, capsys):
    simhash.drop_near_duplicates(no_docs).explain("formatted")
    assert len(re.findall(r"Exchange\nInput.*text#", capsys.readouterr().out)) == 1


def test_empty_input_returns_no_groups(no_docs):
    assert simhash.find_near_duplicate_groups(no_docs).collect() == []
