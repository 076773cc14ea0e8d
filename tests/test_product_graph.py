"""Test iterative product queries against direct solutions of the same equations."""

import json
from collections import defaultdict
from statistics import mean

import numpy as np
import pytest

from tests.compare import assert_same_rows, collect_rows, collect_sql_rows
from undertone.queries import documents


@pytest.fixture(scope="module")
def scored(awkward_dir):
    return collect_sql_rows(awkward_dir, "document_scores")


def links(data_dir: str, relation: str) -> dict[str, set[str]]:
    """Map each product to its neighbours under the given relation, excluding itself and unknown products."""
    adjacency = defaultdict(set)
    for row in collect_sql_rows(data_dir, "json_objects"):
        if row["collection_name"] == "product_docs" and row["asin"] is not None:
            related = json.loads(row["doc"]).get("related")
            adjacency[row["asin"]].update(
                related.get(relation, []) if isinstance(related, dict) else []
            )
    return {
        asin: (neighbours & adjacency.keys()) - {asin}
        for asin, neighbours in adjacency.items()
    }


def test_product_families_match_connected_components(spark, awkward_dir, scored):
    variants = links(awkward_dir, "variants")
    families = {asin: {asin} for asin in variants}
    for asin, neighbours in variants.items():
        merged = families[asin].union(
            *(families[neighbour] for neighbour in neighbours)
        )
        families.update(dict.fromkeys(merged, merged))
    assert max(map(len, families.values())) > 3

    expected = []
    for asin, members in families.items():
        scores = [row["score"] for row in scored if row["asin"] in members]
        polarity = mean(scores) if scores else None
        family_stats = {
            "n_members": len(members),
            "n_reviews": len(scores),
            "family_polarity": polarity,
        }
        expected.append({"asin": asin, "family": min(members), **family_stats})
    assert_same_rows(
        collect_rows(documents.product_family_sentiment(spark, awkward_dir)), expected
    )


def test_related_estimates_match_linear_system_solution(spark, awkward_dir, scored):
    neighbours = links(awkward_dir, "also_bought")
    asins = list(neighbours)
    scores = {
        asin: [row["score"] for row in scored if row["asin"] == asin] for asin in asins
    }
    global_mean = mean(row["score"] for row in scored)
    matrix = np.eye(len(asins))
    constants = np.full(len(asins), global_mean)
    for i, asin in enumerate(asins):
        if scores[asin]:
            constants[i] = mean(scores[asin])
        elif neighbours[asin]:
            constants[i] = 0.15 * global_mean
            matrix[i, [asins.index(neighbour) for neighbour in neighbours[asin]]] = (
                -0.85 / len(neighbours[asin])
            )
    expected = [
        {
            "asin": asin,
            "n_reviews": len(scores[asin]),
            "n_neighbours": len(neighbours[asin]),
            "stars": 2 * value + 3,
        }
        for asin, value in zip(asins, np.linalg.solve(matrix, constants))
    ]
    assert_same_rows(
        collect_rows(documents.related_product_estimates(spark, awkward_dir)),
        expected,
        tolerance=1e-6,
    )


def test_adjusted_scores_match_ridge_regression(spark, awkward_dir, scored):
    rows = [
        row
        for row in scored
        if row["asin"] is not None and row["reviewer_id"] is not None
    ]
    asins, reviewer_ids = (
        sorted({row[name] for row in rows}) for name in ("asin", "reviewer_id")
    )
    design = np.zeros((len(rows), len(asins) + len(reviewer_ids)))
    for i, row in enumerate(rows):
        design[
            i,
            [
                asins.index(row["asin"]),
                len(asins) + reviewer_ids.index(row["reviewer_id"]),
            ],
        ] = 1
    scores = np.array([row["score"] for row in rows])
    effects = np.linalg.solve(
        design.T @ design + 5 * np.eye(design.shape[1]),
        design.T @ (scores - scores.mean()),
    )
    expected = [
        {
            "product_id": asin,
            "n_reviews": int(indicator.sum()),
            "raw_stars": 2 * scores[indicator == 1].mean() + 3,
            "adjusted_stars": 2 * (scores.mean() + effect) + 3,
        }
        for asin, indicator, effect in zip(asins, design.T, effects)
    ]
    assert_same_rows(
        collect_rows(documents.reviewer_adjusted_scores(spark, awkward_dir)),
        expected,
        tolerance=1e-6,
    )
