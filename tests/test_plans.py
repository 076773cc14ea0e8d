"""Test partitioning and skew handling against brute-force results, and check the physical plans."""

import random
import re
from collections import Counter
from itertools import accumulate
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id
from pytest import approx

from tests import samples
from tests.compare import assert_same_rows, collect_by_key, collect_rows
from undertone.operators import documents, listings, products, profile
from undertone.operators.scoring import score_reviews
from undertone.plans import reuse, sizing
from undertone.plans.graphs import connected_components, propagate_values
from undertone.plans.probes import prefilter_by_keys
from undertone.plans.ranges import RANGE_COLUMN, RangePartitioner
from undertone.plans.skew import HotKeys, lookup_join, repeated_join
from undertone.sources.layouts import PRODUCTS, REVIEW_DOCS, REVIEWS
from undertone.sources.stores import FolderStore


@pytest.fixture(scope="module")
def skewed(spark):
    """Return 3,000 rows where a third share one hot key and about a tenth have a null key."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 7 != 0 THEN concat('k', id % 101) END AS key"
    return spark.range(3_000).selectExpr("id", key_expr, "id % 5 AS weight")


@pytest.fixture(scope="module")
def store(spark, data_root):
    return FolderStore(spark, data_root / "sf0.001")


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("within", [[], ["key"]])
@pytest.mark.parametrize("order", ["id", "weight"])
def test_running_totals_match_window_sum(skewed, within, order):
    totals_df = (
        RangePartitioner(skewed, [order], within, n_ranges=13)
        .running_totals(total=col("weight"))
        .drop(RANGE_COLUMN)
    )
    expected_df = skewed.withColumn(
        "total", F.sum("weight").over(Window.partitionBy(*within).orderBy(order))
    )
    assert_same_rows(collect_rows(totals_df), collect_rows(expected_df))


def test_range_partitioner_splits_hot_key_evenly(skewed):
    numbered_df = RangePartitioner(skewed, ["id"], ["key"], n_ranges=8).numbered(
        "place"
    )
    sizes = Counter(
        row["partition"]
        for row in collect_rows(
            numbered_df.withColumn("partition", spark_partition_id())
        )
    )
    assert len(sizes) == 8 and max(sizes.values()) < 1.5 * 3_000 / 8


@pytest.mark.parametrize(
    ("start", "stop"), [(0, 10), (700, 2_100), (2_990, 3_500), (4_000, 4_010)]
)
def test_numbered_slice_returns_exact_row_range(skewed, start, stop):
    page_df = RangePartitioner(skewed, ["id"]).numbered_slice("place", start, stop)
    assert collect_by_key(page_df, "id", "place") == {
        i: i for i in range(start, min(stop, 3_000))
    }


def test_nested_pages_contain_each_review_once_in_order(store):
    reviews_df = store.read(REVIEWS)
    pages = collect_rows(
        listings.nest_reviews_by_product(
            reviews_df, store.read(PRODUCTS), page_size=7
        ).orderBy("asin", "page_no")
    )
    joined_rows = collect_rows(
        listings.join_products(reviews_df, store.read(PRODUCTS)).orderBy("asin", "id")
    )
    assert [review["id"] for page in pages for review in page["reviews"]] == [
        row["id"] for row in joined_rows
    ]
    review_counts = Counter(row["asin"] for row in joined_rows)
    assert all(
        page["n_reviews"] == min(7, review_counts[page["asin"]] - 7 * page["page_no"])
        for page in pages
    )


def test_hot_product_is_paginated_exactly_with_one_text_shuffle(
    spark, tmp_path, capsys
):
    rows = [samples.make_review(3 * i, asin="BA"[i < 4_500]) for i in range(4_510)]
    store = FolderStore(
        spark,
        samples.write_tables(tmp_path, {"reviews": rows, "products": [{"id": "A"}]}),
    )
    pages_df = listings.nest_reviews_by_product(
        store.read(REVIEWS), store.read(PRODUCTS)
    )
    actual = pages_df.selectExpr(
        "asin", "page_no", "n_reviews", "reviews[0].id"
    ).collect()
    assert sorted(actual) == [
        ("A", 0, 2_000, 0),
        ("A", 1, 2_000, 6_000),
        ("A", 2, 500, 12_000),
    ]
    pages_df.explain("formatted")
    assert len(re.findall(r"Exchange\nInput.*reviewtext", capsys.readouterr().out)) == 1


def test_offsets_are_contiguous_for_tied_sort_keys(skewed):
    rows = collect_rows(
        RangePartitioner(skewed, ["key"], n_ranges=5)
        .offsets("start", col("weight") + 1)
        .orderBy("start")
    )
    assert [row["start"] for row in rows] == [
        0,
        *accumulate(row["weight"] + 1 for row in rows[:-1]),
    ]


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize("n_keys", [0, 3, 1_500])
def test_prefilter_selects_keys_without_sort_merge_join(spark, skewed, plan_of, n_keys):
    filtered_df = prefilter_by_keys(skewed, "id", spark.range(n_keys))
    assert sorted(collect_by_key(filtered_df, "id")) == list(range(n_keys))
    assert "SortMergeJoin" not in plan_of(filtered_df)


def test_iterative_operations_clean_up_intermediate_files(spark):
    shared_dir = Path(urlparse(reuse.get_shared_folder(spark)).path)

    def list_data_dirs() -> set[Path]:
        return {path.parent for path in shared_dir.rglob("part-*")}

    initial_dirs = list_data_dirs()
    chain_df = spark.range(30).selectExpr(
        "id AS node", "id + 1 AS neighbour", "0.5d AS weight"
    )
    assert connected_components(chain_df).count() == 31
    assert (
        propagate_values(
            chain_df, chain_df.selectExpr("node", "1d AS value"), steps=12
        ).count()
        == 30
    )
    assert (
        reuse.stage_result(lambda: reuse.checkpoint(reuse.stage(chain_df))).count()
        == 30
    )
    assert len(list_data_dirs() - initial_dirs) == 3


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join(spark, skewed, plan_of, how):
    lookup_df = spark.sql(
        "VALUES ('hot', 1), ('hot', 2), ('k1', 3), ('', 4), (NULL, 5)"
    ).toDF("key", "value")
    joined_df = lookup_join(skewed, lookup_df, "key", scatter_by="id", how=how)
    assert "Broadcast" not in plan_of(joined_df)
    assert_same_rows(
        collect_rows(joined_df), collect_rows(skewed.join(lookup_df, "key", how))
    )


@pytest.mark.usefixtures("no_broadcast")
def test_repeated_join_matches_regular_join(spark, skewed):
    with repeated_join(skewed, "key", scatter_by="id") as join:
        for values in ("('hot', 1), ('k1', 2)", "('hot', 3), ('k2', 4)"):
            lookup_df = spark.sql(f"VALUES {values}").toDF("key", "value")
            assert_same_rows(
                collect_rows(join(lookup_df)),
                collect_rows(skewed.join(lookup_df, "key")),
            )


@pytest.mark.parametrize("key", ["key", "id"])
def test_repeated_join_does_not_broadcast_small_inputs(skewed, plan_of, key):
    lookup_df = reuse.stage(skewed.groupBy(key).count())
    with repeated_join(skewed, key, scatter_by="id") as join:
        joined_df = join(lookup_df)
        assert Counter(joined_df.collect()) == Counter(
            skewed.join(lookup_df, key).collect()
        )
        assert "Broadcast" not in plan_of(joined_df)


def test_salting_limits_group_size(skewed):
    hot_keys = HotKeys.find(skewed, "key")
    assert hot_keys.slices.keys() == {"hot", ""}
    assert (
        hot_keys.scatter(skewed, "id")
        .groupBy(*hot_keys.join_keys)
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 3_000 / 20
    )


@pytest.mark.usefixtures("no_broadcast")
def test_connected_components_of_chain_star_and_cycle(spark):
    groups = [range(60), range(100, 200), range(200, 203)]
    edges = (
        [(n, n + 1) for n in range(59)]
        + [(n, 100) for n in groups[1]]
        + [(200, 201), (201, 202), (202, 200)] * 2
    )
    labels = collect_by_key(
        connected_components(spark.createDataFrame(edges, "node int, neighbour int")),
        "node",
        "component",
    )
    assert len(labels) == sum(map(len, groups))
    for members in groups:
        [label] = {labels[node] for node in members}
        assert label in members


def test_propagation_runs_fixed_steps_or_until_convergence(spark):
    rng = random.Random(1)
    edges = [
        (node, neighbour, rng.uniform(-0.15, 0.15))
        for node in range(40)
        for neighbour in {0, rng.randrange(40)}
    ]
    matrix = np.zeros((40, 40))
    initial_values = np.array([rng.random() for _ in range(40)])
    for node, neighbour, weight in edges:
        matrix[node, neighbour] = weight
    edges_df = reuse.checkpoint(
        spark.createDataFrame(edges, "node int, neighbour int, weight double")
    )
    initial_df = spark.createDataFrame(
        list(enumerate(initial_values.tolist())), "node int, value double"
    )

    third_step = initial_values + matrix @ (initial_values + matrix @ initial_values)
    assert collect_by_key(
        propagate_values(edges_df, initial_df, steps=3), "node", "value"
    ) == approx(dict(enumerate(third_step)), abs=1e-12)
    solution = np.linalg.solve(np.eye(40) - matrix, initial_values)
    assert collect_by_key(
        propagate_values(edges_df, initial_df, until=1e-8), "node", "value"
    ) == approx(dict(enumerate(solution)), abs=1e-8)


@pytest.mark.parametrize("files_per_core", [0, 1])
def test_scan_is_repartitioned_only_when_cores_would_be_idle(
    spark, tmp_path, monkeypatch, plan_of, files_per_core
):
    cores = spark.sparkContext.defaultParallelism
    monkeypatch.setattr(sizing, "_FEW_BYTES", 0)
    spark.range(10_000, numPartitions=max(1, files_per_core * cores)).write.parquet(
        str(tmp_path / "ids")
    )
    plan = plan_of(sizing.spread(spark.read.parquet(str(tmp_path / "ids"))))
    assert ("Exchange" in plan) == (cores > 1 and not files_per_core)


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=reuse.CHECKPOINT_DIR_KEY):
        reuse.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_scoring_runs_once_without_python_udfs_or_shuffles(
    store, dictionaries, plan_of
):
    plan = plan_of(
        score_reviews(store.read(REVIEWS), dictionaries)
        .filter("polarity > 0")
        .select("id", "polarity")
    )
    assert "Python" not in plan and "Exchange" not in plan
    assert plan.count("regexp_extract_all") == 1
    assert "ReadSchema: struct<id:bigint,reviewtext:string,title:string>" in plan


def test_rating_filter_is_pushed_down_below_scoring(store, dictionaries, plan_of):
    plan = plan_of(
        score_reviews(store.read(REVIEWS), dictionaries).filter("overall = 5")
    )
    assert "PushedFilters: [IsNotNull(" in plan and plan.index("Generate") < plan.index(
        "= 5.0"
    )


def test_rankings_apply_partial_limit_before_shuffle(store, dictionaries, plan_of):
    plan = plan_of(
        products.best_and_worst(
            score_reviews(store.read(REVIEWS), dictionaries), store.read(PRODUCTS)
        )
    )
    assert "row_number(), 20, Partial" in plan


def test_profile_scans_and_parses_once(store, plan_of):
    plan = plan_of(
        profile.profile_corpus(
            documents.conform_reviews(
                documents.filter_valid_documents(store.read(REVIEW_DOCS))
            )
        )
    )
    assert plan.count("FileScan") == 1 and plan.count("parseJson") == 1
