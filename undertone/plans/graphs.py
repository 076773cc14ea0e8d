"""Iterative graph algorithms on edge DataFrames, with lineage truncation and salting of high-degree nodes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from undertone.plans.reuse import checkpoint, checkpoint_with_metrics, release, stage
from undertone.plans.sizing import choose_num_partitions
from undertone.plans.skew import lookup_join, repeated_join

_STEPS_PER_CHECKPOINT = 5


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in an edge list (``node``, ``neighbour``) with its ``component``, the ID of a member node.

    Uses randomized contraction: each iteration merges every node into the lowest-hash node among itself and its
    neighbours, then rewrites the edges to connect these representatives. Rehashing on each iteration shrinks the graph
    by a constant fraction, so even a path graph needs only O(log n) iterations (Bögeholz, Brand and Todor, 2020).
    """
    symmetric_edges = edges.select("node", "neighbour").union(
        edges.select("neighbour", "node")
    )
    edges = stage(symmetric_edges.filter("node != neighbour").distinct())
    merge_history = []
    while n_edges := edges.count():
        n_files = choose_num_partitions(edges.sparkSession, n_edges)
        src_key, dst_key = (
            f"struct(xxhash64({c}, {len(merge_history)}), {c} AS id)"
            for c in ("node", "neighbour")
        )
        representatives = edges.groupBy("node").agg(
            expr(f"min(least({src_key}, {dst_key})).id AS component")
        )
        merges = stage(representatives.coalesce(n_files))
        merge_history.append(merges)
        src_mapped = lookup_join(edges, merges, "node", scatter_by="neighbour").toDF(
            "origin", "node", "neighbour"
        )
        contracted = lookup_join(
            src_mapped, merges, "node", scatter_by="origin"
        ).selectExpr("component AS node", "neighbour")
        previous_edges = edges
        edges = stage(
            contracted.filter("node != neighbour").distinct().coalesce(n_files)
        )
        release(previous_edges)
    if not merge_history:
        return edges.toDF("node", "component")
    release(edges)
    return reduce(_propagate_labels, reversed(merge_history))


def _propagate_labels(labels: DataFrame, merges: DataFrame) -> DataFrame:
    """Propagate component labels from one iteration's representatives to the nodes merged into them."""
    joined = lookup_join(
        merges.toDF("member", "node"), labels, "node", scatter_by="member", how="left"
    )
    member_labels = stage(
        joined.selectExpr("member", "coalesce(component, node)").toDF(
            "node", "component"
        )
    )
    release(labels, merges)
    return member_labels


def propagate_values(
    edges: DataFrame, inflow: DataFrame, *, steps: int | None = None, until: float = 0.0
) -> DataFrame:
    """Iterate ``value(node) = inflow(node) + sum of weight * value(neighbour)``, starting from all zeros.

    Args:
        edges: DataFrame with columns ``node``, ``neighbour`` and ``weight``.
        inflow: DataFrame with columns ``node`` and ``value``. Multiple rows for a node are summed.
        steps: Maximum number of iterations. If omitted, each node's weights must sum to less than 1.
        until: Convergence tolerance. Stop once no value changes by more than this in an iteration.

    Returns:
        A DataFrame with columns ``node`` and ``value`` for the nodes reached by any inflow.
    """
    seeds = (
        inflow.groupBy("node")
        .agg(F.sum("value").alias("value"))
        .withColumn("change", col("value"))
    )
    values = initial_values = checkpoint(seeds)
    constant_term = initial_values.withColumn("change", lit(0.0))
    sum_exprs = [F.sum(name).alias(name) for name in ("value", "change")]
    completed_steps = 1
    with repeated_join(edges, "neighbour", scatter_by="node") as join_neighbours:
        while completed_steps != steps:
            batch_steps = (
                _STEPS_PER_CHECKPOINT
                if steps is None
                else min(_STEPS_PER_CHECKPOINT, steps - completed_steps)
            )
            previous_values = values
            for _ in range(batch_steps):
                joined = join_neighbours(values.withColumnRenamed("node", "neighbour"))
                contributions = joined.selectExpr(
                    "node", "weight * value AS value", "weight * change AS change"
                )
                values = (
                    contributions.union(constant_term).groupBy("node").agg(*sum_exprs)
                )
            values, metrics = checkpoint_with_metrics(
                values, change=F.max(F.abs("change"))
            )
            if previous_values is not initial_values:
                release(previous_values)
            completed_steps += batch_steps
            if (metrics["change"] or 0.0) <= until:
                break
    if values is not initial_values:
        release(initial_values)
    return values.drop("change")
