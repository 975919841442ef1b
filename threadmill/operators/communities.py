"""Distributed community detection by modularity optimization, without collecting the graph.

As in the Louvain method (Blondel et al., 2008), nodes move to the neighbouring community with the highest
modularity gain, and the communities are then contracted into the nodes of a smaller graph. Here all nodes move
simultaneously. A node may only move to a community with greater total strength (ties broken by label hash),
which prevents two neighbours from swapping communities indefinitely.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, stack, struct, when, xxhash64

from threadmill.operators.joins import join_lookup
from threadmill.operators.statistics import total
from threadmill.sources.workspace import materialize, materialize_with_metrics


def detect_communities(edges: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Return each `node` with its `strength` and `community`, given undirected edges (`src`, `dst`, `weight`).

    A community never spans two connected components and is identified by its smallest node id. Iteration stops when
    no step improves modularity by at least `tolerance`.
    """
    both_directions = stack(lit(2), "src", "dst", "dst", "src").alias("src", "dst")
    arcs, metrics = materialize_with_metrics(
        edges.select(both_directions, "weight"), weight=total("weight")
    )
    members = _compute_node_strengths(arcs).select(
        col("src").alias("node"), "strength", col("src").alias("group")
    )
    while (
        metrics["weight"]
        and (labels := _optimize_modularity(arcs, metrics["weight"], tolerance))
        is not None
    ):
        members = _relabel(members, "group", labels)
        contracted = _relabel(_relabel(arcs, "src", labels), "dst", labels)
        arcs = materialize(
            contracted.groupBy("src", "dst").agg(F.sum("weight").alias("weight"))
        )
    community_ids = members.groupBy("group").agg(F.min("node").alias("community"))
    return join_lookup(members, community_ids, "group").select(
        "node", "strength", "community"
    )


def _compute_node_strengths(arcs: DataFrame) -> DataFrame:
    return arcs.groupBy("src").agg(F.sum("weight").alias("strength"))


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    lookup = labels.select(col("src").alias(column), "label")
    return (
        join_lookup(df, lookup, column).withColumn(column, col("label")).drop("label")
    )


def _optimize_modularity(
    arcs: DataFrame, total_weight: float, tolerance: float
) -> DataFrame | None:
    """Move nodes from singleton communities while modularity improves. Return the labels, or None if it never does."""
    strengths = _compute_node_strengths(arcs)
    # Add a zero-weight self-loop to every node so that its current community is always a candidate.
    self_loops = strengths.select("*", col("src").alias("dst"), lit(0).alias("weight"))
    candidate_arcs = materialize(
        join_lookup(arcs, strengths, "src").unionByName(self_loops)
    )
    proposed_labels = strengths.withColumn("label", col("src"))
    best_labels, modularity = None, None
    while True:
        moves, metrics = materialize_with_metrics(
            _find_best_moves(candidate_arcs, proposed_labels, total_weight),
            modularity=F.sum("modularity"),
            promised=F.sum("gain"),
        )
        if modularity is not None:
            if metrics["modularity"] > modularity:
                best_labels = proposed_labels
            if metrics["modularity"] < modularity + tolerance:
                return best_labels
        if metrics["promised"] < tolerance:
            return best_labels
        proposed_labels = moves.select("src", "strength", "label")
        modularity = metrics["modularity"]


def _find_best_moves(
    candidate_arcs: DataFrame, labels: DataFrame, total_weight: float
) -> DataFrame:
    """Return each node's current `modularity` contribution, next `label`, and `gain` if no other node moves."""
    community_strengths = labels.groupBy("label").agg(F.sum("strength").alias("mass"))
    neighbours = join_lookup(labels, community_strengths, "label").select(
        col("src").alias("dst"), "label", "mass"
    )
    is_self_loop = col("src") == col("dst")
    is_current = col("is_own")
    strength_ratio = col("strength") / total_weight
    strength_without_node = col("mass") - when(is_current, col("strength")).otherwise(0)
    candidate = struct(
        (col("to_others") - strength_ratio * strength_without_node).alias("pull"),
        is_current,
        struct("mass", xxhash64("label")).alias("heaviness"),
        "label",
    )
    should_move = col("best.heaviness") > col("own.heaviness")
    return (
        join_lookup(candidate_arcs, neighbours, "dst")
        .groupBy("src", "strength", "label", "mass")
        .agg(
            bool_or(is_self_loop).alias("is_own"),
            F.sum("weight").alias("to_all"),
            total(when(~is_self_loop, col("weight"))).alias("to_others"),
        )
        .groupBy("src", "strength")
        .agg(
            F.max(candidate).alias("best"),
            F.max(when(is_current, candidate)).alias("own"),
            (
                F.max(when(is_current, col("to_all") - strength_ratio * col("mass")))
                / total_weight
            ).alias("modularity"),
        )
        .select(
            "src",
            "strength",
            "modularity",
            when(should_move, col("best.label"))
            .otherwise(col("own.label"))
            .alias("label"),
            when(should_move, 2 * (col("best.pull") - col("own.pull")) / total_weight)
            .otherwise(0.0)
            .alias("gain"),
        )
    )
