"""Iterative graph algorithms on edge DataFrames with the columns `src` and `dst`.

Every iteration is checkpointed to a table, which keeps query plans short and limits recomputation after executor
loss to one iteration. Neighbourhoods are only aggregated or joined, never collected, so a node may have any degree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    stack,
    struct,
    when,
    xxhash64,
)

from threadmill.operators.joins import join_lookup
from threadmill.operators.statistics import total
from threadmill.session import get_shuffle_partitions
from threadmill.sources.workspace import (
    IterationCheckpointer,
    cached,
    materialize,
    materialize_with_metrics,
)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of an undirected graph with `component`, the smallest integer id it is connected to.

    Uses the alternating large-star and small-star algorithm of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). A chain takes about log2(length) iterations, and the number of edges
    never grows. Self-loops are ignored.
    """
    pairs = edges.filter(col("src") != col("dst")).select(
        greatest("src", "dst").alias("high"), least("src", "dst").alias("low")
    )
    # An iteration can only merge edges or decrease their endpoint ids, so unchanged metrics imply convergence.
    endpoint_sum = F.sum(col("high").cast("decimal(20,0)") + col("low"))
    checkpointer = IterationCheckpointer(
        "components", edges=count("*"), ends=endpoint_sum
    )
    pairs, metrics = checkpointer.advance(pairs.distinct())
    previous_metrics = None
    while metrics != previous_metrics:
        previous_metrics = metrics
        pairs, metrics = checkpointer.advance(_small_star(_large_star(pairs)))
    roots = pairs.select("low", "low").distinct()
    return pairs.select("high", "low").union(roots).toDF("node", "component")


def _find_min_neighbours(pairs: DataFrame, key: str) -> DataFrame:
    return pairs.groupBy("high").agg(F.min("low")).toDF(key, "lowest")


def _large_star(pairs: DataFrame) -> DataFrame:
    """Connect each node's higher-id neighbours to the minimum id in its neighbourhood, including its own."""
    joined = join_lookup(pairs, _find_min_neighbours(pairs, "low"), "low", "left")
    return joined.select("high", coalesce("lowest", "low").alias("low")).distinct()


def _small_star(pairs: DataFrame) -> DataFrame:
    """Connect each node and its lower-id neighbours to the minimum id among them."""
    joined = join_lookup(pairs, _find_min_neighbours(pairs, "high"), "high")
    new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return joined.select(new_high.alias("high"), col("lowest").alias("low")).distinct()


def follow_pointers(pointers: DataFrame) -> DataFrame:
    """Resolve each `src`, which must have exactly one `dst`, to the `end` of its path and count the `hops`.

    Both are null for paths that enter a cycle. Pointer jumping doubles the distance covered in every iteration. Path
    lengths are contiguous, so once an iteration resolves no new paths, all remaining paths lead to cycles.
    """
    paths = pointers.select(
        "src",
        "dst",
        col("dst").alias("end"),
        lit(1).cast("bigint").alias("hops"),
        lit(False).alias("done"),
    )
    checkpointer = IterationCheckpointer("paths", unfinished=count_if(~col("done")))
    paths, metrics = checkpointer.advance(paths)
    previous_metrics = None
    while metrics["unfinished"] and metrics != previous_metrics:
        previous_metrics = metrics
        paths, metrics = checkpointer.advance(_double_paths(paths))
    return paths.select(
        "src",
        "dst",
        *(when(col("done"), col(name)).alias(name) for name in ("end", "hops")),
    )


def _double_paths(paths: DataFrame) -> DataFrame:
    successors = paths.select(
        col("src").alias("end"), struct("end", "hops", "done").alias("onward")
    )
    extended = join_lookup(
        paths.filter(~col("done")), successors, "end", "left"
    ).select(
        "src",
        "dst",
        coalesce("onward.end", "end").alias("end"),
        (col("hops") + coalesce("onward.hops", lit(0))).alias("hops"),
        coalesce("onward.done", lit(True)).alias("done"),
    )
    return extended.union(paths.filter("done"))


def page_rank(
    edges: DataFrame,
    iterations: int = 20,
    damping: float = 0.85,
    edges_per_salt: int = 100_000,
) -> DataFrame:
    """Compute the PageRank `value` per `node`. Duplicate edges add weight; dangling nodes distribute rank uniformly.

    A node's value is `base + damping * inflow`, where `base` is the same for all nodes. Only inflows are stored, and
    their sum determines the rank held by dangling nodes, so an iteration is one join and one aggregation.
    The edges are partitioned once and cached; only the inflows are shuffled for each join.
    """
    weighted_edges = materialize(edges.groupBy("src", "dst").count())
    nodes, graph_size = materialize_with_metrics(
        weighted_edges.select(
            stack(lit(2), "src", "count", "dst", lit(None)).alias("node", "count")
        )
        .groupBy("node")
        .agg(F.sum("count").alias("outgoing"), count("count").alias("edges"))
        .withColumn("salts", 1 + floor(col("edges") / edges_per_salt)),
        nodes=count("*"),
        edges=total("edges"),
    )
    num_partitions = min(
        get_shuffle_partitions(edges.sparkSession),
        1 + graph_size["edges"] // edges_per_salt,
    )
    partitioned = _build_salted_transitions(weighted_edges, nodes).repartition(
        num_partitions, "node", "salt"
    )

    uniform_rank = 1 / max(graph_size["nodes"], 1)
    inflows = nodes.select("node", "salts", lit(0.0).alias("inflow"))
    base = uniform_rank
    checkpointer = IterationCheckpointer("inflows", value=total("inflow"))
    with cached(partitioned.sortWithinPartitions("node", "salt")) as transitions:
        for _ in range(iterations):
            inflows, metrics = checkpointer.advance(
                _propagate_ranks(transitions, inflows, base, damping)
            )
            base = (1 - damping * metrics["value"]) * uniform_rank
    value = base + damping * coalesce("inflow", lit(0.0))
    return nodes.join(inflows, "node", "left").select("node", value.alias("value"))


def _build_salted_transitions(weighted_edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return edges with a salted source `node`, the transition probability (`share`) and the `salts` count of `dst`."""
    transitions = join_lookup(
        weighted_edges.withColumnRenamed("src", "node"), nodes, "node"
    ).select(
        "node",
        pmod(xxhash64("dst"), col("salts")).alias("salt"),
        "dst",
        (col("count") / col("outgoing")).alias("share"),
    )
    return materialize(
        join_lookup(transitions, nodes.select(col("node").alias("dst"), "salts"), "dst")
    )


def _propagate_ranks(
    transitions: DataFrame, inflows: DataFrame, base: float, damping: float
) -> DataFrame:
    """Compute the next inflows. `base` stays outside the sums so every iteration reuses the join's generated code."""
    exploded_salt = explode(sequence(lit(0), col("salts") - 1)).alias("salt")
    return (
        transitions.join(
            inflows.select("node", exploded_salt, "inflow"), ["node", "salt"], "left"
        )
        .groupBy(col("dst").alias("node"), "salts")
        .agg(
            (
                base * F.sum("share") + damping * total(col("share") * col("inflow"))
            ).alias("inflow")
        )
    )
