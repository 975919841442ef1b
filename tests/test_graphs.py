"""Tests for the graph operators against sequential reference implementations."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.helpers import assert_rows_equal, create_df, run_sql
from threadmill.jobs.tags import tag_communities
from threadmill.jobs.tags_sql import TAG_COOCCURRENCE
from threadmill.operators.communities import detect_communities
from threadmill.operators.graphs import connected_components, follow_pointers, page_rank

EDGES_DDL = "src bigint, dst bigint"


def reference_connected_components(edges):
    labels = {node: node for edge in edges for node in edge[:2]}
    while active_edges := [(a, b) for a, b, *_ in edges if labels[a] != labels[b]]:
        for a, b in active_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def test_connected_components_of_path_star_and_cycle(spark):
    chain = random.Random(1).sample(range(-100, 100), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((5_000_000_000, leaf) for leaf in range(1_000, 1_300)),
    ]
    edges += [(501, 502), (502, 503), (503, 501), (502, 501), (502, 502)]
    assert_rows_equal(
        connected_components(create_df(spark, EDGES_DDL, edges)),
        reference_connected_components(edges).items(),
    )


def test_follow_pointers_resolves_roots_and_returns_null_for_cycles(spark):
    chain = [(node, node + 1) for node in range(70)]
    cycles = [(100, 101), (101, 102), (102, 100), (103, 100), (200, 201), (201, 200)]
    expected = [(src, dst, 70, 70 - src) for src, dst in chain] + [
        (src, dst, None, None) for src, dst in cycles
    ]
    assert_rows_equal(
        follow_pointers(create_df(spark, EDGES_DDL, chain + cycles)), expected
    )


def test_page_rank_matches_power_iteration(spark, as_if_large):
    rng = random.Random(2)
    edges = [(rng.randrange(8), rng.randrange(2, 12)) for _ in range(80)]
    weights = np.zeros((12, 12))
    np.add.at(weights, tuple(zip(*edges)), 1)
    weights[weights.sum(axis=1) == 0] = 1
    ranks = np.full(12, 1 / 12)
    for _ in range(4):
        ranks = 0.15 / 12 + 0.85 * ranks @ (
            weights / weights.sum(axis=1, keepdims=True)
        )
    assert_rows_equal(
        page_rank(create_df(spark, EDGES_DDL, edges), iterations=4, edges_per_salt=2),
        enumerate(ranks.tolist()),
    )


def aggregate_graph(arcs, labels):
    graph = defaultdict(Counter)
    for a, b, weight in arcs:
        graph[labels[a]][labels[b]] += weight
    return graph


def symmetrize_edges(edges):
    return [arc for a, b, weight in edges for arc in ((a, b, weight), (b, a, weight))]


def modularity(edges, labels):
    graph = aggregate_graph(symmetrize_edges(edges), labels)
    total = sum(neighbors.total() for neighbors in graph.values())
    return sum(
        neighbors[community] / total - (neighbors.total() / total) ** 2
        for community, neighbors in graph.items()
    )


def sequential_louvain(edges):
    arcs = symmetrize_edges(edges)
    total, labels = sum(weight for *_, weight in arcs), {a: a for a, _, _ in arcs}
    while True:
        graph = aggregate_graph(arcs, labels)
        membership, volumes = {node: node for node in graph}, {
            node: neighbors.total() for node, neighbors in graph.items()
        }
        previous_membership = None
        while previous_membership != membership:
            previous_membership = dict(membership)
            for node, neighbors in graph.items():
                volumes[membership[node]] -= neighbors.total()
                community_weights = Counter({membership[node]: 1e-9})
                for neighbor, weight in neighbors.items():
                    community_weights[membership[neighbor]] += weight * (
                        neighbor != node
                    )
                membership[node] = max(
                    community_weights,
                    key=lambda c: community_weights[c]
                    - neighbors.total() * volumes[c] / total,
                )
                volumes[membership[node]] += neighbors.total()
        if len(set(membership.values())) == len(membership):
            return labels
        labels = {node: membership[community] for node, community in labels.items()}


def check_communities(edges, rows):
    community = {node: label for node, _, label in rows}
    component = reference_connected_components(edges)
    graph = aggregate_graph(symmetrize_edges(edges), {node: node for node in component})
    strengths = {node: neighbors.total() for node, neighbors in graph.items()}
    assert (
        len(rows) == len(strengths)
        and {node: strength for node, strength, _ in rows} == strengths
    )
    assert all(
        label <= node and community[label] == label for node, label in community.items()
    )
    assert all(component[label] == component[node] for node, label in community.items())
    assert (
        modularity(edges, community)
        >= modularity(edges, sequential_louvain(edges)) - 0.05
    )


def make_noisy_block_graph():
    rng = random.Random(4)
    src_nodes = [*range(120)] * 6
    pairs = (
        (
            a,
            (
                rng.randrange(120)
                if rng.random() < 0.3
                else a // 20 * 20 + rng.randrange(20)
            ),
        )
        for a in src_nodes
    )
    return [
        (a, b, weight)
        for (a, b), weight in Counter(tuple(sorted(pair)) for pair in pairs).items()
        if a != b
    ]


@pytest.mark.parametrize(
    "edges",
    [
        [(0, 1, 1)],
        [(node, node + 1, 1) for node in range(24)] + [(50, 51, 3)],
        make_noisy_block_graph(),
    ],
    ids=["one edge", "path and island", "noisy blocks"],
)
def test_community_modularity_is_close_to_sequential_louvain(spark, edges):
    check_communities(
        edges,
        detect_communities(
            create_df(spark, f"{EDGES_DDL}, weight bigint", edges)
        ).collect(),
    )


def test_tag_communities_of_the_sample_site(spark, sample_dir):
    edges = [row[:3] for row in run_sql(sample_dir, TAG_COOCCURRENCE)[1]]
    check_communities(edges, tag_communities(spark, sample_dir).collect())
