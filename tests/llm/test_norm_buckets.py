"""Tests for maximum inner product search against a brute-force reference."""

import numpy as np
import pytest

from tests.helpers import assert_rows_equal
from tests.llm.corpus import create_vector_df
from threadmill.llm import norm_buckets
from threadmill.llm.norm_buckets import feasible_by_coordinates, largest_products


def brute_force(vectors, query_stride, k):
    for query in range(0, len(vectors), query_stride):
        scores = vectors @ vectors[query]
        top_rows = [
            row for row in np.argsort(-scores, kind="stable").tolist() if row != query
        ][:k]
        yield from (
            (query, row, scores[row].item(), rank)
            for rank, row in enumerate(top_rows, 1)
        )


def search(spark, vectors, element_type):
    df = create_vector_df(spark, enumerate(vectors), element_type)
    return largest_products(
        df, df.filter("id % 7 = 0"), 5, bucket_rows=16, shard_rows=100, block_rows=60
    )


def test_integer_vectors_with_ties_and_duplicates_match_brute_force(spark, as_if_large):
    vectors = np.random.default_rng(3).integers(-2, 3, (1_200, 4))
    vectors[::3], vectors[7] = vectors[1], 0
    assert_rows_equal(search(spark, vectors, "bigint"), brute_force(vectors, 7, 5))


def test_prunes_most_shards_when_norms_are_skewed(spark, monkeypatch):
    rng = np.random.default_rng(4)
    probe_counts = []
    original = norm_buckets.visit_shards
    monkeypatch.setattr(
        norm_buckets,
        "visit_shards",
        lambda *args: probe_counts.append(args[0].count()) or original(*args),
    )
    vectors = rng.normal(size=(2_100, 6)) * rng.lognormal(sigma=0.3, size=(2_100, 1))
    assert_rows_equal(search(spark, vectors, "double"), brute_force(vectors, 7, 5))
    assert probe_counts[0] == 300 < probe_counts[1] < 300 * 20 / 2


def test_coordinate_bounds_prune_most_candidates_without_false_negatives():
    rng = np.random.default_rng(5)
    directions = rng.normal(size=(50, 5))
    vectors = rng.normal(size=(2_000, 5))
    cosines = rng.uniform(0.9, 1, 50)
    directions /= np.linalg.norm(directions, axis=1, keepdims=True)
    norms = np.linalg.norm(vectors, axis=1)
    feasible = feasible_by_coordinates(directions, cosines, vectors, norms)
    assert (
        feasible[directions @ vectors.T / norms >= cosines[:, None]].all()
        and feasible.mean() < 0.1
    )


def test_handles_edge_case_rows_and_products_beyond_double_precision(spark):
    large = 2**30 + 1
    rows = [
        (0, [large, 1]),
        (0, [large, 1]),
        (1, [large, 0]),
        (2, [large, 1]),
        (3, []),
        (4, [-1]),
        (5, None),
        (6, [1, None]),
    ]
    df = create_vector_df(spark, [*rows, (None, [9, 9])], "bigint")
    expected = [
        (0, 2, large**2 + 1, 1),
        (0, 1, large**2, 2),
        (0, 3, 0, 3),
        (0, 4, -large, 4),
    ]
    assert_rows_equal(largest_products(df, df.filter("id in (0, 5, 6)"), 20), expected)


def test_raises_on_potential_integer_overflow(spark):
    df = create_vector_df(spark, [(0, [2**32]), (1, [2**32])], "bigint")
    with pytest.raises(ValueError, match="64 bits"):
        largest_products(df, df, 1)


def test_empty_table(spark):
    assert (
        largest_products(
            create_vector_df(spark, []), create_vector_df(spark, []), 3
        ).collect()
        == []
    )
