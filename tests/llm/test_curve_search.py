"""Test the adjacency property of Hilbert keys, and nearest-neighbour search against brute force."""

import logging
from itertools import product

import numpy as np
import pytest

from tests.helpers import assert_rows_equal, collect_sorted_rows
from tests.llm.corpus import create_vector_df
from threadmill.llm.curve_search import nearest_on_curves
from threadmill.llm.hilbert import hilbert_keys


@pytest.mark.parametrize(("axes", "bits"), [(1, 8), (2, 5), (3, 3), (6, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(axes, bits):
    cells = np.array(list(product(range(1 << bits), repeat=axes)))
    keys = list(map(bytes, hilbert_keys(cells, bits)))
    path = cells[sorted(range(len(cells)), key=keys.__getitem__)]
    assert (
        len(set(keys)) == len(cells)
        and (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()
    )


def clustered(rng, rows):
    return rng.normal(size=(100, 32))[rng.integers(100, size=rows)] + rng.normal(
        scale=0.1, size=(rows, 32)
    )


def shapeless_with_a_hot_vector(rng, rows):
    vectors = rng.normal(size=(rows, 32))
    vectors[::3] = vectors[0]
    return vectors


@pytest.mark.parametrize(
    ("make", "widest"), [(clustered, 100), (shapeless_with_a_hot_vector, 2_500)]
)
def test_recall_against_brute_force(spark, as_if_large, caplog, make, widest):
    vectors = make(np.random.default_rng(2), 5_000)
    vectors_df = create_vector_df(spark, enumerate(vectors))
    with caplog.at_level(logging.INFO, "threadmill.llm.curve_search"):
        actual = collect_sorted_rows(
            nearest_on_curves(
                vectors_df, vectors_df.filter("id % 25 = 0"), 10, page_rows=400
            )
        )
    assert caplog.records[-1].args[1] <= widest

    hits = 0
    for query_index in range(0, len(vectors), 25):
        distances = np.linalg.norm(vectors - vectors[query_index], axis=1)
        distances[query_index] = np.inf
        top_k = sorted(
            (distance, vec_id, rank)
            for query_id, vec_id, distance, rank in actual
            if query_id == query_index
        )
        assert (
            top_k
            == [
                (distances[vec_id], vec_id, rank)
                for rank, (_, vec_id, _) in enumerate(top_k, 1)
            ]
            and len(top_k) == 10
        )
        hits += len(
            {vec_id for _, vec_id, _ in top_k}
            & set(np.argsort(distances, kind="stable")[:10])
        )
    assert hits / len(actual) >= 0.9


def test_handles_invalid_rows_ties_and_fewer_than_k_candidates(spark):
    invalid_rows = [
        (5, None),
        (6, []),
        (7, [0, 0]),
        (8, [1, None]),
        (9, [1, np.nan]),
        (10, [-np.inf, 1]),
        (None, [1, 1]),
    ]
    vectors_df = create_vector_df(
        spark,
        [
            (0, [1, 0]),
            (0, [1, 0]),
            (1, [9, 9]),
            (1, [1, 2]),
            (2, [1, -2]),
            (3, [4]),
            *invalid_rows,
        ],
    )
    neighbours_df = nearest_on_curves(
        vectors_df, vectors_df.filter("id = 0 or id > 4"), 10
    )
    assert_rows_equal(neighbours_df, [(0, 1, 2.0, 1), (0, 2, 2.0, 2), (0, 3, 3.0, 3)])


@pytest.mark.parametrize("rows", [[], [(1, [1.0])]])
def test_returns_no_rows_without_candidates(spark, rows):
    assert (
        nearest_on_curves(
            create_vector_df(spark, rows), create_vector_df(spark, rows), 10
        ).collect()
        == []
    )
