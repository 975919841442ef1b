"""Tests for the block-max index against dense dot products, and the toxicity classifier on held-out text."""

import random

import numpy as np
import pytest

from tests.helpers import create_df, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, random_text
from threadmill.llm import block_max
from threadmill.llm.block_max import BlockMaxIndex
from threadmill.llm.toxicity import ToxicityModel, term_counts

# Synthetic placeholders for insults.
INSULTS = ["blorp", "snarfle", "grumbo", "zonkhead", "plonkish"]


def build_index(matrix):
    rows, terms = np.nonzero(matrix)
    return BlockMaxIndex.build(
        rows, terms, matrix[rows, terms], matrix.shape[1], block_rows=8
    )


def test_index_returns_exact_top_k_with_ties():
    rng = np.random.default_rng(0)
    matrix, queries = (
        rng.integers(1, 5, (n, 40)) * (rng.random((n, 40)) < 0.1) / 4
        for n in (900, 200)
    )
    index = build_index(matrix)
    for query in queries:
        scores = matrix @ query
        expected = [
            row for row in np.argsort(-scores, kind="stable")[:7] if scores[row] > 0
        ]
        rows, actual_scores = index.search(np.flatnonzero(query), query[query > 0], 7)
        assert (
            rows.tolist() == expected
            and actual_scores.tolist() == scores[expected].tolist()
        )


def test_index_prunes_blocks_below_top_k_threshold(monkeypatch):
    index = build_index(np.linspace(1, 0.1, 800)[:, None])
    range_counts = []
    original = block_max._ranges
    monkeypatch.setattr(
        block_max,
        "_ranges",
        lambda *args: range_counts.append(len(args[1])) or original(*args),
    )
    assert index.search(np.array([0]), np.array([1.0]), 3)[0].tolist() == [0, 1, 2]
    assert sum(range_counts) < 10


def make_rows(rng, ids):
    insults = (
        " ".join(rng.choices(INSULTS, k=4)) if doc_id % 5 == 0 else "" for doc_id in ids
    )
    return [
        (doc_id, f"{random_text(rng, rng.randrange(20, 200), 800)} {suffix}")
        for doc_id, suffix in zip(ids, insults)
    ]


@pytest.fixture(scope="module")
def training_rows():
    return make_rows(random.Random(6), range(400))


@pytest.fixture(scope="module")
def model(spark, training_rows):
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id, _ in training_rows]
    labels += [
        (0, 0),
        (1, 0),
        (2, None),
        (None, 1),
        (77_777, 1),
        (9_000, 0),
        (9_006, 0),
        (9_007, 0),
    ]
    docs_df = documents(spark, training_rows + EDGE_CASE_ROWS)
    return ToxicityModel.fit(
        docs_df, create_df(spark, "doc_id bigint, toxic int", labels), max_examples=300
    )


def test_unseen_documents_are_scored_on_full_text(spark, model):
    rng = random.Random(7)
    rows = [
        *make_rows(rng, range(1_000, 1_200)),
        (2_000, random_text(rng, 50_000, 800) + " Blorp, SNARFLES! grumbo"),
    ]
    scores = collect_sorted_rows(
        model.score(documents(spark, rows)).select("doc_id", "score")
    )
    assert len(model.examples.ids) == 300
    assert [score >= 0.5 for _, score in scores] == [
        doc_id % 5 == 0 for doc_id, _ in rows
    ]
    assert np.mean([score for _, score in scores]) == pytest.approx(0.2, abs=0.03)


def test_evidence_lists_nearest_neighbors_by_cosine_similarity(
    spark, model, training_rows
):
    def compute_tfidf(text):
        terms, counts = term_counts(text.encode(), model.vocabulary)
        weights = np.bincount(
            terms, (1 + np.log(counts)) * model.idf[terms], len(model.idf)
        )
        return weights / (np.linalg.norm(weights) or 1)

    text = "blorp blorp grumbo w1 w2"
    texts = dict(training_rows)
    cosines = {
        doc_id: compute_tfidf(texts.get(doc_id, "")) @ compute_tfidf(text)
        for doc_id in model.examples.ids
    }
    evidence = model.score(documents(spark, [(1, text)])).first().evidence
    assert [neighbor.similarity for neighbor in evidence] == pytest.approx(
        sorted(cosines.values(), reverse=True)[:15]
    )
    assert all(
        neighbor.toxic
        and neighbor.similarity == pytest.approx(cosines[neighbor.example_id])
        for neighbor in evidence
    )


def test_rare_insults_increase_toxicity_score(spark, training_rows):
    # Synthetic placeholders for insults in a language with few labeled examples.
    rows = [
        *training_rows,
        (500, "v1 v2 zwirk"),
        (505, "v2 v3 zwirk"),
        (510, "v1 v3 quolb"),
        (511, "v1 v2 v3"),
    ]
    labels = create_df(
        spark,
        "doc_id bigint, toxic int",
        [(doc_id, int(doc_id % 5 == 0)) for doc_id, _ in rows],
    )
    model = ToxicityModel.fit(documents(spark, rows), labels)
    seen_twice, seen_once, clean = sorted(
        model.score(
            documents(spark, [(1, "v4 zwirk"), (2, "v4 quolb"), (3, "v4")])
        ).collect()
    )
    assert {neighbor.example_id for neighbor in seen_twice.evidence} == {500, 505}
    assert [neighbor.example_id for neighbor in seen_once.evidence] == [510]
    assert seen_twice.score >= 0.5 > clean.score and seen_once.score > clean.score


def test_drop_toxic_preserves_edge_case_rows(spark, model):
    docs_df = documents(spark, [*EDGE_CASE_ROWS, (None, "zonkhead plonkish blorp")])
    assert collect_sorted_rows(model.drop_toxic(docs_df)) == collect_sorted_rows(
        documents(spark, EDGE_CASE_ROWS)
    )


def test_model_fit_without_labels_drops_no_rows(spark):
    empty_df = documents(spark, [])
    model = ToxicityModel.fit(
        empty_df, create_df(spark, "doc_id bigint, toxic int", [])
    )
    assert model.score(empty_df).collect() == []
    assert model.drop_toxic(documents(spark, EDGE_CASE_ROWS)).count() == len(
        EDGE_CASE_ROWS
    )
