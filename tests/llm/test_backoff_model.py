"""Test Stupid Backoff scores against a Counter-based reference model."""

import math
import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from tests.helpers import assert_rows_equal, get_executed_plan, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, random_text, split_words
from threadmill.llm import ngram_counts
from threadmill.llm.backoff_model import BackoffModel, score_against_others
from threadmill.llm.ngram_counts import Corpus, _group

START_TOKEN = None


def count_ngrams(text):
    """Count n-grams up to order 3, left-padded with two start tokens. The empty n-gram holds the word count."""
    words = split_words(text)
    padded = [START_TOKEN, START_TOKEN, *words] if words else []
    bigrams = zip(padded, padded[1:])
    trigrams = zip(padded, padded[1:], padded[2:])
    return Counter([*[()] * len(words), *zip(padded[1:]), *bigrams, *trigrams])


def expected_row(doc_id, text, count):
    padded = [START_TOKEN, START_TOKEN, *split_words(text)]
    log_score = 0.0
    order_hits = [0, 0, 0, 0]
    for end in range(3, len(padded) + 1):
        ngram = next(
            (ngram for n in (3, 2, 1) if count(ngram := tuple(padded[end - n : end]))),
            (),
        )
        log_score += math.log(
            0.4 ** (3 - len(ngram))
            * (count(ngram) / count(ngram[:-1]) if ngram else 1 / max(count(()), 1))
        )
        order_hits[len(ngram)] += 1
    return (
        doc_id,
        sum(order_hits),
        log_score,
        math.exp(-log_score / sum(order_hits)) if any(order_hits) else None,
        order_hits,
    )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    texts = [
        random_text(rng, rng.randrange(1, 80), rng.choice([3, 30, 3_000]))
        for _ in range(80)
    ]
    return [*enumerate([*texts, random_text(rng, 30_000, 40)]), *EDGE_CASE_ROWS]


def test_leave_one_out_scores_match_reference(spark, as_if_large, rows):
    per_doc_counts = [count_ngrams(text) for _, text in rows]
    totals = sum(per_doc_counts, Counter())
    expected = [
        expected_row(*row, lambda ngram: totals[ngram] - counts[ngram])
        for row, counts in zip(rows, per_doc_counts)
    ]
    assert all(map(sum, zip(*(row[-1] for row in expected))))
    assert_rows_equal(score_against_others(documents(spark, rows)), expected)


def test_fitted_model_scores_held_out_documents(spark, rows):
    counts = sum((count_ngrams(text) for _, text in rows[:40]), Counter())
    scored_df = BackoffModel.fit(documents(spark, rows[:40])).score(
        documents(spark, rows[40:])
    )
    assert_rows_equal(
        scored_df, [expected_row(*row, counts.__getitem__) for row in rows[40:]]
    )


def test_counts_are_aggregated_across_blocks(spark, rows):
    counts = sum((count_ngrams(text) for _, text in rows), Counter())
    table = Corpus.from_documents(documents(spark, rows), block_bytes=300).count(
        3, min_count=2
    )
    assert_rows_equal(
        table.rows.select("count"),
        [(n,) for ngram, n in counts.items() if len(ngram) == 3 and n >= 2],
    )


def test_join_own_repeats_uses_single_shuffle(spark, monkeypatch, rows):
    corpus = Corpus.from_documents(documents(spark, rows))
    materialized_dfs = []
    materialize = ngram_counts.materialize

    def materialize_spy(table, options=None):
        materialized_dfs.append(table)
        return materialize(table, options)

    monkeypatch.setattr(ngram_counts, "materialize", materialize_spy)
    joined_df = corpus.join_own_repeats(3)
    assert [
        (df.columns, get_executed_plan(df).count("Exchange")) for df in materialized_dfs
    ] == [(joined_df.columns, 1)]


def test_join_own_repeats_matches_join_with_materialized_counts(spark, rows):
    corpus = Corpus.from_documents(documents(spark, rows), block_bytes=300)
    materialized_counts = replace(corpus).count(2, min_count=2).stored()
    assert collect_sorted_rows(corpus.join_own_repeats(2)) == collect_sorted_rows(
        corpus.join(materialized_counts)
    )


def test_fitted_model_does_not_recompute_counts(spark):
    for table in BackoffModel.fit(documents(spark, EDGE_CASE_ROWS), order=2).tables:
        assert "Exchange" not in get_executed_plan(table.rows)


def test_hashes_differing_only_in_low_bits_are_grouped_separately():
    indices, is_group_start = _group(np.array([3, 1 << 40, 1, 3, 1]))
    assert indices.tolist() == [2, 4, 0, 3, 1] and is_group_start.tolist() == [
        True,
        False,
        True,
        False,
        True,
    ]


@pytest.mark.parametrize("few", [[], [(1, None), (2, "")]])
def test_handles_input_without_words(spark, few):
    scored_df = score_against_others(documents(spark, few), order=1)
    assert_rows_equal(scored_df, [(doc_id, 0, 0.0, None, [0, 0]) for doc_id, _ in few])
