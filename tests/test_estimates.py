"""Tests for sketches, bootstrap resampling and feature hashing against exact values."""

import struct
from collections import Counter

import numpy as np
import pytest

from tests.helpers import (
    assert_rows_equal,
    create_df,
    reference_tokenize,
    collect_sorted_rows,
    run_sql,
)
from threadmill.functions.tags import lower_tags
from threadmill.functions.text import words
from threadmill.jobs import cohorts, cohorts_sql, tags, tags_sql, text
from threadmill.plans.text import clean_bodies
from threadmill.schema import METRICS


@pytest.fixture(params=["awkward_dir", "large_sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def first_question_values(data_dir):
    columns, rows = run_sql(data_dir, cohorts_sql.JOIN_COHORT_FIRST_QUESTION)
    records = [dict(zip(columns, row)) for row in rows]
    return {
        (is_veteran, metric): np.sort(
            [record[metric] for record in records if record["is_veteran"] == is_veteran]
        )
        for is_veteran in (0, 1)
        for metric in METRICS
    }


def test_audience_estimates_are_within_five_percent(spark, data_dir):
    exact = sorted(run_sql(data_dir, tags_sql.EXACT_TAG_AUDIENCE)[1])
    estimated = collect_sorted_rows(tags.approx_tag_audience(spark, data_dir))
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    assert all(
        abs(actual[3] - expected[3]) <= max(1, 0.05 * expected[3])
        for actual, expected in zip(estimated, exact)
    )


def test_approx_quantiles_are_within_rank_error_bound(spark, data_dir):
    groups = first_question_values(data_dir)
    rows = cohorts.approx_cohort_quantiles(spark, data_dir).collect()
    assert len({row[:3] for row in rows}) == len(rows) == 40
    for row in rows:
        values = groups[row.is_veteran, row.metric]
        ranks = np.flatnonzero(values == row.value) + 1
        assert row.first_questions == len(values)
        assert (
            np.abs(ranks - len(values) * row.percentile / 100).min()
            <= 0.001 * len(values) + 1
        )


def test_confidence_intervals_match_reference_bootstrap(spark, data_dir):
    groups = first_question_values(data_dir)
    rng = np.random.default_rng(0)
    rows = cohorts.cohort_gap_intervals(spark, data_dir).collect()
    assert sorted(row.metric for row in rows) == sorted(METRICS)
    for row in rows:
        veterans, non_veterans = groups[1, row.metric], groups[0, row.metric]
        mean_diffs = np.subtract(
            *(
                rng.choice(values, (4_000, len(values))).mean(axis=1)
                for values in (veterans, non_veterans)
            )
        )
        assert row.gap == pytest.approx(veterans.mean() - non_veterans.mean())
        assert np.quantile(mean_diffs, 0.01) <= row.low <= np.quantile(mean_diffs, 0.05)
        assert (
            np.quantile(mean_diffs, 0.95) <= row.high <= np.quantile(mean_diffs, 0.99)
        )


def murmur3(data, seed=42):
    """Compute the 32-bit x86 MurmurHash3 of the given bytes."""
    mask = 0xFFFFFFFF

    def rotate_left(value, bits):
        return (value << bits | value >> 32 - bits) & mask

    def scramble(block):
        return rotate_left(block * 0xCC9E2D51 & mask, 15) * 0x1B873593 & mask

    aligned_length, state = len(data) // 4 * 4, seed
    for (block,) in struct.iter_unpack("<I", data[:aligned_length]):
        state = (rotate_left(state ^ scramble(block), 13) * 5 + 0xE6546B64) & mask
    state ^= scramble(int.from_bytes(data[aligned_length:], "little")) ^ len(data)
    state = (state ^ state >> 16) * 0x85EBCA6B & mask
    state = (state ^ state >> 13) * 0xC2B2AE35 & mask
    return state ^ state >> 16


def test_hashed_counts_use_standard_murmur3(spark, data_dir):
    _, bodies = run_sql(
        data_dir,
        "SELECT post_id, body FROM posts WHERE post_type_id = 1 AND body IS NOT NULL",
    )
    counts = Counter(
        (post_id, murmur3(word.encode()) % 262_144)
        for post_id, body in bodies
        for word in reference_tokenize(body)
    )
    assert collect_sorted_rows(text.hashed_term_frequencies(spark, data_dir)) == sorted(
        (*key, n) for key, n in counts.items()
    )


def test_clean_bodies_drops_tokens_with_non_word_characters(spark):
    cases = {
        "<p>Is a naïve prior enough?</p>": "a naïve prior",
        "x_1 x, end\n": "x_1 end\n",
        "  two\n\n cr\r tab\tbed e\u0301 no\u00a0break line\nbreak x² ": "x²",
        "": "",
    }
    posts = create_df(
        spark,
        "post_id bigint, post_type_id int, body string",
        [(n, 1, b) for n, b in enumerate(cases)],
    )
    assert_rows_equal(
        clean_bodies(posts),
        [(n, body, len(body.split())) for n, body in enumerate(cases.values())],
    )


def test_lowercasing_uses_full_unicode_case_mapping(spark):
    tokens = ["İ", "ΟΔΟΣ", "Σ", "ǅa", "ẞ"]
    posts = create_df(
        spark,
        "body string, tags_raw string",
        [(" ".join(tokens), "".join(f"<{tag}>" for tag in tokens))],
    )
    expected = [word.lower() for word in tokens]
    assert collect_sorted_rows(posts.select(words(), lower_tags())) == [
        (expected, expected)
    ]
