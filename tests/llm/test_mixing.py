"""Tests for data mixing: per-source targets, block scheduling and sampled documents."""

import random
from collections import Counter, defaultdict

import pytest

from tests.helpers import assert_rows_equal, create_df, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, random_text, split_words
from threadmill.llm import jobs, mixing

BLOCK_WORDS = 16


def redistributed_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, capped = {
        source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)
    }, {}
    while True:
        scale = (sum(sizes.values()) - sum(capped.values())) / sum(
            weights[s] for s in sizes if s not in capped
        )
        over_cap = {
            s: 3.0 * sizes[s]
            for s in sizes
            if s not in capped and scale * weights[s] > 3 * sizes[s]
        }
        if not over_cap:
            return {
                source: capped.get(source, scale * weights[source]) for source in sizes
            }
        capped |= over_cap


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    sources = (
        ["hot"] * 150
        + ["Zed"] * 3
        + ["alpha"] * 30
        + ["￮"] * 22
        + ["\U0001f600"] * 9
        + [None] * 20
        + [""]
    )
    rows = [
        (doc_id, random_text(rng, rng.randrange(60)), source)
        for doc_id, source in enumerate(sources)
    ]
    return [
        *rows,
        (500, random_text(rng, 5_000), "hot"),
        (501, None, "silent"),
        *((*row, "odd") for row in EDGE_CASE_ROWS),
    ]


def run_mix(docs_df):
    sizes = mixing.compute_document_sizes(docs_df)
    targets = mixing.capped_targets(
        mixing.assign_round_robin_weights(mixing.compute_source_sizes(sizes), (5, 2, 1))
    )
    return sizes, targets, mixing.mix(sizes, targets, BLOCK_WORDS)


@pytest.fixture(scope="module")
def mixed(spark, rows):
    return run_mix(documents(spark, rows))


def test_sources_meet_targets_and_documents_are_capped_at_three_epochs(rows, mixed):
    sizes, sampled_words = Counter(), Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    targets = redistributed_targets(sizes)
    result = mixing.count_sampled_words(*mixed)
    expected = [
        (doc_id, len(split_words(text)), sizes[source], targets[source])
        for doc_id, text, source in rows
    ]
    assert_rows_equal(result.drop("taken", "source"), expected)
    for row in result.collect():
        sampled_words[row.source] += row.taken
        epochs = round(row.target) // max(row.source_size, 1)
        assert epochs * row.size <= row.taken <= min(epochs + 1, 3) * row.size
    assert all(
        abs(sampled_words[source] - target) <= 0.5 for source, target in targets.items()
    )


def test_blocks_are_full_and_sources_are_interleaved_proportionally(mixed):
    slots = defaultdict(list)
    for span in mixed[2].orderBy("slot", "offset").collect():
        assert span.offset == sum(previous.words for previous in slots[span.slot])
        assert 0 <= span.first_word < span.first_word + span.words <= span.size
        slots[span.slot].append(span)
    block_counts = Counter(spans[0].source for spans in slots.values())
    seen = Counter()
    for num_filled, spans in enumerate(slots.values(), 1):
        ((source, block),) = {(span.source, span.block) for span in spans}
        assert block == seen[source]
        seen[source] += 1
        assert (
            sum(span.words for span in spans) == BLOCK_WORDS
            or seen[source] == block_counts[source]
        )
        assert all(
            abs(seen[s] - num_filled * block_counts[s] / len(slots)) <= 4
            for s in block_counts
        )


def test_mix_is_independent_of_row_order_and_partitioning(
    spark, as_if_large, rows, mixed
):
    rerun = run_mix(documents(spark, rows[::-1]).repartition(5))
    assert_rows_equal(
        rerun[2].drop("row", "key"), collect_sorted_rows(mixed[2].drop("row", "key"))
    )
    assert_rows_equal(
        mixing.count_sampled_words(*rerun),
        collect_sorted_rows(mixing.count_sampled_words(*mixed)),
    )


def test_document_repeat_counts_match_rounded_epochs(spark, rows, mixed):
    docs_df = documents(spark, rows)
    result = mixing.select_mixed_documents(docs_df, mixed[2])
    sampled_rows = [
        row for row in mixing.count_sampled_words(*mixed).collect() if row.size
    ]
    assert result.dtypes == docs_df.dtypes
    expected = [
        (row.doc_id,)
        for row in sampled_rows
        for _ in range(int(row.taken / row.size + 0.5))
    ]
    assert_rows_equal(result.select("doc_id"), expected)


def test_zero_or_null_weight_gives_zero_target(spark):
    rows = [("a", 10, 1), ("b", 90, 0), ("c", 5, None)]
    sources = create_df(spark, "source string, source_size bigint, weight double", rows)
    assert collect_sorted_rows(
        mixing.capped_targets(sources).select("source", "target")
    ) == [("a", 30), ("b", 0), ("c", 0)]


def test_empty_table(spark):
    assert (
        mixing.count_sampled_words(
            *jobs.build_weighted_mix(documents(spark, []))
        ).collect()
        == []
    )
