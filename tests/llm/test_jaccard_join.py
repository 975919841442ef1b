"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
import re
from fractions import Fraction
from itertools import combinations

import pytest
from xxhash import xxh3_64_intdigest

from tests.helpers import assert_rows_equal, get_executed_plan, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    apply_random_edits,
    random_text,
    split_words,
)
from threadmill.llm import jaccard_join
from threadmill.llm.jaccard_join import (
    drop_near_duplicates,
    similar_components,
    find_similar_pairs,
)
from threadmill.llm.ngram_counts import Corpus


def shingles(text, width):
    words = split_words(text)
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    )


def similarity(left, right):
    overlap = len(left & right)
    return Fraction(overlap, max(len(left) + len(right) - overlap, 1))


def brute_force_groups(rows, width, threshold):
    """Return, for each row, the set of row indices in its connected component."""
    shingle_sets = [shingles(text, width) for _, text in rows]
    groups = [{i} for i in range(len(rows))]
    for left, right in combinations(range(len(rows)), 2):
        if (
            groups[left] is not groups[right]
            and similarity(shingle_sets[left], shingle_sets[right]) >= threshold
        ):
            merged = groups[left] | groups[right]
            for member in merged:
                groups[member] = merged
    return groups


def smallest_id(rows, group):
    return min(
        (rows[member][0] for member in group if rows[member][0] is not None),
        default=None,
    )


@pytest.fixture(scope="module")
def rows():
    """Build star and chain near-duplicate clusters straddling the threshold, a shared passage, long texts and edge cases."""
    rng, texts = random.Random(1), []
    passage = random_text(rng, 60)
    for length in (12, 40, 90, 150, 150):
        base_text = chain_text = random_text(rng, length)
        for _ in range(12):
            chain_text = apply_random_edits(rng, chain_text, rng.randrange(4))
            texts += [apply_random_edits(rng, base_text, rng.randrange(6)), chain_text]
    texts += [f"{passage} {random_text(rng, rng.randrange(16))}" for _ in range(30)]
    texts += [random_text(rng, rng.randrange(1, 60), vocabulary=2) for _ in range(40)]
    long_text = random_text(rng, 30_000)
    texts += [
        long_text,
        apply_random_edits(rng, long_text, 50),
        long_text[: len(long_text) // 2],
    ]
    return [
        *zip(rng.sample(range(1_000), len(texts)), texts),
        *EDGE_CASE_ROWS,
        (None, texts[-1]),
    ]


@pytest.mark.parametrize(("width", "threshold"), [(4, "0.85"), (2, "0.6")])
def test_components_match_brute_force(spark, as_if_large, rows, width, threshold):
    groups = brute_force_groups(rows, width, Fraction(threshold))
    expected = [
        (row[0], len(shingles(row[1], width)), smallest_id(rows, group))
        for row, group in zip(rows, groups)
    ]
    components_df = similar_components(documents(spark, rows), width, float(threshold))
    assert_rows_equal(
        components_df.select("doc_id", "n_shingles", "component_id"), expected
    )


@pytest.mark.parametrize("entries_per_tile", [jaccard_join.ENTRIES_PER_TILE, 3])
def test_finds_all_pairs_and_applies_threshold_exactly(
    spark, monkeypatch, rows, entries_per_tile
):
    monkeypatch.setattr(jaccard_join, "ENTRIES_PER_TILE", entries_per_tile)
    words = [f"u{i}" for i in range(103)]
    boundary_rows = [
        (2_000, " ".join(words)),
        (2_001, " ".join(words[:88])),
        (2_002, " ".join(words[16:])),
    ]
    rows = [row for row in rows if row[0] in range(1_000)] + boundary_rows
    set_ids = {shingles(text, 4): doc_id for doc_id, text in sorted(rows, reverse=True)}
    expected = [
        (*sorted([set_ids[left], set_ids[right]]), float(similarity(left, right)))
        for left, right in combinations(set_ids, 2)
        if similarity(left, right) >= Fraction("0.85")
    ]
    assert [pair for pair in expected if pair[0] >= 2_000] == [(2_000, 2_001, 0.85)]
    pairs_df, members_df = find_similar_pairs(
        documents(spark, rows), 4, 0.85, fragments=3
    )
    assert_rows_equal(pairs_df, expected)
    assert_rows_equal(
        members_df, [(doc_id, set_ids[shingles(text, 4)]) for doc_id, text in rows]
    )


def test_keeps_one_document_per_component(spark, rows):
    docs = documents(spark, rows)
    groups = set(map(frozenset, brute_force_groups(rows, 5, Fraction("0.8"))))
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert_rows_equal(
        deduped_df.select("doc_id"), [(smallest_id(rows, group),) for group in groups]
    )


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    rng = random.Random(2)
    candidate_counts = []
    original_links = jaccard_join._SimilarityJoin.links
    monkeypatch.setattr(
        jaccard_join._SimilarityJoin,
        "links",
        lambda join, df: candidate_counts.append(df.count())
        or original_links(join, df),
    )
    base_text = random_text(rng, 150)
    rows = [(doc_id, apply_random_edits(rng, base_text, 2)) for doc_id in range(1_500)]
    assert collect_sorted_rows(
        similar_components(documents(spark, rows)).select("component_id").distinct()
    ) == [(0,)]
    assert sum(candidate_counts) < 40 * len(rows)


def test_below_threshold_candidates_are_pruned_before_fragment_join(spark, monkeypatch):
    rng = random.Random(3)
    candidate_counts = []
    original_links = jaccard_join._SimilarityJoin.links
    monkeypatch.setattr(
        jaccard_join._SimilarityJoin,
        "links",
        lambda join, df: candidate_counts.append(df.count())
        or original_links(join, df),
    )
    passages = [random_text(rng, 40) for _ in range(12)]
    rows = list(enumerate(map(" ".join, combinations(passages, 4))))
    components_df = similar_components(documents(spark, rows))
    assert_rows_equal(
        components_df.select("doc_id", "component_id"),
        [(doc_id, doc_id) for doc_id, _ in rows],
    )
    assert candidate_counts[-1] < len(rows)


def test_each_step_joins_only_required_segments(spark, monkeypatch):
    rng = random.Random(4)
    node_counts = []
    original_links = jaccard_join._SimilarityJoin.links

    def links_spy(join, candidates_df):
        node_counts.append(join.segments.select("node").distinct().count())
        return original_links(join, candidates_df)

    monkeypatch.setattr(jaccard_join._SimilarityJoin, "links", links_spy)
    duplicate, pair_base, triple_base = (random_text(rng, 100) for _ in range(3))
    texts = [
        duplicate,
        duplicate,
        f"{pair_base} a",
        f"{pair_base} b",
        f"{triple_base} a",
        f"{triple_base} b",
        f"{triple_base} c",
    ]
    rows = [*enumerate(texts), (None, texts[-1]), *EDGE_CASE_ROWS]
    groups = brute_force_groups(rows, 5, Fraction("0.8"))
    expected = [(row[0], smallest_id(rows, group)) for row, group in zip(rows, groups)]
    assert_rows_equal(
        similar_components(documents(spark, rows), 5, 0.8).select(
            "doc_id", "component_id"
        ),
        expected,
    )
    assert node_counts == [5, 3]


def test_both_join_sides_reuse_segment_shuffle(spark, as_if_large, rows):
    join = jaccard_join._SimilarityJoin.prepare(
        jaccard_join._profiles(documents(spark, rows), 5, 0.8), 0.8, 3
    )
    pairs_df = join.links(join.hub_meetings())
    assert pairs_df.collect()
    final_plan = get_executed_plan(pairs_df).partition("== Initial Plan ==")[0]
    assert len(re.findall(r"FileScan parquet \[[^]]*ranks#", final_plan)) == 1


def test_partition_count_scales_with_prefix_entries(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "ENTRIES_PER_TASK", 30)
    sets_df = spark.range(10).selectExpr(
        "id node", "100L n_shingles", "sequence(1L, 100L) shared", "0 sketch"
    )
    postings_df = jaccard_join._build_postings(
        jaccard_join._build_prefixes(sets_df, 0.8), 0.8
    )
    assert re.search(
        r"hashpartitioning\(node#\d+L, 7\)", get_executed_plan(postings_df)
    )
    assert collect_sorted_rows(postings_df.select("node", "shingle")) == [
        (node, 1) for node in range(10)
    ]


def find_hash_collision():
    words_by_hash = {}
    for word in map(str, range(1_000_000)):
        if (
            existing_word := words_by_hash.setdefault(
                (xxh3_64_intdigest(word.encode()) >> 1) % 2**32, word
            )
        ) != word:
            return existing_word, word


def test_shingles_are_counted_by_truncated_hash_and_compared_by_full_hash(
    spark, settings
):
    settings({"spark.sql.shuffle.partitions": "1"})
    rows = [*enumerate(find_hash_collision()), *EDGE_CASE_ROWS]
    docs = documents(spark, rows)
    groups = brute_force_groups(rows, 5, Fraction("0.8"))
    profiles = (
        jaccard_join._profiles(docs, 5, 0.8).filter("key.doc_id in (0, 1)").collect()
    )
    assert [len(profile.shared) for profile in profiles] == [1, 1]
    expected = [(row[0], smallest_id(rows, group)) for row, group in zip(rows, groups)]
    assert_rows_equal(
        similar_components(docs, 5, 0.8).select("doc_id", "component_id"), expected
    )


def test_join_rejects_approximate_counts_from_another_corpus(spark):
    corpus, other_corpus = (
        Corpus.from_documents(documents(spark, EDGE_CASE_ROWS)) for _ in range(2)
    )
    with pytest.raises(ValueError, match="exact"):
        corpus.join(other_corpus.count(2, exact=False))


def test_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []
