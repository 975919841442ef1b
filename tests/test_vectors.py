"""Tests for nearest-neighbour search against brute force, and for tag embeddings against known topics."""

import itertools
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.helpers import at, create_df, get_executed_plan, collect_sorted_rows, run_sql
from threadmill.jobs import vectors as jobs
from threadmill.jobs.parsing_sql import ALL_POST_LINES, build_valid_records_sql
from threadmill.jobs.tags_sql import build_tag_list_sql
from threadmill.models import tag_vectors
from threadmill.models.tag_vectors import SkipGram
from threadmill.operators import neighbours
from threadmill.operators.neighbours import (
    find_approximate_neighbours,
    find_exact_neighbours,
)
from threadmill.schema import TAGGED_POSTS
from threadmill.sources.workspace import materialize

VECTORS_DDL = "id bigint, vector array<float>"
INVALID_VECTORS = [
    (-1, None),
    (-2, [0.0] * 8),
    (-3, [float("nan")] * 8),
    (-4, [None] + [1.0] * 7),
    (-5, []),
]


def check_and_compute_recall(results, vectors, k):
    """Validate the ranks and similarities of the search results, and return recall against brute force."""
    by_query = defaultdict(list)
    for query, neighbour, similarity, rank in results:
        by_query[query].append((rank, -similarity, neighbour))
    hits = expected = 0
    for dim in {len(vector) for vector in vectors.values()}:
        ids = [key for key, vector in vectors.items() if len(vector) == dim]
        unit_vectors = np.array(
            [vectors[key] / np.linalg.norm(vectors[key]) for key in ids]
        )
        for query, row in zip(ids, unit_vectors @ unit_vectors.T):
            ground_truth = {
                other: cosine
                for other, cosine in zip(ids, row.tolist())
                if other != query
            }
            ranked = sorted(by_query.pop(query, []))
            assert [rank for rank, _, _ in ranked] == list(
                range(1, min(k, len(ground_truth)) + 1)
            )
            assert [entry[1:] for entry in ranked] == sorted(
                {entry[1:] for entry in ranked}
            )
            assert all(
                abs(ground_truth[neighbour] + neg_similarity) < 1e-5
                for _, neg_similarity, neighbour in ranked
            )
            kth_similarity = min(sorted(ground_truth.values())[-k:], default=0)
            hits += sum(
                ground_truth[neighbour] >= kth_similarity - 1e-6
                for _, _, neighbour in ranked
            )
            expected += len(ranked)
    assert not by_query
    return hits / expected


def test_exact_search_handles_shards_mixed_dimensions_and_duplicates(spark):
    rng = np.random.default_rng(1)
    vectors = [
        *rng.normal(size=(400, 8)),
        *[np.ones(8)] * 40,
        *rng.normal(size=(3, 5)),
        np.ones(2),
    ]
    df = create_df(
        spark,
        VECTORS_DDL,
        [(key, vector.tolist()) for key, vector in enumerate(vectors)]
        + INVALID_VECTORS,
    )
    assert (
        check_and_compute_recall(
            find_exact_neighbours(df, 5, shard_rows=100).collect(),
            dict(enumerate(vectors)),
            5,
        )
        == 1
    )


@pytest.mark.parametrize("spread", [0.2, 50.0], ids=["clustered", "shapeless"])
def test_approximate_search_meets_target_recall_with_many_duplicates(spark, spread):
    rng = np.random.default_rng(2)
    points = rng.normal(size=(20, 8))[
        rng.integers(20, size=1_000)
    ] + spread * rng.normal(size=(1_000, 8))
    vectors = [*points, *[points[0]] * 500, *rng.normal(size=(4, 3))]
    df = create_df(
        spark,
        VECTORS_DDL,
        [(key, vector.tolist()) for key, vector in enumerate(vectors)]
        + INVALID_VECTORS,
    )
    results = find_approximate_neighbours(df, 10, recall=0.9, shard_rows=300).collect()
    assert check_and_compute_recall(results, dict(enumerate(vectors)), 10) >= 0.87


def test_equal_vectors_rank_by_id(spark):
    vector = np.random.default_rng(4).normal(size=50).tolist()
    df = create_df(
        spark,
        "id string, vector array<double>",
        [(f"t{n:03d}", vector) for n in reversed(range(100))],
    )
    result_df = (
        find_exact_neighbours(df, 25)
        .filter("id = 't050'")
        .select("rank", "neighbor_id")
    )
    assert collect_sorted_rows(result_df) == [(n + 1, f"t{n:03d}") for n in range(25)]


def test_approximate_search_scales_subquadratically(spark, monkeypatch):
    pair_counts = Counter()
    search = neighbours._search
    expand_neighbours = neighbours._introductions

    def search_spy(probes_df, members_df, *args):
        pair_counts[size] += (
            probes_df.select("shard").join(members_df.select("shard"), "shard").count()
        )
        return search(probes_df, members_df, *args)

    def expansion_spy(graph, vectors, num_rows, k):
        pair_counts[size] += num_rows * (2 * k + 1) ** 2
        return expand_neighbours(graph, vectors, num_rows, k)

    monkeypatch.setattr(neighbours, "_search", search_spy)
    monkeypatch.setattr(neighbours, "_introductions", expansion_spy)
    for size in (2_000, 8_000):
        points = np.random.default_rng(5).normal(size=(size, 16))
        find_approximate_neighbours(
            create_df(spark, VECTORS_DDL, enumerate(points.tolist())), 10
        )
    assert pair_counts[8_000] < 8 * pair_counts[2_000]


def test_unclustered_vectors_meet_target_recall_with_few_shuffles(spark, monkeypatch):
    search = neighbours._search
    expand_neighbours = neighbours._introductions
    select_top_k = neighbours._best
    replica_counts, passes = [], []

    def search_spy(probes_df, *args):
        replica_counts.append(probes_df.count())
        return search(probes_df, *args)

    def expansion_spy(graph, vectors, num_rows, k):
        replica_counts.append(num_rows * (2 * k + 1))
        return expand_neighbours(graph, vectors, num_rows, k)

    monkeypatch.setattr(neighbours, "_search", search_spy)
    monkeypatch.setattr(neighbours, "_introductions", expansion_spy)
    monkeypatch.setattr(
        neighbours, "_best", lambda pairs, k: passes.append(k) or select_top_k(pairs, k)
    )
    points = np.random.default_rng(6).normal(size=(2_500, 128))
    results = find_approximate_neighbours(
        create_df(spark, VECTORS_DDL, enumerate(points.tolist())), 10
    ).collect()
    assert sum(replica_counts) < 10 * len(points) and len(passes) <= 3
    assert check_and_compute_recall(results, dict(enumerate(points)), 10) >= 0.9


def test_ivf_scan_matches_search_without_replicating_queries(spark):
    rng = np.random.default_rng(7)
    points = rng.normal(size=(500, 8))
    vectors = [*points, *[points[0]] * 60, *(points[1] * 2.0**n for n in range(60))]
    rows = [(f"v{key:03d}", vector.tolist()) for key, vector in enumerate(vectors)]
    df = create_df(spark, "id string, vector array<double>", rows)
    index = neighbours._IvfIndex.build(df, len(rows), 8, 5, shard_rows=50)
    graph_df = materialize(neighbours._best(index.search(df, 1), 5))
    scan_df = index.scan(
        df.join(neighbours._min_similarities(graph_df), "id"), len(rows), 3
    )
    plan = get_executed_plan(scan_df)
    assert (
        "Generate" not in plan
        and "BroadcastNestedLoopJoin" not in plan
        and plan.count("WindowGroupLimit") == 2
    )
    expected = collect_sorted_rows(neighbours._best(index.search(df, 3), 5))
    assert (
        collect_sorted_rows(neighbours._best(graph_df.drop("rank").union(scan_df), 5))
        == expected
    )


def test_approximate_search_recall_on_sample_embeddings(spark, large_sample_dir):
    vectors = {
        key: np.array(v)
        for key, v in run_sql(
            large_sample_dir, "SELECT vec_id, embedding FROM embeddings"
        )[1]
    }
    assert (
        check_and_compute_recall(
            jobs.approx_nearest_vectors(spark, large_sample_dir).collect(), vectors, 25
        )
        >= 0.87
    )


@pytest.fixture(scope="module")
def sentences():
    """Return tag lists for three topics, plus edge cases. Tags in the same topic share a first letter."""
    rng = random.Random(3)
    tags = [
        [f"{topic}{n}" for n in rng.choices(range(6), [9, 8, 7, 6, 2, 1], k=3)]
        for topic in "abC" * 700
    ]
    return [*tags, [], ["rare", "a0"], *[["loner"]] * 5]


def create_sentence_df(spark, sentences):
    rows = [
        (tags, at("2021-12-31T23:59:59") if n >= 300 else at("2022-01-01"))
        for n, tags in enumerate(sentences)
    ]
    return create_df(spark, "tags array<string>, created_at timestamp_ntz", rows)


def test_oversized_vocabulary_raises_instead_of_truncating(spark, sentences):
    with pytest.raises(ValueError, match="19 tags of 20 dimensions"):
        tag_vectors.learn_tag_vectors(
            create_sentence_df(spark, sentences), SkipGram(20, max_model_values=20 * 18)
        )


def test_training_parameters_are_independent_of_data_size(
    spark, sentences, monkeypatch
):
    calls, word2vec = [], tag_vectors.Word2Vec
    monkeypatch.setattr(
        tag_vectors,
        "Word2Vec",
        lambda **kwargs: calls.append(kwargs) or word2vec(**kwargs),
    )
    for corpus in (sentences[:60], sentences * 10):
        tag_vectors.learn_tag_vectors(create_sentence_df(spark, corpus), SkipGram(4))
    assert calls[0] == calls[1] and (
        calls[0]["maxIter"],
        calls[0]["numPartitions"],
        calls[0]["minCount"],
    ) == (5, 4, 5)


def test_tags_in_same_topic_are_nearest_neighbours(spark, sentences):
    embeddings_df = tag_vectors.learn_tag_vectors(
        create_sentence_df(spark, sentences), SkipGram(20)
    )
    rows = embeddings_df.collect()
    counts = Counter(tag for tags in sentences for tag in tags)
    assert {row.tag: row.occurrences for row in rows} == {
        tag: n for tag, n in counts.items() if n >= 5
    }
    assert all(
        len(row.vector) == 20 and any(row.vector) and np.isfinite(row.vector).all()
        for row in rows
    )
    related = tag_vectors.all_related_tags(embeddings_df, 3).collect()
    assert len(related) == 3 * len(rows)
    assert all(
        row.tag[0] == row.related_tag[0] for row in related if row.tag != "loner"
    )
    assert {
        row.tag[0] for row in tag_vectors.related_tags(embeddings_df, "C1", 3).collect()
    } == {"C"}
    assert tag_vectors.related_tags(embeddings_df, "rare").collect() == []


def test_evaluation_counts_each_held_out_ordered_pair_once_per_sentence(
    spark, sentences
):
    (result,) = tag_vectors.evaluate_tag_vectors(
        create_sentence_df(spark, sentences), "2022-01-01", [20], k=5
    ).collect()
    assert result[:3] == (
        20,
        19,
        sum(len(set(tags)) * (len(set(tags)) - 1) for tags in sentences[:300]),
    )
    assert result.hit_rate > 0.9


def test_related_tags_in_sample_cooccur_more_often_than_chance(spark, large_sample_dir):
    sql = f"SELECT {build_tag_list_sql('tags_raw')} FROM {build_valid_records_sql(ALL_POST_LINES, TAGGED_POSTS)}"
    posts = [set(tags) for (tags,) in run_sql(large_sample_dir, sql)[1]]
    tag_counts = Counter(tag for tags in posts for tag in tags)
    cooccurrences = Counter(tag for tags in posts if "ggplot2" in tags for tag in tags)
    related = jobs.related_tags(spark, large_sample_dir).collect()
    assert [row.rank for row in related] == list(range(1, 26)) and "ggplot2" not in {
        row.tag for row in related
    }
    assert (
        sum(
            cooccurrences[row.tag] * len(posts)
            > tag_counts[row.tag] * tag_counts["ggplot2"]
            for row in related
        )
        >= 15
    )


def test_cooccurring_tags_have_higher_cosine_similarity(spark, large_sample_dir):
    sql = (
        f"SELECT {build_tag_list_sql('tags_raw')} FROM posts WHERE tags_raw IS NOT NULL"
    )
    posts = [set(tags) for (tags,) in run_sql(large_sample_dir, sql)[1]]
    tag_counts = Counter(tag for tags in posts for tag in tags)
    cooccurrences = Counter(
        pair for tags in posts for pair in itertools.permutations(tags, 2)
    )
    embeddings = jobs.tag_embeddings(spark, large_sample_dir).collect()
    unit_vectors = {
        row.tag: row.vector / np.linalg.norm(row.vector) for row in embeddings
    }
    cosines = defaultdict(list)
    for (a, count_a), (b, count_b) in itertools.combinations(
        tag_counts.most_common(100), 2
    ):
        cosines[cooccurrences[a, b] * len(posts) > count_a * count_b].append(
            unit_vectors[a] @ unit_vectors[b]
        )
    assert np.mean(cosines[True]) > np.mean(cosines[False]) + 0.2


def test_stored_lookup_table_lists_nearest_stored_vectors(spark, sample_dir, tmp_path):
    jobs.tag_embeddings(spark, sample_dir, str(tmp_path / "vectors"))
    jobs.all_related_tags(
        spark,
        sample_dir,
        str(tmp_path / "related"),
        vectors_dir=str(tmp_path / "vectors"),
    )
    vectors = {
        row.tag: np.array(row.vector)
        for row in spark.read.parquet(str(tmp_path / "vectors")).collect()
    }
    related_df = spark.read.parquet(str(tmp_path / "related")).select(
        "tag", "related_tag", "similarity", "rank"
    )
    assert check_and_compute_recall(related_df.collect(), vectors, 25) == 1
