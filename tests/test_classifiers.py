"""Tests for the ML models: held-out performance on the sample site and exact properties on small inputs."""

import itertools
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import greatest, lit, spark_partition_id

from tests.helpers import (
    create_df,
    pairwise_auc,
    reference_split_tags,
    reference_tokenize,
    collect_sorted_rows,
    run_sql,
)
from threadmill.jobs import classifiers as jobs
from threadmill.jobs import cohorts_sql, text
from threadmill.jobs.parsing_sql import build_valid_records_sql
from threadmill.models.evaluation import (
    calibration,
    evaluate,
    sort_by_post_id,
    threshold_sweep,
)
from threadmill.models.labels import TrainingSet
from threadmill.models.linear import INTERCEPT_TERM, LinearClassifier
from threadmill.models.logistic import GRID, LogisticClassifier, Setting, cross_validate
from threadmill.models.saving import load_classifier, save_classifier
from threadmill.models.suggestions import TagSuggester
from threadmill.schema import SCORABLE_POSTS, TRAINING_POSTS


def query_questions(data_dir, archive, profile=TRAINING_POSTS):
    return run_sql(
        data_dir,
        f"SELECT * EXCLUDE post_type_id FROM {build_valid_records_sql(archive, profile)} WHERE post_type_id = 1",
    )[1]


def create_question_df(spark, bodies_and_tags):
    rows = [(post_id, 1, *question) for post_id, question in enumerate(bodies_and_tags)]
    return create_df(spark, TRAINING_POSTS.table.ddl, rows)


@pytest.fixture(scope="module")
def commonest_tags(sample_dir):
    counts = Counter(
        tag
        for _, _, tags in query_questions(sample_dir, "train_lines")
        for tag in reference_split_tags(tags.lower())
    )
    return sorted(counts, key=lambda tag: (-counts[tag], tag))


@pytest.fixture(scope="module")
def true_tags(sample_dir):
    return {
        post_id: set(reference_split_tags(tags.lower()))
        for post_id, _, tags in query_questions(sample_dir, "test_lines")
    }


@pytest.mark.parametrize(
    ("model", "least_auc"), [("logistic", 0.7), ("tuned", 0.7), ("tfidf", 0.8)]
)
def test_predictions_are_sorted_and_meet_minimum_auc(
    spark, sample_dir, commonest_tags, true_tags, model, least_auc
):
    rows = jobs.predict_top_tag(spark, sample_dir, model).collect()
    questions = query_questions(sample_dir, "test_lines", SCORABLE_POSTS)
    assert [row.post_id for row in rows] == sorted(post_id for post_id, _ in questions)
    assert all(row.prediction == (row[1] > 0.5) for row in rows)
    top_tags = set(commonest_tags[:10])
    assert (
        pairwise_auc(
            (bool(true_tags[row[0]] & top_tags), row[1])
            for row in rows
            if row[0] in true_tags
        )
        >= least_auc
    )


def test_saved_model_generalizes_to_another_site(
    spark, sample_dir, commonest_tags, tmp_path
):
    scores = jobs.score_questions(spark, sample_dir, str(tmp_path)).collect()
    assert (
        load_classifier(spark, str(tmp_path / "model")).top_tags == commonest_tags[:10]
    )
    assert [(len(scores),)] == run_sql(
        sample_dir, "SELECT count(body) FROM posts WHERE post_type_id = 1"
    )[1]
    assert pairwise_auc((row.label, row.probability) for row in scores) >= 0.7


def test_model_comparison_is_consistent(spark, sample_dir):
    rows = jobs.compare_top_tag_models(spark, sample_dir).collect()
    assert sorted(row.model for row in rows) == ["logistic", "tfidf", "tuned"]
    for row in rows:
        size = row.positives + row.negatives
        assert size == len(query_questions(sample_dir, "test_lines"))
        assert row.accuracy == pytest.approx(
            (row.true_positives + row.negatives - row.false_positives) / size
        )
        assert row.auc >= 0.7


def test_cross_validation_selects_highest_auc(spark, sample_dir):
    rows = jobs.cross_validate_grid(spark, sample_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(GRID)
    assert {row.questions for row in rows} == {
        len(query_questions(sample_dir, "train_lines"))
    }
    (best,) = [row for row in rows if row.is_best]
    assert best.mean_auc == max(row.mean_auc for row in rows) >= 0.7


def test_cross_validation_does_not_leak_duplicates_across_folds(spark):
    rng = random.Random(1)
    posts = create_question_df(
        spark, [(f"word{n}", rng.choice(["<a>", ""])) for n in range(300)]
    )
    training = TrainingSet.from_posts(posts.union(posts))
    params = Setting(20_000, 0.01)
    assert (
        evaluate({"fit": LogisticClassifier.fit(training, params)}, training.questions)
        .first()
        .auc
        > 0.99
    )
    assert cross_validate(
        training, [params], folds=3
    ).first().mean_auc == pytest.approx(0.5, abs=0.05)


@pytest.mark.parametrize(
    ("size", "different_words"), [(400, 60), (60, 300), (90, 20_000)]
)
def test_linear_model_reaches_the_least_squares_optimum(spark, size, different_words):
    rng = random.Random(2)
    bodies = [
        " ".join(f"W{rng.randrange(different_words)}" for _ in range(rng.randrange(60)))
        for _ in range(size)
    ]
    bodies += ["", "<p>x</p>", bodies[0], "twin_a twin_b", "twin_a twin_b"]
    labels = np.array([rng.random() < 0.4 for _ in bodies], dtype=float)
    posts = create_question_df(
        spark, [(body, "<a>" * int(label)) for body, label in zip(bodies, labels)]
    )
    classifier = LinearClassifier.fit(TrainingSet.from_posts(posts))
    weights = {row.term: row for row in classifier.term_weights(spark).collect()}

    n = len(bodies)
    term_freqs = [Counter(reference_tokenize(body, 2)) for body in bodies]
    doc_freqs = {
        term: df
        for term, df in Counter(term for tf in term_freqs for term in tf).items()
        if n <= 100 * df <= 98 * n
    }
    assert {term: row.doc_freq for term, row in weights.items()} == doc_freqs | {
        INTERCEPT_TERM: n
    }
    tfidf = np.array(
        [
            [
                tf[term] * (math.log((1 + n) / (1 + df)) + 1)
                for term, df in doc_freqs.items()
            ]
            for tf in term_freqs
        ]
    )
    features = np.column_stack(
        [tfidf / np.linalg.norm(tfidf, axis=1, keepdims=True).clip(1e-12), np.ones(n)]
    )
    scores = features @ [
        weights[term].coefficient for term in (*doc_freqs, INTERCEPT_TERM)
    ]
    optimal_scores = features @ np.linalg.lstsq(features, labels)[0]
    assert (
        np.mean((scores - labels) ** 2)
        <= np.mean((optimal_scores - labels) ** 2) + 1e-4
    )
    scored = classifier.score(posts).orderBy("post_id").collect()
    assert [row.score for row in scored] == pytest.approx(scores, abs=1e-6)


def test_linear_fit_raises_on_non_convergence(spark, sample_dir):
    with pytest.raises(RuntimeError, match="did not converge in 2 iterations"):
        LinearClassifier.fit(jobs.training_set(spark, sample_dir), max_iterations=2)


def test_experiments_use_their_own_settings(spark, sample_dir, commonest_tags):
    rows = sorted(jobs.run_top_tag_experiments(spark, sample_dir).collect())
    custom = [("custom", 5, 3, 500, 0.05), ("custom", 5, 3, 4_000, 0.05)]
    assert [row[:5] for row in rows] == custom + [
        ("default", 10, 5, *params) for params in sorted(GRID)
    ]
    splits = [
        query_questions(sample_dir, archive)
        for archive in ("train_lines", "test_lines")
    ]
    for experiment_rows in (rows[:2], rows[2:]):
        (best,) = [
            row for row in experiment_rows if row.is_best or row.test_auc is not None
        ]
        top_tags = set(commonest_tags[: best.top_k])
        positives = [
            sum(
                not top_tags.isdisjoint(reference_split_tags(tags.lower()))
                for *_, tags in split
            )
            for split in splits
        ]
        assert best[5:8] == (len(splits[0]), *positives)
        assert (
            best.mean_auc == max(row.mean_auc for row in experiment_rows) >= 0.7
            and best.test_auc >= 0.7
        )


def test_topics_cluster_questions_with_shared_tags(spark, large_sample_dir):
    sql = "SELECT post_id, body, coalesce(lower(tags_raw), '') FROM posts WHERE post_type_id = 1 AND body IS NOT NULL"
    questions = {
        post_id: (reference_tokenize(body, 2), tags)
        for post_id, body, tags in run_sql(large_sample_dir, sql)[1]
    }
    doc_freqs = Counter(term for terms, _ in questions.values() for term in set(terms))
    vocabulary = {
        term
        for term, count in doc_freqs.items()
        if len(questions) <= 100 * count <= 98 * len(questions)
    }
    rows = text.question_topics(spark, large_sample_dir).collect()
    topics = defaultdict(list)
    for row in rows:
        assert row.term_count == sum(
            term in vocabulary for term in questions[row.post_id][0]
        )
        assert (row.topic is None) == (row.topic_terms is None) == (row.term_count == 0)
        topics[row.topic, row.topic_terms].append(row.post_id)
    topics.pop((None, None))
    assert (
        len(rows) == len(questions)
        and len(topics) <= 20
        and max(map(len, topics.values())) <= 0.4 * len(rows)
    )
    for (_, topic_terms), members in topics.items():
        topic_doc_freqs = Counter(
            term
            for post_id in members
            for term in vocabulary.intersection(questions[post_id][0])
        )
        ranked = sorted(
            (-count / (len(members) + doc_freqs[term] - count), term)
            for term, count in topic_doc_freqs.items()
        )
        assert topic_terms == ",".join(term for _, term in ranked[:10])

    def compute_tag_overlap_rate(groups):
        tag_sets = (
            [
                set(reference_split_tags(questions[post_id][1]))
                for post_id in group[::10]
            ]
            for group in groups
        )
        return np.mean(
            [
                bool(left & right)
                for sets in tag_sets
                for left, right in itertools.combinations(sets, 2)
            ]
        )

    assert compute_tag_overlap_rate(topics.values()) >= 2.5 * compute_tag_overlap_rate(
        [list(questions)]
    )


@pytest.mark.parametrize(
    "fit", [LogisticClassifier.fit, LinearClassifier.fit], ids=["logistic", "linear"]
)
@pytest.mark.parametrize(("tags", "prediction"), [("<a>", 1), ("", 0)])
def test_training_on_one_class_predicts_that_class(spark, fit, tags, prediction):
    posts = create_question_df(spark, [("lo vo", tags), ("ka", tags), ("", tags)])
    assert {
        row.prediction
        for row in fit(TrainingSet.from_posts(posts)).score(posts).collect()
    } == {prediction}


@pytest.mark.parametrize(
    "fit", [LogisticClassifier.fit, LinearClassifier.fit], ids=["logistic", "linear"]
)
def test_save_load_round_trip_preserves_scores(spark, fit, tmp_path):
    posts = create_question_df(
        spark, [("lo vo Élvu", "<é>"), ("ka lo", ""), ("ka ka vo", ""), ("", "<é>")]
    )
    classifier = fit(TrainingSet.from_posts(posts))
    path = str(tmp_path / "model")
    with pytest.raises(FileNotFoundError):
        load_classifier(spark, path)
    save_classifier(spark, classifier, path)
    with pytest.raises(FileExistsError):
        save_classifier(spark, classifier, path)
    loaded = load_classifier(spark, path)
    assert loaded.top_tags == ["é"] and collect_sorted_rows(
        loaded.score(posts)
    ) == collect_sorted_rows(classifier.score(posts))


def test_sort_spreads_skewed_post_id_across_partitions(spark, as_if_large):
    sorted_df = sort_by_post_id(
        spark.range(8_000).select(greatest("id", lit(6_000)).alias("post_id"))
    )
    rows = sorted_df.select("post_id", spark_partition_id().alias("task")).collect()
    assert [row.post_id for row in rows] == [max(i, 6_000) for i in range(8_000)]
    assert max(Counter(row.task for row in rows).values()) < 2_000


def test_score_equal_to_threshold_predicts_negative(spark):
    scored = create_df(
        spark, "score double, label int", [(0.5, 1), (0.51, 1), (0.6, 0), (0.1, 0)]
    )
    assert collect_sorted_rows(threshold_sweep(scored, [0.5, 0.9])) == [
        (0.5, 2, 1, 0.5, 0.5),
        (0.9, 0, 0, None, 0.0),
    ]


def test_calibration_bins_are_left_closed_and_last_bin_includes_upper_bound(spark):
    scored = create_df(
        spark,
        "probability double, label int",
        [(0.0, 0), (0.2, 1), (0.25, 0), (0.75, 0), (1.0, 1)],
    )
    assert collect_sorted_rows(calibration(scored, 4)) == [
        (0.0, 2, 0.1, 0.5),
        (0.25, 1, 0.25, 0.0),
        (0.75, 2, 0.875, 0.5),
    ]


def test_calibration_covers_every_held_out_question(spark, sample_dir):
    bins = sorted(jobs.top_tag_calibration(spark, sample_dir).collect())
    assert sum(row.questions for row in bins) == len(
        query_questions(sample_dir, "test_lines")
    )
    assert bins[0].observed_rate < 0.3 and bins[-1].observed_rate > 0.7


def test_suggestions_beat_most_frequent_tags_baseline(
    spark, sample_dir, commonest_tags, true_tags
):
    suggested = defaultdict(set)
    for row in jobs.suggest_question_tags(spark, sample_dir).collect():
        suggested[row.post_id].add(row.tag)
    assert set(suggested) == {
        row[0] for row in query_questions(sample_dir, "test_lines", SCORABLE_POSTS)
    }
    assert all(
        len(tags) == 3 and tags <= set(commonest_tags[:100])
        for tags in suggested.values()
    )
    hit_rate = np.mean(
        [bool(tags & suggested[post_id]) for post_id, tags in true_tags.items()]
    )
    assert (
        hit_rate
        >= np.mean(
            [bool(tags & set(commonest_tags[:3])) for tags in true_tags.values()]
        )
        + 0.4
    )


def test_suggestions_handle_edge_case_posts(spark):
    suggester = TagSuggester.fit(
        create_question_df(
            spark, [("the plot", "<Plots>")] * 10 + [("the table", "<sql>")] * 90
        )
    )
    posts = create_df(
        spark,
        SCORABLE_POSTS.table.ddl,
        [(1, 1, ""), (2, 1, "a table"), (2, 1, "my plot"), (3, 2, "plot")],
    )
    suggestions = suggester.suggest(posts).select("post_id", "rank", "tag")
    assert collect_sorted_rows(suggestions) == [
        (1, 1, "sql"),
        (1, 2, "plots"),
        (2, 1, "plots"),
        (2, 2, "sql"),
    ]


def test_first_questions_predict_veterans_on_temporal_holdout(spark, large_sample_dir):
    rows = jobs.predict_veteran(spark, large_sample_dir).collect()
    holdout_users_sql = f"""
        SELECT user_id, min(post_id), is_veteran FROM ({cohorts_sql.JOIN_COHORT_FIRST_QUESTION})
        JOIN site_users USING (user_id) WHERE created_at >= '2021-07-01' GROUP BY 1, 3 ORDER BY 1"""
    assert (
        sorted(row[:3] for row in rows)
        == run_sql(large_sample_dir, holdout_users_sql)[1]
    )
    assert pairwise_auc((row.is_veteran, row.probability) for row in rows) >= 0.57
