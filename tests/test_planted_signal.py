"""Tests for the ML jobs on a small synthetic site with a known signal.

All data, including the malformed XML, is synthetic. Question bodies contain tokens that predict their tag,
ten of the thirty tags are common, and users are retained if their first question has a high score.
"""

import random
from datetime import timedelta

import pytest

from tests.helpers import (
    assert_rows_equal,
    at,
    create_df,
    create_lines_df,
    pairwise_auc,
    xml_row,
)
from threadmill.jobs import classifiers, vectors
from threadmill.schema import POSTS, USERS

COMMON, RARE = range(10), range(10, 30)
EDGE_CASE_LINES = [
    "<posts>",
    '<row Id="1" PostTypeId="1" Tags="&lt;t20&gt;" Body="cut',
    xml_row(Id="one", PostTypeId=1, Body="hint0", Tags="<t20>"),
    xml_row(Id=2, PostTypeId=2, Body="hint0", Tags="<t20>"),
    xml_row(Id=3, PostTypeId=1, Tags="<t20>"),
] * 30


def make_synthetic_questions(first_id, topics):
    """Return (id, body, tags, label) tuples, including one duplicate and two questions with no tokens."""
    rng = random.Random(first_id)
    questions = []
    for post_id, topic in enumerate(topics, first_id):
        filler = " ".join(rng.choices(["lo", "vo", "Élvu", "ka,"], k=3))
        body = f"<p> {filler} Hint{topic} clue{topic}\n </p>"
        questions.append(
            (post_id, body, f"<{rng.choice('tT')}{topic}>", int(topic in COMMON))
        )
    return [
        *questions,
        questions[0],
        (-first_id, "", "", 0),
        (first_id << 32, "<p>?</p>", "<t29>", 0),
    ]


TRAIN = make_synthetic_questions(100, [*COMMON] * 16 + [*RARE] * 8)
TEST = make_synthetic_questions(900, [*COMMON, *RARE] * 2)


def question_lines(questions):
    return [
        xml_row(Id=post_id, PostTypeId=1, Body=body, Tags=tags)
        for post_id, body, tags, _ in questions
    ] + EDGE_CASE_LINES


def tagged_lines():
    rng = random.Random(1)
    base_attrs = {"OwnerUserId": 1, "PostTypeId": 2, "CreationDate": at("2020-01-01")}
    tag_strings = [
        "".join(f"<{topic}{n}>" for n in rng.sample(range(5), 3))
        for topic in "aB" * 500
    ]
    invalid_line = xml_row(**base_attrs, Score="?", Tags="<a0><B0>")
    return (
        [xml_row(**base_attrs, Tags=tags) for tags in [*tag_strings, "", "<a0><once>"]]
        + [invalid_line] * 2_000
        + EDGE_CASE_LINES
    )


def make_users_and_posts():
    users = [{"user_id": -1}]
    posts = [{"post_id": -1, "post_type_id": 1, "owner_user_id": -1}]
    for user_id in range(80):
        joined_at = at("2021-07-01") + timedelta(days=user_id - 60)
        base_post = {
            "owner_user_id": user_id,
            "post_type_id": 1,
            "created_at": joined_at,
        }
        users.append({"user_id": user_id, "created_at": joined_at})
        posts.append(
            base_post
            | {"post_id": 3 * user_id, "score": [-2, 20, None, 9][user_id % 4]}
        )
        posts.append(base_post | {"post_id": 3 * user_id + 1, "score": 1_000})
        returned_at = joined_at + timedelta(days=151 - user_id % 2)
        posts.append(
            base_post
            | {"post_id": 3 * user_id + 2, "post_type_id": 2, "created_at": returned_at}
        )
    return users, posts


@pytest.fixture(scope="module")
def site(spark, tmp_path_factory):
    data_dir, (users, posts) = (
        tmp_path_factory.mktemp("planted"),
        make_users_and_posts(),
    )
    tables = {
        "train_lines": create_lines_df(spark, question_lines(TRAIN)),
        "test_lines": create_lines_df(spark, question_lines(TEST)),
        "post_lines": create_lines_df(spark, tagged_lines()),
        USERS.name: create_df(spark, USERS.ddl, users),
        POSTS.name: create_df(spark, POSTS.ddl, posts),
    }
    for name, df in tables.items():
        df.coalesce(1).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def with_labels(predictions):
    assert [row.post_id for row in predictions] == sorted(
        post_id for post_id, *_ in TEST
    )
    labels = {post_id: label for post_id, *_, label in TEST}
    return [(labels[row.post_id], row[1]) for row in predictions]


@pytest.mark.parametrize("model", ["logistic", "tuned", "tfidf"])
def test_classifies_held_out_questions(spark, site, model):
    labeled_scores = with_labels(
        classifiers.predict_top_tag(spark, site, model).collect()
    )
    assert pairwise_auc(labeled_scores) > 0.99
    assert sum(label != (score > 0.5) for label, score in labeled_scores) <= 2


@pytest.mark.parametrize("job", [classifiers.fit_logistic, classifiers.fit_linear])
def test_training_report_covers_exactly_the_valid_questions(spark, site, job):
    (report,) = job(spark, site).collect()
    assert (report.positives, report.negatives, report.true_positives) == (
        161,
        162,
        161,
    )
    assert report.false_positives <= 2 and report.auc == 1


def test_threshold_metrics_match_predictions(spark, site):
    labeled_scores = with_labels(classifiers.predict_top_tag(spark, site).collect())
    expected = []
    for tenths in range(1, 10):
        selected_labels = [
            label for label, score in labeled_scores if score > tenths / 10
        ]
        expected.append(
            (
                tenths / 10,
                len(selected_labels),
                sum(selected_labels),
                sum(selected_labels) / len(selected_labels),
                sum(selected_labels) / 21,
            )
        )
    assert_rows_equal(classifiers.threshold_predictions(spark, site), expected)


def test_best_parameters_have_highest_grid_search_auc(spark, site):
    auc_by_params = {
        row[:2]: row.mean_auc
        for row in classifiers.cross_validate_grid(spark, site).collect()
    }
    (best,) = classifiers.best_parameters(spark, site).collect()
    assert best.questions == len(TRAIN)
    assert (
        auc_by_params[best[:2]]
        == max(auc_by_params.values())
        == pytest.approx(best.mean_auc)
        and best.mean_auc > 0.99
    )


def test_related_tags_use_only_valid_records(spark, site):
    related = vectors.related_tags(spark, site, "a0").collect()
    assert [row.tag[0] for row in related] == [*"aaaaBBBBB"]


def test_predicts_veteran_status_of_later_users_from_first_question(spark, site):
    rows = sorted(classifiers.predict_veteran(spark, site).collect())
    assert [row[:3] for row in rows] == [
        (user_id, 3 * user_id, user_id % 2) for user_id in range(60, 80)
    ]
    assert all(row.is_veteran == (row.probability > 0.5) for row in rows)
