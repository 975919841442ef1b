"""Tests for column pruning, predicate pushdown and shuffle counts in physical plans."""

import re

import pytest

from tests.helpers import get_executed_plan
from threadmill.jobs import activity, cohorts, engagement, tags, text
from threadmill.operators.ordered import with_row_number


@pytest.fixture(autouse=True)
def unabridged_plans(settings, as_if_large):
    settings({"spark.sql.maxMetadataStringLength": "10000"})


@pytest.mark.parametrize(
    ("job", "columns", "pushed_filter"),
    [
        (
            engagement.mean_score_by_favorites,
            "favorite_count score",
            "IsNotNull(favorite_count)",
        ),
        (
            engagement.first_question_time,
            "created_at owner_user_id post_type_id",
            "EqualTo(post_type_id,1)",
        ),
        (
            cohorts.veteran_flag,
            "created_at owner_user_id post_type_id user_id",
            "IsNotNull(owner_user_id)",
        ),
        (
            activity.post_score_timeline,
            "created_at post_id vote_id vote_type_id",
            "In(vote_type_id",
        ),
        (tags.top_tags, "post_type_id tags_raw", "EqualTo(post_type_id,1)"),
        (text.tfidf_weights, "body post_id post_type_id", "EqualTo(post_type_id,1)"),
    ],
)
def test_scans_prune_columns_and_push_down_filters(
    spark, awkward_dir, job, columns, pushed_filter
):
    plan = get_executed_plan(job(spark, awkward_dir))
    read_schemas = ",".join(re.findall(r"ReadSchema: struct<(.*)>", plan))
    assert set(re.findall(r"(\w+):", read_schemas)) == set(columns.split())
    assert pushed_filter in plan


@pytest.mark.parametrize(
    "job",
    [
        text.clean_bodies,
        text.hashed_term_frequencies,
        text.tfidf_weights,
        text.similar_questions,
    ],
)
def test_text_jobs_tokenize_once_without_shuffling(spark, awkward_dir, job):
    plan = get_executed_plan(job(spark, awkward_dir))
    assert plan.count("regexp_extract_all") == 1 and "Exchange" not in plan


@pytest.mark.parametrize(
    ("job", "shuffles"),
    [
        (cohorts.join_cohort_first_question, 5),
        (cohorts.veteran_rate_by_first_tag, 7),
        (cohorts.veteran_rate_by_first_response, 7),
    ],
)
def test_first_questions_and_cohorts_share_one_aggregation(
    spark, awkward_dir, job, shuffles
):
    plan = get_executed_plan(job(spark, awkward_dir))
    assert (plan.count("/posts.parquet"), plan.count("Exchange")) == (2, shuffles)


def test_with_row_number_shuffles_rows_once(spark):
    plan = get_executed_plan(with_row_number(spark.range(1_000), [], ["id"], "place"))
    main_plan, broadcast_plan = plan.split("BroadcastExchange")
    assert main_plan.count("Exchange") == 1 and "partial_sum" in broadcast_plan
