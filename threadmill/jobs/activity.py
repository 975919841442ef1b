"""Jobs that analyze votes, answers, comments, badges and threads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from threadmill.plans import activity, threads
from threadmill.schema import BADGES, COMMENTS, POSTS, USERS, VOTES
from threadmill.sources.tables import read_table, read_tables
from threadmill.sources.workspace import new_scratch_path, write_and_reload


def user_activity_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one row per user that aggregates their activity across all tables."""
    profiles = activity.build_user_profiles(
        *read_tables(spark, data_dir, USERS, POSTS, COMMENTS, VOTES, BADGES)
    )
    return write_and_reload(
        profiles, output_dir or new_scratch_path(spark, "user_profiles")
    )


def first_question_early_reception(
    spark: SparkSession, data_dir: str, days: int = 30
) -> DataFrame:
    """Compute engagement metrics for each user's first question as of `days` days after it was posted."""
    return activity.compute_early_engagement(
        *read_tables(spark, data_dir, POSTS, VOTES, COMMENTS), days
    )


def question_response_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time to first answer and to accepted answer for each question."""
    return activity.compute_response_times(read_table(spark, data_dir, POSTS))


def badge_posting_effect(
    spark: SparkSession, data_dir: str, days: int = 30
) -> DataFrame:
    """Count users' posts before and after they first earn each badge."""
    return activity.count_posts_around_badges(
        *read_tables(spark, data_dir, BADGES, POSTS), days
    )


def score_from_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each post's score and favorite count from votes, and compare them with the stored counters."""
    return activity.recompute_scores_from_votes(
        *read_tables(spark, data_dir, POSTS, VOTES)
    )


def post_score_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily running totals of each post's score and favorites."""
    return activity.build_score_timeline(read_table(spark, data_dir, VOTES))


def question_threads(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    page_size: int = threads.PAGE_SIZE,
) -> DataFrame:
    """Write each question with its answers and comments as a nested record, and summarize the output."""
    nested = threads.assemble_threads(
        *read_tables(spark, data_dir, POSTS, COMMENTS), page_size
    )
    return threads.summarize_threads(
        write_and_reload(nested, output_dir or new_scratch_path(spark, "threads"))
    )


def flatten_posts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write nested threads without comments, then reload and flatten them to one row per post in display order."""
    nested = threads.assemble_threads(
        read_table(spark, data_dir, POSTS), spark.createDataFrame([], COMMENTS.ddl)
    )
    return threads.flatten_posts(
        write_and_reload(
            nested.drop("comments"), output_dir or new_scratch_path(spark, "threads")
        )
    )
