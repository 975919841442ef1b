"""Jobs that analyze favorites, scores, reputation and time to first question."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from threadmill import schema
from threadmill.functions.times import Rounding, seconds_to_days
from threadmill.plans import engagement
from threadmill.plans.engagement import OverallMethod
from threadmill.plans.posts import get_first_question_times, questions
from threadmill.schema import POSTS, USERS
from threadmill.sources.lines import read_lines
from threadmill.sources.records import read_valid_questions, read_valid_records
from threadmill.sources.tables import (
    export_archives,
    read_dump_lines,
    read_table,
    read_tables,
)


def _read_post_and_user_lines(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        read_lines(spark, folder)
        for folder in export_archives(spark, data_dir, "post_lines", "user_lines")
    ]


def favorites_vs_score(spark: SparkSession, data_dir: str, k: int = 50) -> DataFrame:
    """Compute the mean score for each of the `k` lowest favorite counts, using the posts dump files."""
    posts_df = read_valid_records(
        read_dump_lines(spark, data_dir, "post_lines"), schema.FAVORITE_POSTS
    )
    return engagement.favorites_vs_score(posts_df, k)


def top_user_answer_share(
    spark: SparkSession,
    data_dir: str,
    k: int = 99,
    overall_method: OverallMethod = "mean",
) -> DataFrame:
    """Compute the answer share for the top `k` users by reputation and overall, using the dump files."""
    post_lines_df, user_lines_df = _read_post_and_user_lines(spark, data_dir)
    posts_df = read_valid_records(post_lines_df, schema.OWNED_POSTS)
    users_df = read_valid_records(user_lines_df, schema.RANKED_USERS)
    return engagement.top_user_answer_share(posts_df, users_df, k, overall_method)


def days_to_first_question(
    spark: SparkSession, data_dir: str, k: int = 100, rounding: Rounding = "floor"
) -> DataFrame:
    """Compute days from sign-up to first question for the top `k` askers by reputation, using the dump files."""
    post_lines_df, user_lines_df = _read_post_and_user_lines(spark, data_dir)
    questions_df = read_valid_questions(post_lines_df, schema.DATED_POSTS)
    return engagement.days_to_first_question(
        questions_df,
        read_valid_records(user_lines_df, schema.RANKED_DATED_USERS),
        k,
        rounding,
    )


def mean_score_by_favorites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the post count and mean score for each favorite count."""
    return engagement.compute_mean_score_by_favorites(
        read_table(spark, data_dir, POSTS)
    )


def lowest_favorite_counts(
    spark: SparkSession, data_dir: str, k: int = 50
) -> DataFrame:
    """Compute the mean score for each of the `k` lowest favorite counts, using the typed posts table."""
    return engagement.favorites_vs_score(read_table(spark, data_dir, POSTS), k)


def favorites_score_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between favorite count and score for each post type."""
    return engagement.correlate_favorites_with_score(read_table(spark, data_dir, POSTS))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each metric's ROC AUC for predicting whether a question is favorited."""
    return engagement.compute_favorite_predictor_auc(read_table(spark, data_dir, POSTS))


def filter_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the posts table to questions."""
    return questions(read_table(spark, data_dir, POSTS))


def top_users(spark: SparkSession, data_dir: str, k: int = 99) -> DataFrame:
    """Return the top `k` users by reputation."""
    return engagement.get_top_users(
        read_table(spark, data_dir, USERS).select("user_id", "reputation"), k
    )


def answer_fraction_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's question count, answer count and answer share."""
    return engagement.compute_answer_fractions(
        *read_tables(spark, data_dir, POSTS, USERS)
    )


def answer_fraction_overall(
    spark: SparkSession, data_dir: str, overall_method: OverallMethod = "mean"
) -> DataFrame:
    """Compute the answer share across all users."""
    return engagement.compute_overall_answer_fraction(
        answer_fraction_by_user(spark, data_dir), overall_method
    )


def append_overall_row(spark: SparkSession, data_dir: str, k: int = 99) -> DataFrame:
    """Compute the top users' answer shares from the typed tables and append the pooled share for all users."""
    return engagement.top_user_answer_share(
        *read_tables(spark, data_dir, POSTS, USERS), k, "pooled"
    )


def first_question_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the timestamp of each owner's first question."""
    return get_first_question_times(read_table(spark, data_dir, POSTS))


def join_first_question_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join first-question timestamps to users, adding reputation and sign-up time."""
    return engagement.get_askers(*read_tables(spark, data_dir, POSTS, USERS))


def first_question_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each asker's time from sign-up to first question."""
    return engagement.compute_first_question_latency(
        *read_tables(spark, data_dir, POSTS, USERS)
    ).drop("reputation")


def days_since_signup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each asker's days to first question under both rounding modes to show where they differ."""
    rounded_days = seconds_to_days(col("seconds"), "two_decimals").alias(
        "days_two_decimals"
    )
    return first_question_latency(spark, data_dir).select(
        "user_id", "days", rounded_days
    )


def reputation_band_behavior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize answer share and time to first question for all users, bucketed by order of magnitude of reputation."""
    return engagement.summarize_reputation_bands(
        *read_tables(spark, data_dir, POSTS, USERS)
    )


def reputation_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate reputation with question count, answer count, answer share and time to first question."""
    return engagement.compute_reputation_correlations(
        *read_tables(spark, data_dir, POSTS, USERS)
    )
