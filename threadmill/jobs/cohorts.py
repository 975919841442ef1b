"""Jobs that compare veterans (users who post 100 to 150 days after sign-up) with brief users (non-veterans)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from threadmill.dump import compare_veterans
from threadmill.plans import cohorts
from threadmill.plans.posts import first_questions
from threadmill.schema import METRICS, POSTS, USERS
from threadmill.sources.tables import (
    POST_ARCHIVES,
    export_archives,
    read_table,
    read_tables,
)


def veteran_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean first-question metrics for veterans and brief users, using the dump files."""
    return veteran_comparison_full(spark, data_dir, ["post_lines"])


def veteran_comparison_full(
    spark: SparkSession, data_dir: str, post_archives: Sequence[str] = POST_ARCHIVES
) -> DataFrame:
    """Run the veteran comparison on the union of all posts folders."""
    *posts_dirs, users_dir = export_archives(
        spark, data_dir, *post_archives, "user_lines"
    )
    return compare_veterans(spark, posts_dirs, users_dir)


def _read_posts_and_users(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, POSTS, USERS)


def join_posts_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join posts that have a creation time to users, adding the owner's sign-up time."""
    return cohorts.get_posts_with_account_age(
        *_read_posts_and_users(spark, data_dir)
    ).select("post_id", "user_id", "created_at", "signed_up_at")


def seconds_since_signup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the owner's account age in seconds at the time of each post."""
    return cohorts.get_posts_with_account_age(
        *_read_posts_and_users(spark, data_dir)
    ).select("post_id", "user_id", "age_seconds")


def flag_activity_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag posts created within their owner's veteran activity window."""
    return cohorts.get_posts_with_account_age(
        *_read_posts_and_users(spark, data_dir)
    ).select("post_id", "user_id", "in_window")


def veteran_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each user who has posted as veteran or brief."""
    return cohorts.compute_veteran_flags(*_read_posts_and_users(spark, data_dir))


def first_question_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each owner's first question and its metrics, including ties."""
    owner = col("user_id").alias("owner_user_id")
    return first_questions(read_table(spark, data_dir, POSTS)).select(
        "post_id", owner, "created_at", *METRICS
    )


def join_cohort_first_question(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each first question to its owner's cohort. Users who only post answers are excluded."""
    return cohorts.get_cohort_first_questions(
        *_read_posts_and_users(spark, data_dir)
    ).select("post_id", "user_id", "is_veteran", *METRICS)


def cohort_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean first-question metrics from the typed tables, one row per cohort."""
    return cohorts.compute_cohort_means(*_read_posts_and_users(spark, data_dir))


def cohort_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot both cohorts' first-question means from the typed tables into a single row."""
    return cohorts.pivot_cohort_means(cohort_means(spark, data_dir))


def cohort_means_by_signup_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cohort means per sign-up year and overall."""
    return cohorts.compute_cohort_means_by_signup_year(
        *_read_posts_and_users(spark, data_dir)
    )


def veteran_window_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the cohort comparison's sensitivity to the start day of the veteran activity window."""
    return cohorts.sweep_activity_windows(*_read_posts_and_users(spark, data_dir))


def approx_cohort_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare cohorts by approximate percentiles, which are robust to outliers such as viral questions."""
    return cohorts.compute_cohort_quantiles(*_read_posts_and_users(spark, data_dir))


def cohort_gap_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bootstrap confidence intervals for the differences between cohorts."""
    return cohorts.bootstrap_cohort_differences(*_read_posts_and_users(spark, data_dir))


def signup_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each monthly sign-up cohort that posts in each 50-day period after sign-up."""
    return cohorts.compute_signup_retention(*_read_posts_and_users(spark, data_dir))


def veteran_rate_by_first_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the veteran rate for each tag on users' first questions."""
    return cohorts.compute_veteran_rate_by_first_tag(
        *_read_posts_and_users(spark, data_dir)
    )


def veteran_rate_by_first_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the veteran rate by response time to users' first questions."""
    return cohorts.compute_veteran_rate_by_first_response(
        *_read_posts_and_users(spark, data_dir)
    )
