"""Jobs that track site growth and user activity over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from threadmill.plans import growth
from threadmill.schema import BADGES, COMMENTS, POSTS, USERS, VOTES
from threadmill.sources.tables import read_tables
from threadmill.sources.workspace import new_scratch_path, write_and_reload


def author_standing_at_post(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time author stats for each post, using only earlier days to avoid data leakage."""
    return growth.compute_prior_author_stats(
        *read_tables(spark, data_dir, POSTS, VOTES, BADGES)
    )


def site_monthly_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a monthly report of activity volume, new, retained and returning users, and the unanswered backlog."""
    report_df = growth.build_monthly_report(
        *read_tables(spark, data_dir, USERS, POSTS, COMMENTS, VOTES)
    )
    return write_and_reload(
        report_df, output_dir or new_scratch_path(spark, "monthly_report")
    )


def user_survival_curve(
    spark: SparkSession, data_dir: str, inactivity_days: int = 150
) -> DataFrame:
    """Estimate Kaplan-Meier curves of posting lifetime by first post type, censoring to avoid bias from new accounts."""
    return growth.estimate_survival_curves(
        *read_tables(spark, data_dir, POSTS, USERS), inactivity_days
    )
