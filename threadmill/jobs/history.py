"""Jobs that analyze edit and moderation events in post history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from threadmill.plans import history
from threadmill.schema import HISTORY
from threadmill.sources.tables import read_table
from threadmill.sources.workspace import new_scratch_path, write_and_reload


def post_field_versions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every title, body and tag list version with its validity interval (SCD Type 2)."""
    versions_df = history.build_field_versions(read_table(spark, data_dir, HISTORY))
    return write_and_reload(
        versions_df, output_dir or new_scratch_path(spark, "field_versions")
    )


def post_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group history rows into revisions, numbered chronologically within each post."""
    return history.build_revisions(read_table(spark, data_dir, HISTORY))


def posts_as_of(
    spark: SparkSession, data_dir: str, as_of: str = "2022-01-01"
) -> DataFrame:
    """Return a snapshot of each post's title, body and tags at the `as_of` timestamp."""
    return history.get_posts_as_of(read_table(spark, data_dir, HISTORY), as_of)


def retag_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often editors add and remove each tag."""
    return history.count_tag_changes(read_table(spark, data_dir, HISTORY))


def question_closed_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the timestamps, reason and duration of each post closure."""
    return history.compute_closed_periods(read_table(spark, data_dir, HISTORY))


def moderation_votes_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each user's votes to close, reopen, delete, undelete, lock and unlock."""
    return history.count_moderation_votes(read_table(spark, data_dir, HISTORY))


def post_migrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count post migrations by year, direction and site."""
    return history.count_migrations(read_table(spark, data_dir, HISTORY))
