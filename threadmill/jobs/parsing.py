"""Jobs that expose each parsing stage, from dump files to valid records, as a DataFrame for inspection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from threadmill.plans.posts import with_default_metrics
from threadmill.schema import (
    BIGINT,
    INT,
    POSTS_WITH_METRICS,
    POSTS,
    TIME,
    ValidationProfile,
)
from threadmill.sources import records
from threadmill.sources.tables import read_archive, read_restored_lines


def scan_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every line of the posts files with its source file name."""
    return read_restored_lines(read_archive(spark, data_dir, "post_lines"))


def filter_row_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the XML row lines of the posts files, including malformed ones."""
    return records.row_lines(read_archive(spark, data_dir, "post_lines")).drop(
        "line_no"
    )


def parse_xml_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each row line into decoded string attributes and flag whether it is well-formed."""
    return records.parse_lines(filter_row_lines(spark, data_dir), POSTS).drop(
        "line_text"
    )


def _read_typed_columns(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    lines_df = read_archive(spark, data_dir, "post_lines")
    return records.read_records(lines_df, POSTS.only(*columns)).select(
        *columns, "bad_fields"
    )


def cast_numeric_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each post's integer fields, listing failed casts in `bad_fields`."""
    return _read_typed_columns(spark, data_dir, *POSTS.of_type(BIGINT, INT))


def parse_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each post's id and timestamps, listing parse failures in `bad_fields`."""
    return _read_typed_columns(spark, data_dir, "post_id", *POSTS.of_type(TIME))


def require_fields(
    spark: SparkSession, data_dir: str, profile: ValidationProfile = POSTS_WITH_METRICS
) -> DataFrame:
    """Return the posts that satisfy `profile`, which defaults to the veteran comparison's validation profile."""
    return records.read_valid_records(
        read_archive(spark, data_dir, "post_lines"), profile
    )


def default_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the posts used by the veteran comparison, filling null metrics with zero."""
    return with_default_metrics(require_fields(spark, data_dir))
