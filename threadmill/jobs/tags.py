"""Jobs that analyze tag usage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import posexplode

from threadmill.functions import tags as tag_functions
from threadmill.plans import tags
from threadmill.schema import POSTS
from threadmill.sources.tables import read_table


def split_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post's raw tags with their zero-based positions."""
    exploded_tags = posexplode(tag_functions.split_tags()).alias("position", "tag")
    return read_table(spark, data_dir, POSTS).select("post_id", exploded_tags)


def explode_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each question's lowercased tags into one row per occurrence, keeping duplicates."""
    return tags.tag_occurrences(read_table(spark, data_dir, POSTS)).select(
        "post_id", "tag"
    )


def top_tags(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the `k` most frequent tags."""
    return tags.top_tags(read_table(spark, data_dir, POSTS), k)


def tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and rank all tags."""
    return tags.count_tags(read_table(spark, data_dir, POSTS))


def tag_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the co-occurrence count and lift for each tag pair."""
    return tags.compute_tag_cooccurrence(read_table(spark, data_dir, POSTS))


def tag_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of related tags."""
    return tags.detect_tag_communities(read_table(spark, data_dir, POSTS))


def tag_monthly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tag's monthly question count, share and rank."""
    return tags.compute_monthly_trends(read_table(spark, data_dir, POSTS))


def tag_top_answerers(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top `k` users per tag by total answer score."""
    return tags.get_top_answerers(read_table(spark, data_dir, POSTS), k)


def approx_tag_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct users who ask or answer under each tag, per year and overall."""
    return tags.estimate_tag_contributors(read_table(spark, data_dir, POSTS))
