"""Jobs that analyze the duplicate-link and asker-answerer graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from threadmill.plans import networks
from threadmill.schema import LINKS, POSTS, USERS
from threadmill.sources.tables import read_table, read_tables


def duplicate_question_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group questions into connected components of the duplicate-link graph."""
    return networks.find_duplicate_groups(read_table(spark, data_dir, LINKS))


def canonical_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each duplicate to its canonical question by following links transitively."""
    return networks.resolve_canonical_questions(read_table(spark, data_dir, LINKS))


def user_expertise_rank(
    spark: SparkSession, data_dir: str, iterations: int = 20
) -> DataFrame:
    """Score users by PageRank on the asker-answerer graph, for comparison with reputation."""
    return networks.compute_expertise_scores(
        *read_tables(spark, data_dir, POSTS, USERS), iterations
    )
