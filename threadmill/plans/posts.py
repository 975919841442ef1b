"""Post filters and transformations shared across analyses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from threadmill.operators.joins import join_lookup
from threadmill.operators.ranking import earliest_with_ties, first_per_group
from threadmill.schema import ANSWER, DATED_POSTS, METRICS, QUESTION


def is_question() -> Column:
    return col("post_type_id") == QUESTION


def is_answer() -> Column:
    return col("post_type_id") == ANSWER


def questions(posts: DataFrame) -> DataFrame:
    return posts.filter(is_question())


def filter_answers(posts: DataFrame) -> DataFrame:
    return posts.filter(is_answer())


def filter_questions_with_body(posts: DataFrame) -> DataFrame:
    """Return questions with a non-null body, including empty strings."""
    return questions(posts).filter(col("body").isNotNull())


def with_default_metrics(posts: DataFrame) -> DataFrame:
    """Fill null scores and view, answer and favorite counts with zero, so those posts are included in averages."""
    return posts.fillna(0, subset=list(METRICS))


def get_user_posts(posts: DataFrame) -> DataFrame:
    """Return posts with a non-null owner, type and timestamp, renaming `owner_user_id` to `user_id`."""
    for column in DATED_POSTS.required:
        posts = posts.filter(col(column).isNotNull())
    return posts.withColumnRenamed("owner_user_id", "user_id")


def get_first_question_times(posts: DataFrame) -> DataFrame:
    return (
        questions(get_user_posts(posts))
        .groupBy("user_id")
        .agg(F.min("created_at").alias("first_question_at"))
    )


def first_questions(posts: DataFrame) -> DataFrame:
    """Return each user's earliest questions, including ties, with null metrics filled with zero."""
    return with_default_metrics(
        earliest_with_ties(questions(get_user_posts(posts)), "user_id", "created_at")
    )


def get_first_question_per_user(posts: DataFrame) -> DataFrame:
    """Return each user's single earliest question, breaking ties by lowest post ID."""
    return first_per_group(
        questions(get_user_posts(posts)), ["user_id"], ["created_at", "post_id"]
    )


def join_answers_to_questions(posts: DataFrame, *question_columns: Column) -> DataFrame:
    """Inner join answers to their parent questions, adding `question_columns`."""
    parents = questions(posts).select(
        col("post_id").alias("parent_id"), *question_columns
    )
    return join_lookup(filter_answers(posts), parents, "parent_id")
