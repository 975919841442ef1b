"""Threads: a question with its ordered answers and all their comments, as one nested record.

A record has to fit in memory, so a thread with more than `page_size` answers or comments is split into
multiple records with the same `question_id` and increasing `page` numbers. Most threads only have page 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    bitwise_not,
    ceil,
    col,
    collect_list,
    collect_set,
    concat,
    count_distinct,
    explode,
    first,
    flatten,
    floor,
    greatest,
    inline,
    lit,
    nullif,
    pmod,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from threadmill.operators.joins import join_lookup
from threadmill.operators.ordered import with_row_number
from threadmill.plans.posts import is_answer, is_question, questions
from threadmill.schema import ANSWER, QUESTION
from threadmill.sources.workspace import materialize

PAGE_SIZE = 2_000

_POST_FIELDS = ("post_id", "owner_user_id", "created_at", "score", "body")
_COMMENT_FIELDS = (
    "created_at",
    "comment_id",
    "post_id",
    "user_id",
    "score",
    "comment_text",
)


def assemble_threads(
    posts: DataFrame, comments: DataFrame, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Build nested thread records with `question_id`, `page`, `question`, `answers` and `comments`.

    Each answer has a `position`: the accepted answer first, then by descending score, then by id. Positions
    and pages are computed without the text columns, which are read once and joined in afterwards.
    """
    positions = materialize(_thread_positions(posts))
    paged_posts = posts.join(positions, "post_id").select(
        "question_id",
        floor(greatest(col("position") - 1, lit(0)) / page_size).alias("page"),
        when(is_question(), struct(*_POST_FIELDS, "title", "tags_raw")).alias(
            "question"
        ),
        when(is_answer(), struct("position", *_POST_FIELDS)).alias("answer"),
    )
    return (
        paged_posts.unionByName(
            _paginate_comments(comments, positions.drop("position"), page_size),
            allowMissingColumns=True,
        )
        .groupBy("question_id", "page")
        .agg(
            first("question", ignorenulls=True).alias("question"),
            sort_array(collect_list("answer")).alias("answers"),
            sort_array(collect_set("comment")).alias("comments"),
        )
    )


def _thread_positions(posts: DataFrame) -> DataFrame:
    """Return the `question_id` and `position` of every post in a thread. The question has position 0."""
    question_id = (
        when(is_question(), col("post_id"))
        .when(is_answer(), col("parent_id"))
        .alias("question_id")
    )
    accepted_answers = (
        questions(posts)
        .select("post_id", "accepted_answer_id")
        .toDF("question_id", "chosen")
    )
    thread_posts = join_lookup(
        posts.select(question_id, "post_id", "post_type_id", "score"),
        accepted_answers,
        "question_id",
    )
    not_accepted = ~col("post_id").eqNullSafe(col("chosen"))
    order_by = [
        is_answer(),
        not_accepted,
        col("score").isNull(),
        bitwise_not("score"),
        "post_id",
    ]
    ranked = with_row_number(thread_posts, ["question_id"], order_by, "number")
    return ranked.select(
        "post_id", "question_id", (col("number") - 1).alias("position")
    )


def _paginate_comments(
    comments: DataFrame, post_to_thread: DataFrame, page_size: int
) -> DataFrame:
    """Assign a thread's comments to pages by hashing their id, so duplicates land on the same page."""
    comment_counts = comments.groupBy("post_id").agg(
        count_distinct("comment_id").alias("count")
    )
    commented_posts = materialize(comment_counts.join(post_to_thread, "post_id"))
    page_counts = commented_posts.groupBy("question_id").agg(
        ceil(F.sum("count") / page_size).alias("pages")
    )
    return join_lookup(
        comments, join_lookup(commented_posts, page_counts, "question_id"), "post_id"
    ).select(
        "question_id",
        pmod(xxhash64("comment_id"), col("pages")).alias("page"),
        struct(*_COMMENT_FIELDS).alias("comment"),
    )


def merge_thread_pages(threads: DataFrame) -> DataFrame:
    """Merge pages into one record per question. Each thread must fit in memory."""
    return threads.groupBy("question_id").agg(
        first("question", ignorenulls=True).alias("question"),
        *(
            sort_array(flatten(collect_list(name))).alias(name)
            for name in ("answers", "comments")
        ),
    )


def flatten_posts(threads: DataFrame) -> DataFrame:
    """Flatten threads to one row per post. The question has `position` 0."""
    question_rows = threads.filter(col("page") == 0).select(
        "question_id",
        lit(0).cast("bigint").alias("position"),
        lit(QUESTION).alias("post_type_id"),
        "question.*",
    )
    answer_rows = threads.select(
        "question_id", lit(ANSWER).alias("post_type_id"), inline("answers")
    )
    return question_rows.drop("title", "tags_raw").unionByName(answer_rows)


def summarize_threads(threads: DataFrame) -> DataFrame:
    """Return one row per thread with its ordered answer ids, comment and participant counts, and last activity."""
    user_ids = concat(
        array("question.owner_user_id"), "answers.owner_user_id", "comments.user_id"
    )
    timestamps = concat(
        array("question.created_at"), "answers.created_at", "comments.created_at"
    )
    page_answer_ids = nullif(
        array_join(col("answers.post_id").cast("array<string>"), ","), lit("")
    )
    sorted_pages = sort_array(
        collect_list(struct("page", page_answer_ids.alias("ids")))
    )
    participant_counts = (
        threads.select("question_id", explode(user_ids).alias("user_id"))
        .groupBy("question_id")
        .agg(count_distinct("user_id").alias("participants"))
    )
    return (
        threads.groupBy("question_id")
        .agg(
            F.max("question.title").alias("title"),
            array_join(sorted_pages["ids"], ",").alias("answer_ids"),
            F.sum(size("comments.user_id")).alias("comments"),
            F.max(array_max(timestamps)).alias("last_activity_at"),
        )
        .join(participant_counts, "question_id")
        .withColumnRenamed("question_id", "post_id")
        .select(
            "post_id",
            "title",
            "answer_ids",
            "comments",
            "participants",
            "last_activity_at",
        )
    )
