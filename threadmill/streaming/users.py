"""Per-user and per-question streaming queries: veteran status, quick answers and sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    lag,
    lit,
    sequence,
    struct,
    unix_seconds,
    when,
)

from threadmill.functions.times import duration, seconds_between, time_bucket
from threadmill.operators.joins import salted_join
from threadmill.plans.cohorts import (
    VETERAN_WINDOW,
    ActivityWindow,
    get_posts_with_account_age,
)
from threadmill.plans.posts import (
    filter_answers,
    is_question,
    questions,
    get_user_posts,
)
from threadmill.streaming.copies import deduplicate_stream
from threadmill.streaming.lateness import with_event_time
from threadmill.streaming.sinks import (
    AppendSink,
    UpdateModeSink,
    IncrementalAggregateSink,
)

SESSION_GAP_MINUTES = 30
SALT_BUCKETS = 4

_SPANS_PER_SLOT = 7


def stream_veteran_status(
    posts: DataFrame,
    users: DataFrame,
    output_dir: str,
    window: ActivityWindow = VETERAN_WINDOW,
) -> IncrementalAggregateSink:
    """Track each user's first question and veteran status from a posts stream and a static users table.

    Each micro-batch is joined only to the users it references. The state is a count and two minima per user, so
    late-arriving posts merge in correctly.
    """
    agg_exprs = [
        F.sum("posts").alias("posts"),
        *(F.min(name).alias(name) for name in ("asked", "veteran_since")),
    ]

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        owners = users.join(
            get_user_posts(batch_df).select("user_id").distinct(),
            "user_id",
            "left_semi",
        )
        post_columns = {
            "posts": lit(1),
            "asked": when(is_question(), struct("created_at", "post_id")),
            "veteran_since": when(col("in_window") == 1, col("created_at")),
        }
        return (
            get_posts_with_account_age(batch_df, owners, window)
            .withColumns(post_columns)
            .groupBy("user_id")
            .agg(*agg_exprs)
        )

    is_veteran = col("veteran_since").isNotNull().cast("int").alias("is_veteran")
    output_columns = [
        "user_id",
        "posts",
        col("asked.post_id").alias("first_question_id"),
        "veteran_since",
        is_veteran,
    ]
    return IncrementalAggregateSink(
        posts, output_dir, ["user_id"], aggregate_batch, agg_exprs, output_columns
    )


def stream_quick_answers(
    question_posts: DataFrame,
    answer_posts: DataFrame,
    output_dir: str,
    hours: int = 24,
    salt_buckets: int = SALT_BUCKETS,
    watermark_delay: str | None = None,
) -> AppendSink:
    """Emit one row per answer posted within `hours` of its question, regardless of arrival order.

    The join key includes a salt and a time bucket, and a question is buffered only in the buckets that overlap its
    answer window. This distributes the answers to a hot question across the state store. Answers within one
    time bucket are spread over `salt_buckets` tasks, at the cost of replicating every question that many times.
    """
    answer_window = duration(hours=hours)
    bucket_seconds = _SPANS_PER_SLOT * hours * 3_600
    question_events = (
        with_event_time(questions(question_posts), watermark_delay, "question_time")
        .select(
            "question_time",
            col("post_id").alias("question_id"),
            col("owner_user_id").alias("asker"),
            col("created_at").alias("asked_at"),
            (col("created_at") + answer_window).alias("deadline"),
        )
        .withColumn(
            "slot",
            explode(
                sequence(
                    *(
                        time_bucket(bound, bucket_seconds)
                        for bound in ("asked_at", "deadline")
                    )
                )
            ),
        )
    )
    answer_events = with_event_time(
        filter_answers(answer_posts), watermark_delay, "answer_time"
    ).select(
        "answer_time",
        col("post_id").alias("answer_id"),
        col("parent_id").alias("question_id"),
        col("owner_user_id").alias("answerer"),
        col("created_at").alias("answered_at"),
        time_bucket("created_at", bucket_seconds).alias("slot"),
    )
    # Exact timestamps determine matches. The same bounds on the event-time columns let Spark evict state.
    matches = (
        salted_join(
            answer_events,
            question_events,
            ["question_id", "slot"],
            "answer_id",
            salt_buckets,
        )
        .filter(col("answered_at").between(col("asked_at"), col("deadline")))
        .filter(
            col("answer_time").between(
                col("question_time"), col("question_time") + answer_window
            )
        )
        .select(
            "answer_id",
            "question_id",
            seconds_between("asked_at", "answered_at").alias("wait_seconds"),
            coalesce(col("asker") == col("answerer"), lit(False)).alias(
                "is_self_answer"
            ),
        )
    )
    return AppendSink(matches, output_dir)


def stream_partial_sessions(
    posts: DataFrame,
    comments: DataFrame,
    output_dir: str,
    gap_minutes: int = SESSION_GAP_MINUTES,
    watermark_delay: str | None = None,
) -> UpdateModeSink:
    """Aggregate each user's posts and comments in tumbling windows of `gap_minutes`. See `merge_partial_sessions`.

    Events in one window always share a session, so a partial session never has to be split or retracted. This lets
    the query run in update mode without a watermark, which Spark's built-in session windows do not support.
    """
    post_events = with_event_time(
        posts.select(col("owner_user_id").alias("user_id"), "created_at").dropna(),
        watermark_delay,
    )
    comment_events = deduplicate_stream(
        comments.select("comment_id", "user_id", "created_at").dropna(),
        "comment_id",
        watermark_delay,
    )
    partial_sessions = (
        post_events.unionByName(comment_events, allowMissingColumns=True)
        .groupBy("user_id", F.window("event_time", f"{gap_minutes} minutes"))
        .agg(
            F.min("created_at").alias("started_at"),
            F.max("created_at").alias("ended_at"),
            count_if(col("comment_id").isNull()).alias("posts"),
            count("comment_id").alias("comments"),
        )
        .withColumn("slot", unix_seconds("window.start"))
        .drop("window")
    )
    return UpdateModeSink(partial_sessions, output_dir, ["user_id", "slot"])


def merge_partial_sessions(
    partial_sessions: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES
) -> DataFrame:
    """Merge partial sessions at most `gap_minutes` apart. Even very active users have at most one per time bucket."""
    user_window = Window.partitionBy("user_id").orderBy("slot")
    continues_session = col("started_at") <= lag("ended_at").over(
        user_window
    ) + duration(minutes=gap_minutes)
    return (
        partial_sessions.withColumn(
            "opens", when(continues_session, None).otherwise(col("started_at"))
        )
        .withColumn("started_at", F.max("opens").over(user_window))
        .groupBy("user_id", "started_at")
        .agg(
            F.max("ended_at").alias("ended_at"),
            F.sum("posts").alias("posts"),
            F.sum("comments").alias("comments"),
        )
    )
