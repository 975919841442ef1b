"""Post and user activity metrics derived from votes, answers, comments and badges.

Exports overlap, so votes and comments may be duplicated; each id is counted once.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    lit,
    posexplode,
    struct,
    when,
)

from threadmill.functions.times import duration, seconds_between
from threadmill.operators.joins import join_lookup
from threadmill.operators.ordered import with_window_columns
from threadmill.operators.statistics import total
from threadmill.plans.posts import (
    filter_answers,
    is_answer,
    is_question,
    questions,
    get_first_question_per_user,
)
from threadmill.schema import DOWN_VOTE, FAVORITE_VOTE, UP_VOTE
from threadmill.sources.workspace import materialize

_VOTE_COUNTS = {
    "up_votes": UP_VOTE,
    "down_votes": DOWN_VOTE,
    "favorite_votes": FAVORITE_VOTE,
}
_PROFILE_COUNTS = (
    "questions",
    "answers",
    "accepted_answers",
    "comments",
    "badges",
    "up_votes_received",
    "down_votes_received",
)


def _union_by_name(*dfs: DataFrame) -> DataFrame:
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def _rating_votes(votes: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the deduplicated up, down and favorite votes."""
    rating_votes = votes.filter(
        col("vote_type_id").isin(*_VOTE_COUNTS.values()) & col("post_id").isNotNull()
    )
    return rating_votes.select(
        "vote_id", "post_id", "vote_type_id", *extra_columns
    ).distinct()


def _vote_count_aggs() -> list[Column]:
    return [
        count_if(col("vote_type_id") == code).alias(name)
        for name, code in _VOTE_COUNTS.items()
    ]


def with_vote_counts(posts: DataFrame, votes: DataFrame) -> DataFrame:
    """Add each post's up, down and favorite vote counts. Votes are aggregated before the join to avoid skew."""
    counts = _rating_votes(votes).groupBy("post_id").agg(*_vote_count_aggs())
    return posts.join(counts, "post_id", "left").fillna(0, subset=list(_VOTE_COUNTS))


def recompute_scores_from_votes(posts: DataFrame, votes: DataFrame) -> DataFrame:
    """Recompute each post's score and favorites from its votes, and report the difference from the stored counters."""
    vote_score = col("up_votes") - col("down_votes")
    return with_vote_counts(posts, votes).select(
        "post_id",
        *_VOTE_COUNTS,
        vote_score.alias("vote_score"),
        (col("score") - vote_score).alias("score_gap"),
        (col("favorite_count") - col("favorite_votes")).alias("favorite_gap"),
    )


def build_score_timeline(votes: DataFrame) -> DataFrame:
    """Compute each post's running score and favorites. Each window partition has at most one row per day."""
    daily_counts = (
        _rating_votes(votes.filter(col("created_at").isNotNull()), "created_at")
        .groupBy("post_id", col("created_at").cast("date").alias("vote_date"))
        .agg(*_vote_count_aggs())
    )
    score_change = col("up_votes") - col("down_votes")
    running_window = Window.partitionBy("post_id").orderBy("vote_date")
    return daily_counts.select(
        "post_id",
        "vote_date",
        score_change.alias("score_change"),
        F.sum(score_change).over(running_window).alias("running_score"),
        F.sum("favorite_votes").over(running_window).alias("running_favorites"),
    )


def get_accepted_answers(posts: DataFrame) -> DataFrame:
    """Return the answers referenced by their parent question's `accepted_answer_id`."""
    accepted_ids = questions(posts).select(
        col("accepted_answer_id").alias("post_id"), col("post_id").alias("parent_id")
    )
    return filter_answers(posts).join(
        accepted_ids, ["post_id", "parent_id"], "left_semi"
    )


def compute_response_times(posts: DataFrame) -> DataFrame:
    """Compute the answer count and the time to first and accepted answer for each question with a timestamp."""
    question_id = col("parent_id").alias("post_id")
    sort_key = when(col("created_at").isNotNull(), struct("created_at", "post_id"))
    answer_stats = (
        filter_answers(posts)
        .groupBy(question_id)
        .agg(count("*").alias("answers"), F.min(sort_key).alias("earliest"))
    )
    accepted = get_accepted_answers(posts).select(
        question_id, col("created_at").alias("accepted_at")
    )
    return (
        questions(posts)
        .filter(col("created_at").isNotNull())
        .join(answer_stats, "post_id", "left")
        .join(accepted, "post_id", "left")
        .select(
            "post_id",
            coalesce("answers", lit(0)).alias("answers"),
            col("earliest.post_id").alias("first_answer_id"),
            seconds_between("created_at", "earliest.created_at").alias(
                "seconds_to_first"
            ),
            seconds_between("created_at", "accepted_at").alias("seconds_to_accepted"),
        )
    )


def compute_early_engagement(
    posts: DataFrame, votes: DataFrame, comments: DataFrame, days: int = 30
) -> DataFrame:
    """Measure engagement on each user's first question within `days` of posting, to avoid favoring old questions."""
    cutoff = (col("created_at") + duration(days=days)).alias("cut_off")
    first_questions = materialize(
        get_first_question_per_user(posts).select("user_id", "post_id", cutoff)
    )
    events = _union_by_name(
        votes.filter(col("vote_type_id").isin(*_VOTE_COUNTS.values())).select(
            "post_id", "created_at", "vote_id", "vote_type_id"
        ),
        filter_answers(posts).select(
            col("parent_id").alias("post_id"),
            "created_at",
            col("post_id").alias("answer_id"),
        ),
        comments.select("post_id", "created_at", "comment_id"),
    )
    counts = (
        join_lookup(events, first_questions.drop("user_id"), "post_id")
        .filter(col("created_at") <= col("cut_off"))
        .drop("created_at", "cut_off")
        .distinct()
        .groupBy("post_id")
        .agg(
            *_vote_count_aggs(),
            count("answer_id").alias("answers"),
            count("comment_id").alias("comments"),
        )
    )
    favorites = col("favorite_votes").alias("favorites")
    engagement = first_questions.join(counts, "post_id", "left").fillna(0)
    return engagement.select(
        "user_id", "post_id", "up_votes", "down_votes", favorites, "answers", "comments"
    )


def build_user_profiles(
    users: DataFrame,
    posts: DataFrame,
    comments: DataFrame,
    votes: DataFrame,
    badges: DataFrame,
) -> DataFrame:
    """Summarize each user's activity in one row. All sources are unioned and aggregated once by user."""
    owner_id = col("owner_user_id").alias("user_id")
    one = lit(1)
    contributions = _union_by_name(
        with_vote_counts(posts, votes).select(
            owner_id,
            "created_at",
            is_question().cast("int").alias("questions"),
            is_answer().cast("int").alias("answers"),
            col("up_votes").alias("up_votes_received"),
            col("down_votes").alias("down_votes_received"),
        ),
        get_accepted_answers(posts).select(owner_id, one.alias("accepted_answers")),
        comments.select("comment_id", "user_id", "created_at")
        .distinct()
        .withColumn("comments", one),
        badges.select("user_id", one.alias("badges")),
        users.select("user_id", lit(True).alias("is_account")),
    )
    return (
        contributions.groupBy("user_id")
        .agg(
            *(total(column).alias(column) for column in _PROFILE_COUNTS),
            F.min("created_at").alias("first_active_at"),
            F.max("created_at").alias("last_active_at"),
            bool_or("is_account").alias("is_account"),
        )
        .filter("is_account")
        .drop("is_account")
    )


def count_posts_around_badges(
    badges: DataFrame, posts: DataFrame, days: int = 30
) -> DataFrame:
    """For each badge, count its holders' posts in the `days` before and after they first earned it.

    Joining awards to posts would pair every badge of an active user with all their posts. Instead, three
    marker rows per award are merged into the user's post timeline, and the running post count is read at each.
    """
    awards = (
        badges.dropna()
        .groupBy("user_id", "badge_name")
        .agg(F.min("awarded_at").alias("awarded_at"))
    )
    awarded_at = col("awarded_at")
    span = duration(days=days)
    markers = awards.select(
        "user_id",
        "badge_name",
        posexplode(array(awarded_at - span, awarded_at, awarded_at + span)).alias(
            "mark", "at"
        ),
    )
    post_events = posts.select(
        col("owner_user_id").alias("user_id"), col("created_at").alias("at"), "post_id"
    ).dropna()
    # Markers have a null post_id and nulls sort first, so a post with the same timestamp counts after the marker.
    timeline = with_window_columns(
        _union_by_name(markers, post_events),
        ["user_id"],
        ["at", "post_id", "badge_name", "mark"],
        running={"posts": col("post_id").isNotNull().cast("int")},
    )
    posts_at_start, posts_at_award, posts_at_end = (
        F.max(when(col("mark") == i, col("posts"))) for i in range(3)
    )
    return (
        timeline.filter(col("mark").isNotNull())
        .groupBy("badge_name", "user_id")
        .agg(
            (posts_at_award - posts_at_start).alias("before"),
            (posts_at_end - posts_at_award).alias("after"),
        )
        .groupBy("badge_name")
        .agg(
            count("*").alias("users"),
            F.sum("before").alias("posts_before"),
            F.sum("after").alias("posts_after"),
            count_if(col("after") > col("before")).alias("users_posting_more"),
        )
    )
