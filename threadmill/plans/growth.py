"""Site growth, user activity and retention over time.

Events are aggregated by day or month before windowing, so window partition sizes are bounded by the date range.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    count_if,
    desc,
    explode,
    extract,
    greatest,
    lag,
    least,
    lit,
    product,
    struct,
    when,
    zeroifnull,
)

from threadmill.functions.times import duration, month_start
from threadmill.operators.joins import join_lookup
from threadmill.operators.statistics import total
from threadmill.plans.cohorts import get_signups
from threadmill.plans.posts import (
    filter_answers,
    is_answer,
    is_question,
    questions,
    get_user_posts,
)
from threadmill.schema import DOWN_VOTE, UP_VOTE
from threadmill.sources.workspace import materialize

_PRIOR_ACTIVITY_COLUMNS = (
    "earlier_questions",
    "earlier_answers",
    "earlier_badges",
    "earlier_score",
)
_VOLUME_COLUMNS = ("signups", "questions", "answers", "comments", "votes")
_USER_SEGMENTS = ("new_users", "retained_users", "returning_users")


def _to_events(
    df: DataFrame, *keys: Column | str, kind: Column | str, amount: Column | int = 1
) -> DataFrame:
    return df.select(*keys, lit(kind).alias("kind"), lit(amount).alias("amount"))


def _sum_event_amounts(*kinds: str) -> Column:
    return total(when(col("kind").isin(*kinds), col("amount")))


def compute_prior_author_stats(
    posts: DataFrame, votes: DataFrame, badges: DataFrame
) -> DataFrame:
    """Compute the author's cumulative questions, answers, badges and score as of the day before each post.

    Posts without an owner or date are excluded. A vote counts from the later of the vote date and the post date.
    """
    day = col("created_at").cast("date").alias("day")
    owned_posts = posts.select("post_id", "owner_user_id", "post_type_id", day).dropna(
        subset=["owner_user_id", "day"]
    )
    score_votes = votes.filter(col("vote_type_id").isin(UP_VOTE, DOWN_VOTE))
    score_delta = when(col("vote_type_id") == UP_VOTE, 1).otherwise(-1).alias("change")
    distinct_votes = (
        score_votes.select("vote_id", "post_id", day.alias("voted"), score_delta)
        .dropna()
        .distinct()
    )
    daily_deltas = (
        distinct_votes.groupBy("post_id", "voted")
        .agg(F.sum("change").alias("change"))
        .join(owned_posts, "post_id")
    )

    post_kind = when(is_question(), "earlier_questions").when(
        is_answer(), "earlier_answers"
    )
    events = [
        _to_events(owned_posts, "owner_user_id", "day", kind=post_kind),
        _to_events(
            badges, "user_id", col("awarded_at").cast("date"), kind="earlier_badges"
        ).dropna(),
        _to_events(
            daily_deltas,
            "owner_user_id",
            greatest("day", "voted"),
            kind="earlier_score",
            amount=col("change"),
        ),
    ]
    by_day = reduce(DataFrame.union, events).groupBy("owner_user_id", "day")
    prior_days_window = (
        Window.partitionBy("owner_user_id")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_totals = by_day.agg(
        *(_sum_event_amounts(kind).alias(kind) for kind in _PRIOR_ACTIVITY_COLUMNS)
    ).withColumns(
        {
            kind: zeroifnull(F.sum(kind).over(prior_days_window))
            for kind in _PRIOR_ACTIVITY_COLUMNS
        }
    )
    return join_lookup(owned_posts, prior_totals, ["owner_user_id", "day"]).select(
        *owned_posts.drop("day").columns, *_PRIOR_ACTIVITY_COLUMNS
    )


def build_monthly_report(
    users: DataFrame, posts: DataFrame, comments: DataFrame, votes: DataFrame
) -> DataFrame:
    """Report monthly activity counts, active users and the cumulative backlog of `unanswered` questions."""
    month_column = "month_start"
    users, posts, comments, votes = (
        df.dropna(subset="created_at").withColumn(
            month_column, month_start("created_at")
        )
        for df in (users, posts, comments, votes)
    )
    active_users = (
        comments.select("user_id", month_column)
        .union(posts.select("owner_user_id", month_column))
        .dropna()
        .distinct()
    )
    previous_active_month = lag(month_column).over(
        Window.partitionBy("user_id").orderBy(month_column)
    )
    user_segment = (
        when(previous_active_month.isNull(), "new_users")
        .when(previous_active_month == add_months(month_column, -1), "retained_users")
        .otherwise("returning_users")
    )
    first_answers = (
        filter_answers(posts)
        .groupBy(col("parent_id").alias("post_id"))
        .agg(F.min(month_column).alias("answered"))
    )
    events = [
        _to_events(users, month_column, kind="signups"),
        _to_events(
            posts,
            month_column,
            kind=when(is_question(), "questions").when(is_answer(), "answers"),
        ),
        _to_events(
            comments.select("comment_id", month_column).distinct(),
            month_column,
            kind="comments",
        ),
        _to_events(
            votes.select("vote_id", month_column).distinct(), month_column, kind="votes"
        ),
        _to_events(active_users, month_column, kind=user_segment),
        _to_events(
            questions(posts).join(first_answers, "post_id"),
            greatest(month_column, "answered"),
            kind="settled",
        ),
    ]
    metrics = {kind: _sum_event_amounts(kind) for kind in _VOLUME_COLUMNS} | {
        "active_users": _sum_event_amounts(*_USER_SEGMENTS)
    }
    metrics |= {kind: _sum_event_amounts(kind) for kind in (*_USER_SEGMENTS, "settled")}
    monthly = (
        reduce(DataFrame.union, events)
        .groupBy(month_column)
        .agg(*(metrics[name].alias(name) for name in metrics))
    )
    backlog = F.sum(col("questions") - col("settled")).over(
        Window.orderBy(month_column)
    )
    return monthly.withColumn("unanswered", backlog).drop("settled")


def estimate_survival_curves(
    posts: DataFrame, users: DataFrame, inactivity_days: int = 150
) -> DataFrame:
    """Estimate Kaplan-Meier curves for how long users keep posting, by first post type and for `all` users.

    Users have churned if they have no posts in the last `inactivity_days` of the data. The others are censored
    at the start of that period, and users whose first post falls within it are excluded.
    """
    user_posts = join_lookup(
        get_user_posts(posts), get_signups(users), "user_id"
    ).filter(col("signed_up_at") <= col("created_at"))
    first_post = F.min(struct("created_at", "post_id", "post_type_id")).alias("first")
    activity_spans = materialize(
        user_posts.groupBy("user_id", "signed_up_at").agg(
            first_post, F.max("created_at").alias("last_at")
        )
    )
    cutoff = activity_spans.agg(
        F.max("last_at") - duration(days=inactivity_days)
    ).scalar()

    first_post_type = (
        when(is_question(), "question").when(is_answer(), "answer").otherwise("other")
    )
    exit_day = extract(
        lit("DAY"), least("last_at", "cut_off") - col("signed_up_at")
    ).cast("bigint")
    has_churned = col("last_at") <= col("cut_off")
    exit_counts = (
        activity_spans.select(
            "signed_up_at", "first.*", "last_at", cutoff.alias("cut_off")
        )
        .filter(col("created_at") <= col("cut_off"))
        .withColumn("cohort", explode(array(first_post_type, lit("all"))))
        .groupBy("cohort", exit_day.alias("exit_day"))
        .agg(
            count_if(has_churned).alias("left_users"),
            count_if(~has_churned).alias("censored_users"),
        )
    )
    cohort_window = Window.partitionBy("cohort")
    at_risk = F.sum(col("left_users") + col("censored_users")).over(
        cohort_window.orderBy(desc("exit_day"))
    )
    survival = product(1 - col("left_users") / col("at_risk")).over(
        cohort_window.orderBy("exit_day")
    )
    risk_table = exit_counts.select(
        "cohort", "exit_day", at_risk.alias("at_risk"), "left_users", "censored_users"
    )
    return risk_table.withColumn("survival", survival)
