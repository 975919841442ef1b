"""Engagement metrics: favorites versus score, and reputation versus posting behaviour."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    length,
    lit,
    median,
    rpad,
    try_divide,
    when,
)

from threadmill.functions.times import Rounding, seconds_between, seconds_to_days
from threadmill.operators.statistics import (
    compute_correlations,
    compute_roc_auc,
    fill_missing_groups,
)
from threadmill.plans.posts import (
    get_first_question_times,
    is_answer,
    is_question,
    questions,
)
from threadmill.sources.workspace import materialize

OverallMethod = Literal["mean", "pooled"]

OVERALL_USER_ID = -1
FAVORITE_PREDICTORS = ("score", "view_count", "answer_count", "comment_count")


def compute_mean_score_by_favorites(posts: DataFrame) -> DataFrame:
    """Compute the post count and mean score per favorite count. Nulls are excluded, not treated as zero."""
    valid_posts = posts.filter(
        col("favorite_count").isNotNull() & col("score").isNotNull()
    )
    return valid_posts.groupBy("favorite_count").agg(
        count("*").alias("posts"), avg("score").alias("avg_score")
    )


def favorites_vs_score(posts: DataFrame, k: int = 50) -> DataFrame:
    """Compute the mean score for the `k` lowest observed favorite counts, in ascending order."""
    return (
        compute_mean_score_by_favorites(posts)
        .drop("posts")
        .orderBy("favorite_count")
        .limit(k)
    )


def correlate_favorites_with_score(posts: DataFrame) -> DataFrame:
    """Compute the linear correlation, rank correlation and slope of score against favorites, per post type."""
    valid_posts = posts.select("post_type_id", "favorite_count", "score").dropna()
    return compute_correlations(
        valid_posts, "post_type_id", "favorite_count", "score"
    ).withColumnRenamed("n", "posts")


def compute_favorite_predictor_auc(
    posts: DataFrame, predictors: Sequence[str] = FAVORITE_PREDICTORS
) -> DataFrame:
    """Compute each predictor's exact ROC AUC for classifying questions as favorited or not."""
    label = (coalesce("favorite_count", lit(0)) > 0).cast("int").alias("label")
    scored = (
        questions(posts)
        .select(label, *predictors)
        .unpivot("label", list(predictors), "predictor", "score")
    )
    auc_scores = compute_roc_auc(scored.dropna(), ["predictor"])
    return fill_missing_groups(
        auc_scores, "predictor", predictors, ["positives", "negatives"]
    )


def merge_user_records(users: DataFrame) -> DataFrame:
    """Deduplicate users by `user_id`, keeping the highest reputation and the earliest sign-up time."""
    agg_funcs = {"reputation": F.max, "created_at": F.min}
    agg_exprs = [
        agg_func(name).alias(name)
        for name, agg_func in agg_funcs.items()
        if name in users.columns
    ]
    return users.groupBy("user_id").agg(*agg_exprs)


def get_top_users(users: DataFrame, k: int) -> DataFrame:
    """Return the top `k` users in descending order of reputation, breaking ties by lowest ID."""
    return (
        users.filter(col("reputation").isNotNull())
        .orderBy(desc("reputation"), "user_id")
        .limit(k)
    )


def compute_answer_fractions(posts: DataFrame, users: DataFrame) -> DataFrame:
    """Compute each user's question count, answer count and answer `fraction` (null if both counts are zero)."""
    counts = (
        posts.filter(is_question() | is_answer())
        .groupBy(col("owner_user_id").alias("user_id"))
        .agg(
            count_if(is_question()).alias("questions"),
            count_if(is_answer()).alias("answers"),
        )
    )
    return (
        users.select("user_id", "reputation")
        .join(counts, "user_id", "left")
        .fillna(0, subset=["questions", "answers"])
        .withColumn(
            "fraction", try_divide("answers", col("answers") + col("questions"))
        )
    )


def compute_overall_answer_fraction(
    fractions: DataFrame, overall_method: OverallMethod = "mean"
) -> DataFrame:
    """Compute the overall answer `fraction`, as the `mean` of per-user fractions or from `pooled` post counts."""
    if overall_method == "mean":
        return fractions.agg(avg("fraction").alias("fraction"))
    if overall_method == "pooled":
        return fractions.agg(
            try_divide(F.sum("answers"), F.sum("answers") + F.sum("questions")).alias(
                "fraction"
            )
        )
    raise ValueError(f"overall must be 'mean' or 'pooled', not {overall_method!r}")


def with_overall_row(per_user: DataFrame, overall: DataFrame) -> DataFrame:
    """Append the summary row. `is_overall` distinguishes it from the system account, which has the same ID."""
    summary = overall.select(lit(OVERALL_USER_ID).cast("bigint"), "fraction", lit(True))
    return per_user.select("user_id", "fraction", lit(False).alias("is_overall")).union(
        summary
    )


def top_user_answer_share(
    posts: DataFrame,
    users: DataFrame,
    k: int = 99,
    overall_method: OverallMethod = "mean",
) -> DataFrame:
    """Compute the answer fraction for the top `k` users by reputation, plus a summary row for all users."""
    fractions = materialize(compute_answer_fractions(posts, merge_user_records(users)))
    return with_overall_row(
        get_top_users(fractions, k),
        compute_overall_answer_fraction(fractions, overall_method),
    )


def get_askers(posts: DataFrame, users: DataFrame) -> DataFrame:
    """Return users with their sign-up and first question timestamps, excluding users missing either."""
    valid_users = users.filter(col("created_at").isNotNull())
    signups = valid_users.select(
        "user_id", "reputation", col("created_at").alias("signed_up_at")
    )
    return signups.join(get_first_question_times(posts), "user_id")


def compute_first_question_latency(
    posts: DataFrame, users: DataFrame, rounding: Rounding = "floor"
) -> DataFrame:
    """Compute each asker's `seconds` and `days` from sign-up to first question. Both may be negative."""
    seconds = seconds_between("signed_up_at", "first_question_at")
    return get_askers(posts, users).withColumns(
        {"seconds": seconds, "days": seconds_to_days(seconds, rounding)}
    )


def days_to_first_question(
    posts: DataFrame, users: DataFrame, k: int = 100, rounding: Rounding = "floor"
) -> DataFrame:
    """Compute days to first question for the top `k` askers, in descending order of reputation."""
    latency = compute_first_question_latency(posts, merge_user_records(users), rounding)
    return get_top_users(latency.select("user_id", "reputation", "days"), k)


def _user_behaviour_metrics(posts: DataFrame, users: DataFrame) -> DataFrame:
    """Compute the answer fraction and `days` to first question for users with a non-null reputation."""
    valid_users = users.filter(col("reputation").isNotNull())
    latency = compute_first_question_latency(posts, valid_users).select(
        "user_id", "days"
    )
    return compute_answer_fractions(posts, valid_users).join(latency, "user_id", "left")


def summarize_reputation_bands(posts: DataFrame, users: DataFrame) -> DataFrame:
    """Summarize answer share and median days to first question per power-of-ten reputation band.

    The exact median keeps one counter per distinct `days` value, so its memory use is bounded by the date range.
    """
    num_digits = length(col("reputation").cast("string"))
    band = when(
        col("reputation") >= 1, rpad(lit("1"), num_digits, lit("0")).cast("bigint")
    ).otherwise(0)
    return (
        _user_behaviour_metrics(posts, users)
        .groupBy(band.alias("band_min"))
        .agg(
            count("*").alias("users"),
            count("fraction").alias("posters"),
            avg("fraction").alias("avg_answer_fraction"),
            count("days").alias("askers"),
            median("days").alias("median_days"),
        )
    )


def compute_reputation_correlations(posts: DataFrame, users: DataFrame) -> DataFrame:
    """Correlate reputation with each behaviour `measure`, over all users with a non-null value for it."""
    measures = {
        "questions": "questions",
        "answers": "answers",
        "fraction": "answer_share",
        "days": "days_to_question",
    }
    values = [
        col(column).cast("double").alias(measure)
        for column, measure in measures.items()
    ]
    observations = (
        _user_behaviour_metrics(posts, users)
        .unpivot("reputation", values, "measure", "value")
        .dropna()
    )
    return (
        compute_correlations(observations, "measure", "reputation", "value")
        .withColumnRenamed("n", "users")
        .drop("slope")
    )
