"""Cohort analysis comparing the first questions of veteran and brief (non-veteran) users.

A veteran is a user who posts anything during a fixed window after sign-up, by default days 100 to 150.
The window is relative to each user's sign-up to avoid bias toward older accounts.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    exists,
    explode,
    floor,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    struct,
    when,
    year,
)

from threadmill.functions.tags import distinct_tags
from threadmill.functions.times import (
    SECONDS_PER_DAY,
    duration,
    month_start,
    seconds_between,
    time_bucket,
    to_epoch_seconds,
)
from threadmill.operators.bootstrap import compute_bootstrap_means
from threadmill.operators.joins import join_lookup
from threadmill.operators.ranking import top_k_per_group
from threadmill.plans.posts import (
    filter_answers,
    is_question,
    questions,
    get_user_posts,
    with_default_metrics,
)
from threadmill.schema import METRICS
from threadmill.sources.workspace import materialize

COHORTS = {"vet": 1, "brief": 0}
PERCENTILES = (25, 50, 75, 90, 99)


@dataclass(frozen=True)
class ActivityWindow:
    """An inclusive range of account age in days."""

    start_day: int = 100
    end_day: int = 150

    def __post_init__(self) -> None:
        if self.end_day <= self.start_day:
            raise ValueError("An activity window must end after it starts")

    @property
    def seconds(self) -> int:
        return (self.end_day - self.start_day) * SECONDS_PER_DAY

    def contains(self, age_seconds: Column) -> Column:
        return age_seconds.between(
            self.start_day * SECONDS_PER_DAY, self.end_day * SECONDS_PER_DAY
        )


VETERAN_WINDOW = ActivityWindow()
SWEEP_WINDOWS = tuple(ActivityWindow(start, start + 50) for start in range(50, 301, 50))


def get_signups(users: DataFrame) -> DataFrame:
    return users.filter(col("created_at").isNotNull()).select(
        "user_id", col("created_at").alias("signed_up_at")
    )


def with_account_age(posts: DataFrame, window: ActivityWindow) -> DataFrame:
    """Add the account's `age_seconds` and a 0/1 `in_window` flag. Posts must have their owner's `signed_up_at`."""
    age = seconds_between("signed_up_at", "created_at")
    return posts.withColumns(
        {"age_seconds": age, "in_window": window.contains(age).cast("int")}
    )


def get_posts_with_account_age(
    posts: DataFrame, users: DataFrame, window: ActivityWindow = VETERAN_WINDOW
) -> DataFrame:
    """Return the timestamped posts of known users, with the owner's account age at the time of posting."""
    return with_account_age(
        join_lookup(get_user_posts(posts), get_signups(users), "user_id"), window
    )


def compute_veteran_flags(
    posts: DataFrame, users: DataFrame, window: ActivityWindow = VETERAN_WINDOW
) -> DataFrame:
    """Compute the `posts` and `window_posts` counts and the `is_veteran` flag for each user who has posted."""
    by_user = get_posts_with_account_age(posts, users, window).groupBy("user_id")
    return by_user.agg(
        count("*").alias("posts"),
        F.sum("in_window").alias("window_posts"),
        F.max("in_window").alias("is_veteran"),
    )


def with_cohort(df: DataFrame, posts: DataFrame, users: DataFrame) -> DataFrame:
    """Add `is_veteran` by joining on `user_id`. Rows of unknown users are dropped."""
    return join_lookup(
        df,
        compute_veteran_flags(posts, users).select("user_id", "is_veteran"),
        "user_id",
    )


def get_cohort_first_questions(posts: DataFrame, users: DataFrame) -> DataFrame:
    """Return each user's first questions, including ties, with `is_veteran`. One aggregation computes time and flag."""
    first_asked_at = F.min(when(is_question(), col("created_at"))).alias("created_at")
    askers = (
        get_posts_with_account_age(posts, users)
        .groupBy("user_id")
        .agg(first_asked_at, F.max("in_window").alias("is_veteran"))
    )
    return with_default_metrics(
        questions(get_user_posts(posts)).join(askers, ["user_id", "created_at"])
    )


def summarize_askers(
    posts: DataFrame,
    users: DataFrame,
    windows: Sequence[ActivityWindow] = (VETERAN_WINDOW,),
) -> DataFrame:
    """Return one row per asker and window with `is_veteran`, the number of `first_questions` and their summed metrics.

    Each input is read once, which matters when it is parsed from XML, and is pre-aggregated before the join.
    Time is bucketed into slots no longer than the shortest window. A window that contains any post of a slot
    must contain the slot's earliest or latest post, so only those two are kept; the same applies to the sign-up
    times of duplicate user records. Even very active users contribute only a few rows per year to the join.
    """
    slot_seconds = min(window.seconds for window in windows)
    ages = array(
        *(
            col(post) - col(signup)
            for post in ("earliest", "latest")
            for signup in ("joined", "rejoined")
        )
    )
    veteran_flags = [
        struct(
            lit(window.start_day).alias("start_day"),
            F.max(exists(ages, window.contains).cast("int")).alias("is_veteran"),
        )
        for window in windows
    ]
    return (
        _activity_by_slot(posts, slot_seconds)
        .join(_signups_by_slot(users, slot_seconds), "user_id")
        .groupBy("user_id")
        .agg(
            F.min("signed_up_at").alias("signed_up_at"),
            F.min("asked").alias("asked"),
            array(*veteran_flags).alias("verdicts"),
        )
        .filter(col("asked").isNotNull())
        .select("user_id", "signed_up_at", "asked.*", inline("verdicts"))
    )


def _signups_by_slot(users: DataFrame, slot_seconds: int) -> DataFrame:
    epoch_seconds = to_epoch_seconds("signed_up_at")
    by_slot = get_signups(users).groupBy(
        "user_id", time_bucket("signed_up_at", slot_seconds)
    )
    return by_slot.agg(
        F.min("signed_up_at").alias("signed_up_at"),
        F.min(epoch_seconds).alias("joined"),
        F.max(epoch_seconds).alias("rejoined"),
    )


def _activity_by_slot(posts: DataFrame, slot_seconds: int) -> DataFrame:
    """Compute the `earliest` and `latest` post times and the first questions' totals (`asked`) per user and slot."""
    epoch_seconds = to_epoch_seconds("created_at")
    asked_at = when(is_question(), col("created_at")).alias("asked_at")
    question_totals = when(
        col("asked_at").isNotNull(), struct("asked_at", "first_questions", *METRICS)
    )
    return (
        with_default_metrics(get_user_posts(posts))
        .groupBy(
            "user_id", time_bucket("created_at", slot_seconds).alias("slot"), asked_at
        )
        .agg(
            F.min(epoch_seconds).alias("earliest"),
            F.max(epoch_seconds).alias("latest"),
            count("*").alias("first_questions"),
            *(F.sum(col(metric).cast("double")).alias(metric) for metric in METRICS),
        )
        .groupBy("user_id", "slot")
        .agg(
            F.min("earliest").alias("earliest"),
            F.max("latest").alias("latest"),
            F.min(question_totals).alias("asked"),
        )
    )


def _cohort_aggs() -> list[Column]:
    means = [
        (F.sum(metric) / F.sum("first_questions")).alias(f"avg_{name}")
        for metric, name in METRICS.items()
    ]
    return [
        count("*").alias("users"),
        F.sum("first_questions").alias("first_questions"),
        *means,
    ]


def compute_cohort_means(
    posts: DataFrame, users: DataFrame, window: ActivityWindow = VETERAN_WINDOW
) -> DataFrame:
    """Compute each cohort's asker and first-question counts, and its mean score, views, answers and favorites."""
    return (
        summarize_askers(posts, users, [window])
        .groupBy("is_veteran")
        .agg(*_cohort_aggs())
    )


def pivot_cohort_means(means: DataFrame) -> DataFrame:
    """Pivot the cohort means into one row, from `vet_score` to `brief_favorites`. An empty cohort yields nulls."""
    return means.agg(
        *(
            F.max(when(col("is_veteran") == flag, col(f"avg_{name}"))).alias(
                f"{cohort}_{name}"
            )
            for cohort, flag in COHORTS.items()
            for name in METRICS.values()
        )
    )


def veteran_comparison(
    posts: DataFrame, users: DataFrame, window: ActivityWindow = VETERAN_WINDOW
) -> DataFrame:
    """Return the mean first-question metrics of veteran and brief users in one row."""
    return pivot_cohort_means(compute_cohort_means(posts, users, window))


def compute_cohort_means_by_signup_year(
    posts: DataFrame, users: DataFrame
) -> DataFrame:
    """Compute the cohort means per sign-up year, plus an `all` rollup across years."""
    years = array(year("signed_up_at").cast("string"), lit("all"))
    summaries = summarize_askers(posts, users).withColumn("signup_year", explode(years))
    return summaries.groupBy("signup_year", "is_veteran").agg(*_cohort_aggs())


def sweep_activity_windows(
    posts: DataFrame,
    users: DataFrame,
    windows: Sequence[ActivityWindow] = SWEEP_WINDOWS,
) -> DataFrame:
    """Compute the cohort means for several veteran activity windows in a single pass."""
    summaries = summarize_askers(posts, users, windows)
    return (
        summaries.groupBy("start_day", "is_veteran")
        .agg(*_cohort_aggs())
        .drop("first_questions")
    )


def _unpivot_metrics(posts: DataFrame, users: DataFrame) -> DataFrame:
    return get_cohort_first_questions(posts, users).unpivot(
        "is_veteran", list(METRICS), "metric", "value"
    )


def compute_cohort_quantiles(
    posts: DataFrame,
    users: DataFrame,
    percentiles: Sequence[int] = PERCENTILES,
    accuracy: int = 10_000,
) -> DataFrame:
    """Approximate each metric's percentiles per cohort using mergeable sketches with a rank error of 1 / `accuracy`."""
    quantiles = percentile_approx(
        "value", [percentile / 100 for percentile in percentiles], accuracy
    )
    return (
        _unpivot_metrics(posts, users)
        .groupBy("is_veteran", "metric")
        .agg(
            count("*").alias("first_questions"),
            map_from_arrays(lit(list(percentiles)), quantiles).alias("values"),
        )
        .select("*", explode("values").alias("percentile", "value"))
        .select("is_veteran", "metric", "percentile", "first_questions", "value")
    )


def bootstrap_cohort_differences(
    posts: DataFrame,
    users: DataFrame,
    replicates: int = 2_000,
    confidence: float = 0.95,
) -> DataFrame:
    """Compute each metric's difference in means (veteran minus brief) with a percentile bootstrap confidence interval."""
    histogram = materialize(
        _unpivot_metrics(posts, users).groupBy("metric", "is_veteran", "value").count()
    )

    def cohort_difference(column: str) -> Column:
        veteran_mean, brief_mean = (
            F.max(when(col("is_veteran") == flag, col(column))) for flag in (1, 0)
        )
        return (veteran_mean - brief_mean).alias(column)

    return (
        compute_bootstrap_means(histogram, ["metric", "is_veteran"], replicates)
        .groupBy("metric", "replicate")
        .agg(cohort_difference("mean"), cohort_difference("resampled_mean"))
        .dropna()
        .groupBy("metric")
        .agg(
            F.max("mean").alias("gap"),
            F.percentile("resampled_mean", (1 - confidence) / 2).alias("low"),
            F.percentile("resampled_mean", (1 + confidence) / 2).alias("high"),
        )
    )


def compute_signup_retention(
    posts: DataFrame, users: DataFrame, period_days: int = 50
) -> DataFrame:
    """Compute the fraction of each sign-up month's users who post in each period after signing up."""
    signup_month = month_start("signed_up_at").alias("signup_month")
    start_day = (
        floor(col("age_seconds") / (period_days * SECONDS_PER_DAY)) * period_days
    ).cast("int")
    activity = (
        get_posts_with_account_age(posts, users)
        .filter(col("age_seconds") >= 0)
        .groupBy(signup_month, start_day.alias("start_day"))
        .agg(count_distinct("user_id").alias("active_users"), count("*").alias("posts"))
    )
    cohort_sizes = (
        get_signups(users).groupBy(signup_month).agg(count("*").alias("cohort_users"))
    )
    retention = (col("active_users") / col("cohort_users")).alias("retention")
    return activity.join(cohort_sizes, "signup_month").select(
        "signup_month", "start_day", "cohort_users", "active_users", "posts", retention
    )


def _veteran_rates(askers: DataFrame, group_by: Column | str) -> DataFrame:
    return askers.groupBy(group_by).agg(
        count("*").alias("users"),
        F.sum("is_veteran").alias("veterans"),
        avg("is_veteran").alias("veteran_rate"),
    )


def compute_veteran_rate_by_first_tag(posts: DataFrame, users: DataFrame) -> DataFrame:
    """For each tag, compute the veteran rate among users who used it on a first question."""
    first_tags = get_cohort_first_questions(posts, users).select(
        "user_id", "is_veteran", explode(distinct_tags()).alias("tag")
    )
    return _veteran_rates(first_tags.distinct(), "tag")


def compute_veteran_rate_by_first_response(
    posts: DataFrame, users: DataFrame
) -> DataFrame:
    """Compute the veteran rate by how soon another user answered the asker's first question."""
    first_question = F.min(when(is_question(), struct("created_at", "post_id"))).alias(
        "first"
    )
    by_user = (
        get_posts_with_account_age(posts, users)
        .groupBy("user_id")
        .agg(first_question, F.max("in_window").alias("is_veteran"))
    )
    first_questions = by_user.filter(col("first").isNotNull()).select(
        "user_id", "is_veteran", "first.*"
    )
    answered_at = when(
        col("answerer").eqNullSafe(col("user_id")), col("other_at")
    ).otherwise(col("first_at"))
    response_bucket = (
        when(answered_at.isNull(), "never")
        .when(answered_at <= col("created_at") + duration(hours=1), "within_hour")
        .when(answered_at <= col("created_at") + duration(hours=24), "within_day")
        .otherwise("later")
    )
    responses = first_questions.join(_first_two_answerers(posts), "post_id", "left")
    return _veteran_rates(responses, response_bucket.alias("response"))


def _first_two_answerers(posts: DataFrame) -> DataFrame:
    """Return each question's first `answerer` and the earliest answer times of its first two distinct answerers."""
    by_answerer = (
        filter_answers(posts)
        .filter(col("created_at").isNotNull())
        .groupBy(col("parent_id").alias("post_id"), "owner_user_id")
        .agg(F.min("created_at").alias("at"))
    )
    is_first = col("rank") == 1
    return (
        top_k_per_group(by_answerer, ["post_id"], ["at", "owner_user_id"], 2)
        .groupBy("post_id")
        .agg(
            F.max(when(is_first, col("owner_user_id"))).alias("answerer"),
            F.min("at").alias("first_at"),
            F.max(when(~is_first, col("at"))).alias("other_at"),
        )
    )
