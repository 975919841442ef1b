"""Predict whether a user will become a veteran, based on their first question."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    count_if,
    length,
    lit,
    log1p,
    signum,
)

from threadmill.functions.tags import distinct_tags
from threadmill.models.logistic import fit_without_summary, with_probability
from threadmill.plans.cohorts import with_cohort
from threadmill.plans.posts import get_first_question_per_user
from threadmill.schema import DATED_POSTS, METRICS
from threadmill.sources.workspace import materialize_with_metrics

COUNTERS = (*METRICS, "comment_count")


def question_features() -> Column:
    """Build a question's engagement and content features, log-scaled to compress heavy tails."""
    content_features = [
        length("body"),
        length("title"),
        array_size(distinct_tags()),
        col("body").contains("<code>"),
    ]
    features = [
        coalesce(feature.cast("double"), lit(0.0))
        for feature in (*map(col, COUNTERS), *content_features)
    ]
    return array(*(signum(feature) * log1p(F.abs(feature)) for feature in features))


def predict_veterans(
    posts: DataFrame, users: DataFrame, train_before: str
) -> DataFrame:
    """Train on askers who signed up before `train_before` and predict a `probability` for each later asker."""
    post_features = posts.select(
        "post_id", *DATED_POSTS.required, question_features().alias("amounts")
    )
    first_questions = with_cohort(
        get_first_question_per_user(post_features), posts, users
    )
    is_training = (col("created_at") < lit(train_before).cast("timestamp_ntz")).alias(
        "is_training"
    )
    askers, metrics = materialize_with_metrics(
        first_questions.join(users.select("user_id", is_training), "user_id"),
        training=count_if("is_training"),
    )
    askers = askers.withColumn("features", array_to_vector("amounts"))
    held_out = askers.filter(~col("is_training"))
    if metrics["training"]:
        estimator = LogisticRegression(labelCol="is_veteran", regParam=0.01, maxIter=25)
        scored = with_probability(
            fit_without_summary(estimator, askers.filter("is_training")),
            held_out,
            "probability",
        )
    else:
        scored = held_out.withColumn("probability", lit(0.5))
    return scored.select(
        "user_id",
        col("post_id").alias("first_question_id"),
        "is_veteran",
        "probability",
    )
