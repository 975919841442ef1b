"""Evaluation of top-tag classifiers on labelled questions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    explode,
    floor,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    struct,
    try_divide,
)

from threadmill.concurrency import run_concurrently
from threadmill.models.labels import TrainingSet, above_threshold, has_any_tag
from threadmill.models.linear import LinearClassifier
from threadmill.models.logistic import LogisticClassifier
from threadmill.operators.statistics import compute_roc_auc, fill_missing_groups
from threadmill.plans.posts import questions
from threadmill.sources.workspace import materialize

Classifier = LogisticClassifier | LinearClassifier

FITTERS = {
    "logistic": LogisticClassifier.fit,
    "tuned": LogisticClassifier.tune,
    "tfidf": LinearClassifier.fit,
}
THRESHOLDS = tuple(tenths / 10 for tenths in range(1, 10))


def sort_by_post_id(df: DataFrame) -> DataFrame:
    """Sort by `post_id`. A unique secondary sort key lets a skewed id be split across partitions.

    The input is materialized first; otherwise range-partition sampling would cause it to be computed twice.
    """
    with_row_id = materialize(df.withColumn("_place", monotonically_increasing_id()))
    return with_row_id.orderBy("post_id", "_place").drop("_place")


def threshold_sweep(
    scored: DataFrame, thresholds: Sequence[float] = THRESHOLDS
) -> DataFrame:
    """Compute predicted positives, true positives, precision and recall at each threshold from `score` and `label`."""
    prediction = above_threshold("score", col("threshold"))
    true_positives = F.sum(prediction * col("label"))
    return (
        scored.select(
            "score", "label", explode(lit(list(thresholds))).alias("threshold")
        )
        .groupBy("threshold")
        .agg(
            F.sum(prediction).alias("predicted"),
            true_positives.alias("true_positives"),
            try_divide(true_positives, F.sum(prediction)).alias("precision"),
            try_divide(true_positives, F.sum("label")).alias("recall"),
        )
    )


def calibration(scored: DataFrame, n_bins: int = 10) -> DataFrame:
    """Bin rows by `probability` and return each bin's mean prediction and observed positive rate of `label`."""
    bin_index = least(floor(col("probability") * n_bins), lit(n_bins - 1))
    return scored.groupBy((bin_index / n_bins).alias("band_min")).agg(
        count("*").alias("questions"),
        avg("probability").alias("mean_probability"),
        avg("label").alias("observed_rate"),
    )


def evaluate(classifiers: Mapping[str, Classifier], labelled: DataFrame) -> DataFrame:
    """Compute class counts, true and false positives, accuracy and exact ROC AUC for each `model`."""
    scores = []
    for index, (name, classifier) in enumerate(classifiers.items()):
        labelled = classifier.score(labelled, f"score_{index}").drop("prediction")
        scores.append(
            struct(lit(name).alias("model"), col(f"score_{index}").alias("score"))
        )
    scored = materialize(labelled.select("label", inline(array(*scores))))
    prediction = above_threshold("score")
    label = col("label")
    metrics = scored.groupBy("model").agg(
        F.sum(prediction * label).alias("true_positives"),
        F.sum(prediction * (1 - label)).alias("false_positives"),
        avg((prediction == label).cast("int")).alias("accuracy"),
    )
    count_cols = ["positives", "negatives", "true_positives", "false_positives"]
    report = (
        compute_roc_auc(scored, ["model"])
        .join(metrics, "model")
        .select("model", *count_cols, "accuracy", "auc")
    )
    return fill_missing_groups(report, "model", list(classifiers), count_cols)


def compare_models(training: TrainingSet, held_out_posts: DataFrame) -> DataFrame:
    """Fit the three classifiers concurrently and evaluate them on held-out questions."""
    classifiers = dict(
        zip(FITTERS, run_concurrently(lambda fit: fit(training), FITTERS.values()))
    )
    return evaluate(
        classifiers,
        questions(held_out_posts).withColumn("label", has_any_tag(training.top_tags)),
    )
