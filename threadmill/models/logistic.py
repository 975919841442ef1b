"""Logistic regression on hashed word counts, with cross-validated hyperparameter tuning."""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_set,
    desc_nulls_last,
    lit,
    pmod,
    when,
    xxhash64,
)

from threadmill.concurrency import run_concurrently
from threadmill.functions.arrays import posexplode_computed
from threadmill.functions.text import words
from threadmill.models.labels import TOP_K, TrainingSet, above_threshold
from threadmill.operators.ranking import top_k_rows
from threadmill.operators.statistics import compute_roc_auc
from threadmill.plans.text import HASH_BUCKETS
from threadmill.sources.workspace import materialize

MAX_ITERATIONS = 10
CONCURRENT_FITS = 10
FOLDS = 5


class Setting(NamedTuple):
    """Hyperparameters: the number of hash buckets and the L2 regularization strength."""

    num_features: int
    reg_param: float


def build_param_grid(
    num_features: Sequence[int], reg_params: Sequence[float]
) -> tuple[Setting, ...]:
    return tuple(
        Setting(buckets, float(penalty))
        for buckets in num_features
        for penalty in reg_params
    )


DEFAULT_SETTING = Setting(HASH_BUCKETS, 0.001)
GRID_BUCKETS = (100, 1000)
GRID_PENALTIES = (0.1, 0.01)
GRID = build_param_grid(GRID_BUCKETS, GRID_PENALTIES)


def fit_without_summary(
    estimator: LogisticRegression, df: DataFrame
) -> LogisticRegressionModel:
    """Fit a model and drop its training summary.

    The summary references the Spark session, which would be serialized with every scoring task. In Spark 4.1 that
    fails once anything in the session has used an `Observation`.
    """
    model = estimator.fit(df)
    model._java_obj.setSummary(df.sparkSession._jvm.scala.Option.empty())
    return model


def with_probability(
    model: LogisticRegressionModel, df: DataFrame, output_col: str
) -> DataFrame:
    """Add the positive-class probability as a scalar column."""
    scored = (
        model.setRawPredictionCol("")
        .setPredictionCol("")
        .setProbabilityCol(output_col)
        .transform(df)
    )
    return scored.withColumn(output_col, vector_to_array(output_col)[1])


def _build_hashing_tf(num_features: int) -> HashingTF:
    return HashingTF(
        inputCol="words", outputCol=f"counts_{num_features}", numFeatures=num_features
    )


def _build_logistic_regression(setting: Setting) -> LogisticRegression:
    return LogisticRegression(
        featuresCol=f"counts_{setting.num_features}",
        regParam=setting.reg_param,
        maxIter=MAX_ITERATIONS,
    )


@dataclass(frozen=True)
class LogisticClassifier:
    """A self-contained top-tag classifier. Model size depends on the number of hash buckets, not the row count."""

    regression: LogisticRegressionModel
    setting: Setting
    top_tags: list[str]

    @classmethod
    def fit(
        cls, training: TrainingSet, setting: Setting = DEFAULT_SETTING
    ) -> LogisticClassifier:
        return cls(
            fit_without_summary(
                _build_logistic_regression(setting),
                _get_hashed_features(training, [setting]),
            ),
            setting,
            training.top_tags,
        )

    @classmethod
    def tune(
        cls, training: TrainingSet, grid: Sequence[Setting] = GRID, folds: int = FOLDS
    ) -> LogisticClassifier:
        """Select the best setting by cross-validation and refit it on the full training set."""
        hashed = _get_hashed_features(training, grid)
        best_setting = grid[
            _rank_settings(hashed, grid, folds, training.partitions)
            .filter("rank = 1")
            .first()
            .setting
        ]
        return cls(
            fit_without_summary(_build_logistic_regression(best_setting), hashed),
            best_setting,
            training.top_tags,
        )

    def score(self, questions: DataFrame, output_col: str = "probability") -> DataFrame:
        """Add the top-tag probability and the 0/1 `prediction`, using only `body`. Supports streaming DataFrames."""
        hashed = _build_hashing_tf(self.setting.num_features).transform(
            questions.withColumn("words", words())
        )
        scored = with_probability(self.regression, hashed, output_col)
        return scored.select(
            *questions.columns,
            output_col,
            above_threshold(output_col).alias("prediction"),
        )


def cross_validate(
    training: TrainingSet, grid: Sequence[Setting] = GRID, folds: int = FOLDS
) -> DataFrame:
    """Return each setting's mean held-out ROC AUC, with the best setting flagged by `is_best`."""
    return _rank_settings(
        _get_hashed_features(training, grid), grid, folds, training.partitions
    ).select(
        *(
            lit(list(values))[col("setting")].alias(name)
            for name, values in zip(Setting._fields, zip(*grid))
        ),
        lit(training.size).cast("bigint").alias("questions"),
        "mean_auc",
        (col("rank") == 1).alias("is_best"),
    )


def build_hashed_training_set(
    posts: DataFrame, settings: Sequence[Setting], top_k: int = TOP_K
) -> TrainingSet:
    """Build a training set for `settings` only. It stores word counts, not bodies, so fits skip materializing them."""
    return TrainingSet.from_posts(_with_word_counts(posts, settings), top_k)


def _with_word_counts(posts: DataFrame, settings: Sequence[Setting]) -> DataFrame:
    hashed = posts.withColumn("words", words())
    for num_features in sorted({setting.num_features for setting in settings}):
        hashed = _build_hashing_tf(num_features).transform(hashed)
    return hashed.drop("body", "words")


def _get_hashed_features(
    training: TrainingSet, settings: Sequence[Setting]
) -> DataFrame:
    """Return materialized word counts for each `num_features` in `settings`, so that fits never re-read `body`."""
    examples = training.examples
    if "body" in examples.columns:
        examples = materialize(
            _with_word_counts(examples.select("post_id", "label", "body"), settings)
        )
    return examples.coalesce(training.partitions)


def _rank_settings(
    hashed: DataFrame, grid: Sequence[Setting], folds: int, partitions: int
) -> DataFrame:
    """Rank each `setting` (a grid index) by `mean_auc`. Folds are assigned by id, so duplicates cannot leak."""
    with_fold = hashed.withColumn("fold", pmod(xxhash64("post_id"), lit(folds)))
    fold_aucs = compute_roc_auc(
        _score_out_of_fold(with_fold, grid, partitions), ["setting", "fold"]
    )
    mean_aucs = fold_aucs.groupBy("setting").agg(avg("auc").alias("mean_auc"))
    return top_k_rows(mean_aucs, [desc_nulls_last("mean_auc"), "setting"], len(grid))


def _score_out_of_fold(
    hashed: DataFrame, grid: Sequence[Setting], partitions: int
) -> DataFrame:
    """Compute each question's `score` for every `setting`, using a model fitted on the other folds.

    The fits run concurrently, each on a share of the cluster. Scoring is then a single pass, in which each
    row is evaluated only by the models that held out its fold.
    """
    folds = sorted(hashed.agg(collect_set("fold")).first()[0])
    trials = list(itertools.product(range(len(grid)), folds)) if len(folds) > 1 else []
    examples = hashed.coalesce(math.ceil(partitions / CONCURRENT_FITS))

    def fit_trial(trial: tuple[int, int]) -> LogisticRegressionModel:
        grid_index, fold = trial
        return fit_without_summary(
            _build_logistic_regression(grid[grid_index]),
            examples.filter(col("fold") != fold),
        )

    scored, scores = hashed, [lit(0.0)] * len(grid)
    for (grid_index, fold), model in zip(
        trials, run_concurrently(fit_trial, trials, CONCURRENT_FITS)
    ):
        scored = with_probability(model, scored, f"score_{grid_index}_{fold}")
        scores[grid_index] = when(
            col("fold") == fold, col(f"score_{grid_index}_{fold}")
        ).otherwise(scores[grid_index])
    return scored.select("fold", "label", array(*scores).alias("scores")).select(
        "fold", "label", posexplode_computed("scores").alias("setting", "score")
    )
