"""Configurable experiments for tuning and evaluating the logistic top-tag classifier."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from threadmill.models.evaluation import evaluate
from threadmill.models.labels import TOP_K, has_any_tag
from threadmill.models.logistic import (
    FOLDS,
    GRID,
    LogisticClassifier,
    Setting,
    cross_validate,
    build_hashed_training_set,
)
from threadmill.sources.workspace import materialize


@dataclass(frozen=True)
class Experiment:
    name: str = "default"
    top_k: int = TOP_K
    grid: Sequence[Setting] = GRID
    folds: int = FOLDS

    def run(self, train: DataFrame, test: DataFrame) -> DataFrame:
        """Return one cross-validation result per setting. Refit the best on all of `train` and evaluate it on `test`."""
        training = build_hashed_training_set(train, self.grid, self.top_k)
        cv_results = materialize(cross_validate(training, self.grid, self.folds))
        best_setting = Setting(
            *cv_results.filter("is_best").select(*Setting._fields).first()
        )
        labelled = test.withColumn("label", has_any_tag(training.top_tags))
        test_metrics = evaluate(
            {self.name: LogisticClassifier.fit(training, best_setting)}, labelled
        ).first()
        return cv_results.select(
            lit(self.name).alias("experiment"),
            lit(self.top_k).alias("top_k"),
            lit(self.folds).alias("folds"),
            *Setting._fields,
            col("questions").alias("train_questions"),
            lit(training.questions.filter("label = 1").count())
            .cast("bigint")
            .alias("train_positives"),
            lit(test_metrics.positives).cast("bigint").alias("test_positives"),
            "mean_auc",
            "is_best",
            when(col("is_best"), lit(test_metrics.auc).cast("double")).alias(
                "test_auc"
            ),
        )
