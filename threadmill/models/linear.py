"""Least squares on TF-IDF weights: a top-tag classifier with interpretable per-term coefficients."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession

from threadmill.models.labels import TrainingSet, above_threshold
from threadmill.plans.text import TfidfModel, with_terms
from threadmill.sources.workspace import cached

INTERCEPT_TERM = "(intercept)"
MAX_ITERATIONS = 5_000


@dataclass(frozen=True)
class LinearClassifier:
    """A top-tag classifier with one coefficient per term. Model size depends on the vocabulary, not the row count."""

    regression: LinearRegressionModel
    weighting: TfidfModel
    top_tags: list[str]
    training_size: int

    @classmethod
    def fit(
        cls, training: TrainingSet, max_iterations: int = MAX_ITERATIONS
    ) -> LinearClassifier:
        """Fit with L-BFGS, which uses memory linear in the vocabulary size. Raise if it does not converge."""
        with cached(
            with_terms(training.examples).select("label", "terms")
        ) as documents:
            tfidf_model = TfidfModel.fit(documents)
            estimator = LinearRegression(
                featuresCol="weights", solver="l-bfgs", maxIter=max_iterations
            )
            regression = estimator.fit(
                tfidf_model.transform(documents).coalesce(training.partitions)
            )
        if regression.summary.totalIterations >= max_iterations:
            raise RuntimeError(
                f"Least squares did not converge in {max_iterations} iterations"
            )
        return cls(regression, tfidf_model, training.top_tags, training.size)

    def score(self, questions: DataFrame, output_col: str = "score") -> DataFrame:
        """Add the raw regression score, which is not bounded to [0, 1], and the 0/1 `prediction`."""
        features_df = self.weighting.transform(with_terms(questions))
        scored = self.regression.transform(
            features_df, {self.regression.predictionCol: output_col}
        )
        return scored.select(
            *questions.columns,
            output_col,
            above_threshold(output_col).alias("prediction"),
        )

    def term_weights(self, spark: SparkSession) -> DataFrame:
        """Return each term's `coefficient`, plus a row for the intercept. Positive values indicate a top tag."""
        coefficients = self.regression.coefficients.toArray().tolist()
        rows = [
            (entry.term, entry.doc_freq, value)
            for entry, value in zip(self.weighting.known, coefficients)
        ]
        rows.append((INTERCEPT_TERM, self.training_size, self.regression.intercept))
        return spark.createDataFrame(
            rows, "term string, doc_freq bigint, coefficient double"
        )
