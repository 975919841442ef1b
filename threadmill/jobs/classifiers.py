"""Jobs that train on the `train` folder and predict tags for the `test` folder or for another site."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from threadmill import dump
from threadmill.models import evaluation, logistic, retention
from threadmill.models.experiments import Experiment
from threadmill.models.labels import TrainingSet, has_any_tag
from threadmill.models.linear import LinearClassifier
from threadmill.models.logistic import LogisticClassifier
from threadmill.models.saving import load_classifier, save_classifier
from threadmill.models.suggestions import TagSuggester
from threadmill.plans.posts import filter_questions_with_body
from threadmill.schema import (
    POSTS,
    SCORABLE_POSTS,
    TRAINING_POSTS,
    USERS,
    ValidationProfile,
)
from threadmill.sources.records import read_valid_questions
from threadmill.sources.tables import (
    export_archives,
    read_archive,
    read_table,
    read_tables,
)
from threadmill.sources.workspace import new_scratch_path, write_and_reload


def _read_archived_questions(
    spark: SparkSession,
    data_dir: str,
    archive: str,
    profile: ValidationProfile = TRAINING_POSTS,
) -> DataFrame:
    return read_valid_questions(read_archive(spark, data_dir, archive), profile)


def training_set(spark: SparkSession, data_dir: str) -> TrainingSet:
    """Build a labelled training set from the questions in the archived `train` folder."""
    return TrainingSet.from_posts(
        _read_archived_questions(spark, data_dir, "train_lines")
    )


def predict_top_tag(
    spark: SparkSession, data_dir: str, model: str = "logistic"
) -> DataFrame:
    """Predict from body text whether each test question in the dump files has a top-ten tag."""
    train_dir, test_dir = export_archives(spark, data_dir, "train_lines", "test_lines")
    return dump.predict_top_tag(spark, train_dir, test_dir, model)


def predict_top_tag_tuned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `predict_top_tag` with logistic regression tuned by five-fold cross-validation."""
    return predict_top_tag(spark, data_dir, "tuned")


def predict_top_tag_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `predict_top_tag` with a least-squares model on TF-IDF features."""
    return predict_top_tag(spark, data_dir, "tfidf")


def run_top_tag_experiments(
    spark: SparkSession,
    data_dir: str,
    top_k: int = 5,
    folds: int = 3,
    num_features: Sequence[int] = (500, 4_000),
    reg_params: Sequence[float] = (0.05,),
) -> DataFrame:
    """Tune and evaluate the classifier on the dump files with the `default` and `custom` configurations."""
    experiments = [
        Experiment(),
        Experiment(
            "custom", top_k, logistic.build_param_grid(num_features, reg_params), folds
        ),
    ]
    return dump.run_experiments(
        spark,
        *export_archives(spark, data_dir, "train_lines", "test_lines"),
        experiments,
    )


def label_top_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label training and test questions by whether they have one of the ten most common training tags."""
    training = training_set(spark, data_dir)
    test_df = _read_archived_questions(spark, data_dir, "test_lines")
    train_labels_df = training.questions.select(
        lit("train").alias("dataset"), "post_id", "label"
    )
    return train_labels_df.union(
        test_df.select(lit("test"), "post_id", has_any_tag(training.top_tags))
    )


def order_by_post_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the test questions by post ID to match the prediction output order."""
    test_df = _read_archived_questions(spark, data_dir, "test_lines", SCORABLE_POSTS)
    return evaluation.sort_by_post_id(test_df.select("post_id", "body"))


def fit_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the logistic classifier and return training metrics for comparison with held-out metrics."""
    training = training_set(spark, data_dir)
    return evaluation.evaluate(
        {"logistic": LogisticClassifier.fit(training)}, training.questions
    )


def fit_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the linear classifier and return training metrics for comparison with held-out metrics."""
    training = training_set(spark, data_dir)
    return evaluation.evaluate(
        {"tfidf": LinearClassifier.fit(training)}, training.questions
    )


def _held_out_probabilities(
    spark: SparkSession, data_dir: str, probability_col: str
) -> DataFrame:
    classifier = LogisticClassifier.fit(training_set(spark, data_dir))
    test_df = _read_archived_questions(spark, data_dir, "test_lines").withColumn(
        "label", has_any_tag(classifier.top_tags)
    )
    return classifier.score(test_df, probability_col)


def threshold_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the logistic classifier's held-out precision and recall at thresholds from 0.1 to 0.9."""
    return evaluation.threshold_sweep(_held_out_probabilities(spark, data_dir, "score"))


def top_tag_calibration(
    spark: SparkSession, data_dir: str, num_bins: int = 10
) -> DataFrame:
    """Evaluate the logistic classifier's probability calibration on held-out questions."""
    return evaluation.calibration(
        _held_out_probabilities(spark, data_dir, "probability"), num_bins
    )


def cross_validate_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the logistic regression hyperparameter grid with five-fold cross-validation."""
    return logistic.cross_validate(training_set(spark, data_dir))


def best_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hyperparameters with the highest cross-validated ROC AUC."""
    return cross_validate_grid(spark, data_dir).filter("is_best").drop("is_best")


def compare_top_tag_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the three top-tag classifiers on the held-out questions."""
    return evaluation.compare_models(
        training_set(spark, data_dir),
        _read_archived_questions(spark, data_dir, "test_lines"),
    )


def top_tag_term_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the linear top-tag classifier's positive and negative weights for body terms."""
    return LinearClassifier.fit(training_set(spark, data_dir)).term_weights(spark)


def score_questions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save a trained classifier to `model/`, reload it, and write scores for the typed posts table to `scores/`."""
    output_dir = output_dir or new_scratch_path(spark, "scoring")
    save_classifier(
        spark,
        LogisticClassifier.fit(training_set(spark, data_dir)),
        f"{output_dir}/model",
    )
    classifier = load_classifier(spark, f"{output_dir}/model")
    scored_df = classifier.score(
        filter_questions_with_body(read_table(spark, data_dir, POSTS))
    )
    label = has_any_tag(classifier.top_tags).alias("label")
    return write_and_reload(
        scored_df.select("post_id", label, "probability", "prediction"),
        f"{output_dir}/scores",
    )


def suggest_question_tags(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Suggest `k` of the 100 most common tags for each test question based on its body."""
    suggester = TagSuggester.fit(
        _read_archived_questions(spark, data_dir, "train_lines")
    )
    return suggester.suggest(
        _read_archived_questions(spark, data_dir, "test_lines", SCORABLE_POSTS), k
    )


def predict_veteran(
    spark: SparkSession, data_dir: str, train_before: str = "2021-07-01"
) -> DataFrame:
    """Predict veteran status from the first question of each user who signed up on or after `train_before`."""
    return retention.predict_veterans(
        *read_tables(spark, data_dir, POSTS, USERS), train_before
    )
