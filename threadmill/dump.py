"""Run the main analyses directly on directories of XML files. Any input path may also be a file or a glob pattern."""

from __future__ import annotations

import re
import uuid
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from threadmill import schema
from threadmill.concurrency import run_concurrently
from threadmill.models import tag_vectors
from threadmill.models.evaluation import Classifier, evaluate, sort_by_post_id
from threadmill.models.experiments import Experiment
from threadmill.models.labels import TOP_K, TrainingSet, has_any_tag
from threadmill.models.linear import LinearClassifier
from threadmill.models.logistic import (
    DEFAULT_SETTING,
    FOLDS,
    GRID,
    LogisticClassifier,
    Setting,
    build_hashed_training_set,
)
from threadmill.models.tag_vectors import SkipGram
from threadmill.plans import cohorts, report
from threadmill.plans.cohorts import VETERAN_WINDOW, ActivityWindow
from threadmill.sources import files
from threadmill.sources.lines import read_lines, require_inputs
from threadmill.sources.records import read_valid_questions, read_valid_records


def write_report(
    spark: SparkSession, posts_dir: str, users_dir: str, output_dir: str
) -> DataFrame:
    """Write the five descriptive analyses to `output_dir/run-<number>/<analysis>` and return the combined results.

    Output is staged and published only after all five are written, at which point `read_report` returns the
    new run. If a run fails, the previous report remains current.
    """
    results = report.run_analyses(
        read_lines(spark, posts_dir), read_lines(spark, users_dir)
    )
    staging_dir = f"{output_dir}/_draft-{uuid.uuid4().hex}"
    run_concurrently(
        lambda analysis: results[analysis].write.parquet(f"{staging_dir}/{analysis}"),
        results,
    )
    files.move(
        spark, staging_dir, _run_folder(output_dir, _latest_run(spark, output_dir) + 1)
    )
    return report.combine_results(read_report(spark, output_dir))


def read_report(spark: SparkSession, output_dir: str) -> dict[str, DataFrame]:
    """Read the tables of the latest report, keyed by analysis name."""
    if not (run_number := _latest_run(spark, output_dir)):
        raise FileNotFoundError(f"No report has been written to {output_dir}")
    paths = [
        f"{_run_folder(output_dir, run_number)}/{analysis}"
        for analysis in report.ANALYSES
    ]
    return dict(
        zip(
            report.ANALYSES,
            run_concurrently(lambda path: spark.read.parquet(path), paths),
        )
    )


def _run_folder(output_dir: str, run_number: int) -> str:
    return f"{output_dir}/run-{run_number:06d}"


def _latest_run(spark: SparkSession, output_dir: str) -> int:
    matches = (
        re.fullmatch(r"run-(\d+)", name)
        for name in files.list_data_entries(spark, output_dir)
    )
    return max((int(match[1]) for match in matches if match), default=0)


def compare_veterans(
    spark: SparkSession,
    posts_dirs: Sequence[str],
    users_dir: str,
    window: ActivityWindow = VETERAN_WINDOW,
) -> DataFrame:
    """Compare mean first-question engagement between the veteran and brief-user cohorts across all `posts_dirs`."""
    posts = read_valid_records(
        read_lines(spark, *posts_dirs), schema.POSTS_WITH_METRICS
    )
    users = read_valid_records(read_lines(spark, users_dir), schema.DATED_USERS)
    return cohorts.veteran_comparison(posts, users, window)


def _learn_tag_vectors(
    spark: SparkSession, posts_dirs: Sequence[str], config: SkipGram
) -> DataFrame:
    sentences = tag_vectors.build_tag_sentences(
        read_valid_records(read_lines(spark, *posts_dirs), schema.TAGGED_POSTS)
    )
    return tag_vectors.learn_tag_vectors(sentences, config)


def related_tags(
    spark: SparkSession,
    posts_dirs: Sequence[str],
    tag: str,
    k: int = 25,
    config: SkipGram = SkipGram(),
) -> DataFrame:
    """Train tag vectors on all `posts_dirs` and return the `k` tags most similar to `tag`."""
    return tag_vectors.related_tags(
        _learn_tag_vectors(spark, posts_dirs, config), tag, k
    )


def train_tag_vectors(
    spark: SparkSession,
    posts_dirs: Sequence[str],
    output_dir: str,
    config: SkipGram = SkipGram(),
) -> DataFrame:
    """Train tag vectors on all `posts_dirs`, save them for later lookups, and return the saved vectors."""
    tag_vectors.save_tag_vectors(
        _learn_tag_vectors(spark, posts_dirs, config), config, output_dir
    )
    return tag_vectors.load_tag_vectors(spark, output_dir)


def train_classifier(
    spark: SparkSession,
    train_dir: str,
    model: str = "logistic",
    top_k: int = TOP_K,
    grid: Sequence[Setting] = GRID,
    folds: int = FOLDS,
) -> Classifier:
    """Train a classifier that predicts from a question's body whether it has one of the `top_k` tags.

    `model` is `logistic`, `tfidf` or `tuned`. The `tuned` model cross-validates `grid` using `folds` folds.
    """
    posts = read_valid_questions(read_lines(spark, train_dir), schema.TRAINING_POSTS)
    if model == "logistic":
        return LogisticClassifier.fit(
            build_hashed_training_set(posts, [DEFAULT_SETTING], top_k)
        )
    if model == "tuned":
        return LogisticClassifier.tune(
            build_hashed_training_set(posts, grid, top_k), grid, folds
        )
    if model == "tfidf":
        return LinearClassifier.fit(TrainingSet.from_posts(posts, top_k))
    raise ValueError(f"model must be 'logistic', 'tuned' or 'tfidf', not {model!r}")


def score_questions(
    spark: SparkSession, classifier: Classifier, posts_dir: str
) -> DataFrame:
    """Return the classifier's score and prediction for each question in `posts_dir`, sorted by ascending post ID."""
    questions = read_valid_questions(
        read_lines(spark, posts_dir), schema.SCORABLE_POSTS
    )
    return sort_by_post_id(classifier.score(questions).drop("post_type_id", "body"))


def evaluate_classifiers(
    spark: SparkSession, classifiers: Mapping[str, Classifier], posts_dir: str
) -> DataFrame:
    """Evaluate each named classifier on the tagged questions in `posts_dir`. All must share the same top tags."""
    top_tag_sets = {
        frozenset(classifier.top_tags) for classifier in classifiers.values()
    }
    if len(top_tag_sets) != 1:
        raise ValueError(
            "Only classifiers that were trained for the same top tags can be compared"
        )
    questions = read_valid_questions(
        read_lines(spark, posts_dir), schema.TRAINING_POSTS
    )
    return evaluate(
        classifiers, questions.withColumn("label", has_any_tag(sorted(*top_tag_sets)))
    )


def run_experiments(
    spark: SparkSession,
    train_dir: str,
    test_dir: str,
    experiments: Sequence[Experiment],
) -> DataFrame:
    """Run experiments concurrently, each tuning the logistic classifier on `train_dir` and evaluating it on `test_dir`."""
    train, test = (
        read_valid_questions(read_lines(spark, path), schema.TRAINING_POSTS)
        for path in (train_dir, test_dir)
    )
    return reduce(
        DataFrame.union,
        run_concurrently(lambda experiment: experiment.run(train, test), experiments),
    )


def predict_top_tag(
    spark: SparkSession,
    train_dir: str,
    test_dir: str,
    model: str = "logistic",
    top_k: int = TOP_K,
    grid: Sequence[Setting] = GRID,
    folds: int = FOLDS,
) -> DataFrame:
    """Train on `train_dir` and score `test_dir`. The `tuned` model adds its selected hyperparameters as columns."""
    require_inputs(spark, train_dir, test_dir)
    classifier = train_classifier(spark, train_dir, model, top_k, grid, folds)
    predictions = score_questions(spark, classifier, test_dir)
    best_params = classifier.setting._asdict() if model == "tuned" else {}
    return predictions.withColumns(
        {name: lit(value) for name, value in best_params.items()}
    )
