"""Save and load trained top-tag classifiers for scoring in other applications."""

from __future__ import annotations

import json

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import Row, SparkSession

from threadmill.models.evaluation import Classifier
from threadmill.models.linear import LinearClassifier
from threadmill.models.logistic import LogisticClassifier, Setting
from threadmill.plans.text import TfidfModel
from threadmill.sources import files

_METADATA_FILE = "classifier.json"


def save_classifier(spark: SparkSession, classifier: Classifier, path: str) -> None:
    """Save the model, its feature settings and its top tags to a new directory.

    The metadata file is written last, so a partially saved classifier cannot be loaded.
    """
    if isinstance(classifier, LogisticClassifier):
        metadata = {"kind": "logistic", "setting": classifier.setting._asdict()}
    else:
        vocabulary = [term.asDict() for term in classifier.weighting.known]
        metadata = {
            "kind": "linear",
            "vocabulary": vocabulary,
            "training_size": classifier.training_size,
        }
    if files.exists(spark, f"{path}/regression"):
        raise FileExistsError(f"Output already exists: {path}")
    classifier.regression.save(f"{path}/regression")
    files.write_text_atomically(
        spark,
        path,
        _METADATA_FILE,
        json.dumps({**metadata, "top_tags": classifier.top_tags}),
    )


def load_classifier(spark: SparkSession, path: str) -> Classifier:
    """Load the classifier that `save_classifier` wrote to `path`."""
    if not files.exists(spark, f"{path}/{_METADATA_FILE}"):
        raise FileNotFoundError(f"No classifier has been saved to {path}")
    metadata = json.loads(files.read_text(spark, f"{path}/{_METADATA_FILE}"))
    if metadata["kind"] == "logistic":
        regression = LogisticRegressionModel.load(f"{path}/regression")
        return LogisticClassifier(
            regression, Setting(**metadata["setting"]), metadata["top_tags"]
        )
    tfidf_model = TfidfModel.over([Row(**term) for term in metadata["vocabulary"]])
    regression = LinearRegressionModel.load(f"{path}/regression")
    return LinearClassifier(
        regression, tfidf_model, metadata["top_tags"], metadata["training_size"]
    )
