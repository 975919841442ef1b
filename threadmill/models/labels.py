"""Labels for the top-tag classifiers: whether a question has one of the most frequent training tags."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrays_overlap, col, lit

from threadmill.functions.tags import lower_tags
from threadmill.plans.posts import questions
from threadmill.plans.tags import top_tags
from threadmill.session import get_parallelism
from threadmill.sources.files import get_total_bytes
from threadmill.sources.workspace import new_scratch_path, write_and_reload

THRESHOLD = 0.5
TOP_K = 10

_MIN_ROWS_PER_TASK = 4_000
_MAX_BYTES_PER_TASK = 128 << 20


def has_any_tag(tags: Sequence[str]) -> Column:
    """Return 1 if a post has any of `tags`, 0 if it has none, or null if its tag list is null."""
    return arrays_overlap(lower_tags(), lit(list(tags)).cast("array<string>")).cast(
        "int"
    )


def above_threshold(score_col: str, threshold: Column | float = THRESHOLD) -> Column:
    """Return the 0/1 prediction. A score exactly at the threshold gives 0."""
    return (col(score_col) > threshold).cast("int")


@dataclass(frozen=True)
class TrainingSet:
    """Labelled questions, parsed once and materialized for reuse across models.

    Each partition sends a full gradient in every training iteration, so `partitions` is capped at the number
    of task slots unless that would make the partitions too large.
    """

    questions: DataFrame
    size: int
    top_tags: list[str]
    partitions: int

    @classmethod
    def from_posts(cls, posts: DataFrame, top_k: int = TOP_K) -> TrainingSet:
        spark = posts.sparkSession
        scratch_path = new_scratch_path(spark, "training")
        questions_df = write_and_reload(questions(posts), scratch_path)
        row_count = questions_df.count()
        tags = [row.tag for row in top_tags(questions_df, top_k).collect()]
        parallelism = min(1 + row_count // _MIN_ROWS_PER_TASK, get_parallelism(spark))
        partitions = max(
            parallelism, get_total_bytes(spark, scratch_path) // _MAX_BYTES_PER_TASK
        )
        return cls(
            questions_df.withColumn("label", has_any_tag(tags)),
            row_count,
            tags,
            partitions,
        )

    @property
    def examples(self) -> DataFrame:
        """The training rows. An empty set falls back to one empty body per class, which gives a probability of 0.5."""
        if self.size:
            return self.questions
        classes = self.questions.sparkSession.range(2, numPartitions=1)
        return classes.select("id", lit(""), col("id").cast("int")).toDF(
            "post_id", "body", "label"
        )
