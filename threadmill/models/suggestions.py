"""Suggest specific tags from the words in a question's body.

The model is one-vs-rest naive Bayes: each word in a body multiplies the tag's prior odds by a likelihood
ratio. Only tag-word pairs that co-occur significantly more often than chance are kept, which excludes stop
words. The model is a table and scoring is a join, so the vocabulary has no size limit.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    broadcast,
    col,
    collect_list,
    count,
    desc,
    explode,
    inline,
    lit,
    log,
    sqrt,
    struct,
)

from threadmill.functions.tags import distinct_tags
from threadmill.functions.text import words
from threadmill.models.labels import TrainingSet
from threadmill.operators.joins import join_lookup
from threadmill.operators.ranking import top_k_per_group
from threadmill.plans.posts import questions
from threadmill.plans.text import count_tag_word_pairs
from threadmill.sources.workspace import materialize

_STANDARD_DEVIATIONS = 3


def _log_odds(positives: Column, negatives: Column) -> Column:
    """Return smoothed log-odds as a decimal, so that sums are order-independent and identical bodies score equally."""
    return log((positives + 0.5) / (negatives + 0.5)).cast("decimal(7, 5)")


@dataclass(frozen=True)
class TagSuggester:
    """A tag model. `base_rates` has at most `max_tags` rows and is broadcast; `evidence` has a row per predictive word."""

    base_rates: DataFrame
    evidence: DataFrame

    @classmethod
    def fit(cls, posts: DataFrame, max_tags: int = 100) -> TagSuggester:
        training = TrainingSet.from_posts(posts, max_tags)
        tags = array_intersect(
            distinct_tags(), lit(training.top_tags).cast("array<string>")
        )
        base_rates = (
            training.questions.select(explode(tags).alias("tag"))
            .groupBy("tag")
            .agg(_log_odds(count("*"), training.size - count("*")).alias("base"))
        )
        expected_count = col("with_word") * (col("with_tag") / (training.size + 1))
        significance_margin = (
            col("shared") - expected_count - _STANDARD_DEVIATIONS * sqrt(expected_count)
        )
        posterior_log_odds = _log_odds(col("shared"), col("with_word") - col("shared"))
        prior_log_odds = _log_odds(col("with_tag"), training.size - col("with_tag"))
        tag_weight = struct(
            "tag", (posterior_log_odds - prior_log_odds).alias("weight")
        )
        evidence = (
            count_tag_word_pairs(training.questions, tags)
            .filter((col("shared") > 1) & (significance_margin > 0))
            .groupBy("word")
            .agg(collect_list(tag_weight).alias("hints"))
        )
        return cls(materialize(base_rates), materialize(evidence))

    def suggest(self, posts: DataFrame, k: int = 3) -> DataFrame:
        """Return the top `k` tags per question by log-odds. For duplicate ids, use the body that sorts last."""
        bodies = materialize(
            questions(posts).groupBy("post_id").agg(F.max("body").alias("body"))
        )
        post_words = bodies.select(
            "post_id", explode(array_distinct(words())).alias("word")
        )
        tag_weights = join_lookup(post_words, self.evidence, "word").select(
            "post_id", inline("hints")
        )
        top_tags = (
            self.base_rates.orderBy(desc("base"), "tag")
            .limit(k)
            .agg(collect_list("tag"))
            .scalar()
        )
        fallbacks = bodies.select("post_id", top_tags.alias("tags")).select(
            "post_id", explode("tags"), lit(0)
        )
        scores = (
            tag_weights.union(fallbacks)
            .groupBy("post_id", "tag")
            .agg(F.sum("weight").alias("weight"))
            .join(broadcast(self.base_rates), "tag")
            .select(
                "post_id",
                "tag",
                (col("base") + col("weight")).cast("double").alias("score"),
            )
        )
        return top_k_per_group(scores, ["post_id"], [desc("score"), "tag"], k).select(
            "post_id", "rank", "tag", "score"
        )
