"""Skip-gram tag embeddings, trained with each post's tag list as a sentence."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import reduce

from pyspark.ml.feature import Word2Vec
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    sort_array,
    stack,
    struct,
    try_divide,
    when,
)

from threadmill.concurrency import run_concurrently
from threadmill.functions.tags import split_tags
from threadmill.functions.vectors import cosine
from threadmill.operators.joins import join_lookup
from threadmill.operators.neighbours import find_exact_neighbours, find_nearest_to
from threadmill.operators.ranking import top_k_per_group
from threadmill.operators.statistics import total
from threadmill.plans.posts import get_user_posts
from threadmill.plans.tags import count_tag_pairs
from threadmill.sources import files
from threadmill.sources.workspace import materialize, materialize_with_metrics

_SETTINGS_FILE = "settings.json"


@dataclass(frozen=True)
class SkipGram:
    """Word2Vec hyperparameters. None depends on data or cluster size, so the training cost per word is fixed.

    The `partitions` are trained independently and averaged after each epoch. More partitions train faster, but
    need a larger `step_size` when run on separate executors. Results are only reproducible with one partition.
    Spark broadcasts two float matrices of vocabulary x dimensions to every executor; `max_model_values` caps each at
    400 MB, and can be raised as far as memory allows.
    """

    dimensions: int = 100
    seed: int = 42
    min_count: int = 5
    epochs: int = 5
    partitions: int = 4
    step_size: float = 0.025
    max_model_values: int = 100_000_000


def build_tag_sentences(posts: DataFrame) -> DataFrame:
    """Return `tags` and `created_at` for tagged posts of any type, preserving tag order, case and duplicates."""
    return (
        get_user_posts(posts)
        .filter(col("tags_raw").isNotNull())
        .select(split_tags().alias("tags"), "created_at")
    )


@dataclass(frozen=True)
class Corpus:
    """Sentences and their vocabulary, materialized once for reuse across models of different vector sizes."""

    sentences: DataFrame
    vocabulary: DataFrame
    tags: int

    @classmethod
    def from_sentences(cls, sentences: DataFrame, min_count: int) -> Corpus:
        tag_lists = materialize(sentences.select("tags"))
        counts = (
            tag_lists.select(explode("tags").alias("tag"))
            .groupBy("tag")
            .agg(count("*").alias("occurrences"))
        )
        vocabulary, metrics = materialize_with_metrics(
            counts.filter(col("occurrences") >= min_count), tags=count("*")
        )
        return cls(tag_lists, vocabulary, metrics["tags"])

    def learn(self, config: SkipGram) -> DataFrame:
        """Return the vocabulary with a trained `vector` per tag. Raise ValueError if the model is too large."""
        if self.tags * config.dimensions > config.max_model_values:
            raise ValueError(
                f"{self.tags:,} tags of {config.dimensions} dimensions exceed {config.max_model_values:,} model "
                "values; lower the dimensions, or raise min_count or max_model_values"
            )
        if not self.tags:
            return self.vocabulary.withColumn("vector", array().cast("array<double>"))
        model = Word2Vec(
            inputCol="tags",
            vectorSize=config.dimensions,
            minCount=config.min_count,
            seed=config.seed,
            numPartitions=config.partitions,
            maxIter=config.epochs,
            stepSize=config.step_size,
        ).fit(self.sentences)
        vectors = model.getVectors().select(
            col("word").alias("tag"), vector_to_array("vector").alias("vector")
        )
        return self.vocabulary.join(vectors, "tag")


def learn_tag_vectors(sentences: DataFrame, config: SkipGram = SkipGram()) -> DataFrame:
    """Train a `vector` for each `tag` with at least `config.min_count` occurrences."""
    return Corpus.from_sentences(sentences, config.min_count).learn(config)


def save_tag_vectors(tag_vectors: DataFrame, config: SkipGram, path: str) -> None:
    """Save vectors to a new directory. The settings file is written last, so a partial write cannot be loaded."""
    tag_vectors.write.parquet(f"{path}/vectors")
    files.write_text_atomically(
        tag_vectors.sparkSession, path, _SETTINGS_FILE, json.dumps(asdict(config))
    )


def load_tag_vectors(spark: SparkSession, path: str) -> DataFrame:
    if not files.exists(spark, f"{path}/{_SETTINGS_FILE}"):
        raise FileNotFoundError(f"No tag vectors have been saved to {path}")
    return spark.read.parquet(f"{path}/vectors")


def _count_tag_pairs(sentences: DataFrame) -> DataFrame:
    """Count the sentences in which `tag` and `other` co-occur, emitting each pair in both orders."""
    tag_set_counts = sentences.groupBy(
        sort_array(array_distinct("tags")).alias("tags")
    ).count()
    symmetric_pairs = stack(lit(2), "tag_a", "tag_b", "tag_b", "tag_a").alias(
        "tag", "other"
    )
    return count_tag_pairs(tag_set_counts).select(symmetric_pairs, "together")


def look_up_tags(
    tag_vectors: DataFrame, query_tags: Sequence[str], k: int = 25
) -> DataFrame:
    """For each `query_tag` that has a vector, return the tag itself at `rank` 0 and its `k` most similar tags."""
    queries = tag_vectors.filter(col("tag").isin(*query_tags)).agg(
        collect_list(struct("tag", "vector"))
    )
    pairs = tag_vectors.withColumn("queries", queries.scalar()).withColumn(
        "query", explode("queries")
    )
    similarity = cosine(col("vector"), col("query.vector")).alias("similarity")
    scored = pairs.select(
        col("query.tag").alias("query_tag"), "tag", "occurrences", similarity, "vector"
    )
    order_by = [col("tag") != col("query_tag"), desc("similarity"), "tag"]
    ranked = top_k_per_group(scored, ["query_tag"], order_by, k + 1)
    return ranked.select(
        "query_tag", (col("rank") - 1).alias("rank"), *scored.columns[1:]
    )


def related_tags(tag_vectors: DataFrame, tag: str, k: int = 25) -> DataFrame:
    """Return the `k` tags most similar to `tag` in rank order, or no rows if it has no vector."""
    nearest = find_nearest_to(
        tag_vectors.withColumnRenamed("tag", "id"), tag, k, tie_decimals=17
    )
    return nearest.select("rank", col("id").alias("tag"), "similarity")


def all_related_tags(tag_vectors: DataFrame, k: int = 25) -> DataFrame:
    """Return the `k` most similar tags for every tag."""
    neighbours = find_exact_neighbours(
        materialize(tag_vectors.withColumnRenamed("tag", "id")), k
    )
    return neighbours.select(
        col("id").alias("tag"),
        "rank",
        col("neighbor_id").alias("related_tag"),
        "similarity",
    )


def evaluate_tag_vectors(
    sentences: DataFrame,
    split_at: str,
    vector_sizes: Sequence[int] = (25, 50, 100),
    k: int = 25,
) -> DataFrame:
    """For each vector size, train on data before `split_at` and compute the top-`k` hit rate on later tag pairs."""
    is_train = col("created_at") < lit(split_at).cast("timestamp_ntz")
    train_corpus = Corpus.from_sentences(sentences.filter(is_train), SkipGram.min_count)
    known_tags = train_corpus.vocabulary.select("tag")
    pairs = _count_tag_pairs(sentences.filter(~is_train))
    test_pairs = materialize(
        join_lookup(
            join_lookup(pairs, known_tags, "tag"), known_tags.toDF("other"), "other"
        )
    )

    def evaluate(size: int) -> DataFrame:
        related = all_related_tags(
            train_corpus.learn(SkipGram(size)), k
        ).withColumnRenamed("related_tag", "other")
        hits = total(when(col("rank").isNotNull(), col("together")))
        return (
            test_pairs.join(related, ["tag", "other"], "left")
            .agg(
                total("together").alias("pairs"),
                try_divide(hits, F.sum("together")).alias("hit_rate"),
            )
            .select(
                lit(size).alias("vector_size"),
                lit(train_corpus.tags).cast("bigint").alias("vocabulary"),
                "*",
            )
        )

    return reduce(DataFrame.union, run_concurrently(evaluate, vector_sizes))
