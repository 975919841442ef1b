"""Jobs that train tag vectors and run nearest-neighbour searches on vector tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, lit

from threadmill import dump
from threadmill.models import tag_vectors
from threadmill.operators.neighbours import find_approximate_neighbours, find_nearest_to
from threadmill.schema import POSTS
from threadmill.sources.tables import (
    POST_ARCHIVES,
    export_archives,
    read_table,
    table_path,
)
from threadmill.sources.workspace import new_scratch_path, write_and_reload


def related_tags(
    spark: SparkSession, data_dir: str, tag: str = "ggplot2", k: int = 25
) -> DataFrame:
    """Train tag vectors on all posts files and return the `k` tags most similar to `tag`."""
    return dump.related_tags(
        spark, export_archives(spark, data_dir, *POST_ARCHIVES), tag, k
    )


def lookup_saved_tag_vectors(
    spark: SparkSession,
    data_dir: str,
    tags: Sequence[str] = ("ggplot2",),
    dimensions: int = 100,
    seed: int = 42,
    output_dir: str | None = None,
) -> DataFrame:
    """Train vectors on all posts files, save them, then look up `tags` and the ten most frequent tags in the output."""
    output_dir = output_dir or new_scratch_path(spark, "tag_vectors")
    posts_dirs = export_archives(spark, data_dir, *POST_ARCHIVES)
    vectors_df = dump.train_tag_vectors(
        spark, posts_dirs, output_dir, tag_vectors.SkipGram(dimensions, seed)
    )
    top_tags = [
        row.tag
        for row in vectors_df.orderBy(desc("occurrences"), "tag").select("tag").take(10)
    ]
    requested_tags_df, top_tags_df = (
        tag_vectors.look_up_tags(vectors_df, query_tags).select(
            lit(request_id).alias("request"), "*"
        )
        for request_id, query_tags in enumerate([tags, top_tags], 1)
    )
    return requested_tags_df.union(top_tags_df)


def _read_tag_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    return tag_vectors.build_tag_sentences(read_table(spark, data_dir, POSTS))


def tag_embeddings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save a 100-dimensional vector for each frequent tag."""
    vectors_df = tag_vectors.learn_tag_vectors(_read_tag_sentences(spark, data_dir))
    return write_and_reload(
        vectors_df, output_dir or new_scratch_path(spark, "tag_vectors")
    )


def all_related_tags(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int = 25,
    vectors_dir: str | None = None,
) -> DataFrame:
    """Write a lookup table of the `k` most similar tags for each frequent tag.

    The vectors are retrained unless `vectors_dir` points to a table written by `tag_embeddings`.
    """
    if vectors_dir:
        vectors_df = spark.read.parquet(vectors_dir)
    else:
        vectors_df = tag_vectors.learn_tag_vectors(_read_tag_sentences(spark, data_dir))
    return write_and_reload(
        tag_vectors.all_related_tags(vectors_df, k),
        output_dir or new_scratch_path(spark, "related_tags"),
    )


def evaluate_tag_embeddings(
    spark: SparkSession, data_dir: str, split_at: str = "2022-01-01"
) -> DataFrame:
    """Evaluate how well vectors of several sizes, trained on posts before `split_at`, predict later co-occurrences."""
    return tag_vectors.evaluate_tag_vectors(
        _read_tag_sentences(spark, data_dir), split_at
    )


def _read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    embeddings_df = spark.read.parquet(table_path(data_dir, "embeddings"))
    return embeddings_df.withColumnsRenamed({"vec_id": "id", "embedding": "vector"})


def nearest_vectors(
    spark: SparkSession, data_dir: str, query_id: int | None = None, k: int = 25
) -> DataFrame:
    """Find the exact `k` nearest neighbours of `query_id` (default: the valid vector with the lowest id)."""
    return find_nearest_to(
        _read_embeddings(spark, data_dir), query_id, k
    ).withColumnRenamed("id", "vec_id")


def approx_nearest_vectors(
    spark: SparkSession, data_dir: str, k: int = 25, recall: float = 0.9
) -> DataFrame:
    """Find the approximate `k` nearest neighbours of every vector."""
    return find_approximate_neighbours(
        _read_embeddings(spark, data_dir), k, recall
    ).withColumnRenamed("id", "vec_id")
