"""Jobs that analyze the text of post bodies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import posexplode

from threadmill.functions.text import words
from threadmill.models import topics
from threadmill.plans import text
from threadmill.plans.posts import filter_questions_with_body
from threadmill.schema import POSTS
from threadmill.sources.tables import read_table


def clean_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the plain-text words from each question's HTML body."""
    return text.clean_bodies(read_table(spark, data_dir, POSTS))


def tokenize_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each question's body into lowercase words with zero-based positions."""
    exploded_words = posexplode(words()).alias("position", "word")
    return filter_questions_with_body(read_table(spark, data_dir, POSTS)).select(
        "post_id", exploded_words
    )


def hashed_term_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hashed term frequencies for each question."""
    return text.compute_hashed_term_frequencies(read_table(spark, data_dir, POSTS))


def body_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the question vocabulary, excluding terms with very low or very high document frequency."""
    return text.vocabulary(
        text.with_terms(filter_questions_with_body(read_table(spark, data_dir, POSTS)))
    )


def bag_of_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of vocabulary terms in each question."""
    return tfidf_weights(spark, data_dir).drop("weight")


def tfidf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute term counts and L2-normalized TF-IDF weights for each question."""
    return text.compute_tfidf_weights(read_table(spark, data_dir, POSTS))


def similar_questions(
    spark: SparkSession, data_dir: str, query_id: int | None = None, k: int = 25
) -> DataFrame:
    """Find the `k` questions most similar in body text to `query_id` (default: the most viewed question)."""
    return text.find_similar_questions(read_table(spark, data_dir, POSTS), query_id, k)


def tag_keywords(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Extract the top `k` keywords for each tag."""
    return text.extract_tag_keywords(read_table(spark, data_dir, POSTS), k)


def approx_frequent_terms(
    spark: SparkSession, data_dir: str, k: int = 100
) -> DataFrame:
    """Return the `k` most frequent words in all bodies. Counts are exact, though consumers may assume a small error."""
    return text.find_frequent_words(
        read_table(spark, data_dir, POSTS), k
    ).withColumnRenamed("count", "approx_count")


def question_topics(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Find `k` topics in question bodies, assign each question to one, and describe each topic by its terms."""
    return topics.question_topics(read_table(spark, data_dir, POSTS), k)
