"""Topic clustering for questions, based only on their body text."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    broadcast,
    col,
    collect_list,
    explode,
    lit,
    sort_array,
    struct,
    unwrap_udt,
)

from threadmill.operators.ranking import top_k_per_group
from threadmill.plans.posts import filter_questions_with_body
from threadmill.plans.text import TfidfModel, with_terms
from threadmill.sources.workspace import materialize


def question_topics(
    posts: DataFrame, num_topics: int = 20, terms_per_topic: int = 10, seed: int = 42
) -> DataFrame:
    """Assign each question a `topic` and its top terms, using spherical k-means on TF-IDF weights.

    Both are null for a question without vocabulary terms. The model holds one vocabulary-sized centroid per topic.
    """
    documents = with_terms(filter_questions_with_body(posts))
    tfidf = TfidfModel.fit(documents)
    counts = unwrap_udt("counts")
    term_count = aggregate(
        counts["values"], lit(0.0), lambda acc, count: acc + count
    ).cast("bigint")
    vectors = materialize(
        tfidf.transform(documents).select(
            "post_id",
            "weights",
            counts["indices"].alias("indices"),
            term_count.alias("term_count"),
        )
    )
    non_empty = vectors.filter(col("term_count") > 0)
    if non_empty.isEmpty():
        assignments = non_empty.withColumn("topic", lit(0))
    else:
        kmeans = KMeans(
            featuresCol="weights",
            predictionCol="topic",
            k=num_topics,
            distanceMeasure="cosine",
            seed=seed,
        )
        assignments = materialize(
            kmeans.fit(non_empty).transform(non_empty).drop("weights")
        )
    labelled = assignments.join(
        broadcast(_describe_topics(assignments, tfidf, terms_per_topic)), "topic"
    )
    all_questions = labelled.unionByName(
        vectors.filter(col("term_count") == 0), allowMissingColumns=True
    )
    return all_questions.select("post_id", "term_count", "topic", "topic_terms")


def _describe_topics(assignments: DataFrame, tfidf: TfidfModel, k: int) -> DataFrame:
    """Return the top `k` terms per `topic`, ranked by the Jaccard index of the term's and topic's question sets."""
    pair_counts = materialize(
        assignments.withColumn("index", explode("indices"))
        .groupBy("topic", "index")
        .count()
    )
    doc_frequencies = pair_counts.groupBy("index").agg(
        F.sum("count").alias("with_term")
    )
    topic_sizes = assignments.groupBy("topic").agg(F.count("*").alias("with_topic"))
    jaccard = col("count") / (col("with_term") + col("with_topic") - col("count"))
    pairs = pair_counts.join(doc_frequencies, "index").join(topic_sizes, "topic")
    sorted_terms = sort_array(
        collect_list(struct("rank", tfidf.term("index").alias("term")))
    )
    top_terms = top_k_per_group(pairs, ["topic"], [jaccard.desc(), "index"], k)
    return top_terms.groupBy("topic").agg(
        array_join(sorted_terms["term"], ",").alias("topic_terms")
    )
