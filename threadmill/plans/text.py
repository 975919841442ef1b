"""Bag-of-words analyses of post bodies: term counts, TF-IDF weights, keywords and similar questions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.feature import (
    CountVectorizerModel,
    ElementwiseProduct,
    HashingTF,
    Normalizer,
)
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    arrays_zip,
    coalesce,
    col,
    concat,
    count,
    count_if,
    desc,
    explode,
    inline,
    lit,
    log,
    posexplode_outer,
    size,
    split,
    unwrap_udt,
)

from threadmill.functions.arrays import evaluate_once
from threadmill.functions.tags import distinct_tags
from threadmill.functions.text import extract_raw_tokens, terms, words
from threadmill.operators.joins import join_lookup
from threadmill.operators.ranking import top_k_per_group, top_k_rows
from threadmill.plans.posts import filter_questions_with_body
from threadmill.sources.workspace import materialize

HASH_BUCKETS = 262_144
MAX_TERMS = 1_000_000


def clean_bodies(posts: DataFrame) -> DataFrame:
    """Tokenize each question body and return its cleaned text and word count."""
    tokenized = filter_questions_with_body(posts).select(
        "post_id", extract_raw_tokens().alias("pieces")
    )
    return tokenized.select(
        "post_id",
        array_join("pieces", " ").alias("clean_body"),
        size("pieces").cast("bigint").alias("word_count"),
    )


def compute_hashed_term_frequencies(
    posts: DataFrame, num_buckets: int = HASH_BUCKETS
) -> DataFrame:
    """Return the non-zero entries of each question's hashed term frequency vector. Requires no shuffle."""
    hashing_tf = HashingTF(
        inputCol="words", outputCol="counts", numFeatures=num_buckets
    )
    vectors = hashing_tf.transform(
        filter_questions_with_body(posts).select("post_id", words().alias("words"))
    )
    entries = _explode_sparse_vectors(vectors, "counts")
    return entries.select("post_id", "index", col("counts").cast("bigint")).toDF(
        "post_id", "bucket", "term_count"
    )


def _explode_sparse_vectors(vectors: DataFrame, *columns: str) -> DataFrame:
    """Explode sparse vectors into one row per `post_id` and `index`. All `columns` must have the same indices."""
    unwrapped = vectors.select(
        "post_id", *(unwrap_udt(column).alias(column) for column in columns)
    )
    values = (col(f"{column}.values").alias(column) for column in columns)
    return unwrapped.select(
        "post_id",
        inline(arrays_zip(col(f"{columns[0]}.indices").alias("index"), *values)),
    )


def with_terms(documents: DataFrame) -> DataFrame:
    return documents.withColumn("terms", terms())


def vocabulary(
    documents: DataFrame, min_percent: int = 1, max_percent: int = 98
) -> DataFrame:
    """Return the `terms` found in `min_percent` to `max_percent` of documents, with counts and smoothed `idf`."""
    # Concatenate each document's distinct terms, an empty-string sentinel for counting documents, and all its terms.
    term_arrays = documents.select(
        "terms", array_append(array_distinct("terms"), "").alias("once")
    ).select(size("once").alias("different"), concat("once", "terms").alias("listed"))
    in_distinct_prefix = col("place") < col("different")
    counts = materialize(
        term_arrays.select(
            "different", posexplode_outer("listed").alias("place", "term")
        )
        .groupBy("term")
        .agg(
            count_if(in_distinct_prefix).alias("doc_freq"),
            count_if(~in_distinct_prefix).alias("total_count"),
        )
    )
    num_docs = counts.agg(F.max("doc_freq")).scalar()
    filtered_terms = counts.filter(
        (col("term") != "")
        & (100 * col("doc_freq")).between(
            min_percent * num_docs, max_percent * num_docs
        )
    )
    return filtered_terms.withColumn(
        "idf", log((1 + num_docs) / (1 + col("doc_freq"))) + 1
    )


def _serialize_vocabulary(vocab_rows: list[Row]) -> str:
    """Join the terms with spaces. An empty vocabulary deserializes to one empty term, which matches no document."""
    return " ".join(row.term for row in vocab_rows)


@dataclass(frozen=True)
class TfidfModel:
    """A TF-IDF model that broadcasts its vocabulary to the executors to weight documents without a shuffle.

    A term must appear in at least 1% of documents, so regardless of corpus size the vocabulary has at most 100
    times as many terms as the average document. Fitting raises `ValueError` if it exceeds `MAX_TERMS`.
    """

    known: list[Row]
    counting: CountVectorizerModel
    scaling: ElementwiseProduct

    @classmethod
    def fit(cls, documents: DataFrame) -> TfidfModel:
        vocab_rows = vocabulary(documents).limit(MAX_TERMS + 1).collect()
        if len(vocab_rows) > MAX_TERMS:
            raise ValueError(
                f"A vocabulary of over {MAX_TERMS:,} terms is too large to send to the executors"
            )
        return cls.over(sorted(vocab_rows))

    @classmethod
    def over(cls, vocab_rows: list[Row]) -> TfidfModel:
        """Build a model from collected `vocabulary` rows."""
        # `CountVectorizerModel.from_vocabulary` would make one call to the JVM per term.
        jvm = SparkSession.active()._jvm
        java_terms = jvm.java.util.regex.Pattern.compile(" ").split(
            _serialize_vocabulary(vocab_rows)
        )
        vectorizer = CountVectorizerModel(
            jvm.org.apache.spark.ml.feature.CountVectorizerModel(java_terms)
        )
        vectorizer.setInputCol("terms").setOutputCol("counts")
        idf = [row.idf for row in vocab_rows] or [1.0]
        return cls(
            vocab_rows,
            vectorizer,
            ElementwiseProduct(scalingVec=idf, inputCol="counts", outputCol="unscaled"),
        )

    def term(self, index_column: str) -> Column:
        """Look up the term for a vector index. Terms are indexed in code point order."""
        return split(lit(_serialize_vocabulary(self.known)), " ")[col(index_column)]

    def transform(self, documents: DataFrame) -> DataFrame:
        """Vectorize `terms`, adding the sparse vector columns `counts` and `weights` (L2-normalized TF-IDF)."""
        unnormalized = self.scaling.transform(self.counting.transform(documents))
        return (
            Normalizer(inputCol="unscaled", outputCol="weights")
            .transform(unnormalized)
            .drop("unscaled")
        )


def compute_tfidf_weights(posts: DataFrame) -> DataFrame:
    """Compute the count and L2-normalized TF-IDF weight of each vocabulary term in each question."""
    documents = with_terms(filter_questions_with_body(posts))
    model = TfidfModel.fit(documents)
    term = model.term("index").alias("term")
    return _explode_sparse_vectors(
        model.transform(documents), "counts", "weights"
    ).select(
        "post_id",
        term,
        col("counts").cast("bigint").alias("term_count"),
        col("weights").alias("weight"),
    )


def find_similar_questions(
    posts: DataFrame, query_id: int | None = None, k: int = 25
) -> DataFrame:
    """Return the top `k` questions by TF-IDF cosine similarity to `query_id`.

    The query defaults to the most viewed question that contains a vocabulary term.
    """
    documents = with_terms(filter_questions_with_body(posts))
    vectors = TfidfModel.fit(documents).transform(documents)
    query = _most_viewed_with_terms(
        vectors if query_id is None else vectors.filter(col("post_id") == query_id)
    )
    if query is None:
        return posts.sparkSession.createDataFrame(
            [], "query_id bigint, post_id bigint, similarity double, rank int"
        )
    query_scaler = ElementwiseProduct(
        scalingVec=query.weights.toArray(), inputCol="weights", outputCol="products"
    )
    similarity = aggregate(
        unwrap_udt("products")["values"], lit(0.0), lambda acc, x: acc + x
    )
    similarities = (
        query_scaler.transform(vectors.filter(col("post_id") != query.post_id))
        .select("post_id", evaluate_once(similarity.alias("similarity")))
        .filter(col("similarity") > 0)
        .select(lit(query.post_id).cast("bigint").alias("query_id"), "*")
    )
    return top_k_rows(similarities, [F.round("similarity", 9).desc(), "post_id"], k)


def _most_viewed_with_terms(vectors: DataFrame) -> Row | None:
    """Return the most viewed post that contains a vocabulary term, or None.

    This is usually the most viewed post overall, so other bodies are read only if that post has no such term.
    """
    most_viewed_first = [coalesce("view_count", lit(0)).desc(), "post_id"]
    top_post = vectors.orderBy(*most_viewed_first).select("post_id").first()
    if top_post is None:
        return None
    nonzero_vectors = vectors.filter(size(unwrap_udt("counts")["indices"]) > 0)
    matches = (
        nonzero_vectors.filter(col("post_id") == top_post.post_id)
        .select("post_id", "weights")
        .collect()
    )
    return (
        matches[0]
        if matches
        else nonzero_vectors.orderBy(*most_viewed_first)
        .select("post_id", "weights")
        .first()
    )


def count_tag_word_pairs(documents: DataFrame, tags: Column) -> DataFrame:
    """Compute joint (`shared`) and marginal (`with_tag`, `with_word`) document counts per observed tag-word pair."""
    tags_and_words = documents.select(
        coalesce(tags, array()).alias("tags"), array_distinct(words()).alias("words")
    )
    # Null acts as a wildcard, so a single pass over the bodies also yields the per-tag and per-word totals.
    counts = materialize(
        tags_and_words.select(
            "tags", explode(array_append("words", lit(None))).alias("word")
        )
        .select(explode(array_append("tags", lit(None))).alias("tag"), "word")
        .groupBy("tag", "word")
        .agg(count("*").alias("shared"))
    )
    pairs = counts.dropna()
    for join_key, other_key in (("tag", "word"), ("word", "tag")):
        marginal_counts = counts.filter(col(other_key).isNull()).select(
            join_key, col("shared").alias(f"with_{join_key}")
        )
        pairs = join_lookup(pairs, marginal_counts, join_key)
    return pairs


def extract_tag_keywords(posts: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` words per tag by Jaccard similarity between the word's and the tag's question sets."""
    jaccard = col("shared") / (col("with_tag") + col("with_word") - col("shared"))
    pairs = count_tag_word_pairs(filter_questions_with_body(posts), distinct_tags())
    scored = pairs.select("tag", "word", "shared", jaccard.alias("overlap"))
    return top_k_per_group(scored, ["tag"], [desc("overlap"), "word"], k)


def find_frequent_words(posts: DataFrame, k: int = 100) -> DataFrame:
    """Return the `k` most frequent words across all post bodies, with their `count` and the corpus `total_words`.

    Counts are exact, since map-side aggregation keeps the shuffle about as small as it would be with
    approximate sketches.
    """
    counts = materialize(
        posts.select(explode(words()).alias("word")).groupBy("word").count()
    )
    total_words = counts.agg(F.sum("count")).scalar().alias("total_words")
    return top_k_rows(counts, [desc("count"), "word"], k).select(
        "rank", "word", "count", total_words
    )
