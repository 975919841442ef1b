"""Jobs that run each corpus operator on its full input table in a data directory."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    col,
    crc32,
    floor,
    get,
    sha2,
    size,
    transform,
    when,
    zeroifnull,
)

from threadmill.llm import line_dedup, mixing, pseudonyms, toxicity
from threadmill.llm.backoff_model import score_against_others
from threadmill.llm.curve_search import nearest_on_curves
from threadmill.llm.jaccard_join import similar_components
from threadmill.llm.licence_templates import BASE_PHRASES, TEMPLATES
from threadmill.llm.licences import scan_licences
from threadmill.llm.norm_buckets import largest_products
from threadmill.llm.packing import CAPACITY, pack_pieces
from threadmill.llm.tokenizing import tokenize_into_pieces
from threadmill.llm.vector_tables import is_finite
from threadmill.sources.tables import table_path

SOURCE_WEIGHTS = (5, 2, 1)
VOCABULARY = "word_bpe_49k.json"
END_ID = 1
SECRET_CONFIG_KEY = "spark.threadmill.pseudonyms.secret"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def _read_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        spark.read.parquet(table_path(data_dir, "embeddings"))
        .select("vec_id", "embedding")
        .toDF("id", "vector")
    )


def similar_documents(
    spark: SparkSession, data_dir: str, width: int = 4, threshold: float = 0.85
) -> DataFrame:
    """Return each document's shingle count and the minimum id in its connected component of near-duplicates."""
    components = similar_components(read_documents(spark, data_dir), width, threshold)
    return components.select("doc_id", "n_shingles", "component_id")


def nearest_embeddings(
    spark: SparkSession, data_dir: str, k: int = 10, every: int = 100
) -> DataFrame:
    """Find the approximate `k` nearest neighbours (Euclidean) of each embedding whose id is divisible by `every`."""
    vectors = _read_vectors(spark, data_dir)
    neighbours = nearest_on_curves(vectors, vectors.filter(col("id") % every == 0), k)
    return neighbours.select(
        "query_id", "rank", col("id").alias("vec_id"), col("distance").alias("score")
    )


def document_perplexities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's perplexity under a leave-one-out trigram model."""
    return score_against_others(read_documents(spark, data_dir))


def is_held_out() -> Column:
    """Flag the 20% of ids held out of training for evaluation. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(0)


def fit_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    labels = spark.read.parquet(table_path(data_dir, "labels")).filter(~is_held_out())
    return toxicity.ToxicityModel.fit(read_documents(spark, data_dir), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, predicted label and nearest labelled example."""
    scored = fit_toxicity_model(spark, data_dir).score(read_documents(spark, data_dir))
    nearest = get("evidence", 0)
    return scored.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
        nearest["example_id"].alias("nearest_example"),
        nearest["similarity"].alias("nearest_similarity"),
    )


def shared_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's total and dropped line counts and the SHA-256 of its deduplicated text."""
    documents = read_documents(spark, data_dir).select("doc_id", "text")
    deduped = line_dedup.apply_bitmaps(documents, line_dedup.keep_bitmaps(documents))
    return deduped.select(
        "document.doc_id",
        "n_lines",
        "n_dropped",
        sha2("kept_text", 256).alias("kept_sha256"),
    )


def build_weighted_mix(
    documents: DataFrame, weights: Sequence[float] = SOURCE_WEIGHTS
) -> tuple[DataFrame, ...]:
    """Return the sizes, targets and spans of a corpus-sized mix, assigning `weights` to sources round-robin."""
    sizes = mixing.compute_document_sizes(documents)
    targets = mixing.capped_targets(
        mixing.assign_round_robin_weights(mixing.compute_source_sizes(sizes), weights)
    )
    return sizes, targets, mixing.mix(sizes, targets)


def source_mix(
    spark: SparkSession, data_dir: str, weights: Sequence[float] = SOURCE_WEIGHTS
) -> DataFrame:
    """Count the words sampled from each document in a weighted mix of the sources."""
    return mixing.count_sampled_words(
        *build_weighted_mix(read_documents(spark, data_dir), weights)
    )


def pseudonymized_documents(
    spark: SparkSession, data_dir: str, secret: str | None = None
) -> DataFrame:
    """Pseudonymize the PII in each text and report the number and kinds of values replaced.

    `secret` falls back to the session's `SECRET_CONFIG_KEY` setting, then to a secret derived from the corpus.
    """
    documents = read_documents(spark, data_dir)
    secret = (
        secret
        or spark.conf.get(SECRET_CONFIG_KEY, None)
        or pseudonyms.derive_corpus_secret(documents)
    )
    return pseudonyms.pseudonymize(documents, secret).select(
        "doc_id",
        "text",
        size("pseudonyms").cast("bigint").alias("n_replaced"),
        _concat_distinct(col("pseudonyms.kind")).alias("kinds"),
    )


def licence_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's base licence phrase positions, licence labels and maximum template coverage."""
    base_template_ids = [TEMPLATES.index(phrase) for phrase in BASE_PHRASES]
    base_spans = F.filter(
        "spans", lambda span: span["template"].isin(base_template_ids)
    )
    return scan_licences(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size(base_spans).cast("bigint").alias("n_base"),
        array_min(base_spans["first_word"]).alias("first_word"),
        array_max(base_spans["first_word"]).alias("last_word"),
        _concat_distinct(base_spans["label"]).alias("base_labels"),
        _concat_distinct(col("spans.label")).alias("labels"),
        zeroifnull(array_max("spans.coverage")).alias("score"),
    )


def _tokenize_with_checksums(
    documents: DataFrame, tokenizer_dir: str | None
) -> DataFrame:
    vocab_path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY)
    return tokenize_into_pieces(documents, vocab_path, CAPACITY, END_ID).withColumn(
        "ids_crc32", crc32("ids")
    )


def packed_pieces(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each piece's token `ids`, checksum and sequence position. `tokenizer_dir` defaults to `$TOKENIZER_DIR`."""
    return pack_pieces(_tokenize_with_checksums(documents, tokenizer_dir))


def packing_plan(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Like `packed_pieces`, but drop the token `ids` to avoid shuffling and storing them."""
    return pack_pieces(_tokenize_with_checksums(documents, tokenizer_dir).drop("ids"))


def packed_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece after packing the corpus into 4,096-token sequences."""
    return packing_plan(read_documents(spark, data_dir), tokenizer_dir)


def largest_inner_products(
    spark: SparkSession, data_dir: str, k: int = 20, every: int = 20
) -> DataFrame:
    """Quantize embeddings to steps of 1/64 and find the top `k` inner products for each id divisible by `every`."""
    quantized = transform(
        "vector", lambda component: floor(64 * component.cast("double"))
    )
    vectors = _read_vectors(spark, data_dir).withColumn(
        "vector", when(is_finite("vector"), quantized)
    )
    top_k = largest_products(vectors, vectors.filter(col("id") % every == 0), k)
    return top_k.select("query_id", "rank", col("id").alias("vec_id"), "score")


def _concat_distinct(values: Column) -> Column:
    return array_join(array_sort(array_distinct(values)), ",")
