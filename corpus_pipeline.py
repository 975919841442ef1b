"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the data directory. All but the last preserve
the `documents` schema. Edge-case rows are handled as documented by each operator in `threadmill.llm`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, length

from threadmill.llm import jaccard_join, jobs, line_dedup, mixing
from threadmill.sources.workspace import IterationCheckpointer


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model fitted on the labelled examples in `sf_dir`."""
    return jobs.fit_toxicity_model(spark, sf_dir).drop_toxic(docs)


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove each boilerplate line from all but one document. Keeps every row and recomputes `n_chars` if present."""
    cleaned_df = line_dedup.drop_shared_lines(docs)
    return (
        cleaned_df.withColumn("n_chars", length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else cleaned_df
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per connected component of near-duplicates (Jaccard similarity >= 0.8 on five-word shingles)."""
    return jaccard_join.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample whole documents to match each source's target weight. Upsampled copies keep their id."""
    _, _, spans = jobs.build_weighted_mix(docs)
    return mixing.select_mixed_documents(docs, spans)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every chunk of every row, including duplicates, to a sequence of at most 4,096 tokens.

    Each chunk includes its token `ids`, so the result can be passed directly to `packing.assemble_sequences`.
    """
    return jobs.packed_pieces(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_shared_lines),
    ("near_duplicates", remove_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`. Each checkpoint stays in shared storage until the next is written."""
    docs = jobs.read_documents(spark, sf_dir)
    checkpointer = IterationCheckpointer("corpus", kept=count("*"))
    for _, stage in STAGES:
        docs, _ = checkpointer.advance(stage(spark, docs, sf_dir))
    return docs
