"""Removing the lines that many documents share, with built-in functions only.

Lines travel as hashes. They are range-partitioned by hash, document and position, so a line that is in
every document spreads over as many tasks as it needs, and each task streams through its range in that
order. The verdicts come back as a compressed bitmap per document; texts are only touched to apply them.

A text is split at line feeds; a null or empty one is a single empty line. A line's key is the line without
the ASCII white space at its ends and with A-Z lowered. Rows with the same id count as one document, as do
all rows without an id, but each text gets its own bitmap.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_get,
    bit_or,
    bitwise_not,
    broadcast,
    btrim,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    dense_rank,
    first,
    isnull,
    length,
    lit,
    lower,
    map_from_entries,
    md5,
    octet_length,
    posexplode,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    translate,
    try_element_at,
    unhex,
    when,
)

from threadmill.llm.documents import wrap_documents, document_key, text_or_empty
from threadmill.operators.joins import join_lookup
from threadmill.operators.ordered import repartition_by_bucket, assign_range_buckets
from threadmill.sources.workspace import stores_result

MIN_LENGTH = 20
MIN_DOCUMENTS = 3

_WORD_SHIFT = 6


@stores_result
def keep_bitmaps(
    documents: DataFrame,
    min_length: int = MIN_LENGTH,
    min_documents: int = MIN_DOCUMENTS,
) -> DataFrame:
    """The `key` and `keep` bitmap of each document that loses lines.

    A line key of at least `min_length` code points that is in at least `min_documents` documents stays only
    in the one with the largest id, as often as it stands there. Bit `n % 64` of `keep[n div 64]` tells
    whether line `n` stays. Words of all ones are left out, as are documents that would have no others.
    """
    lines = documents.select(document_key(), "text").select(
        "key", posexplode(_split_lines(text_or_empty()))
    )
    stripped = btrim("col", lit(string.whitespace))
    hashed = lines.filter(length(stripped) >= min_length).select(
        "key",
        col("pos").alias("line"),
        unhex(md5(_lower_ascii(stripped))).alias("hash"),
    )
    dropped = _find_duplicate_lines(hashed, min_documents)
    bit = call_function("shiftleft", lit(1).cast("bigint"), col("line") % 64)
    words = dropped.groupBy("key", shiftright("line", _WORD_SHIFT).alias("word")).agg(
        bitwise_not(bit_or(bit)).alias("bits")
    )
    return words.groupBy("key").agg(
        map_from_entries(sort_array(collect_list(struct("word", "bits")))).alias("keep")
    )


def apply_bitmaps(documents: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Per input row: the whole row as the struct `document`, its `n_lines`, `n_dropped` and `kept_text`."""

    def stays(_: Column, line: Column) -> Column:
        word = coalesce(try_element_at("keep", shiftright(line, _WORD_SHIFT)), lit(-1))
        return bit_get(word, line % 64) == 1

    return (
        join_lookup(wrap_documents(documents, document_key()), bitmaps, "key", "left")
        .withColumn("lines", _split_lines(coalesce("document.text", lit(""))))
        .withColumn("kept", F.filter("lines", stays))
        .select(
            "document",
            size("lines").cast("bigint").alias("n_lines"),
            (size("lines") - size("kept")).cast("bigint").alias("n_dropped"),
            array_join("kept", "\n").alias("kept_text"),
        )
    )


def drop_shared_lines(
    documents: DataFrame,
    min_length: int = MIN_LENGTH,
    min_documents: int = MIN_DOCUMENTS,
) -> DataFrame:
    """All rows, with the shared lines taken out of `text`. A null text stays null; any other may become empty."""
    applied = apply_bitmaps(
        documents, keep_bitmaps(documents, min_length, min_documents)
    )
    text = when(col("document.text").isNotNull(), col("kept_text"))
    return applied.select(
        col("document").withField("text", text).alias("document")
    ).select("document.*")


def _split_lines(text: Column) -> Column:
    return split(text, "\n")


def _lower_ascii(text: Column) -> Column:
    """`lower` is several times faster than `translate`, and does the same where all characters are ASCII."""
    by_letter = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(length(text) == octet_length(text), lower(text)).otherwise(by_letter)


def _find_duplicate_lines(lines: DataFrame, min_documents: int) -> DataFrame:
    """The lines of common hashes that are not in the first document, going by descending id."""
    turn = struct(
        isnull("key.doc_id").alias("last"),
        bitwise_not("key.doc_id").alias("descending"),
    )
    sliced = assign_range_buckets(
        lines.withColumn("turn", turn), ["hash"], ["turn", "line"]
    )
    in_order = Window.partitionBy("_slice", "hash").orderBy("turn")
    whole_run = in_order.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    in_slice = (
        repartition_by_bucket(sliced)
        .sortWithinPartitions("_slice", "hash", "turn", "line")
        .withColumns(
            {"nth": dense_rank().over(in_order), "first": first("turn").over(in_order)}
        )
        .withColumn("documents", F.max("nth").over(whole_run))
    )

    # At most one hash lies across each cut, and its first few documents in every slice settle its fate.
    leading = sliced.filter("_is_cut").withColumn("nth", dense_rank().over(in_order))
    across_cuts = (
        leading.filter(col("nth") <= min_documents)
        .groupBy("hash")
        .agg(
            F.min("turn").alias("first_of_all"),
            size(collect_set("turn")).alias("documents_in_all"),
        )
    )
    is_common = coalesce("documents_in_all", "documents") >= min_documents
    is_later = col("turn") != coalesce("first_of_all", "first")
    return (
        in_slice.join(broadcast(across_cuts), "hash", "left")
        .filter(is_common & is_later)
        .select("key", "line")
    )
