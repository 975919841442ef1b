"""Shared helpers for text operators, which accept any table with an integer `doc_id` and a string `text`.

Both columns may contain nulls and duplicates. Null text is treated as an empty string. Additional columns are
never read, so they may have any name; operators that return documents pass them through unchanged.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    sequence,
    struct,
    xxhash64,
)

from threadmill.operators.ranking import first_per_group

KEY_TYPE = "struct<doc_id: bigint, digest: bigint>"

# Lowercases A-Z and replaces non-alphanumeric ASCII characters with spaces.
_WORD_TRANSLATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)
).lower()


def text_or_empty() -> Column:
    return coalesce("text", lit(""))


def text_bytes() -> Column:
    return text_or_empty().cast("binary").alias("text")


def document_key(*extra_columns: str) -> Column:
    """Build a null-safe join `key` that distinguishes rows with null or reused ids. Duplicate rows share a key."""
    digest = xxhash64(text_or_empty(), *extra_columns)
    return struct(
        col("doc_id").cast("bigint").alias("doc_id"), digest.alias("digest")
    ).alias("key")


def wrap_documents(documents: DataFrame, key: Column) -> DataFrame:
    """Nest each row in a `document` struct alongside its key to avoid name collisions with operator columns."""
    return documents.select(struct("*").alias("document"), key)


def replicate_documents(
    documents: DataFrame, key: Column, copy_counts: DataFrame
) -> DataFrame:
    """Return the documents whose `key` is in `copy_counts`, each repeated `copies` times."""
    matched = first_per_group(wrap_documents(documents, key), ["key"], [lit(0)]).join(
        copy_counts, "key"
    )
    return matched.select("document", explode(sequence(lit(1), "copies"))).select(
        "document.*"
    )


def split_alphanumeric_words(text: bytes) -> list[bytes]:
    """Tokenize UTF-8 text into runs of digits, letters and non-ASCII characters, lowercasing A-Z."""
    return text.translate(_WORD_TRANSLATION_TABLE).split()


def chunk_batches(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches at document boundaries into chunks of about `chunk_bytes` of text, to bound task memory."""
    for batch in filter(len, batches):
        end_offsets = np.cumsum(pc.binary_length(batch["text"]).to_numpy() + 1)
        split_offsets = np.linspace(
            0, end_offsets[-1], math.ceil(end_offsets[-1] / chunk_bytes) + 1
        )
        for start, stop in pairwise(
            np.unique(np.searchsorted(end_offsets, split_offsets, side="right"))
        ):
            yield batch.slice(start, stop - start)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
