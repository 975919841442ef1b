"""Helpers for building small test corpora and vector DataFrames. All texts are synthetic."""

import random
import re
import string

import numpy as np

from tests.helpers import create_df

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "key row size line hash block score words length document keep copies rank count verdict _slice".split()
DOCUMENT_DDL = ", ".join(
    [
        "doc_id bigint, text string, source string",
        *(f"{name} string" for name in CONFLICTING_COLUMNS),
    ]
)

EDGE_CASE_ROWS = [
    (9_000, None),
    (9_001, ""),
    (9_002, " \t\n\x0b\x0c\r "),
    (9_003, "alone"),
    (9_004, "\tALONE\n"),
    (9_005, "Ünï cödé \U0001f600 stays İ apart"),
    (9_006, "a row that comes twice, word for word"),
    (9_006, "a row that comes twice, word for word"),
    (9_007, "one id with a first text of its own"),
    (9_007, "the same id with quite another text"),
    (None, "a text whose row has lost its id"),
    (None, None),
    (-(2**63), "the smallest id that there can be"),
    (2**63 - 1, "the largest id that there can be"),
]

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def documents(spark, rows):
    """Create a three-partition DataFrame from (id, text[, source]) rows, with extra columns to expose name collisions."""
    padded_rows = [
        (*row, "web")[:3] + ("extra",) * len(CONFLICTING_COLUMNS) for row in rows
    ]
    return create_df(spark, DOCUMENT_DDL, padded_rows).repartition(3)


def lower_ascii(text):
    return (text or "").translate(_LOWER)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", lower_ascii(text))


def random_text(rng: random.Random, n_words, vocabulary=5_000):
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def apply_random_edits(rng: random.Random, text, n_edits):
    words = text.split()
    for _ in range(n_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randrange(2)] = [
            f"edit{rng.randrange(20)}"
        ] * rng.randrange(2)
    return " ".join(words)


def create_vector_df(spark, rows, element_type="double"):
    records = [(vec_id, np.array(vector).tolist(), "extra") for vec_id, vector in rows]
    return create_df(
        spark, f"id bigint, vector array<{element_type}>, shard string", records
    ).repartition(3)
