"""Replacing personal data by keyed pseudonyms of the same format, with built-in functions only.

A pseudonym depends on nothing but the value and the secret. Equal values therefore stay linked across
documents and runs, different values stay different, and no table of values is built or shuffled.

Every row is rewritten by itself, whatever its id. A null text stays null, and candidates that fail their
format's validation stay as they are. The secret is a literal of the plan, so guard plans and event logs like it.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    conv,
    flatten,
    lit,
    regexp_extract_all,
    sha2,
    size,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from threadmill.functions.arrays import evaluate_once
from threadmill.llm.feistel import Cipher, interleave, let
from threadmill.llm.personal_formats import FORMATS, PiiFormat


def pseudonymize(
    documents: DataFrame, secret: str, formats: Sequence[PiiFormat] = FORMATS
) -> DataFrame:
    """Per input row: `doc_id`, the rewritten `text`, and its `pseudonyms` in order, each a `kind` and a `value`."""
    return _rewrite_documents(documents, Cipher(secret), formats)


def restore(
    documents: DataFrame, secret: str, formats: Sequence[PiiFormat] = FORMATS
) -> DataFrame:
    """The `doc_id` and original `text` of pseudonymized documents."""
    return _rewrite_documents(documents, Cipher(secret, inverse=True), formats).select(
        "doc_id", "text"
    )


def derive_corpus_secret(documents: DataFrame) -> str:
    """A secret that can only be worked out from all the original texts, for runs that are given none."""
    digests = documents.select(sha2("text", 256).alias("digest"))
    parts = (
        conv(substring("digest", start, 15), 16, 10).cast("decimal(20)")
        for start in range(1, 60, 15)
    )
    return hashlib.sha256(
        repr(tuple(digests.agg(*map(F.sum, parts)).first())).encode()
    ).hexdigest()


def _prepare_line_prefilter(
    text: Column, formats: Sequence[PiiFormat]
) -> tuple[Column, list[str]]:
    """The pieces of a text, and the strings that make one worth searching. They cost far less to find than values."""
    if all(form.clues for form in formats):
        return split(text, "\n"), sorted(
            {clue for form in formats for clue in form.clues}
        )
    return array(text), [""]


def _contains_any(line: Column, clues: Sequence[str]) -> Column:
    """One scan looks for all clues of a single character."""
    characters = "".join(re.escape(clue) for clue in clues if len(clue) == 1)
    has_character = line.rlike(f"[{characters}]") if characters else lit(False)
    return reduce(
        or_, (line.contains(clue) for clue in clues if len(clue) != 1), has_character
    )


def _rewrite_documents(
    documents: DataFrame, cipher: Cipher, formats: Sequence[PiiFormat]
) -> DataFrame:
    # A value stands apart from letters and digits, except for a date before its time of day.
    alternatives = "|".join(form.pattern for form in formats)
    pattern = (
        rf"(?<![\p{{L}}\p{{N}}])(?:{alternatives})(?:(?![\p{{L}}\p{{N}}])|(?=T\d\d:))"
    )
    lines, clues = _prepare_line_prefilter(coalesce("text", lit("")), formats)

    def replacement(match: Column) -> Column:
        rewritten = (
            when(
                when(match.rlike(rf"^(?:{form.pattern})\z"), form.is_valid(match)),
                struct(
                    lit(form.kind).alias("kind"),
                    form.rewrite(match, cipher).alias("value"),
                ),
            )
            for form in formats
        )
        return coalesce(
            *rewritten,
            struct(lit(None).cast("string").alias("kind"), match.alias("value")),
        )

    def search(line: Column) -> Column:
        matches = when(
            _contains_any(line, clues), regexp_extract_all(line, lit(pattern), 0)
        ).otherwise(array())
        return transform(matches, replacement)

    def with_values(line: Column, found: Column) -> Column:
        return when(
            size(found) > 0, interleave(split(line, pattern), found["value"])
        ).otherwise(line)

    def assemble(found_by_line: Column) -> Column:
        found = flatten(found_by_line)
        rewritten = zip_with(lines, found_by_line, with_values)
        text = when(size(found) > 0, array_join(rewritten, "\n")).otherwise(col("text"))
        return struct(
            text.alias("text"),
            F.filter(found, lambda each: each["kind"].isNotNull()).alias("pseudonyms"),
        )

    result = let(transform(lines, search), assemble).alias("result")
    return documents.select(col("doc_id").cast("bigint"), evaluate_once(result)).select(
        "doc_id", "result.*"
    )
