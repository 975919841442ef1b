"""Column expressions that tokenize an HTML body into plain words.

The body is split on spaces. A token is kept if it contains only Unicode letters, numbers and underscores,
plus an optional trailing newline. Tokens containing markup or punctuation are dropped entirely, which
filters out code, links and formulas without parsing the HTML.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, lower, regexp_extract_all, transform

_WORD_PATTERN = r"(?<![^ ])([\p{L}\p{N}_]{%d,}+)\n?+(?![^ ])"


def extract_raw_tokens(body: Column | str = "body") -> Column:
    """Extract word tokens, preserving case and any trailing newline."""
    return regexp_extract_all(body, lit(_WORD_PATTERN % 1), 0)


def words(body: Column | str = "body", min_length: int = 1) -> Column:
    """Extract lowercased words. Lowercasing runs last because it can expand a letter into two code points."""
    return transform(
        regexp_extract_all(body, lit(_WORD_PATTERN % min_length), 1), lower
    )


def terms(body: Column | str = "body") -> Column:
    """Extract lowercased words of two or more characters for bag-of-words models."""
    return words(body, min_length=2)
