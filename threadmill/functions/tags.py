"""Column expressions for tag lists, which a dump encodes as `<first><second>`."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array_distinct, lit, lower, regexp_extract_all


def split_tags(raw_tags: Column | str = "tags_raw") -> Column:
    """Split a raw tag list into an array, preserving order, case and duplicates."""
    return regexp_extract_all(raw_tags, lit("[^<>]+"), 0)


def lower_tags(raw_tags: Column | str = "tags_raw") -> Column:
    """Return the lowercased tags, preserving duplicates."""
    return split_tags(lower(raw_tags))


def distinct_tags(raw_tags: Column | str = "tags_raw") -> Column:
    """Return the distinct lowercased tags."""
    return array_distinct(lower_tags(raw_tags))
