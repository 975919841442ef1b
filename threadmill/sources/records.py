"""Parse lines into typed records. All functions tolerate malformed input and support streaming DataFrames."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    find_in_set,
    isnotnull,
    lit,
    when,
)

from threadmill.functions import xml
from threadmill.functions.arrays import evaluate_once
from threadmill.schema import QUESTION, STRING, ValidationProfile, Table


def row_lines(lines: DataFrame) -> DataFrame:
    return lines.filter(xml.is_row_line(col("line_text")))


def validate_lines(lines: DataFrame) -> DataFrame:
    """Add the parsed `attributes` and `is_valid`.

    `is_valid` is true for a record, false for a row line that is not well-formed XML, and null for any
    other line. Only records have attributes.
    """
    line = col("line_text")
    parsed = lines.select(
        "*", evaluate_once(xml.parse_attributes(line).alias("attributes"))
    )
    return parsed.withColumn(
        "is_valid", when(xml.is_row_line(line), col("attributes").isNotNull())
    )


def parse_lines(lines: DataFrame, table: Table) -> DataFrame:
    """Add `is_valid` and the table's columns as decoded strings."""
    attributes = col("attributes")
    values = [
        coalesce(*(xml.attribute(attributes, name) for name in field.spellings)).alias(
            field.column
        )
        for field in table.fields
    ]
    return validate_lines(lines).select(*lines.columns, "is_valid", *values)


def parse_typed_lines(lines: DataFrame, table: Table) -> DataFrame:
    """Like `parse_lines`, but cast columns to their declared types.

    A value that fails to cast becomes null. `bad_fields` lists those columns, comma-separated, which
    distinguishes a malformed attribute from a missing one.
    """
    fields_to_cast = [field for field in table.fields if field.type != STRING]
    parsed = parse_lines(lines, table)
    if not fields_to_cast:
        return parsed.withColumn("bad_fields", lit(""))
    casts = [
        xml.try_cast_attribute(col(field.column), field.type).alias(f"_{field.column}")
        for field in fields_to_cast
    ]
    typed_columns = {field.column: col(f"_{field.column}") for field in fields_to_cast}
    bad_fields = [
        when(col(name).isNotNull() & typed_columns[name].isNull(), name)
        for name in sorted(typed_columns)
    ]
    return parsed.select("*", evaluate_once(*casts)).select(
        *(
            typed_columns[name].alias(name) if name in typed_columns else name
            for name in parsed.columns
        ),
        concat_ws(",", *bad_fields).alias("bad_fields"),
    )


def read_records(lines: DataFrame, table: Table) -> DataFrame:
    """Return the well-formed row lines, with the table's typed columns and `bad_fields`."""
    return parse_typed_lines(lines, table).filter("is_valid").drop("is_valid")


def is_garbled(column: str) -> Column:
    """Check whether the column's attribute is present but failed to cast."""
    return find_in_set(lit(column), "bad_fields") > 0


def filter_by_profile(records: DataFrame, profile: ValidationProfile) -> DataFrame:
    """Keep the records that pass a validation profile, and select its columns."""
    conditions = [isnotnull(name) for name in profile.required] + [
        ~is_garbled(name) for name in profile.optional
    ]
    return records.filter(reduce(operator.and_, conditions)).select(
        *profile.table.columns
    )


def read_valid_records(lines: DataFrame, profile: ValidationProfile) -> DataFrame:
    """Parse only the profile's attributes, and keep the records that pass validation.

    Searching a line is far cheaper than parsing it, so lines lacking a required attribute name are dropped first.
    """
    prefilters = (
        xml.may_have_attribute(col("line_text"), field)
        for field in profile.source.only(*profile.required).fields
    )
    return filter_by_profile(
        read_records(lines.filter(reduce(operator.and_, prefilters)), profile.table),
        profile,
    )


def read_valid_questions(lines: DataFrame, profile: ValidationProfile) -> DataFrame:
    """Return the questions from `read_valid_records`. Answers, the majority of posts, are dropped before parsing."""
    candidates = lines.filter(xml.may_be_question(col("line_text")))
    return read_valid_records(candidates, profile).filter(
        col("post_type_id") == QUESTION
    )
