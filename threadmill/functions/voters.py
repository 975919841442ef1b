"""Column expressions for the JSON voter lists in post history: `{"Voters": [{"Id": 12, ...}, ...]}`."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    concat,
    lit,
    schema_of_variant,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)

# JSON allows duplicate object keys, but Spark's parser rejects them unless this config is set.
ALLOW_DUPLICATE_KEYS_CONF = {"spark.sql.variant.allowDuplicateKeys": "true"}


def _is_single_json_document(text: Column) -> Column:
    """Check that the text is a single JSON value with no trailing content.

    Spark's parser ignores anything after the first value, so the text is parsed inside both an array and an
    object. No trailing content is valid in both.
    """
    in_array = try_parse_json(concat(lit("["), text, lit("]")))
    in_object = try_parse_json(concat(lit('{"":'), text, lit("}")))
    return in_array.isNotNull() & in_object.isNotNull()


def _integer_id(voter: Column) -> Column:
    raw_id = try_variant_get(voter, "$.Id", "variant")
    return when(schema_of_variant(raw_id) == "BIGINT", raw_id.try_cast("bigint"))


def parse_voter_ids(text: Column) -> Column:
    """Return the distinct integer IDs in a voter list, or null if the text is not a valid voter list."""
    voters = try_variant_get(try_parse_json(text), "$.Voters", "array<variant>")
    return when(
        _is_single_json_document(text),
        array_distinct(array_compact(transform(voters, _integer_id))),
    )
