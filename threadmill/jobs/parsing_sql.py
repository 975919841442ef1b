"""DuckDB SQL for the parsing jobs, plus dump-line parsing helpers shared by the other SQL modules.

DuckDB has no XML parser, so well-formedness is checked with a regex. It only supports rows without child elements.
"""

from __future__ import annotations

from threadmill.schema import (
    BIGINT,
    INT,
    POSTS_WITH_METRICS,
    POSTS,
    STRING,
    TIME,
    Field,
    ValidationProfile,
    Table,
)

_NAME = r"[\p{L}_:][-\p{L}\w.:]*"
_ESCAPE = r"&(?:lt|gt|amp|quot|apos|#[0-9]+|#x[0-9a-fA-F]+);"
_CONTROL = r"\x00-\x08\x0b\x0c\x0e-\x1f\x{fffe}\x{ffff}"
_ATTRIBUTE = rf"""\s+({_NAME})\s*=\s*("(?:[^"<&{_CONTROL}]|{_ESCAPE})*"|''(?:[^''<&{_CONTROL}]|{_ESCAPE})*'')"""
_ROW = rf"^[ \t]*<({_NAME})((?:{_ATTRIBUTE})*)\s*(?:/>|>[^<&]*</({_NAME})\s*>)(?:\s|<!--(?:[^-]|-[^-])*-->)*$"

_DECODED = """array_to_string(list_transform(
    regexp_extract_all(translate(quoted[2:-2], chr(9) || chr(13), '  '), '&[^;]*;|[^&]+'),
    lambda piece: CASE
        WHEN piece LIKE '&#%' THEN chr(('0' || piece[3:-2])::INT)
        ELSE CASE piece WHEN '&lt;' THEN '<' WHEN '&gt;' THEN '>' WHEN '&amp;' THEN '&'
                        WHEN '&quot;' THEN '"' WHEN '&apos;' THEN chr(39) ELSE piece END
    END), '')"""

ALL_POST_LINES = (
    "(FROM post_lines UNION ALL FROM train_lines UNION ALL FROM test_lines)"
)
ALL_LINES = (
    f"(FROM {ALL_POST_LINES} UNION ALL FROM user_lines UNION ALL FROM activity_lines)"
)


def validated_lines_sql(lines: str) -> str:
    """Build a subquery of lines with `folder`, `is_valid` (null for non-row lines) and a decoded `attributes` map."""
    return rf"""(
    WITH matched AS (
        SELECT *, regexp_extract(line_text, '{_ROW}', ['opens', 'written', 'name', 'quoted', 'closes']) AS part
        FROM {lines}
    ), listed AS (
        SELECT *, regexp_extract_all(part.written, '{_ATTRIBUTE}', 1) AS names,
               regexp_extract_all(part.written, '{_ATTRIBUTE}', 2) AS quoted_values,
               list_transform(regexp_extract_all(part.written, '&#([^;]*);', 1),
                              lambda digits: coalesce(try_cast('0' || digits AS BIGINT), 0)) AS codes
        FROM matched
    ), judged AS (
        SELECT *, CASE WHEN regexp_matches(line_text, '^[ \t]*<row') THEN
            part.opens <> '' AND coalesce(part.closes, '') IN ('', part.opens)
            AND len(names) = len(list_distinct(names))
            AND len(codes) = len(list_filter(codes, lambda c: c IN (9, 10, 13)
                OR c BETWEEN 32 AND 55295 OR c BETWEEN 57344 AND 65533 OR c BETWEEN 65536 AND 1114111))
        END AS is_valid
        FROM listed
    )
    SELECT file_name, split_part(file_name, '/', 1) AS folder, line_text, is_valid,
           CASE WHEN is_valid THEN map(names, list_transform(quoted_values, lambda quoted: coalesce({_DECODED}, '')))
           END AS attributes
    FROM judged)"""


def raw_value_sql(field: Field) -> str:
    return (
        "coalesce("
        + ", ".join(f"attributes['{name}']" for name in field.spellings)
        + ")"
    )


def typed_value_sql(field: Field) -> str:
    raw = raw_value_sql(field)
    if field.type == STRING:
        return raw
    if field.type == TIME:
        timestamp_pattern = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?"
        is_valid_sql = (
            f"regexp_full_match({raw}, '{timestamp_pattern}') AND {raw} >= '0001'"
        )
        return f"CASE WHEN {is_valid_sql} THEN try_cast({raw} AS TIMESTAMP) END"
    return f"CASE WHEN regexp_full_match({raw}, '[+-]?[0-9]+') THEN try_cast({raw} AS {field.type}) END"


def is_unparseable_sql(field: Field) -> str:
    return f"({raw_value_sql(field)} IS NOT NULL AND {typed_value_sql(field)} IS NULL)"


def decode_code_sql(code: str, labels: dict[int, str]) -> str:
    return (
        f"CASE {code} "
        + " ".join(f"WHEN {value} THEN '{label}'" for value, label in labels.items())
        + " END"
    )


def typed_columns_sql(table: Table) -> str:
    return ", ".join(
        f"{typed_value_sql(field)} AS {field.column}" for field in table.fields
    )


def build_typed_records_sql(lines: str, table: Table) -> str:
    """Build a query that returns typed records with their `bad_fields`."""
    bad_fields = ", ".join(
        f"CASE WHEN {is_unparseable_sql(field)} THEN '{field.column}' END"
        for field in sorted(table.fields)
    )
    return f"""
    SELECT {typed_columns_sql(table)}, concat_ws(',', {bad_fields}) AS bad_fields FROM {validated_lines_sql(lines)} WHERE is_valid"""


def build_valid_records_sql(lines: str, profile: ValidationProfile) -> str:
    """Build a subquery of the records that satisfy a validation profile."""
    conditions = [
        (
            f"{typed_value_sql(field)} IS NOT NULL"
            if field.column in profile.required
            else f"NOT {is_unparseable_sql(field)}"
        )
        for field in profile.table.fields
    ]
    return f"(SELECT {typed_columns_sql(profile.table)} FROM {validated_lines_sql(lines)} WHERE {' AND '.join(conditions)})"


SCAN_LINES = """
SELECT file_name, CASE WHEN line_no = 1 THEN ltrim(line_text, chr(65279)) ELSE line_text END AS line_text
FROM post_lines"""

FILTER_ROW_LINES = r"SELECT file_name, line_text FROM post_lines WHERE regexp_matches(line_text, '^[ \t]*<row')"

PARSE_XML_ROWS = f"""
SELECT file_name, is_valid, {", ".join(f"{raw_value_sql(field)} AS {field.column}" for field in POSTS.fields)}
FROM {validated_lines_sql("post_lines")} WHERE is_valid IS NOT NULL"""

CAST_NUMERIC_FIELDS = build_typed_records_sql(
    "post_lines", POSTS.only(*POSTS.of_type(BIGINT, INT))
)

PARSE_TIMESTAMPS = build_typed_records_sql(
    "post_lines", POSTS.only("post_id", *POSTS.of_type(TIME))
)

REQUIRE_FIELDS = (
    f"SELECT * FROM {build_valid_records_sql('post_lines', POSTS_WITH_METRICS)}"
)

COALESCED_METRICS = """coalesce(score, 0) AS score, coalesce(view_count, 0) AS view_count,
    coalesce(answer_count, 0) AS answer_count, coalesce(favorite_count, 0) AS favorite_count"""

DEFAULT_METRICS = f"SELECT owner_user_id, post_type_id, created_at, {COALESCED_METRICS} FROM ({REQUIRE_FIELDS})"
