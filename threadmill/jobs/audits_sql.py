"""DuckDB SQL for the audit jobs."""

from threadmill.jobs.parsing_sql import (
    ALL_LINES,
    is_unparseable_sql,
    decode_code_sql,
    raw_value_sql,
    typed_value_sql,
    validated_lines_sql,
)
from threadmill.plans.audits import CODE_COLUMNS
from threadmill.schema import POSTS, RECORD_ID

_LINE_COUNTS = "count(*) AS total_lines, count(is_valid) AS row_lines, count(*) FILTER (NOT is_valid) AS rejected_rows"

MALFORMED_ROW_COUNT = f"SELECT {_LINE_COUNTS} FROM {validated_lines_sql('post_lines')}"

COUNT_LINES = f"SELECT folder, {_LINE_COUNTS} FROM {validated_lines_sql(ALL_LINES)} GROUP BY folder"

SPLIT_REJECTS = f"""
WITH lines AS MATERIALIZED (SELECT *, {typed_value_sql(RECORD_ID)} AS id FROM {validated_lines_sql(ALL_LINES)}),
rejects AS (
    SELECT file_name, folder, line_text, count(*) AS copies,
           try_cast(regexp_extract(line_text, ' Id="(-?[0-9]{{1,18}})"', 1) AS BIGINT) AS claimed_id
    FROM lines WHERE NOT is_valid GROUP BY ALL)
SELECT file_name, line_text, copies, claimed_id,
       EXISTS (FROM lines WHERE lines.folder = rejects.folder AND id = claimed_id) AS has_valid_copy
FROM rejects"""

DUMP_FILE_AUDIT = rf"""
SELECT file_name, count(*) AS total_lines, count(*) FILTER (is_valid IS NULL) AS skipped_lines,
       count(*) FILTER (is_valid) AS records, count(*) FILTER (NOT is_valid) AS rejected_rows,
       count(DISTINCT {typed_value_sql(RECORD_ID)}) AS distinct_ids,
       bool_or(regexp_full_match(line_text, '[ \t]*</[A-Za-z]+>[ \t]*')) AS is_closed
FROM {validated_lines_sql(ALL_LINES)} GROUP BY file_name"""

ATTRIBUTE_PROFILE = f"""
WITH records AS MATERIALIZED (SELECT folder, attributes FROM {validated_lines_sql(ALL_LINES)} WHERE is_valid),
entries AS (
    SELECT folder, unnest(map_keys(attributes)) AS attribute, unnest(map_values(attributes)) AS text FROM records)
SELECT folder, attribute, count(*) AS present, any_value(n) - count(*) AS absent,
       count(*) FILTER (text = '') AS empty_values, max(length(text)) AS max_length
FROM entries JOIN (SELECT folder, count(*) AS n FROM records GROUP BY folder) USING (folder)
GROUP BY folder, attribute"""


def _field_losses_sql(profile: str, required: str, optional: str = "") -> str:
    missing = " OR ".join(
        f"{raw_value_sql(field)} IS NULL"
        for field in POSTS.only(*required.split()).fields
    )
    unparseable = " OR ".join(
        is_unparseable_sql(field)
        for field in POSTS.only(*required.split(), *optional.split()).fields
    )
    return f"""
    SELECT '{profile}' AS profile, count(*) FILTER (NOT ({missing} OR {unparseable})) AS kept,
           count(*) FILTER ({missing}) AS missing, count(*) FILTER (NOT ({missing}) AND ({unparseable})) AS unreadable
    FROM records"""


REQUIRED_FIELD_LOSSES = f"""
WITH records AS MATERIALIZED (SELECT attributes FROM {validated_lines_sql("post_lines")} WHERE is_valid)
{_field_losses_sql("favorites", "favorite_count score")} UNION ALL
{_field_losses_sql("first_question", "owner_user_id post_type_id created_at")} UNION ALL
{_field_losses_sql("veterans", "owner_user_id post_type_id created_at", "score view_count answer_count favorite_count")} UNION ALL
{_field_losses_sql("tags", "owner_user_id post_type_id created_at tags_raw", "score view_count answer_count favorite_count")}
UNION ALL {_field_losses_sql("classifier", "post_id post_type_id body tags_raw")}"""

_POST_FOREIGN_KEYS = """posts.parent_id posts.accepted_answer_id votes.post_id post_comments.post_id post_history.post_id
    post_links.post_id post_links.related_post_id"""
_USER_FOREIGN_KEYS = """posts.owner_user_id posts.last_editor_user_id votes.user_id post_comments.user_id post_history.user_id
    badges.user_id"""

DANGLING_REFERENCE_AUDIT = " UNION ALL ".join(
    f"""
    SELECT '{column}' AS reference, count(*) AS total_rows, count(*) - count(id) AS null_rows,
           count(id) FILTER (dangles) AS dangling_rows, count(DISTINCT id) FILTER (dangles) AS dangling_ids
    FROM (SELECT id, id NOT IN (SELECT {target}) AS dangles FROM (SELECT {column} AS id FROM {column.split(".")[0]}))"""
    for columns, target in (
        (_POST_FOREIGN_KEYS, "post_id FROM posts"),
        (_USER_FOREIGN_KEYS, "user_id FROM site_users"),
    )
    for column in columns.split()
)

REPEATED_ID_AUDIT = f"""
WITH repeated AS (
    SELECT folder, list(attributes) AS copies, unnest(list_distinct(flatten(list(map_keys(attributes))))) AS attribute
    FROM (SELECT *, {typed_value_sql(RECORD_ID)} AS id FROM {validated_lines_sql(ALL_LINES)})
    WHERE id IS NOT NULL GROUP BY folder, id HAVING count(*) > 1)
SELECT folder, attribute, count(*) AS repeated_ids,
       count(*) FILTER (len(list_distinct(list_transform(copies, lambda copy: [copy[attribute]]))) > 1)
           AS conflicting_ids
FROM repeated GROUP BY folder, attribute"""

TYPE_CODE_AUDIT = " UNION ALL ".join(
    f"""
    SELECT '{table.name}.{column}' AS code_column, {column} AS code, count(*) AS row_count,
           min(created_at) AS first_seen_at, max(created_at) AS last_seen_at, {decode_code_sql(column, code_labels)} AS meaning
    FROM {table.name} WHERE {column} IS NOT NULL GROUP BY {column}"""
    for table, column, code_labels in CODE_COLUMNS
)
