"""DuckDB SQL for the load jobs."""

from threadmill import schema
from threadmill.jobs.parsing_sql import (
    ALL_LINES,
    build_typed_records_sql,
    typed_columns_sql,
    typed_value_sql,
    validated_lines_sql,
)


def _folder_lines_sql(folder: str) -> str:
    return f"(FROM activity_lines WHERE split_part(file_name, '/', 1) = '{folder}')"


LOAD_POSTS = build_typed_records_sql("post_lines", schema.POSTS)
LOAD_USERS = build_typed_records_sql("user_lines", schema.USERS)
LOAD_VOTES = build_typed_records_sql(_folder_lines_sql("votes"), schema.VOTES)
LOAD_COMMENTS = build_typed_records_sql(_folder_lines_sql("comments"), schema.COMMENTS)
LOAD_BADGES = build_typed_records_sql(_folder_lines_sql("badges"), schema.BADGES)
LOAD_POST_HISTORY = build_typed_records_sql(
    _folder_lines_sql("posthistory"), schema.HISTORY
)
LOAD_POST_LINKS = build_typed_records_sql(_folder_lines_sql("postlinks"), schema.LINKS)

LOAD_DUMP_TABLE = " UNION ALL ".join(
    f"""
    SELECT '{folder}' AS folder, count(*) AS stored_rows,
           (SELECT count(*) FROM {validated_lines_sql(_folder_lines_sql(folder))} WHERE NOT is_valid) AS quarantined_rows,
           count(*) FILTER (bad_fields <> '') AS rows_with_bad_fields
    FROM ({build_typed_records_sql(_folder_lines_sql(folder), schema.TABLE_BY_FOLDER[folder])})"""
    for folder in ("votes", "comments", "badges", "posthistory", "postlinks")
)

RESUME_DUMP_LOAD = f"""
SELECT file_name, folder, count(*) FILTER (is_valid) AS stored_rows, count(*) FILTER (NOT is_valid) AS quarantined_rows,
       min({typed_value_sql(schema.RECORD_ID)}) AS min_id, max({typed_value_sql(schema.RECORD_ID)}) AS max_id
FROM {validated_lines_sql("activity_lines")} WHERE is_valid IS NOT NULL GROUP BY ALL"""

PUBLISH_DUMP_TABLES = f"""
WITH folders(folder, table_name) AS (
    VALUES {", ".join(f"('{folder}', '{table.name}')" for folder, table in schema.TABLE_BY_FOLDER.items())})
SELECT table_name, count(is_valid) AS loaded_rows,
       if(table_name = 'badges', count(is_valid), count(DISTINCT {typed_value_sql(schema.RECORD_ID)})) AS published_rows
FROM folders LEFT JOIN (FROM {validated_lines_sql(ALL_LINES)} WHERE is_valid) USING (folder) GROUP BY table_name"""

MERGE_POST_UPDATES = f"""
SELECT post_id, post_type_id, owner_user_id, created_at, last_activity_date, score, view_count, favorite_count,
       tags_raw, file_name
FROM (SELECT {typed_columns_sql(schema.POSTS)}, file_name, line_text FROM {validated_lines_sql("post_lines")})
WHERE post_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY post_id ORDER BY last_activity_date DESC NULLS LAST, file_name DESC, line_text DESC) = 1"""
