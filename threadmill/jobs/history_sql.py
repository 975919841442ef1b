"""DuckDB SQL for the history jobs."""

from threadmill.jobs.engagement_sql import seconds_between
from threadmill.jobs.parsing_sql import decode_code_sql
from threadmill.jobs.tags_sql import build_distinct_tags_sql
from threadmill.schema import HISTORY_TYPES

_EVENTS = "(SELECT DISTINCT * FROM post_history WHERE post_id IS NOT NULL AND created_at IS NOT NULL)"
_POST_HISTORY_WINDOW = "(PARTITION BY post_id ORDER BY created_at, history_id)"

POST_FIELD_VERSIONS = f"""
SELECT history_id, post_id, ['tags', 'title', 'body'][post_history_type_id % 3 + 1] AS field,
       (row_number() OVER versions)::INT AS version, new_text, created_at AS valid_from,
       lead(created_at) OVER versions AS valid_to
FROM {_EVENTS} WHERE post_history_type_id BETWEEN 1 AND 9
WINDOW versions AS (PARTITION BY post_id, post_history_type_id % 3 ORDER BY created_at, history_id)"""

RETAG_FLOWS = f"""
WITH steps AS (
    SELECT tags, lag(tags) OVER {_POST_HISTORY_WINDOW} AS old_tags
    FROM (SELECT *, {build_distinct_tags_sql("new_text")} AS tags FROM {_EVENTS})
    WHERE post_history_type_id IN (3, 6, 9) AND new_text IS NOT NULL),
flows AS (
    SELECT unnest(tags) AS tag, 'initial' AS flow FROM steps WHERE old_tags IS NULL
    UNION ALL SELECT unnest(list_filter(tags, lambda t: NOT list_contains(old_tags, t))), 'added' FROM steps
    UNION ALL SELECT unnest(list_filter(old_tags, lambda t: NOT list_contains(tags, t))), 'removed' FROM steps)
SELECT tag, count(*) FILTER (flow = 'initial') AS initial, count(*) FILTER (flow = 'added') AS added,
       count(*) FILTER (flow = 'removed') AS removed
FROM flows GROUP BY tag"""

QUESTION_CLOSED_PERIODS = f"""
WITH switches AS (
    FROM {_EVENTS} WHERE post_history_type_id IN (10, 11)
    QUALIFY post_history_type_id <> lag(post_history_type_id, 1, 11) OVER {_POST_HISTORY_WINDOW})
SELECT history_id, post_id, created_at AS closed_at, close_reason_id, reopened_at,
       {seconds_between("created_at", "reopened_at")} AS closed_seconds
FROM (SELECT *, lead(created_at) OVER {_POST_HISTORY_WINDOW} AS reopened_at FROM switches) WHERE post_history_type_id = 10"""

MODERATION_VOTES_BY_USER = """
SELECT try_cast(id AS BIGINT) AS voter_id, post_history_type_id, count(DISTINCT history_id) AS votes,
       count(DISTINCT post_id) AS posts
FROM (SELECT *, unnest(json_extract(if(json_valid(new_text), new_text, NULL), '$.Voters[*].Id')) AS id
      FROM post_history WHERE post_history_type_id BETWEEN 10 AND 15)
WHERE json_type(id) IN ('BIGINT', 'UBIGINT') AND try_cast(id AS BIGINT) IS NOT NULL GROUP BY 1, 2"""

POST_REVISIONS = f"""
WITH actions AS (
    SELECT *, list({decode_code_sql("post_history_type_id", HISTORY_TYPES)}) OVER action AS meanings
    FROM {_EVENTS}
    WINDOW action AS (PARTITION BY post_id, coalesce('guid ' || revision_guid, history_id::VARCHAR))
    QUALIFY row_number() OVER (action ORDER BY created_at, history_id) = 1)
SELECT post_id, row_number() OVER {_POST_HISTORY_WINDOW} AS revision, history_id, created_at, user_id,
       coalesce(array_to_string(list_sort(list_distinct(meanings)), ','), '') AS changes,
       {seconds_between(f"lag(created_at) OVER {_POST_HISTORY_WINDOW}", "created_at")} AS seconds_since_previous
FROM actions"""

POSTS_AS_OF = f"""
SELECT post_id, max(new_text) FILTER (field = 'title') AS title, max(new_text) FILTER (field = 'body') AS body,
       max(new_text) FILTER (field = 'tags') AS tags_raw, max(valid_from) AS last_changed_at
FROM ({POST_FIELD_VERSIONS}) WHERE valid_from <= '2022-01-01' AND (valid_to > '2022-01-01' OR valid_to IS NULL)
GROUP BY post_id"""

POST_MIGRATIONS = f"""
SELECT year(created_at)::INT AS year, split_part(described, ' ', 1) AS direction,
       lower(regexp_extract(described, '://([^/?#: ]+)', 1)) AS site,
       count(*) AS migrations, count(DISTINCT post_id) AS posts
FROM (SELECT *, if(regexp_matches(new_text, '^(from|to) [A-Za-z]+://[^/?#: ]'), new_text, NULL) AS described
      FROM {_EVENTS} WHERE post_history_type_id = 17)
GROUP BY 1, 2, 3"""
