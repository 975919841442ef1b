"""DuckDB SQL for the expected output of each streaming job after all input is processed."""

from threadmill.jobs.cohorts_sql import POSTS_WITH_ACCOUNT_AGE
from threadmill.jobs.engagement_sql import MEAN_SCORE_BY_FAVORITES, seconds_between
from threadmill.jobs.parsing_sql import typed_columns_sql, validated_lines_sql
from threadmill.jobs.tags_sql import QUESTION_TAGS
from threadmill.schema import POSTS, USERS

STREAM_DUMP_INGEST = f"""
SELECT file_name,
       CASE WHEN NOT is_valid THEN 'rejected' WHEN post_type_id = 1 THEN 'question' WHEN post_type_id = 2 THEN 'answer'
            ELSE 'other' END AS kind,
       count(*) AS row_count, count(DISTINCT post_id) AS distinct_ids, coalesce(sum(score), 0)::BIGINT AS score_sum
FROM (SELECT file_name, is_valid, {typed_columns_sql(POSTS)} FROM {validated_lines_sql("post_lines")})
WHERE is_valid IS NOT NULL GROUP BY 1, 2"""

STREAM_USER_UPSERT = f"""
SELECT user_id, reputation, created_at, last_access_date, display_name, profile_views
FROM (SELECT {typed_columns_sql(USERS)}, line_text FROM {validated_lines_sql("user_lines")}) WHERE user_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY last_access_date DESC NULLS LAST, line_text DESC) = 1"""

STREAM_FAVORITES_VS_SCORE = MEAN_SCORE_BY_FAVORITES

STREAM_DAILY_VOTES = """
SELECT created_at::DATE AS vote_date, vote_type_id, count(*) AS votes,
       coalesce(sum(bounty_amount), 0)::BIGINT AS bounty_total
FROM (SELECT DISTINCT * FROM votes) WHERE created_at IS NOT NULL AND vote_type_id IS NOT NULL GROUP BY 1, 2"""

STREAM_TAG_WINDOWS = f"""
WITH counts AS (
    SELECT DATE '1970-01-01' + (7 * (weeks - back))::INT AS window_start, tag, count(*) AS questions
    FROM (SELECT *, floor(epoch(created_at) / (7 * 86400)) AS weeks, unnest([0, 1, 2, 3]) AS back FROM {QUESTION_TAGS})
    WHERE created_at IS NOT NULL GROUP BY 1, 2)
SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY questions DESC, tag)::INT AS rank
FROM counts QUALIFY rank <= 10"""

STREAM_VETERAN_STATUS = f"""
SELECT user_id, count(*) AS posts,
       first(post_id ORDER BY created_at, post_id) FILTER (post_type_id = 1) AS first_question_id,
       min(created_at) FILTER (in_window = 1) AS veteran_since, max(in_window) AS is_veteran
FROM {POSTS_WITH_ACCOUNT_AGE} GROUP BY user_id"""

STREAM_QUICK_ANSWERS = f"""
SELECT a.post_id AS answer_id, q.post_id AS question_id,
       {seconds_between("q.created_at", "a.created_at")} AS wait_seconds,
       coalesce(a.owner_user_id = q.owner_user_id, false) AS is_self_answer
FROM posts a JOIN posts q ON a.parent_id = q.post_id
WHERE a.post_type_id = 2 AND q.post_type_id = 1
  AND a.created_at BETWEEN q.created_at AND q.created_at + INTERVAL 24 HOUR"""

STREAM_USER_SESSIONS = """
WITH moments AS (
    SELECT user_id, created_at, count(*) - count(comment_id) AS n_posts, count(comment_id) AS n_comments
    FROM (SELECT DISTINCT user_id, created_at, comment_id FROM post_comments
          UNION ALL SELECT owner_user_id, created_at, NULL FROM posts)
    WHERE user_id IS NOT NULL AND created_at IS NOT NULL GROUP BY 1, 2),
gaps AS (
    SELECT *, created_at > lag(created_at) OVER in_order + INTERVAL 30 MINUTE AS is_break
    FROM moments WINDOW in_order AS (PARTITION BY user_id ORDER BY created_at))
SELECT user_id, min(created_at) AS started_at, max(created_at) AS ended_at, sum(n_posts)::BIGINT AS posts,
       sum(n_comments)::BIGINT AS comments
FROM (SELECT *, count(*) FILTER (is_break) OVER (PARTITION BY user_id ORDER BY created_at) AS number FROM gaps)
GROUP BY user_id, number"""
