"""DuckDB SQL for the cohort jobs."""

from threadmill.jobs.engagement_sql import seconds_between
from threadmill.jobs.parsing_sql import (
    ALL_POST_LINES,
    COALESCED_METRICS,
    build_valid_records_sql,
)
from threadmill.jobs.tags_sql import build_distinct_tags_sql
from threadmill.schema import DATED_USERS, POSTS_WITH_METRICS, METRICS


def _posts_with_account_age_sql(posts: str, users: str) -> str:
    return f"""(
    SELECT p.*, user_id, u.created_at AS signed_up_at, {seconds_between("u.created_at", "p.created_at")} AS age_seconds,
           (age_seconds BETWEEN 100 * 86400 AND 150 * 86400)::INT AS in_window
    FROM {posts} p JOIN {users} u ON owner_user_id = user_id
    WHERE post_type_id IS NOT NULL AND p.created_at IS NOT NULL AND u.created_at IS NOT NULL)"""


def _first_questions_sql(posts: str) -> str:
    return f"""(
    SELECT * REPLACE ({COALESCED_METRICS}) FROM {posts}
    WHERE post_type_id = 1 AND owner_user_id IS NOT NULL AND created_at IS NOT NULL
    QUALIFY rank() OVER (PARTITION BY owner_user_id ORDER BY created_at) = 1)"""


def _cohort_questions_sql(posts: str, users: str) -> str:
    veteran_flags_sql = f"""
    SELECT user_id, min(signed_up_at) AS signed_up_at, max(in_window) AS is_veteran
    FROM {_posts_with_account_age_sql(posts, users)} GROUP BY user_id"""
    return f"(FROM {_first_questions_sql(posts)} JOIN ({veteran_flags_sql}) ON owner_user_id = user_id)"


def _cohort_comparison_sql(posts: str, users: str) -> str:
    mean_exprs = ", ".join(
        f"avg({metric}) FILTER (is_veteran = {flag}) AS {cohort}_{name}"
        for cohort, flag in (("vet", 1), ("brief", 0))
        for metric, name in METRICS.items()
    )
    return f"""
    WITH their_posts AS MATERIALIZED (FROM {posts}), accounts AS MATERIALIZED (FROM {users})
    SELECT {mean_exprs} FROM {_cohort_questions_sql("their_posts", "accounts")}"""


POSTS_WITH_ACCOUNT_AGE = _posts_with_account_age_sql("posts", "site_users")
_COHORT_QUESTIONS = _cohort_questions_sql("posts", "site_users")
_METRIC_COLUMNS = ", ".join(METRICS)
_MEANS = ", ".join(f"avg({metric}) AS avg_{name}" for metric, name in METRICS.items())
_COHORT_AGGREGATES = (
    f"count(DISTINCT user_id) AS users, count(*) AS first_questions, {_MEANS}"
)
_RATES = "count(*) AS users, count(*) FILTER (is_veteran = 1) AS veterans, veterans / users AS veteran_rate"

VETERAN_COMPARISON = _cohort_comparison_sql(
    build_valid_records_sql("post_lines", POSTS_WITH_METRICS),
    build_valid_records_sql("user_lines", DATED_USERS),
)
VETERAN_COMPARISON_FULL = _cohort_comparison_sql(
    build_valid_records_sql(ALL_POST_LINES, POSTS_WITH_METRICS),
    build_valid_records_sql("user_lines", DATED_USERS),
)
COHORT_PIVOT = _cohort_comparison_sql("posts", "site_users")

JOIN_POSTS_USERS = (
    f"SELECT post_id, user_id, created_at, signed_up_at FROM {POSTS_WITH_ACCOUNT_AGE}"
)
SECONDS_SINCE_SIGNUP = (
    f"SELECT post_id, user_id, age_seconds FROM {POSTS_WITH_ACCOUNT_AGE}"
)
FLAG_ACTIVITY_WINDOW = (
    f"SELECT post_id, user_id, in_window FROM {POSTS_WITH_ACCOUNT_AGE}"
)

VETERAN_FLAG = f"""
SELECT user_id, count(*) AS posts, count(*) FILTER (in_window = 1) AS window_posts, max(in_window) AS is_veteran
FROM {POSTS_WITH_ACCOUNT_AGE} GROUP BY user_id"""

FIRST_QUESTION_ROWS = f"SELECT post_id, owner_user_id, created_at, {_METRIC_COLUMNS} FROM {_first_questions_sql('posts')}"
JOIN_COHORT_FIRST_QUESTION = (
    f"SELECT post_id, user_id, is_veteran, {_METRIC_COLUMNS} FROM {_COHORT_QUESTIONS}"
)
COHORT_MEANS = f"SELECT is_veteran, {_COHORT_AGGREGATES} FROM {_COHORT_QUESTIONS} GROUP BY is_veteran"

COHORT_MEANS_BY_SIGNUP_YEAR = f"""
SELECT year(signed_up_at)::VARCHAR AS signup_year, is_veteran, {_COHORT_AGGREGATES} FROM {_COHORT_QUESTIONS} GROUP BY 1, 2
UNION ALL SELECT 'all', * FROM ({COHORT_MEANS})"""

VETERAN_WINDOW_SWEEP = f"""
WITH flags AS (
    SELECT user_id, start_day,
           bool_or(age_seconds BETWEEN start_day * 86400 AND (start_day + 50) * 86400)::INT AS is_veteran
    FROM (SELECT *, unnest([50, 100, 150, 200, 250, 300]) AS start_day FROM {POSTS_WITH_ACCOUNT_AGE}) GROUP BY 1, 2)
SELECT start_day, is_veteran, count(DISTINCT user_id) AS users, {_MEANS}
FROM flags JOIN {_first_questions_sql("posts")} ON owner_user_id = user_id GROUP BY 1, 2"""

SIGNUP_COHORT_RETENTION = f"""
WITH sizes AS (SELECT date_trunc('month', created_at)::DATE AS signup_month, count(*) AS n FROM site_users GROUP BY 1)
SELECT signup_month, (age_seconds // (50 * 86400) * 50)::INT AS start_day, n AS cohort_users,
       count(DISTINCT user_id) AS active_users, count(*) AS posts, active_users / n AS retention
FROM {POSTS_WITH_ACCOUNT_AGE} JOIN sizes ON signup_month = date_trunc('month', signed_up_at)
WHERE age_seconds >= 0 GROUP BY 1, 2, 3"""

VETERAN_RATE_BY_FIRST_TAG = f"""
SELECT tag, {_RATES}
FROM (SELECT DISTINCT user_id, is_veteran, unnest({build_distinct_tags_sql("tags_raw")}) AS tag FROM {_COHORT_QUESTIONS})
GROUP BY tag"""

VETERAN_RATE_BY_FIRST_RESPONSE = f"""
WITH asked AS (FROM {_COHORT_QUESTIONS} QUALIFY post_id = min(post_id) OVER (PARTITION BY user_id)),
waits AS (
    SELECT is_veteran, (SELECT epoch_us(min(a.created_at)) FROM posts a WHERE a.post_type_id = 2
        AND a.parent_id = q.post_id AND a.owner_user_id IS DISTINCT FROM q.user_id) - epoch_us(q.created_at) AS micros
    FROM asked q)
SELECT CASE WHEN micros <= 3600e6 THEN 'within_hour' WHEN micros <= 86400e6 THEN 'within_day'
            WHEN micros IS NOT NULL THEN 'later' ELSE 'never' END AS response, {_RATES}
FROM waits GROUP BY 1"""
