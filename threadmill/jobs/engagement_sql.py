"""DuckDB SQL for the engagement jobs."""

from threadmill import schema
from threadmill.jobs.parsing_sql import build_valid_records_sql


def seconds_between(start: str, end: str) -> str:
    return f"date_diff('second', date_trunc('second', {start}), date_trunc('second', {end}))"


def _mean_score_by_favorites_sql(posts: str) -> str:
    return f"""
    SELECT favorite_count, count(*) AS posts, avg(score) AS avg_score FROM {posts}
    WHERE favorite_count IS NOT NULL AND score IS NOT NULL GROUP BY favorite_count"""


def _lowest_favorite_counts_sql(posts: str) -> str:
    return f"SELECT favorite_count, avg_score FROM ({_mean_score_by_favorites_sql(posts)}) ORDER BY favorite_count LIMIT 50"


def _answer_fractions_sql(posts: str, users: str) -> str:
    return f"""
    SELECT user_id, reputation, count(*) FILTER (post_type_id = 1) AS questions,
           count(*) FILTER (post_type_id = 2) AS answers, answers / nullif(answers + questions, 0) AS fraction
    FROM {users} LEFT JOIN {posts} ON owner_user_id = user_id GROUP BY user_id, reputation"""


def _top_user_shares_sql(fractions_sql: str, overall_expr: str) -> str:
    return f"""
    WITH fractions AS MATERIALIZED ({fractions_sql})
    (SELECT user_id, fraction, false AS is_overall FROM fractions WHERE reputation IS NOT NULL
     ORDER BY reputation DESC, user_id LIMIT 99)
    UNION ALL SELECT -1, {overall_expr}, true FROM fractions"""


def _correlations_sql(observations_sql: str) -> str:
    return f"""
    WITH ranked AS (
        SELECT *, rank() OVER (PARTITION BY key ORDER BY x) + count(*) OVER (PARTITION BY key, x) / 2 AS rx,
               rank() OVER (PARTITION BY key ORDER BY y) + count(*) OVER (PARTITION BY key, y) / 2 AS ry
        FROM ({observations_sql}) WHERE key IS NOT NULL AND x IS NOT NULL AND y IS NOT NULL)
    SELECT key, count(*) AS n,
           CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS pearson,
           CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(rx, ry) END AS spearman,
           CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS slope
    FROM ranked GROUP BY key"""


FAVORITES_VS_SCORE = _lowest_favorite_counts_sql(
    build_valid_records_sql("post_lines", schema.FAVORITE_POSTS)
)
MEAN_SCORE_BY_FAVORITES = _mean_score_by_favorites_sql("posts")
LOWEST_FAVORITE_COUNTS = _lowest_favorite_counts_sql("posts")

_DUMP_USERS = f"""(
SELECT user_id, max(reputation) AS reputation FROM {build_valid_records_sql("user_lines", schema.RANKED_USERS)} GROUP BY 1)"""
TOP_USER_ANSWER_SHARE = _top_user_shares_sql(
    _answer_fractions_sql(
        build_valid_records_sql("post_lines", schema.OWNED_POSTS), _DUMP_USERS
    ),
    "avg(fraction)",
)

ANSWER_FRACTION_BY_USER = _answer_fractions_sql("posts", "site_users")
ANSWER_FRACTION_OVERALL = (
    f"SELECT avg(fraction) AS fraction FROM ({ANSWER_FRACTION_BY_USER})"
)
APPEND_OVERALL_ROW = _top_user_shares_sql(
    ANSWER_FRACTION_BY_USER, "sum(answers) / nullif(sum(answers + questions), 0)"
)

DAYS_TO_FIRST_QUESTION = f"""
SELECT user_id, max(u.reputation) AS reputation,
       floor({seconds_between("min(u.created_at)", "min(p.created_at)")} / 86400)::BIGINT AS days
FROM {build_valid_records_sql("user_lines", schema.RANKED_DATED_USERS)} u
JOIN {build_valid_records_sql("post_lines", schema.DATED_POSTS)} p ON owner_user_id = user_id AND post_type_id = 1
GROUP BY user_id ORDER BY 2 DESC, user_id LIMIT 100"""

FAVORITES_SCORE_CORRELATION = f"""
SELECT key AS post_type_id, n AS posts, pearson, spearman, slope
FROM ({_correlations_sql("SELECT post_type_id AS key, favorite_count AS x, score AS y FROM posts")})"""

ROC_AUC = " UNION ALL ".join(
    f"""
    SELECT '{metric}' AS predictor, count(*) FILTER (liked) AS positives, count(*) FILTER (NOT liked) AS negatives,
           (sum(mid_rank) FILTER (liked) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS auc
    FROM (SELECT coalesce(favorite_count, 0) > 0 AS liked,
                 rank() OVER (ORDER BY {metric}) + (count(*) OVER (PARTITION BY {metric}) - 1) / 2 AS mid_rank
          FROM posts WHERE post_type_id = 1 AND {metric} IS NOT NULL)"""
    for metric in ("score", "view_count", "answer_count", "comment_count")
)

FILTER_QUESTIONS = "SELECT * FROM posts WHERE post_type_id = 1"

TOP_USERS = """
SELECT user_id, reputation FROM site_users WHERE reputation IS NOT NULL ORDER BY reputation DESC, user_id LIMIT 99"""

FIRST_QUESTION_TIME = """
SELECT owner_user_id AS user_id, min(created_at) AS first_question_at FROM posts
WHERE post_type_id = 1 AND owner_user_id IS NOT NULL AND created_at IS NOT NULL GROUP BY 1"""

JOIN_FIRST_QUESTION_USERS = f"""
SELECT user_id, reputation, created_at AS signed_up_at, first_question_at
FROM site_users JOIN ({FIRST_QUESTION_TIME}) USING (user_id) WHERE created_at IS NOT NULL"""

FIRST_QUESTION_LATENCY = f"""
SELECT user_id, signed_up_at, first_question_at, elapsed AS seconds, floor(elapsed / 86400)::BIGINT AS days
FROM (SELECT *, {seconds_between("signed_up_at", "first_question_at")} AS elapsed FROM ({JOIN_FIRST_QUESTION_USERS}))"""

DAYS_SINCE_SIGNUP = f"""
SELECT user_id, days, sign(seconds) * ((abs(seconds) + 432) // 86400) AS days_two_decimals
FROM ({FIRST_QUESTION_LATENCY})"""

REPUTATION_BAND_BEHAVIOR = f"""
SELECT CASE WHEN reputation < 1 THEN 0 ELSE pow(10, length(reputation::VARCHAR) - 1)::BIGINT END AS band_min,
       count(*) AS users, count(fraction) AS posters, avg(fraction) AS avg_answer_fraction,
       count(days) AS askers, median(days::DOUBLE) AS median_days
FROM ({ANSWER_FRACTION_BY_USER}) LEFT JOIN ({FIRST_QUESTION_LATENCY}) USING (user_id)
WHERE reputation IS NOT NULL GROUP BY 1"""

_BEHAVIOUR_METRICS = f"""
SELECT unnest(['questions', 'answers', 'answer_share', 'days_to_question']) AS key, reputation AS x,
       unnest([questions, answers, fraction, days]) AS y
FROM ({ANSWER_FRACTION_BY_USER}) LEFT JOIN ({FIRST_QUESTION_LATENCY}) USING (user_id)"""

REPUTATION_CORRELATIONS = f"SELECT key AS measure, n AS users, pearson, spearman FROM ({_correlations_sql(_BEHAVIOUR_METRICS)})"
