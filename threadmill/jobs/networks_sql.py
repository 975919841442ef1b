"""DuckDB SQL for the network jobs."""

_DUPLICATE_LINKS = (
    "(FROM post_links WHERE post_link_type_id = 3 AND post_id <> related_post_id)"
)

DUPLICATE_QUESTION_GROUPS = f"""
WITH RECURSIVE arcs AS (
    SELECT post_id AS a, related_post_id AS b FROM {_DUPLICATE_LINKS}
    UNION SELECT related_post_id, post_id FROM {_DUPLICATE_LINKS}),
reached(origin, post_id) AS (
    SELECT a, a FROM arcs GROUP BY a HAVING a < min(b)
    UNION SELECT origin, b FROM reached JOIN arcs ON a = post_id WHERE origin < b)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size
FROM (SELECT post_id, min(origin) AS group_id FROM reached GROUP BY post_id)"""

CANONICAL_QUESTIONS = f"""
WITH RECURSIVE pointers AS (
    SELECT post_id, related_post_id AS target_id FROM {_DUPLICATE_LINKS}
    QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY created_at DESC NULLS LAST, link_id DESC) = 1),
resolved(post_id, canonical_id, hops) AS (
    SELECT post_id, target_id, 1::BIGINT FROM pointers WHERE target_id NOT IN (SELECT post_id FROM pointers)
    UNION ALL SELECT p.post_id, canonical_id, hops + 1 FROM resolved r JOIN pointers p ON p.target_id = r.post_id)
SELECT post_id, target_id, canonical_id, hops FROM pointers LEFT JOIN resolved USING (post_id)"""

_PAGERANK_CTES = ", ".join(f"""step_{step + 1} AS MATERIALIZED (
    SELECT user_id, n, 0.15 / n + 0.85 * (coalesce(inflow, 0) + (
        SELECT coalesce(sum(x), 0) FROM step_{step} WHERE user_id NOT IN (SELECT asker FROM helped)) / n) AS x
    FROM step_0 LEFT JOIN (
        SELECT helper, sum(x * share) AS inflow FROM helped JOIN step_{step} ON user_id = asker GROUP BY helper
    ) ON helper = user_id)""" for step in range(20))

USER_EXPERTISE_RANK = f"""
WITH helped AS MATERIALIZED (
    SELECT q.owner_user_id AS asker, a.owner_user_id AS helper,
           1 / count(*) OVER (PARTITION BY q.owner_user_id) AS share
    FROM posts a JOIN posts q ON a.parent_id = q.post_id
    WHERE a.post_type_id = 2 AND q.post_type_id = 1 AND a.owner_user_id <> q.owner_user_id),
step_0 AS MATERIALIZED (
    SELECT user_id, count(*) OVER () AS n, 1 / count(*) OVER () AS x
    FROM (SELECT asker AS user_id FROM helped UNION SELECT helper FROM helped)),
{_PAGERANK_CTES}
SELECT user_id, x AS expertise, reputation FROM step_20 LEFT JOIN site_users USING (user_id)"""
