"""DuckDB reference queries for the activity jobs."""

from threadmill.jobs.engagement_sql import seconds_between

_DISTINCT_VOTES = "(SELECT DISTINCT * FROM votes)"
_DISTINCT_COMMENTS = "(SELECT DISTINCT * FROM post_comments)"

USER_ACTIVITY_PROFILE = f"""
WITH moments AS (
    SELECT owner_user_id AS who, created_at FROM posts UNION ALL SELECT user_id, created_at FROM post_comments),
received AS (SELECT owner_user_id AS who, vote_type_id FROM posts JOIN {_DISTINCT_VOTES} USING (post_id))
SELECT user_id,
    (SELECT count(*) FROM posts WHERE owner_user_id = u.user_id AND post_type_id = 1) AS questions,
    (SELECT count(*) FROM posts WHERE owner_user_id = u.user_id AND post_type_id = 2) AS answers,
    (SELECT count(*) FROM posts a JOIN posts q ON a.parent_id = q.post_id AND q.accepted_answer_id = a.post_id
     WHERE a.owner_user_id = u.user_id AND a.post_type_id = 2 AND q.post_type_id = 1) AS accepted_answers,
    (SELECT count(*) FROM {_DISTINCT_COMMENTS} c WHERE c.user_id = u.user_id) AS comments,
    (SELECT count(*) FROM badges b WHERE b.user_id = u.user_id) AS badges,
    (SELECT count(*) FROM received WHERE who = u.user_id AND vote_type_id = 2) AS up_votes_received,
    (SELECT count(*) FROM received WHERE who = u.user_id AND vote_type_id = 3) AS down_votes_received,
    (SELECT min(m.created_at) FROM moments m WHERE who = u.user_id) AS first_active_at,
    (SELECT max(m.created_at) FROM moments m WHERE who = u.user_id) AS last_active_at
FROM site_users u"""

FIRST_QUESTION_EARLY_RECEPTION = f"""
WITH asked AS (
    FROM posts WHERE post_type_id = 1 AND owner_user_id IS NOT NULL AND created_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY owner_user_id ORDER BY created_at, post_id) = 1),
reactions AS (
    SELECT post_id, created_at, 'vote ' || vote_type_id AS kind FROM {_DISTINCT_VOTES}
    UNION ALL SELECT parent_id, created_at, 'answer' FROM posts WHERE post_type_id = 2
    UNION ALL SELECT post_id, created_at, 'comment' FROM {_DISTINCT_COMMENTS})
SELECT owner_user_id AS user_id, q.post_id, count(*) FILTER (kind = 'vote 2') AS up_votes,
       count(*) FILTER (kind = 'vote 3') AS down_votes, count(*) FILTER (kind = 'vote 5') AS favorites,
       count(*) FILTER (kind = 'answer') AS answers, count(*) FILTER (kind = 'comment') AS comments
FROM asked q LEFT JOIN reactions r ON r.post_id = q.post_id AND r.created_at <= q.created_at + INTERVAL 30 DAY
GROUP BY 1, 2"""

QUESTION_RESPONSE_TIMES = f"""
SELECT q.post_id, count(a.post_id) AS answers,
       first(a.post_id ORDER BY a.created_at, a.post_id) FILTER (a.created_at IS NOT NULL) AS first_answer_id,
       min({seconds_between("q.created_at", "a.created_at")}) AS seconds_to_first,
       min({seconds_between("q.created_at", "a.created_at")}) FILTER (a.post_id = q.accepted_answer_id)
           AS seconds_to_accepted
FROM posts q LEFT JOIN posts a ON a.parent_id = q.post_id AND a.post_type_id = 2
WHERE q.post_type_id = 1 AND q.created_at IS NOT NULL GROUP BY 1"""

BADGE_POSTING_EFFECT = """
WITH awards AS (
    SELECT user_id, badge_name, min(awarded_at) AS t FROM badges
    WHERE user_id IS NOT NULL AND badge_name IS NOT NULL AND awarded_at IS NOT NULL GROUP BY 1, 2),
holders AS (
    SELECT badge_name, count(*) FILTER (created_at >= t - INTERVAL 30 DAY AND created_at < t) AS earlier,
           count(*) FILTER (created_at >= t AND created_at < t + INTERVAL 30 DAY) AS later
    FROM awards LEFT JOIN posts ON owner_user_id = user_id GROUP BY user_id, badge_name)
SELECT badge_name, count(*) AS users, sum(earlier)::BIGINT AS posts_before, sum(later)::BIGINT AS posts_after,
       count(*) FILTER (later > earlier) AS users_posting_more
FROM holders GROUP BY badge_name"""

SCORE_FROM_VOTES = f"""
SELECT post_id, count(*) FILTER (vote_type_id = 2) AS up_votes, count(*) FILTER (vote_type_id = 3) AS down_votes,
       count(*) FILTER (vote_type_id = 5) AS favorite_votes, up_votes - down_votes AS vote_score,
       score - vote_score AS score_gap, favorite_count - favorite_votes AS favorite_gap
FROM posts LEFT JOIN {_DISTINCT_VOTES} USING (post_id) GROUP BY post_id, score, favorite_count"""

POST_SCORE_TIMELINE = f"""
WITH daily AS (
    SELECT post_id, created_at::DATE AS vote_date, count(*) FILTER (vote_type_id = 5) AS favorites,
           count(*) FILTER (vote_type_id = 2) - count(*) FILTER (vote_type_id = 3) AS score_change
    FROM {_DISTINCT_VOTES} WHERE vote_type_id IN (2, 3, 5) AND post_id IS NOT NULL AND created_at IS NOT NULL GROUP BY 1, 2)
SELECT post_id, vote_date, score_change, (sum(score_change) OVER so_far)::BIGINT AS running_score,
       (sum(favorites) OVER so_far)::BIGINT AS running_favorites
FROM daily WINDOW so_far AS (PARTITION BY post_id ORDER BY vote_date)"""

FLATTEN_POSTS = """
SELECT post_id AS question_id, 0::BIGINT AS position, post_type_id, post_id, owner_user_id, created_at, score, body
FROM posts WHERE post_type_id = 1
UNION ALL
SELECT q.post_id, row_number() OVER (PARTITION BY q.post_id
           ORDER BY a.post_id IS DISTINCT FROM q.accepted_answer_id, a.score DESC NULLS LAST, a.post_id),
       a.post_type_id, a.post_id, a.owner_user_id, a.created_at, a.score, a.body
FROM posts a JOIN posts q ON a.parent_id = q.post_id WHERE a.post_type_id = 2 AND q.post_type_id = 1"""

QUESTION_THREADS = f"""
WITH members AS ({FLATTEN_POSTS}),
items AS (
    SELECT question_id, m.position AS place, post_id, owner_user_id AS user_id, created_at FROM members m
    UNION ALL SELECT question_id, NULL, NULL, c.user_id, c.created_at FROM members JOIN {_DISTINCT_COMMENTS} c USING (post_id))
SELECT q.post_id, q.title, coalesce(string_agg(i.post_id, ',' ORDER BY place) FILTER (place > 0), '') AS answer_ids,
       count(*) FILTER (place IS NULL) AS comments, count(DISTINCT user_id) AS participants,
       max(i.created_at) AS last_activity_at
FROM items i JOIN posts q ON q.post_id = question_id GROUP BY 1, 2"""
