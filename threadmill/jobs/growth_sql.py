"""DuckDB SQL for the growth jobs."""

AUTHOR_STANDING_AT_POST = """
WITH owned AS (
    SELECT post_id, owner_user_id, post_type_id, created_at::DATE AS posted FROM posts
    WHERE owner_user_id IS NOT NULL AND created_at IS NOT NULL),
received AS (
    SELECT owner_user_id, posted, v.created_at::DATE AS voted, sum(if(vote_type_id = 2, 1, -1)) AS change
    FROM owned JOIN (SELECT DISTINCT * FROM votes) v USING (post_id) WHERE vote_type_id IN (2, 3) GROUP BY ALL),
standing AS (
    SELECT who AS owner_user_id, today AS posted,
        (SELECT count(*) FROM owned WHERE owner_user_id = who AND posted < today AND post_type_id = 1) AS questions,
        (SELECT count(*) FROM owned WHERE owner_user_id = who AND posted < today AND post_type_id = 2) AS answers,
        (SELECT count(*) FROM badges WHERE user_id = who AND awarded_at::DATE < today) AS awards,
        (SELECT sum(change) FROM received WHERE owner_user_id = who AND posted < today AND voted < today) AS score
    FROM (SELECT DISTINCT owner_user_id AS who, posted AS today FROM owned))
SELECT post_id, owner_user_id, post_type_id, questions AS earlier_questions, answers AS earlier_answers,
    awards AS earlier_badges, coalesce(score, 0)::BIGINT AS earlier_score
FROM owned JOIN standing USING (owner_user_id, posted)"""

_MONTH = "date_trunc('month', created_at)::DATE"

SITE_MONTHLY_REPORT = f"""
WITH created AS (
    SELECT {_MONTH} AS m, 'user' AS kind, user_id AS id FROM site_users
    UNION SELECT {_MONTH}, 'post ' || post_type_id, post_id FROM posts
    UNION SELECT {_MONTH}, 'comment', comment_id FROM post_comments
    UNION SELECT {_MONTH}, 'vote', vote_id FROM votes),
active AS (SELECT {_MONTH} AS m, owner_user_id AS who FROM posts UNION SELECT {_MONTH}, user_id FROM post_comments),
pauses AS (
    SELECT m, (SELECT min(date_diff('month', b.m, a.m)) FROM active b WHERE b.who = a.who AND b.m < a.m) AS pause
    FROM active a WHERE who IS NOT NULL),
asked AS (
    SELECT {_MONTH} AS m, (SELECT min({_MONTH}) FROM posts WHERE post_type_id = 2 AND parent_id = q.post_id) AS answered
    FROM posts q WHERE post_type_id = 1)
SELECT month_start,
    (SELECT count(*) FROM created WHERE m = month_start AND kind = 'user') AS signups,
    (SELECT count(*) FROM created WHERE m = month_start AND kind = 'post 1') AS questions,
    (SELECT count(*) FROM created WHERE m = month_start AND kind = 'post 2') AS answers,
    (SELECT count(*) FROM created WHERE m = month_start AND kind = 'comment') AS comments,
    (SELECT count(*) FROM created WHERE m = month_start AND kind = 'vote') AS votes,
    (SELECT count(*) FROM pauses WHERE m = month_start) AS active_users,
    (SELECT count(*) FROM pauses WHERE m = month_start AND pause IS NULL) AS new_users,
    (SELECT count(*) FROM pauses WHERE m = month_start AND pause = 1) AS retained_users,
    (SELECT count(*) FROM pauses WHERE m = month_start AND pause > 1) AS returning_users,
    (SELECT count(*) FROM asked WHERE m <= month_start AND coalesce(answered > month_start, true)) AS unanswered
FROM (SELECT DISTINCT m AS month_start FROM created WHERE m IS NOT NULL)"""

USER_SURVIVAL_CURVE = """
WITH own AS (
    SELECT user_id, post_id, post_type_id, p.created_at, u.created_at AS signed_up_at,
        max(p.created_at) OVER () - INTERVAL 150 DAY AS cut_off
    FROM posts p JOIN site_users u ON owner_user_id = user_id
    WHERE post_type_id IS NOT NULL AND u.created_at <= p.created_at),
lives AS (
    SELECT first(post_type_id ORDER BY created_at, post_id) AS kind, max(created_at) <= cut_off AS has_left,
        (epoch_us(least(max(created_at), cut_off)) - epoch_us(signed_up_at)) // 86400000000 AS exit_day
    FROM own GROUP BY user_id, signed_up_at, cut_off HAVING min(created_at) <= cut_off),
members AS (
    SELECT *, unnest([CASE kind WHEN 1 THEN 'question' WHEN 2 THEN 'answer' ELSE 'other' END, 'all']) AS cohort
    FROM lives),
steps AS (
    SELECT cohort, exit_day,
        (SELECT count(*) FROM members o WHERE o.cohort = m.cohort AND o.exit_day >= m.exit_day) AS at_risk,
        count(*) FILTER (has_left) AS left_users, count(*) FILTER (NOT has_left) AS censored_users
    FROM members m GROUP BY cohort, exit_day)
SELECT *, product(1 - left_users / at_risk) OVER (PARTITION BY cohort ORDER BY exit_day) AS survival FROM steps"""
