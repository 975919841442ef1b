"""DuckDB SQL for the tag jobs."""


def build_tag_list_sql(tags_expr: str) -> str:
    return f"list_filter(regexp_split_to_array({tags_expr}, '[<>]'), lambda tag: tag <> '')"


def build_distinct_tags_sql(tags_expr: str) -> str:
    return f"list_distinct({build_tag_list_sql(f'lower({tags_expr})')})"


QUESTION_TAGS = f"(SELECT *, unnest({build_distinct_tags_sql('tags_raw')}) AS tag FROM posts WHERE post_type_id = 1)"

SPLIT_TAGS = f"""
SELECT post_id, generate_subscripts(tags, 1)::INT - 1 AS position, unnest(tags) AS tag
FROM (SELECT post_id, {build_tag_list_sql("tags_raw")} AS tags FROM posts)"""

EXPLODE_TAGS = f"SELECT post_id, lower(unnest({build_tag_list_sql('tags_raw')})) AS tag FROM posts WHERE post_type_id = 1"

TAG_COUNTS = f"""
SELECT tag, count(*) AS occurrences, count(DISTINCT post_id) AS questions,
       row_number() OVER (ORDER BY count(*) DESC, tag) AS rank
FROM ({EXPLODE_TAGS}) GROUP BY tag"""

TOP_TAGS = (
    f"SELECT tag, occurrences, rank::INT AS rank FROM ({TAG_COUNTS}) WHERE rank <= 10"
)

TAG_COOCCURRENCE = f"""
WITH tagged AS (SELECT post_id, tag, count(*) OVER (PARTITION BY tag) AS questions FROM {QUESTION_TAGS})
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS together, a.questions AS questions_a, b.questions AS questions_b,
       count(*) * (SELECT count(DISTINCT post_id) FROM tagged) / (a.questions * b.questions) AS lift
FROM tagged a JOIN tagged b ON a.post_id = b.post_id AND a.tag < b.tag GROUP BY 1, 2, 4, 5"""

TAG_MONTHLY_TRENDS = f"""
WITH counts AS (
    SELECT tag, date_trunc('month', created_at)::DATE AS month_start, count(*) AS questions
    FROM {QUESTION_TAGS} GROUP BY 1, 2),
totals AS (
    SELECT date_trunc('month', created_at)::DATE AS month_start, count(*) AS n
    FROM posts WHERE post_type_id = 1 GROUP BY 1)
SELECT c.tag, c.month_start, c.questions, c.questions / n AS share, coalesce(p.questions, 0) AS previous_questions,
       row_number() OVER (PARTITION BY c.month_start ORDER BY c.questions DESC, c.tag)::INT AS rank
FROM counts c JOIN totals USING (month_start)
LEFT JOIN counts p ON p.tag = c.tag AND p.month_start = c.month_start - INTERVAL 1 MONTH"""

TAG_TOP_ANSWERERS = f"""
WITH totals AS (
    SELECT tag, a.owner_user_id AS user_id, count(*) AS answers, coalesce(sum(a.score), 0)::BIGINT AS total_score,
           count(*) FILTER (a.post_id = q.accepted_answer_id) AS accepted
    FROM posts a JOIN {QUESTION_TAGS} q ON a.parent_id = q.post_id
    WHERE a.post_type_id = 2 AND a.owner_user_id IS NOT NULL GROUP BY 1, 2)
SELECT *, row_number() OVER (PARTITION BY tag ORDER BY total_score DESC, user_id)::INT AS rank
FROM totals QUALIFY rank <= 10"""

EXACT_TAG_AUDIENCE = f"""
SELECT tag, period, count(*) AS contributions, count(DISTINCT owner_user_id) AS users
FROM (
    SELECT tag, p.owner_user_id, unnest([year(p.created_at)::VARCHAR, 'all']) AS period
    FROM posts p JOIN {QUESTION_TAGS} q
      ON q.post_id = CASE p.post_type_id WHEN 1 THEN p.post_id WHEN 2 THEN p.parent_id END
    WHERE p.owner_user_id IS NOT NULL AND p.created_at IS NOT NULL)
GROUP BY 1, 2"""
