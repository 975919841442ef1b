"""DuckDB SQL for the classifier jobs with deterministic output."""

from threadmill.jobs.parsing_sql import build_valid_records_sql
from threadmill.jobs.tags_sql import build_tag_list_sql
from threadmill.schema import SCORABLE_POSTS, TRAINING_POSTS

LABEL_TOP_TAGS = f"""
WITH questions AS MATERIALIZED (
    SELECT dataset, post_id, {build_tag_list_sql("lower(tags_raw)")} AS tags
    FROM (SELECT 'train' AS dataset, * FROM {build_valid_records_sql("train_lines", TRAINING_POSTS)}
          UNION ALL SELECT 'test', * FROM {build_valid_records_sql("test_lines", TRAINING_POSTS)})
    WHERE post_type_id = 1),
commonest AS (
    SELECT tag FROM (SELECT unnest(tags) AS tag FROM questions WHERE dataset = 'train')
    GROUP BY tag ORDER BY count(*) DESC, tag LIMIT 10)
SELECT dataset, post_id, coalesce(list_has_any(tags, (SELECT list(tag) FROM commonest)), false)::INT AS label
FROM questions"""

ORDER_BY_POST_ID = f"""
SELECT post_id, body FROM {build_valid_records_sql("test_lines", SCORABLE_POSTS)} WHERE post_type_id = 1 ORDER BY post_id"""
