"""DuckDB SQL for the dump report."""

from threadmill.jobs.audits_sql import MALFORMED_ROW_COUNT
from threadmill.jobs.cohorts_sql import VETERAN_COMPARISON
from threadmill.jobs.engagement_sql import (
    DAYS_TO_FIRST_QUESTION,
    FAVORITES_VS_SCORE,
    TOP_USER_ANSWER_SHARE,
)

DUMP_REPORT = f"""
SELECT 'malformed_row_count' AS analysis, 'rejected_rows' AS item, rejected_rows::DOUBLE AS value
FROM ({MALFORMED_ROW_COUNT})
UNION ALL SELECT 'favorites_vs_score', favorite_count::VARCHAR, avg_score FROM ({FAVORITES_VS_SCORE})
UNION ALL SELECT 'top_user_answer_share', if(is_overall, 'overall', user_id::VARCHAR), fraction
FROM ({TOP_USER_ANSWER_SHARE})
UNION ALL SELECT 'days_to_first_question', user_id::VARCHAR, days FROM ({DAYS_TO_FIRST_QUESTION})
UNION ALL SELECT 'veteran_comparison', item, mean
FROM ({VETERAN_COMPARISON}) UNPIVOT INCLUDE NULLS (mean FOR item IN (COLUMNS(*)))"""
