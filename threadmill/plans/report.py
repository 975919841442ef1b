"""Run all five descriptive analyses on a data dump."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from threadmill import schema
from threadmill.concurrency import run_concurrently
from threadmill.plans import audits, cohorts, engagement
from threadmill.sources.records import (
    read_records,
    filter_by_profile,
    parse_typed_lines,
)
from threadmill.sources.workspace import materialize

ANALYSES = (
    "malformed_row_count",
    "favorites_vs_score",
    "top_user_answer_share",
    "days_to_first_question",
    "veteran_comparison",
)

_POST_PROFILES = (
    schema.FAVORITE_POSTS,
    schema.OWNED_POSTS,
    schema.DATED_POSTS,
    schema.POSTS_WITH_METRICS,
)
_USER_PROFILES = (schema.RANKED_USERS, schema.RANKED_DATED_USERS, schema.DATED_USERS)


def run_analyses(post_lines: DataFrame, user_lines: DataFrame) -> dict[str, DataFrame]:
    """Return results keyed by analysis name. The XML is parsed once, then each analysis applies its own profile."""
    post_table = schema.project_table_for_profiles(_POST_PROFILES)
    user_table = schema.project_table_for_profiles(_USER_PROFILES)
    posts, users = run_concurrently(
        materialize,
        [
            parse_typed_lines(post_lines, post_table).select(
                "is_valid", *post_table.columns, "bad_fields"
            ),
            read_records(user_lines, user_table).select(*user_table.columns),
        ],
    )
    return {
        "malformed_row_count": audits.line_counts(posts),
        "favorites_vs_score": engagement.favorites_vs_score(
            filter_by_profile(posts, schema.FAVORITE_POSTS)
        ),
        "top_user_answer_share": engagement.top_user_answer_share(
            filter_by_profile(posts, schema.OWNED_POSTS),
            filter_by_profile(users, schema.RANKED_USERS),
        ),
        "days_to_first_question": engagement.days_to_first_question(
            filter_by_profile(posts, schema.DATED_POSTS),
            filter_by_profile(users, schema.RANKED_DATED_USERS),
        ),
        "veteran_comparison": cohorts.veteran_comparison(
            filter_by_profile(posts, schema.POSTS_WITH_METRICS),
            filter_by_profile(users, schema.DATED_USERS),
        ),
    }


def combine_results(results: Mapping[str, DataFrame]) -> DataFrame:
    """Union the results into one long-format table with columns `analysis`, `item` and `value`."""
    return reduce(
        DataFrame.union,
        (_to_long_format(analysis, result) for analysis, result in results.items()),
    )


def _to_long_format(analysis: str, result: DataFrame) -> DataFrame:
    user_id = col("user_id").cast("string")
    if analysis == "veteran_comparison":
        result = result.unpivot([], None, "item", "value")
    item, value_column = {
        "malformed_row_count": (lit("rejected_rows"), "rejected_rows"),
        "favorites_vs_score": (col("favorite_count").cast("string"), "avg_score"),
        "top_user_answer_share": (
            when(col("is_overall"), "overall").otherwise(user_id),
            "fraction",
        ),
        "days_to_first_question": (user_id, "days"),
        "veteran_comparison": (col("item"), "value"),
    }[analysis]
    return result.select(lit(analysis), item, col(value_column).cast("double")).toDF(
        "analysis", "item", "value"
    )
