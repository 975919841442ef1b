"""Site-wide streaming aggregations over posts and votes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, desc, explode, window

from threadmill.functions.tags import distinct_tags
from threadmill.operators.ranking import top_k_per_group
from threadmill.operators.statistics import total
from threadmill.plans.engagement import compute_mean_score_by_favorites
from threadmill.plans.posts import questions
from threadmill.streaming.copies import deduplicate_stream
from threadmill.streaming.lateness import window_start_date, with_event_time
from threadmill.streaming.sinks import UpdateModeSink


def stream_mean_score_by_favorites(posts: DataFrame, output_dir: str) -> UpdateModeSink:
    """Compute the mean score per favorite count, using the same plan as the batch job."""
    return UpdateModeSink(
        compute_mean_score_by_favorites(posts), output_dir, ["favorite_count"]
    )


def stream_daily_votes(
    votes: DataFrame, output_dir: str, watermark_delay: str | None = None
) -> UpdateModeSink:
    """Count votes and sum bounties per day and vote type. Votes are deduplicated across micro-batches."""
    valid_votes = votes.select(
        "vote_id", "vote_type_id", "created_at", "bounty_amount"
    ).dropna(subset="vote_type_id")
    counts = (
        deduplicate_stream(valid_votes, "vote_id", watermark_delay)
        .groupBy(window("event_time", "1 day"), "vote_type_id")
        .agg(count("*").alias("votes"), total("bounty_amount").alias("bounty_total"))
        .select(
            window_start_date().alias("vote_date"),
            "vote_type_id",
            "votes",
            "bounty_total",
        )
    )
    return UpdateModeSink(counts, output_dir, ["vote_date", "vote_type_id"])


def stream_windowed_tag_counts(
    posts: DataFrame,
    output_dir: str,
    window_duration: str = "28 days",
    slide_duration: str = "7 days",
    watermark_delay: str | None = None,
) -> UpdateModeSink:
    """Count questions per tag in sliding windows. All tags are kept, as late data can move any tag into the top k."""
    counts = (
        with_event_time(questions(posts), watermark_delay)
        .select("event_time", explode(distinct_tags()).alias("tag"))
        .groupBy(window("event_time", window_duration, slide_duration), "tag")
        .agg(count("*").alias("questions"))
        .select(window_start_date().alias("window_start"), "tag", "questions")
    )
    return UpdateModeSink(counts, output_dir, ["window_start", "tag"])


def get_top_tags_per_window(counts: DataFrame, k: int = 10) -> DataFrame:
    return top_k_per_group(counts, ["window_start"], [desc("questions"), "tag"], k)
