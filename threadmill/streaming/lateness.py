"""Event-time helpers for streams, with optional watermarking."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    floor,
    timestamp_seconds,
    unix_seconds,
)

from threadmill.functions.times import SECONDS_PER_DAY, to_epoch_seconds


def with_event_time(
    df: DataFrame, watermark_delay: str | None, output_column: str = "event_time"
) -> DataFrame:
    """Add an event-time column from `created_at` interpreted as UTC, since watermarks need a zoned timestamp.

    Rows with a null `created_at` are dropped. Without a `watermark_delay`, all late rows and state are kept.
    With one, such as `90 days`, Spark evicts state older than the watermark and may drop rows that old.
    """
    valid_df = df.filter(col("created_at").isNotNull())
    events = valid_df.withColumn(
        output_column, timestamp_seconds(to_epoch_seconds("created_at"))
    )
    return (
        events.withWatermark(output_column, watermark_delay)
        if watermark_delay
        else events
    )


def window_start_date() -> Column:
    """Return the UTC start date of an event-time `window`, regardless of the session time zone."""
    return date_from_unix_date(
        floor(unix_seconds("window.start") / SECONDS_PER_DAY).cast("int")
    )
