"""Arithmetic on timezone-naive timestamps. Results are independent of the session time zone."""

from __future__ import annotations

from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, trunc, unix_timestamp

SECONDS_PER_DAY = 86_400
_DAYS_BEFORE_EPOCH = 719_162

Rounding = Literal["floor", "two_decimals"]


def duration(*, days: int = 0, hours: int = 0, minutes: int = 0) -> Column:
    return expr(f"INTERVAL {days:d} DAYS {hours:d} HOURS {minutes:d} MINUTES")


def to_epoch_seconds(time_col: str) -> Column:
    """Floor a timestamp to epoch seconds. Spark truncates towards 1970, so the value is temporarily shifted past it."""
    return (
        unix_timestamp(col(time_col) + duration(days=_DAYS_BEFORE_EPOCH))
        - _DAYS_BEFORE_EPOCH * SECONDS_PER_DAY
    )


def seconds_between(start_col: str, end_col: str) -> Column:
    """Return the elapsed seconds, flooring each timestamp to whole seconds before subtracting."""
    return to_epoch_seconds(end_col) - to_epoch_seconds(start_col)


def seconds_to_days(seconds: Column, rounding: Rounding = "floor") -> Column:
    """Convert seconds to elapsed (not calendar) days. `two_decimals` rounds to two places, then truncates towards zero."""
    if rounding == "floor":
        return floor(seconds / SECONDS_PER_DAY)
    if rounding == "two_decimals":
        return F.round(seconds / SECONDS_PER_DAY, 2).cast("bigint")
    raise ValueError(f"rounding must be 'floor' or 'two_decimals', not {rounding!r}")


def time_bucket(time_col: str, bucket_seconds: int) -> Column:
    """Return the index of the bucket of width `bucket_seconds` that contains the timestamp."""
    return floor(to_epoch_seconds(time_col) / bucket_seconds)


def month_start(time_col: str) -> Column:
    return trunc(col(time_col).cast("date"), "month")
