"""Top-k selection over a whole table or per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number

Order = Sequence[Column | str]


def top_k_rows(df: DataFrame, order_by: Order, k: int) -> DataFrame:
    """Return the top `k` rows with their `rank`. Each task keeps a local top `k`; only the final `k` are ranked."""
    return (
        df.orderBy(*order_by)
        .limit(k)
        .withColumn("rank", row_number().over(Window.orderBy(*order_by)))
    )


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Order, k: int
) -> DataFrame:
    """Return the top `k` rows of each group with their `rank`.

    Spark applies the limit before the shuffle as well (for `k` up to 1,000), so a group of any size
    shuffles at most `k` rows per input partition.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(col("rank") <= k)


def first_per_group(df: DataFrame, keys: Sequence[str], order_by: Order) -> DataFrame:
    return top_k_per_group(df, keys, order_by, 1).drop("rank")


def earliest_with_ties(df: DataFrame, key: str, time_column: str) -> DataFrame:
    """Return each group's earliest rows, including ties. Unlike a window, the join can split ties across tasks."""
    earliest = df.groupBy(key).agg(F.min(time_column).alias(time_column))
    return df.join(earliest, [key, time_column], "left_semi").select(*df.columns)
