"""Running totals, row numbers and lag/lead values over groups of any size.

A window function moves each group into one task. Here the rows are range-partitioned by group and sort key
instead, which splits a large group into buckets. The window runs within each bucket, and a table of two rows
per bucket carries totals and lag/lead values across boundaries. Rows are materialized once and shuffled once.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    get,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from threadmill.functions.arrays import evaluate_once
from threadmill.session import get_shuffle_partitions
from threadmill.sources.workspace import materialize

Columns = Mapping[str, Column]

_SAMPLES_PER_BUCKET = 32


def assign_range_buckets(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Materialize `df` and assign each row to a range bucket (`_slice`) of similar size by `keys` and `order_by`.

    `_group` and `_order` hold those values as structs, with a tiebreaker. `_is_cut` flags the groups that may
    span multiple buckets, at most two per bucket. Rows are not shuffled until `repartition_by_bucket`.
    """
    materialized = materialize(df.withColumn("_row", monotonically_increasing_id()))
    keyed = materialized.withColumns(
        {"_group": _struct([lit(0), *keys]), "_order": _struct([*order_by, "_row"])}
    )
    sort_key = struct("_group", "_order")
    num_buckets = get_shuffle_partitions(df.sparkSession)
    bounds = _sample_range_bounds(keyed, sort_key, materialized.count(), num_buckets)
    # Unroll the binary search into projections: struct comparisons are much faster in generated code than in a lambda.
    search_df = keyed.withColumns({"_cuts": bounds, "_place": sort_key, "_low": lit(0)})
    low = col("_low")
    for step in (1 << bit for bit in reversed(range(num_buckets.bit_length()))):
        exceeds_bound = get("_cuts", low + (step - 1)) < col("_place")
        search_df = search_df.withColumn(
            "_low", when(exceeds_bound, low + step).otherwise(low)
        )
    bucketed = search_df.select(
        *df.columns, "_group", "_order", evaluate_once(low.alias("_slice"))
    )
    at_lower, at_upper = (
        get(bounds, col("_slice") - offset)["_group"].eqNullSafe(col("_group"))
        for offset in (1, 0)
    )
    return bucketed.withColumn("_is_cut", at_lower | at_upper)


def repartition_by_bucket(bucketed: DataFrame) -> DataFrame:
    """Move each bucket to its own partition. Windows partitioned by `_slice` then need no further shuffle."""
    return bucketed.repartitionById(
        get_shuffle_partitions(bucketed.sparkSession), "_slice"
    )


def with_window_columns(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    *,
    running: Columns | None = None,
    previous: Columns | None = None,
    following: Columns | None = None,
) -> DataFrame:
    """Add window columns over each group, sorted ascending by `order_by`. Ties are ordered arbitrarily.

    `running` defines cumulative sums that include the current row and treat nulls as 0. `previous` and `following`
    define lag and lead columns, which are null at group boundaries. Without `keys` the table is one group.
    """
    running, previous, following = running or {}, previous or {}, following or {}
    sum_aggs = {name: F.sum(zeroifnull(value)) for name, value in running.items()}
    lag_lead_values = struct(
        lit(0),
        *(value.alias(name) for name, value in {**previous, **following}.items()),
    )
    bucketed = assign_range_buckets(df, keys, order_by).withColumn(
        "_values", lag_lead_values
    )

    bucket_window = Window.partitionBy("_slice", *keys).orderBy("_order")
    running_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    window_columns = {name: agg.over(running_window) for name, agg in sum_aggs.items()}
    window_columns["_previous"] = lag("_values").over(bucket_window)
    window_columns["_following"] = lead("_values").over(bucket_window)
    windowed = repartition_by_bucket(bucketed).withColumns(window_columns)

    return windowed.join(
        broadcast(_bucket_boundary_values(bucketed, sum_aggs)),
        ["_slice", "_group"],
        "left",
    ).select(
        *df.columns,
        *((col(name) + zeroifnull(f"_before_{name}")).alias(name) for name in running),
        *(
            coalesce("_previous", "_over_last_cut")[name].alias(name)
            for name in previous
        ),
        *(
            coalesce("_following", "_over_next_cut")[name].alias(name)
            for name in following
        ),
    )


def with_row_number(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], name: str
) -> DataFrame:
    """Add a 1-based row number within each group."""
    return with_window_columns(df, keys, order_by, running={name: lit(1)})


def _struct(values: Sequence[Column | str]) -> Column:
    columns = (col(value) if isinstance(value, str) else value for value in values)
    return struct(*(column.alias(f"_{index}") for index, column in enumerate(columns)))


def _sample_range_bounds(
    df: DataFrame, sort_key: Column, num_rows: int, num_buckets: int
) -> Column:
    """Return the buckets' upper bounds as a constant sorted array, sampling a few dozen rows per bucket."""
    stride = max(1, num_rows // (num_buckets * _SAMPLES_PER_BUCKET))
    samples_per_bucket = max(1, math.ceil(num_rows / stride / num_buckets))
    bounds = F.filter(
        sort_array(collect_list(sort_key)),
        lambda _, index: (index + 1) % samples_per_bucket == 0,
    )
    bounds_df = df.filter(xxhash64("_row") % stride == 0).agg(
        F.slice(bounds, 1, num_buckets - 1).alias("cuts")
    )
    return df.sparkSession.createDataFrame(
        bounds_df.toArrow(), bounds_df.schema
    ).scalar()


def _bucket_boundary_values(bucketed: DataFrame, sum_aggs: Columns) -> DataFrame:
    """Compute the running-total offsets and lag/lead values for groups that may span buckets.

    Only a bucket's first and last group can, so the result has at most two rows per shuffle partition at any scale.
    """
    boundary_groups = (
        bucketed.filter("_is_cut")
        .groupBy("_slice", "_group")
        .agg(
            min_by("_values", "_order").alias("_head"),
            max_by("_values", "_order").alias("_tail"),
            *(agg.alias(name) for name, agg in sum_aggs.items()),
        )
    )
    group_window = Window.partitionBy("_group").orderBy("_slice")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    return boundary_groups.select(
        "_slice",
        "_group",
        lag("_tail").over(group_window).alias("_over_last_cut"),
        lead("_head").over(group_window).alias("_over_next_cut"),
        *(
            F.sum(name).over(preceding_window).alias(f"_before_{name}")
            for name in sum_aggs
        ),
    )
