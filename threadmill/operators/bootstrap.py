"""Bootstrap resampling of the mean, computed from a histogram instead of raw rows.

Resampling n rows with replacement is a multinomial draw over their distinct values, and that draw
factors exactly into one across shards of values and one within each shard. The cost therefore scales with the
number of distinct values rather than the row count, and no task needs to hold a whole group.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    pandas_udf,
    pmod,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from threadmill.functions.arrays import posexplode_computed
from threadmill.operators.joins import join_lookup
from threadmill.session import get_shuffle_partitions


def compute_bootstrap_means(
    histogram: DataFrame,
    keys: Sequence[str],
    replicates: int,
    seed: int = 42,
    values_per_shard: int = 2_000,
) -> DataFrame:
    """Compute the exact `mean` and a `resampled_mean` per group and `replicate` from (`value`, `count`) rows."""
    shard_counts = histogram.groupBy(*keys).agg(
        ceil(count("*") / values_per_shard).alias("shards")
    )
    shards = (
        join_lookup(histogram, shard_counts, keys)
        .withColumn("value", col("value").cast("double"))
        .groupBy(*keys, pmod(xxhash64("value"), col("shards")).alias("shard"))
        .agg(
            sort_array(collect_list(struct("value", "count"))).alias("cells"),
            F.sum("count").alias("rows"),
            F.sum(col("value") * col("count")).alias("total"),
        )
    )

    @pandas_udf("array<double>")
    def resample_totals(batch: pd.DataFrame) -> pd.Series:
        totals = []
        for group_seed, shard_rank, sizes, values, counts in batch.itertuples(
            index=False
        ):
            # All shards of a group use the same seed for the first draw, so their sample sizes sum to n.
            sample_sizes = np.random.default_rng([seed, group_seed]).multinomial(
                sizes.sum(), sizes / sizes.sum(), replicates
            )
            resampled_counts = np.random.default_rng(
                [seed, group_seed, shard_rank]
            ).multinomial(sample_sizes[:, shard_rank - 1], counts / counts.sum())
            totals.append(resampled_counts @ values)
        return pd.Series(totals)

    window = Window.partitionBy(*keys).orderBy("shard")
    draw_params = struct(
        F.abs(F.hash(*keys).cast("bigint")).alias("stream"),
        row_number().over(window).alias("place"),
        collect_list("rows").over(
            window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        ),
    )
    shard_params = shards.select(*keys, "shard", draw_params.alias("draw"))
    # Each shard is only a few kilobytes but requires millions of draws, so Spark must not coalesce partitions by size.
    return (
        shards.join(shard_params, [*keys, "shard"])
        .repartition(get_shuffle_partitions(histogram.sparkSession), *keys, "shard")
        .withColumn(
            "totals", resample_totals(struct("draw.*", "cells.value", "cells.count"))
        )
        .select(
            *keys,
            "rows",
            "total",
            posexplode_computed("totals").alias("replicate", "redrawn"),
        )
        .groupBy(*keys, "replicate")
        .agg(
            (F.sum("total") / F.sum("rows")).alias("mean"),
            (F.sum("redrawn") / F.sum("rows")).alias("resampled_mean"),
        )
    )
