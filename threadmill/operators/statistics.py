"""Exact rank statistics. Rows are pre-aggregated by value, which keeps shuffles small for data with many ties."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    covar_pop,
    explode,
    lit,
    sqrt,
    stddev_pop,
    try_divide,
    var_pop,
    when,
)

from threadmill.operators.joins import join_lookup
from threadmill.operators.ordered import with_window_columns
from threadmill.sources.workspace import materialize


def total(column: Column | str) -> Column:
    """Sum `column`, returning 0 instead of null when there are no values."""
    return coalesce(F.sum(column), lit(0))


def fill_missing_groups(
    df: DataFrame, key: str, groups: Sequence[str | int], count_columns: Sequence[str]
) -> DataFrame:
    """Return a row for each expected group. Groups without data get 0 in `count_columns` and null elsewhere."""
    expected = df.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(groups))).alias(key)
    )
    return expected.join(df, key, "left").fillna(0, subset=list(count_columns))


def compute_roc_auc(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute `positives`, `negatives` and `auc` per group from rows with a `score` and a 0/1 `label`.

    The area under the ROC curve is the fraction of (positive, negative) pairs in which the positive scores
    higher, with ties counted as half. It is null if either class is empty.
    """
    by_score = predictions.groupBy(*keys, "score").agg(
        count_if(col("label") == 1).alias("positives"),
        count_if(col("label") == 0).alias("negatives"),
    )
    cumulative = with_window_columns(
        by_score, keys, ["score"], running={"negatives_so_far": col("negatives")}
    )
    concordant_pairs = col("positives") * (
        col("negatives_so_far") - col("negatives") / 2
    )
    return cumulative.groupBy(*keys).agg(
        total("positives").alias("positives"),
        total("negatives").alias("negatives"),
        try_divide(
            F.sum(concordant_pairs),
            F.sum("positives").cast("double") * F.sum("negatives"),
        ).alias("auc"),
    )


def compute_correlations(df: DataFrame, key: str, x: str, y: str) -> DataFrame:
    """Compute `n`, `pearson`, `spearman` and the `slope` of `y` on `x` per group. Undefined statistics are null."""
    x_varies = F.min(x) < F.max(x)
    y_varies = F.min(y) < F.max(y)
    covariance = covar_pop(x, y)
    linear_stats = df.groupBy(key).agg(
        count("*").alias("n"),
        when(
            x_varies & y_varies, try_divide(covariance, stddev_pop(x) * stddev_pop(y))
        ).alias("pearson"),
        when(x_varies, try_divide(covariance, var_pop(x))).alias("slope"),
    )
    return linear_stats.join(_spearman(df, key, x, y), key).select(
        key, "n", "pearson", "spearman", "slope"
    )


def _spearman(df: DataFrame, key: str, x: str, y: str) -> DataFrame:
    pair_counts = materialize(df.groupBy(key, x, y).count())
    ranks = _centred_ranks(
        pair_counts.unpivot([key, "count"], [x, y], "variable", "value"),
        [key, "variable"],
    )
    for variable, rank_column in ((x, "x_rank"), (y, "y_rank")):
        variable_ranks = ranks.filter(col("variable") == variable)
        lookup = variable_ranks.select(
            key, col("value").alias(variable), col("rank").alias(rank_column)
        )
        pair_counts = join_lookup(pair_counts, lookup, [key, variable])

    def sum_products(left: str, right: str) -> Column:
        return F.sum(col("count") * col(left) * col(right))

    denominator = sqrt(
        sum_products("x_rank", "x_rank") * sum_products("y_rank", "y_rank")
    )
    return pair_counts.groupBy(key).agg(
        try_divide(sum_products("x_rank", "y_rank"), denominator).alias("spearman")
    )


def _centred_ranks(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rank each `value`, averaging over ties, and subtract the mean rank of its group."""
    value_counts = counts.groupBy(*keys, "value").agg(F.sum("count").alias("ties"))
    cumulative = with_window_columns(
        value_counts, keys, ["value"], running={"so_far": col("ties")}
    )
    group_sizes = counts.groupBy(*keys).agg(F.sum("count").alias("size"))
    return join_lookup(cumulative, group_sizes, keys).withColumn(
        "rank", col("so_far") - (col("ties") + col("size")) / 2
    )
