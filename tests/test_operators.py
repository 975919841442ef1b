"""Tests for the generic operators against brute-force results on skewed data."""

import itertools
import random
import threading
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, when, xxhash64

from tests.helpers import (
    assert_rows_equal,
    create_df,
    pairwise_auc,
    get_executed_plan,
    collect_sorted_rows,
)
from threadmill.concurrency import run_concurrently
from threadmill.operators.bootstrap import compute_bootstrap_means
from threadmill.operators.joins import join_lookup
from threadmill.operators.ordered import with_row_number, with_window_columns
from threadmill.operators.ranking import earliest_with_ties, top_k_per_group
from threadmill.operators.statistics import compute_correlations, compute_roc_auc


@pytest.fixture
def hot_rows(spark):
    """Return a skewed DataFrame of 60,000 rows, half of which have key 0."""
    key = when(col("id") % 2 == 0, 0).otherwise(col("id") % 1_000)
    return spark.range(60_000, numPartitions=12).select(
        key.alias("key"), "id", xxhash64("id").alias("noise")
    )


@pytest.fixture
def tiny_skew_limits(settings, as_if_large):
    settings(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )


def test_join_lookup_uses_skew_join_when_plain_join_does_not(
    hot_rows, tiny_skew_limits
):
    counts_df = hot_rows.groupBy("key").count()
    plain_join_df, lookup_join_df = (
        joined_df.groupBy("key").agg(F.max(col("noise") % col("count")))
        for joined_df in (
            hot_rows.join(counts_df, "key"),
            join_lookup(hot_rows, counts_df, "key"),
        )
    )
    assert collect_sorted_rows(lookup_join_df) == collect_sorted_rows(plain_join_df)
    assert "skew=true" in get_executed_plan(lookup_join_df)
    assert "skew=true" not in get_executed_plan(plain_join_df)


def test_join_lookup_does_not_match_null_keys(spark):
    facts_df = create_df(
        spark, "key int, fact string", [(1, "a"), (None, "b"), (2, "c")]
    )
    lookup_df = create_df(spark, "key bigint, value string", [(1, "x"), (None, "y")])
    assert collect_sorted_rows(join_lookup(facts_df, lookup_df, "key", "left")) == [
        (1, "a", "x"),
        (2, "c", None),
        (None, "b", None),
    ]


def test_earliest_with_ties_keeps_all_ties_and_uses_skew_join(
    hot_rows, tiny_skew_limits
):
    earliest_df = earliest_with_ties(
        hot_rows.withColumn("time", col("id") % 2 * col("id")), "key", "time"
    )
    assert len(earliest_df.collect()) == 30_000 + 500
    assert "skew=true" in get_executed_plan(earliest_df)


def test_top_k_per_group_applies_partial_limit_before_shuffle(hot_rows):
    top_df = top_k_per_group(hot_rows, ["key"], [desc("id")], 2)
    assert collect_sorted_rows(top_df.filter("key = 0").select("id", "rank")) == [
        (59_996, 2),
        (59_998, 1),
    ]
    assert "Partial" in get_executed_plan(top_df).split("Exchange")[1]


@pytest.mark.parametrize("keys", [["key"], []])
def test_with_window_columns_matches_sequential_computation(spark, as_if_large, keys):
    rng = random.Random(5)
    rows = [
        (
            rng.choice(["hot"] * 6 + ["a", "z", None, f"k{n}"]),
            n,
            rng.choice([None, 1, 5, -2]),
        )
        for n in range(400)
    ]
    value = col("value")
    result_df = with_window_columns(
        create_df(
            spark, "key string, step int, value int", rng.sample(rows, len(rows))
        ),
        keys,
        ["step"],
        running={"total": coalesce(value, lit(0))},
        previous={"before": value},
        following={"after": value},
    )
    expected = []
    for group in (
        [[row for row in rows if row[0] == key] for key in {row[0] for row in rows}]
        if keys
        else [rows]
    ):
        values = [row[2] for row in group]
        totals = itertools.accumulate(value or 0 for value in values)
        expected += [
            (*row, *derived)
            for row, *derived in zip(
                group, totals, [None, *values], [*values[1:], None]
            )
        ]
    assert_rows_equal(result_df, expected)


def test_with_row_number_distributes_hot_key_across_tasks(spark, hot_rows, as_if_large):
    numbered_df = with_row_number(hot_rows, ["key"], ["id"], "place")
    assert numbered_df.filter("key = 0 and place != id / 2 + 1").count() == 0
    rows_per_task = [
        spark.read.parquet(file).filter("key = 0").count()
        for file in numbered_df.inputFiles()
    ]
    assert sum(rows_per_task) == 30_000 and max(rows_per_task) < 12_000


def test_roc_auc_counts_all_pairs_with_half_credit_for_ties(spark, as_if_large):
    rng = random.Random(6)
    mixed = [
        (label, float(rng.randint(0, 30) + 6 * label))
        for label in rng.choices([0, 1], k=300)
    ]
    rows = [("mixed", *row) for row in mixed] + [
        ("flat", 0, 1.0),
        ("flat", 1, 1.0),
        ("one class", 1, 2.0),
    ]
    auc_df = compute_roc_auc(
        create_df(spark, "model string, label int, score double", rows), ["model"]
    )
    assert_rows_equal(
        auc_df.select("model", "auc"),
        [("mixed", pairwise_auc(mixed)), ("flat", 0.5), ("one class", None)],
    )


def test_correlations_are_null_where_undefined(spark):
    groups = {
        "cubic": [(x, x**3) for x in range(5)],
        "flat x": [(1, 1), (1, 2)],
        "flat y": [(1, 3), (2, 3)],
        "one": [(1, 1)],
    }
    df = create_df(
        spark,
        "name string, x bigint, y bigint",
        [(name, *xy) for name, xys in groups.items() for xy in xys],
    )
    cubic = ("cubic", 5, float(np.corrcoef(*zip(*groups["cubic"]))[0, 1]), 1.0, 15.4)
    undefined = [
        ("flat x", 2, None, None, None),
        ("flat y", 2, None, None, 0.0),
        ("one", 1, None, None, None),
    ]
    assert_rows_equal(compute_correlations(df, "name", "x", "y"), [cubic, *undefined])


@pytest.mark.parametrize("values_per_shard", [3, 1_000])
def test_sharded_bootstrap_matches_standard_bootstrap_distribution(
    spark, values_per_shard
):
    rng = np.random.default_rng(7)
    sample = rng.geometric(0.08, 150) ** 2
    value_counts = [("skewed", *item) for item in Counter(sample.tolist()).items()] + [
        ("constant", 4, 9)
    ]
    histogram_df = create_df(
        spark, "name string, value bigint, count bigint", value_counts
    )
    replicates = compute_bootstrap_means(
        histogram_df, ["name"], 4_000, values_per_shard=values_per_shard
    ).collect()
    assert {row.resampled_mean for row in replicates if row.name == "constant"} == {4.0}
    sharded_means = [row.resampled_mean for row in replicates if row.name == "skewed"]
    reference_means = rng.choice(sample, (40_000, len(sample))).mean(axis=1)
    for quantile in (0.025, 0.25, 0.5, 0.75, 0.975):
        assert (
            reference_means <= np.quantile(sharded_means, quantile)
        ).mean() == pytest.approx(quantile, abs=0.02)


def test_concurrent_actions_inherit_isolated_local_properties(spark):
    sc = spark.sparkContext
    barrier = threading.Barrier(2, timeout=30)

    def action(name):
        sc.setLocalProperty("own", name)
        barrier.wait()
        return sc.getLocalProperty("inherited"), sc.getLocalProperty("own")

    sc.setLocalProperty("inherited", "yes")
    assert run_concurrently(action, "ab") == [("yes", "a"), ("yes", "b")]
