"""Tests that job results are unchanged when a simulated executor loss drops shuffle output and cached blocks."""

import threading

import pytest

from tests.helpers import assert_rows_equal, collect_sorted_rows
from threadmill.jobs import activity, cohorts, history, loads, networks

SECONDS_BETWEEN_LOSSES = 0.7


def lose_executor_data(spark):
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in spark._jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, False)


def assert_survives_losses(spark, job, data_dir):
    expected = collect_sorted_rows(job(spark, data_dir))
    finished = threading.Event()
    losses = []

    def inject_faults():
        while not finished.wait(SECONDS_BETWEEN_LOSSES * 1.1 ** len(losses)):
            losses.append(lose_executor_data(spark))

    fault_injector = threading.Thread(target=inject_faults)
    fault_injector.start()
    try:
        assert_rows_equal(job(spark, data_dir), expected)
    finally:
        finished.set()
        fault_injector.join()
    assert losses


def expertise_after_four_iterations(spark, data_dir):
    return networks.user_expertise_rank(spark, data_dir, iterations=4)


@pytest.mark.parametrize(
    "job",
    [
        history.post_field_versions,
        activity.badge_posting_effect,
        networks.duplicate_question_groups,
        expertise_after_four_iterations,
        cohorts.cohort_gap_intervals,
        loads.merge_post_updates,
    ],
)
def test_result_is_unchanged_after_executor_loss(spark, sample_dir, as_if_large, job):
    assert_survives_losses(spark, job, sample_dir)
