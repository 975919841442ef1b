"""SparkSession setup and configuration helpers, with defaults tuned for the jobs."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    # Recording the Python call site of every column operation makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Parsing a megabyte of XML takes far longer than opening a file, so small inputs are still worth splitting.
    "spark.sql.files.openCostInBytes": "1m",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "threadmill", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master, memory and shuffle partitions come from `spark-submit` or `settings`."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**RECOMMENDED_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before adaptive query execution coalesces them."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def get_parallelism(spark: SparkSession) -> int:
    """Return a partition count that uses the whole cluster and is independent of data size."""
    return max(get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism)


@contextmanager
def changed_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
