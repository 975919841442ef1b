"""Job that generates a summary report for a full dump."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from threadmill.dump import write_report
from threadmill.sources.tables import export_archives
from threadmill.sources.workspace import new_scratch_path


def dump_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each of the five descriptive analyses to its own folder and return their combined metrics."""
    posts_dir, users_dir = export_archives(spark, data_dir, "post_lines", "user_lines")
    return write_report(
        spark, posts_dir, users_dir, output_dir or new_scratch_path(spark, "report")
    )
