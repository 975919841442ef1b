"""Access to a data folder: one Parquet table per name, holding either typed records or archived dump lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from threadmill.concurrency import run_concurrently
from threadmill.schema import Table
from threadmill.sources.lines import read_lines, write_lines
from threadmill.sources.workspace import new_scratch_path

POST_ARCHIVES = ("post_lines", "train_lines", "test_lines")
ALL_ARCHIVES = (*POST_ARCHIVES, "user_lines", "activity_lines")

_ARCHIVE_DDL = "file_name string, line_no bigint, line_text string"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    return spark.read.schema(table.ddl).parquet(table_path(data_dir, table.name))


def read_tables(spark: SparkSession, data_dir: str, *tables: Table) -> list[DataFrame]:
    return [read_table(spark, data_dir, table) for table in tables]


def read_archive(spark: SparkSession, data_dir: str, *archives: str) -> DataFrame:
    """Read the given archives into one DataFrame of `file_name`, `line_no` and `line_text`."""
    return spark.read.schema(_ARCHIVE_DDL).parquet(
        *(table_path(data_dir, name) for name in archives)
    )


def restore_files(archived_lines: DataFrame) -> str:
    """Recreate the original files from archived lines in a scratch folder, and return its path."""
    return write_lines(
        archived_lines, new_scratch_path(archived_lines.sparkSession, "dump")
    )


def export_archives(spark: SparkSession, data_dir: str, *archives: str) -> list[str]:
    """Export each archive to a folder of XML files and return the paths, for analyses that ignore file names.

    Lines keep their existing partitioning, which avoids the sort and the many small files of `restore_files`.
    """

    def export_archive(archive: str) -> str:
        folder = new_scratch_path(spark, "dump")
        read_archive(spark, data_dir, archive).select("line_text").write.text(folder)
        return folder

    return run_concurrently(export_archive, archives)


def read_dump_lines(spark: SparkSession, data_dir: str, *archives: str) -> DataFrame:
    """Export the given archives with `export_archives` and read their lines back into one DataFrame."""
    return read_lines(spark, *export_archives(spark, data_dir, *archives)).drop(
        "file_name"
    )


def read_restored_lines(archived_lines: DataFrame) -> DataFrame:
    """Restore archived lines to files and read them back, including `file_name`."""
    return read_lines(archived_lines.sparkSession, restore_files(archived_lines))
