"""Data quality jobs that audit a dump before downstream use."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from threadmill.plans import audits
from threadmill.schema import ANY_RECORD
from threadmill.sources.lines import extract_folder
from threadmill.sources.loading import STORED, load_table, quarantined_lines
from threadmill.sources.records import validate_lines
from threadmill.sources.tables import (
    ALL_ARCHIVES,
    read_dump_lines,
    read_archive,
    read_table,
    read_restored_lines,
)
from threadmill.sources.workspace import new_scratch_path


def malformed_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the malformed XML rows in the posts files."""
    return audits.line_counts(
        validate_lines(read_dump_lines(spark, data_dir, "post_lines"))
    )


def count_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the total lines, row lines and rejected rows per folder."""
    return audits.line_counts(
        validate_lines(read_archive(spark, data_dir, *ALL_ARCHIVES)),
        extract_folder().alias("folder"),
    )


def split_rejects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write well-formed and rejected row lines to separate folders, and report which rejects have a valid copy."""
    lines = read_archive(spark, data_dir, *ALL_ARCHIVES)
    loaded_rows = load_table(
        lines,
        ANY_RECORD,
        output_dir or new_scratch_path(spark, "row_lines"),
        keep_text=True,
    )
    return audits.build_reject_report(
        quarantined_lines(loaded_rows), loaded_rows.filter(col("status") == STORED)
    )


def dump_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile line counts per file to detect corrupt or truncated files."""
    return audits.audit_files(
        read_restored_lines(read_archive(spark, data_dir, *ALL_ARCHIVES))
    )


def attribute_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the attributes present in each folder to detect drift from the declared schema."""
    return audits.profile_attributes(read_archive(spark, data_dir, *ALL_ARCHIVES))


def required_field_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the well-formed posts that each analysis rejects for missing or unparseable attributes."""
    return audits.count_rejects_by_profile(read_archive(spark, data_dir, "post_lines"))


def dangling_reference_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orphaned rows for each foreign key in the typed tables."""
    return audits.audit_foreign_keys(
        {table: read_table(spark, data_dir, table) for table in audits.LINKED_TABLES}
    )


def repeated_id_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinguish exact duplicates from conflicting versions of the same ID, and report which attributes differ."""
    return audits.audit_duplicate_ids(read_archive(spark, data_dir, *ALL_ARCHIVES))


def type_code_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the type codes in use with their labels, to identify undocumented codes and when they appeared."""
    return audits.audit_type_codes(
        {
            table: read_table(spark, data_dir, table)
            for table, _, _ in audits.CODE_COLUMNS
        }
    )
