"""Jobs that load dump files into typed tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from threadmill.schema import TABLE_BY_FOLDER
from threadmill.sources import files
from threadmill.sources.lines import (
    extract_folder,
    list_files,
    read_lines,
    write_bucketed_lines,
)
from threadmill.sources.loading import (
    FILES_PER_BATCH,
    QUARANTINED,
    STORED,
    DumpLoad,
    load_table,
    stored_records,
)
from threadmill.sources.publishing import publish_tables
from threadmill.sources.tables import (
    ALL_ARCHIVES,
    read_archive,
    restore_files,
    read_restored_lines,
)
from threadmill.sources.upserts import POST_UPSERT_SPEC
from threadmill.sources.workspace import new_scratch_path

ACTIVITY_FOLDERS = ("votes", "comments", "badges", "posthistory", "postlinks")


def _load_folder(
    archive_df: DataFrame, folder: str, output_dir: str | None
) -> DataFrame:
    spark = archive_df.sparkSession
    table = TABLE_BY_FOLDER[folder]
    routed_df = load_table(
        read_restored_lines(archive_df),
        table,
        output_dir or new_scratch_path(spark, table.name),
    )
    return stored_records(routed_df, table)


def _load_activity(
    spark: SparkSession, data_dir: str, folder: str, output_dir: str | None
) -> DataFrame:
    in_folder = col("file_name").startswith(folder) & (extract_folder() == folder)
    return _load_folder(
        read_archive(spark, data_dir, "activity_lines").filter(in_folder),
        folder,
        output_dir,
    )


def load_posts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the posts files into a typed table, quarantining malformed rows."""
    return _load_folder(
        read_archive(spark, data_dir, "post_lines"), "posts", output_dir
    )


def load_users(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the users files into a typed table, quarantining malformed rows."""
    return _load_folder(
        read_archive(spark, data_dir, "user_lines"), "users", output_dir
    )


def load_votes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the votes files into a typed table, quarantining malformed rows."""
    return _load_activity(spark, data_dir, "votes", output_dir)


def load_comments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the comments files into a typed table, quarantining malformed rows."""
    return _load_activity(spark, data_dir, "comments", output_dir)


def load_badges(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the badges files into a typed table, quarantining malformed rows."""
    return _load_activity(spark, data_dir, "badges", output_dir)


def load_post_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the post history files into a typed table, quarantining malformed rows."""
    return _load_activity(spark, data_dir, "posthistory", output_dir)


def load_post_links(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the post links files into a typed table, quarantining malformed rows."""
    return _load_activity(spark, data_dir, "postlinks", output_dir)


def load_dump_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load all five activity folders in a single run and return row counts per table."""
    load = DumpLoad(spark, output_dir or new_scratch_path(spark, "activity"))
    load.run(restore_files(read_archive(spark, data_dir, "activity_lines")))
    summaries = (
        load.read(folder).agg(
            lit(folder).alias("folder"),
            count_if(col("status") == STORED).alias("stored_rows"),
            count_if(col("status") == QUARANTINED).alias("quarantined_rows"),
            count_if(col("bad_fields") != "").alias("rows_with_bad_fields"),
        )
        for folder in ACTIVITY_FOLDERS
    )
    return reduce(DataFrame.union, summaries)


def resume_dump_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load one batch of activity files, resume using only the ledger, and return a per-file summary."""
    dump = restore_files(read_archive(spark, data_dir, "activity_lines"))
    output_dir = output_dir or new_scratch_path(spark, "activity")
    half_file_count = max(1, list_files(spark, dump).count() // 2)
    DumpLoad(spark, output_dir).run(
        dump, files_per_batch=min(half_file_count, FILES_PER_BATCH), max_batches=1
    )
    resumed_load = DumpLoad(spark, output_dir)
    resumed_load.run(dump)
    return resumed_load.file_summary()


def publish_dump_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the full dump and publish its seven typed tables, deduplicated by id, for downstream jobs."""
    load = DumpLoad(spark, new_scratch_path(spark, "load"))
    load.run(restore_files(read_archive(spark, data_dir, *ALL_ARCHIVES)))
    return publish_tables(load, output_dir or new_scratch_path(spark, "tables"))


def merge_post_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 2
) -> DataFrame:
    """Upsert the posts files in batches, keeping the latest version of each post.

    The first batch is replayed at the end to simulate a retry. The merge is idempotent, so this has no effect.
    """
    dump = write_bucketed_lines(
        read_archive(spark, data_dir, "post_lines"), new_scratch_path(spark, "dump")
    )
    paths = [f"{dump}/{name}" for name in files.list_data_entries(spark, dump)]
    file_batches = [paths[start::batches] for start in range(min(batches, len(paths)))]
    table = POST_UPSERT_SPEC.open(
        spark, output_dir or new_scratch_path(spark, "current_posts")
    )
    for batch_paths in file_batches + file_batches[:1]:
        table.merge(POST_UPSERT_SPEC.versions(read_lines(spark, *batch_paths)))
    base_columns = (
        "post_id",
        "post_type_id",
        "owner_user_id",
        "created_at",
        "last_activity_date",
    )
    return table.read().select(
        *base_columns, "score", "view_count", "favorite_count", "tags_raw", "file_name"
    )
