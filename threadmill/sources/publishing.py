"""Deduplicate the raw records of a loaded dump and publish them to a data folder with one row per id."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, desc_nulls_last, lit, regexp_count

from threadmill import schema
from threadmill.concurrency import run_concurrently
from threadmill.operators.ranking import first_per_group
from threadmill.schema import TABLE_BY_FOLDER, Table
from threadmill.sources.loading import DumpLoad, stored_records
from threadmill.sources.tables import table_path
from threadmill.sources.workspace import write_and_reload

# Each table's primary key, then its version column, if any. Badges have no id, so they are not deduplicated.
_DEDUP_COLUMNS = {
    schema.POSTS: ("post_id", "last_activity_date"),
    schema.USERS: ("user_id", "last_access_date"),
    schema.VOTES: ("vote_id",),
    schema.COMMENTS: ("comment_id",),
    schema.HISTORY: ("history_id",),
    schema.LINKS: ("link_id",),
    schema.BADGES: (),
}


def get_latest_records(records: DataFrame, table: Table) -> DataFrame:
    """Return the latest record for each id, breaking ties by the fewest malformed fields."""
    if not _DEDUP_COLUMNS[table]:
        return records.select(*table.columns)
    key, *version_columns = _DEDUP_COLUMNS[table]
    bad_field_count = regexp_count("bad_fields", lit("[^,]+"))
    order_by = [
        *map(desc_nulls_last, version_columns),
        bad_field_count,
        *map(desc_nulls_last, table.columns),
    ]
    return first_per_group(
        records.filter(col(key).isNotNull()), [key], order_by
    ).select(*table.columns)


def publish_tables(load: DumpLoad, data_dir: str) -> DataFrame:
    """Write the seven typed tables that the jobs read, and return their loaded and published row counts.

    Most jobs read one type of post, vote or history event, so files are sorted by type to enable data skipping.
    """

    def publish_table(table: Table) -> DataFrame:
        folders = [
            folder
            for folder, folder_table in TABLE_BY_FOLDER.items()
            if folder_table == table
        ]
        records = reduce(
            DataFrame.union,
            (stored_records(load.read(folder), table) for folder in folders),
        )
        sort_columns = [
            column for column in table.columns if column.endswith("_type_id")
        ] + table.columns[:1]
        published = write_and_reload(
            get_latest_records(records, table).sortWithinPartitions(*sort_columns),
            table_path(data_dir, table.name),
        )
        return records.agg(count("*").alias("loaded_rows")).select(
            lit(table.name).alias("table_name"),
            "*",
            published.agg(count("*")).scalar().alias("published_rows"),
        )

    return reduce(DataFrame.union, run_concurrently(publish_table, _DEDUP_COLUMNS))
