"""Upsert specs for tables that keep the latest version of each post or user across batches."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from threadmill.schema import POSTS, USERS, Table
from threadmill.sources.keyed_table import KeyedTable
from threadmill.sources.records import read_records


@dataclass(frozen=True)
class UpsertSpec:
    """A table's upsert key and version columns. The raw line breaks ties, so arrival order never matters."""

    table: Table
    key: str
    newest_by: tuple[str, ...]

    def versions(self, lines: DataFrame) -> DataFrame:
        """Parse lines into records with a non-null key, ready for `KeyedTable.merge`."""
        records = read_records(lines, self.table).filter(col(self.key).isNotNull())
        return records.select(*self.table.columns, "file_name", "line_text")

    def open(self, spark: SparkSession, path: str) -> KeyedTable:
        schema = StructType.fromDDL(
            f"{self.table.ddl}, file_name string, line_text string"
        )
        return KeyedTable(spark, path, schema, [self.key], self.newest_by)


POST_UPSERT_SPEC = UpsertSpec(
    POSTS, "post_id", ("last_activity_date", "file_name", "line_text")
)
USER_UPSERT_SPEC = UpsertSpec(USERS, "user_id", ("last_access_date", "line_text"))
UPSERT_SPEC_BY_TABLE = {POSTS: POST_UPSERT_SPEC, USERS: USER_UPSERT_SPEC}
