"""Streaming table sinks. A sink can be stopped and restarted without losing or duplicating rows."""

from __future__ import annotations

import threading
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from threadmill.session import changed_settings
from threadmill.sources import files
from threadmill.sources.keyed_table import KeyedTable
from threadmill.sources.workspace import materialize, new_scratch_path, scratch_space

_STATE_STORE = "spark.sql.streaming.stateStore"
_STATE_PROVIDER_PACKAGE = "org.apache.spark.sql.execution.streaming.state"

ROCKSDB_STATE_SETTINGS = {
    f"{_STATE_STORE}.providerClass": f"{_STATE_PROVIDER_PACKAGE}.RocksDBStateStoreProvider",
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count costs a read before every write.
    f"{_STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",
}

# A query copies the session config at startup, so queries must not start concurrently.
_query_start_lock = threading.Lock()


def table_dir(output_dir: str) -> str:
    return f"{output_dir}/table"


@dataclass(frozen=True)
class Sink(ABC):
    """Base class for sinks that stream `rows` to `output_dir/table` and checkpoint to `output_dir/checkpoint`."""

    rows: DataFrame
    output_dir: str

    @property
    def checkpoint_dir(self) -> str:
        return f"{self.output_dir}/checkpoint"

    def start(
        self, every: str | None = None, settings: Mapping[str, str] | None = None
    ) -> StreamingQuery:
        """Process the available data and stop, or run at the trigger interval `every`, such as `1 minute`.

        `settings` apply only to this query. State is stored in RocksDB unless they or the session override it.
        The state store provider and the number of state partitions cannot change after the first start.
        """
        spark = self.rows.sparkSession
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self._writer()
            .trigger(**trigger)
            .option("checkpointLocation", self.checkpoint_dir)
        )
        with _query_start_lock:
            defaults = {
                key: spark.conf.get(key, value)
                for key, value in ROCKSDB_STATE_SETTINGS.items()
            }
            with changed_settings(spark, {**defaults, **(settings or {})}):
                return writer.start()

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the current contents of the output table."""

    @abstractmethod
    def _writer(self) -> DataStreamWriter:
        """Build the stream writer for the output table."""


@dataclass(frozen=True)
class AppendSink(Sink):
    """Appends rows to a Parquet table. Spark's file sink metadata log hides the output of uncommitted batches."""

    partition_by: Sequence[str] = ()

    def read(self) -> DataFrame:
        spark = self.rows.sparkSession
        path = table_dir(self.output_dir)
        files.make_folder(spark, path)
        return spark.read.schema(self.rows.schema).parquet(path)

    def _writer(self) -> DataStreamWriter:
        writer = self.rows.writeStream.format("parquet").partitionBy(*self.partition_by)
        return writer.option("path", table_dir(self.output_dir))


@dataclass(frozen=True)
class UpsertSink(Sink):
    """Upserts each micro-batch into a `KeyedTable`. Replaying a batch after a failure is idempotent."""

    table: KeyedTable

    def read(self) -> DataFrame:
        return self.table.read()

    def _writer(self) -> DataStreamWriter:
        return self.rows.writeStream.foreachBatch(
            lambda batch_df, _: self.table.merge(batch_df)
        )


@dataclass(frozen=True)
class UpdateModeSink(Sink):
    """Writes an aggregation in update mode, upserting changed groups and keeping the highest `batch_id` per key."""

    keys: Sequence[str]

    def changes(self) -> DataFrame:
        """Return every group with the `batch_id` that last updated it, to support incremental reads."""
        return self._table().read()

    def read(self) -> DataFrame:
        return self.changes().drop("batch_id")

    def _writer(self) -> DataStreamWriter:
        return self.rows.writeStream.outputMode("update").foreachBatch(self._publish)

    def _publish(self, batch_df: DataFrame, batch_id: int) -> None:
        self._table().merge(self._numbered(batch_df, batch_id))

    def _groups(self) -> DataFrame:
        return self.rows

    def _table(self) -> KeyedTable:
        schema = self._numbered(self._groups(), 0).schema
        return KeyedTable(
            self.rows.sparkSession,
            table_dir(self.output_dir),
            schema,
            self.keys,
            ["batch_id"],
        )

    @staticmethod
    def _numbered(batch_df: DataFrame, batch_id: int) -> DataFrame:
        return batch_df.withColumn("batch_id", lit(batch_id).cast("bigint"))


@dataclass(frozen=True)
class IncrementalAggregateSink(UpdateModeSink):
    """Maintains an incremental aggregation using the output table as its only state.

    `summarize` aggregates a micro-batch to one row per key, and the aggregates in `combine` merge those into the stored
    rows. `shown` lists the output columns. These steps run as batch jobs, where Spark can optimize skewed joins.
    """

    summarize: Callable[[DataFrame], DataFrame]
    combine: Sequence[Column]
    shown: Sequence[Column | str]

    def changes(self) -> DataFrame:
        return super().changes().select(*self.shown, "batch_id")

    def _publish(self, batch_df: DataFrame, batch_id: int) -> None:
        spark = self.rows.sparkSession
        table = self._table()
        keys = list(self.keys)
        with scratch_space(spark):
            # A micro-batch is bound to the query's own session. Stage it so it can be planned with the caller's config.
            batch_df.write.parquet(staging_path := new_scratch_path(spark, "batch"))
            batch_aggregates = materialize(
                self.summarize(spark.read.schema(batch_df.schema).parquet(staging_path))
            )
            existing = materialize(
                table.read().join(batch_aggregates, keys, "left_semi")
            )
            is_replay = not existing.filter(col("batch_id") >= batch_id).isEmpty()
            if not is_replay:
                merged = (
                    existing.drop("batch_id")
                    .unionByName(batch_aggregates)
                    .groupBy(*keys)
                    .agg(*self.combine)
                )
                table.merge(self._numbered(merged, batch_id))

    def _groups(self) -> DataFrame:
        return self.summarize(
            self.rows.sparkSession.createDataFrame([], self.rows.schema)
        )
