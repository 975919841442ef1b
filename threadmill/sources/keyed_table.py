"""Upserts into plain Parquet."""

from __future__ import annotations

import itertools
import json
import uuid
from bisect import bisect_left
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc_nulls_last
from pyspark.sql.types import StructType

from threadmill.operators.ranking import first_per_group
from threadmill.sources import files

MAX_DELTA_RATIO = 0.25
MAX_PENDING_BATCHES = 32


class _Manifest(NamedTuple):
    """The data folders of one table version, each with its size in bytes."""

    number: int
    snapshot: dict[str, int]
    pending: dict[str, int]


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table that keeps the row with the greatest `newest_by` for each value of its non-null `keys`.

    It consists of a snapshot with one row per key, plus the delta batches written since. Deltas are
    compacted into the snapshot only once they reach `MAX_DELTA_RATIO` of its size, so the amortized merge
    cost is proportional to the batch size, regardless of table size or key distribution.

    Merges are idempotent and independent of batch order. Data is only written to new folders, and a merge
    commits by publishing a manifest of the live ones, so an interrupted merge leaves the table unchanged.
    Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str]
    newest_by: Sequence[str]

    def read(self) -> DataFrame:
        """Return the current rows. Snapshot rows are only ranked if their key also appears in a delta."""
        manifest = self._latest()
        snapshot = self._scan(manifest.snapshot)
        if not manifest.pending:
            return snapshot
        deltas = self._scan(manifest.pending)
        delta_keys = deltas.select(*self.keys).distinct()
        matched, unmatched = (
            snapshot.join(delta_keys, list(self.keys), how)
            for how in ("left_semi", "left_anti")
        )
        return self._newest(deltas.unionByName(matched)).unionByName(unmatched)

    def merge(self, batch: DataFrame) -> None:
        """Upsert a batch, inserting new keys and replacing older rows. The batch is evaluated only once."""
        version, snapshot, deltas = self._latest()
        if not snapshot:
            snapshot = self._write(self._newest(batch))
        else:
            deltas = deltas | self._write(batch)
            if sum(deltas.values()) >= MAX_DELTA_RATIO * sum(snapshot.values()):
                snapshot = self._write(self._newest(self._scan(snapshot | deltas)))
                deltas = {}
            elif len(deltas) > MAX_PENDING_BATCHES:
                deltas = self._write(self._newest(self._scan(deltas)))
        manifest_json = json.dumps({"snapshot": snapshot, "pending": deltas})
        files.write_text_atomically(
            self.spark, f"{self.path}/versions", str(version + 1), manifest_json
        )

    def live_folders(self) -> list[str]:
        """Return the data folders in use. Any other folder under `data/` can be deleted once it has no readers."""
        manifest = self._latest()
        return self._paths(manifest.snapshot | manifest.pending)

    def _newest(self, rows: DataFrame) -> DataFrame:
        return first_per_group(
            rows, self.keys, [desc_nulls_last(column) for column in self.newest_by]
        )

    def _latest(self) -> _Manifest:
        """Load the latest manifest. Versions are contiguous, so an exponential search avoids listing them all."""

        def is_missing(version: int) -> bool:
            return not files.exists(self.spark, f"{self.path}/versions/{version}")

        upper_bound = next(
            2**power for power in itertools.count() if is_missing(2**power)
        )
        version = bisect_left(range(1, upper_bound), True, key=is_missing)
        if not version:
            return _Manifest(0, {}, {})
        return _Manifest(
            version,
            **json.loads(
                files.read_text(self.spark, f"{self.path}/versions/{version}")
            ),
        )

    def _paths(self, folders: Iterable[str]) -> list[str]:
        return [f"{self.path}/data/{folder}" for folder in folders]

    def _scan(self, folders: Iterable[str]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(*self._paths(folders))

    def _write(self, rows: DataFrame) -> dict[str, int]:
        folder = uuid.uuid4().hex
        (path,) = self._paths([folder])
        rows.select(*self.schema.names).write.parquet(path)
        return {folder: files.get_total_bytes(self.spark, path)}
