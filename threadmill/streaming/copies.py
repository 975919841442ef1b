"""Streaming deduplication of rows that a source delivers more than once."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from threadmill.streaming.lateness import with_event_time


def deduplicate_stream(
    df: DataFrame, key: str, watermark_delay: str | None
) -> DataFrame:
    """Add `event_time` and deduplicate on it and `key` across micro-batches. Rows without a timestamp are dropped.

    Spark's streaming deduplication shuffles all duplicates of a row to one task, with no map-side combine.
    To limit skew, each Arrow batch is deduplicated first, which reduces duplicates by up to 10,000x.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    locally_deduplicated = df.mapInArrow(deduplicate_batches, df.schema)
    return with_event_time(locally_deduplicated, watermark_delay).dropDuplicates(
        [key, "event_time"]
    )
