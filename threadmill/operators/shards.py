"""Search over a sharded table, with both shards and query blocks bounded in size."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from threadmill.operators.joins import join_lookup
from threadmill.session import get_shuffle_partitions

ShardSearchFn = Callable[[pa.Table, pa.Table], dict]


def visit_shards(
    visits: DataFrame,
    members: DataFrame,
    search: ShardSearchFn,
    ddl: str,
    block_rows: int,
) -> DataFrame:
    """Call `search` on each `shard`'s rows (`members`) and queries (`visits`), in blocks of about `block_rows`.

    Queries are hashed into blocks by `id`, and a hot shard is replicated once per query block.
    `search` is never called with an empty table, and must return the columns of `ddl` by name.
    """
    block_counts = broadcast(
        visits.groupBy("shard").agg(ceil(count("*") / block_rows).alias("_blocks"))
    )
    num_partitions = get_shuffle_partitions(visits.sparkSession)
    schema = to_arrow_schema(StructType.fromDDL(ddl))

    def group_by_block(df: DataFrame, block_id: Column) -> GroupedData:
        keyed = join_lookup(df, block_counts, "shard").withColumn("_block", block_id)
        # Blocks are compute-heavy for their size, so partition them round-robin instead of hashing or coalescing.
        partition_id = (
            (col("shard") * col("_blocks") + col("_block")) % num_partitions
        ).cast("int")
        partitioned = (
            keyed.toDF(*keyed.columns)
            .withColumn("_turn", partition_id)
            .repartitionById(num_partitions, "_turn")
        )
        return partitioned.groupBy("_turn", "_block", "shard")

    def search_block(block: pa.Table, shard: pa.Table) -> pa.Table:
        return (
            pa.table(search(block, shard), schema)
            if block.num_rows and shard.num_rows
            else schema.empty_table()
        )

    query_blocks = group_by_block(visits, pmod(xxhash64("id"), col("_blocks")))
    shard_replicas = group_by_block(
        members, explode(sequence(lit(0), col("_blocks") - 1))
    )
    return query_blocks.cogroup(shard_replicas).applyInArrow(search_block, ddl)
