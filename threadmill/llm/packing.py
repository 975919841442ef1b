"""Bin-pack token pieces into as few fixed-length training sequences as possible, without splitting them further.

Pieces are randomly partitioned into pools of bounded size, so every pool has the same length distribution regardless
of data skew. Each pool is packed by an island-model evolutionary algorithm, with islands running in separate tasks.
Between epochs, a shuffle migrates each island's best packing to the next island in its pool. The search uses only
lengths and bin numbers, never the tokens.

Every pool is left with some unused capacity, so the least-filled bins of several pools are merged into a new pool and
repacked. This repeats until one pool remains or the sequence count reaches the lower bound set by the total length.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    flatten,
    inline,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    rank,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from threadmill.llm.bin_evolution import Island
from threadmill.session import get_shuffle_partitions
from threadmill.sources.workspace import (
    materialize,
    materialize_with_metrics,
    stores_result,
)

CAPACITY = 4_096

_POOLS_PER_MERGE = 32


@dataclass(frozen=True)
class EvolutionConfig:
    """Search settings for each pool of about `pool_pieces` pieces. `generations` is per island and epoch."""

    pool_pieces: int = 8_192
    islands: int = 4
    epochs: int = 3
    generations: int = 40
    population: int = 4
    seed: int = 42


@stores_result
def pack_pieces(
    pieces: DataFrame,
    capacity: int = CAPACITY,
    evolution: EvolutionConfig = EvolutionConfig(),
) -> DataFrame:
    """Assign each row a `sequence_id` and an `offset`, placing the pieces of a sequence contiguously from 0.

    Existing columns with those names are overwritten, and all others pass through. Duplicate rows are packed
    separately. No pool uses more sequences than best-fit decreasing would. Raises `ValueError` if any `length` is null
    or outside the range 1 to `capacity`.
    """
    length = col("length").cast("bigint").alias("length")
    indexed_pieces, stats = materialize_with_metrics(
        pieces.select(
            monotonically_increasing_id().alias("row"),
            length,
            struct("*").alias("piece"),
        ),
        short=count_if(col("length") < capacity),
        unfit=count("*") - count_if(col("length").between(1, capacity)),
    )
    if stats["unfit"]:
        raise ValueError(f"{stats['unfit']} pieces have no length from 1 to {capacity}")

    n_pools = max(1, math.ceil(stats["short"] / evolution.pool_pieces))
    short_pieces = indexed_pieces.filter(col("length") < capacity).withColumn(
        "pool", pmod(xxhash64("row"), lit(n_pools))
    )
    bins = _merge_pools(
        _pack_pools(short_pieces, capacity, evolution), n_pools, capacity, evolution
    )

    sequence_window = Window.partitionBy("sequence_id").orderBy("row")
    assignments = bins.select(
        array_min("items.row").alias("sequence_id"), inline("items")
    ).select(
        "row",
        "sequence_id",
        (F.sum("length").over(sequence_window) - col("length")).alias("offset"),
    )
    packed_piece = col("piece").withField("sequence_id", coalesce("sequence_id", "row"))
    packed_piece = packed_piece.withField("offset", zeroifnull("offset"))
    return (
        indexed_pieces.join(assignments, "row", "left")
        .select(packed_piece.alias("piece"))
        .select("piece.*")
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Concatenate the pieces' `ids` per `sequence_id`, keeping their `doc_ids` and `offsets` for attention masking."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(pieces)
        .select("sequence_id", ids, "pieces.doc_id", "pieces.offset")
        .toDF("sequence_id", "ids", "doc_ids", "offsets")
    )


def _pack_pools(
    items: DataFrame, capacity: int, evolution: EvolutionConfig
) -> DataFrame:
    """Pack (`pool`, `length`, `row`) items and return each bin's `pool`, `items` and total length `fill`."""
    sorted_items = sort_array(collect_list(struct("length", "row")), asc=False).alias(
        "items"
    )
    pools = materialize(items.groupBy("pool").agg(sorted_items))
    packed = pools.join(_find_best_packings(pools, capacity, evolution), "pool")
    binned_items = packed.select("pool", inline(arrays_zip("items", "bins"))).select(
        "pool", "bins", "items.*"
    )
    return (
        binned_items.groupBy("pool", "bins")
        .agg(sorted_items, F.sum("length").alias("fill"))
        .drop("bins")
    )


def _merge_pools(
    bins: DataFrame, n_pools: int, capacity: int, evolution: EvolutionConfig
) -> DataFrame:
    """Repack the least-filled bins across pools. A per-pool item quota keeps merged pools from growing."""
    finalized_bins = []
    fill_window = Window.partitionBy("pool").orderBy("fill", "items")
    while n_pools > 1:
        ranked = bins.withColumn(
            "items_before", F.sum(size("items")).over(fill_window) - size("items")
        )
        ranked, stats = materialize_with_metrics(
            ranked, bins=count("*"), fill=F.sum("fill")
        )
        if stats["bins"] == -(-stats["fill"] // capacity):
            bins = ranked.drop("items_before")
            break
        item_quota = evolution.pool_pieces / min(n_pools, _POOLS_PER_MERGE)
        n_pools = math.ceil(n_pools / _POOLS_PER_MERGE)
        should_repack = (col("fill") < capacity) & (col("items_before") < item_quota)
        finalized_bins.append(ranked.filter(~should_repack).drop("items_before"))
        bins_to_repack = (
            ranked.filter(should_repack)
            .drop("items_before")
            .withColumn("pool", col("pool") % n_pools)
        )
        bins = _select_smaller_packing(
            bins_to_repack,
            _pack_pools(
                bins_to_repack.select("pool", inline("items")), capacity, evolution
            ),
        )
    return reduce(DataFrame.unionByName, finalized_bins, bins)


def _select_smaller_packing(old_bins: DataFrame, new_bins: DataFrame) -> DataFrame:
    """Keep the packing with fewer bins for each pool, preferring `new_bins` on a tie."""
    combined = old_bins.withColumn("is_old", lit(True)).unionByName(
        new_bins.withColumn("is_old", lit(False))
    )
    counted = combined.withColumn(
        "n_bins", count("*").over(Window.partitionBy("pool", "is_old"))
    )
    ranked = counted.withColumn(
        "rank", rank().over(Window.partitionBy("pool").orderBy("n_bins", "is_old"))
    )
    return ranked.filter(col("rank") == 1).select(old_bins.columns)


def _find_best_packings(
    pools: DataFrame, capacity: int, evolution: EvolutionConfig
) -> DataFrame:
    """Return the bin assignments (`bins`) for each `pool` from the best final packing across its islands."""
    islands = pools.select(
        "pool",
        explode(sequence(lit(0), lit(evolution.islands - 1))).alias("island"),
        col("items.length").cast("array<int>").alias("lengths"),
        array().cast("array<array<int>>").alias("packings"),
    )
    for epoch in range(evolution.epochs):
        islands = _evolve(
            _migrate(islands, evolution.islands), capacity, evolution, epoch
        )
    return islands.groupBy("pool").agg(
        min_by(col("packings")[0], struct("n_bins", "island")).alias("bins")
    )


def _migrate(islands: DataFrame, islands_per_pool: int) -> DataFrame:
    """Copy each island's best packing to the next island in a ring topology."""
    population = struct("island", "lengths", "packings")
    elite = struct(
        ((col("island") + 1) % islands_per_pool).alias("island"),
        F.slice("lengths", 1, 0).alias("lengths"),
        F.slice("packings", 1, 1).alias("packings"),
    )
    # Islands are small but CPU-intensive, so use a fixed partition count to stop AQE from coalescing them.
    return (
        islands.select("pool", inline(array(population, elite)))
        .repartition(get_shuffle_partitions(islands.sparkSession), "pool", "island")
        .groupBy("pool", "island")
        .agg(
            *(
                flatten(collect_list(name)).alias(name)
                for name in ("lengths", "packings")
            )
        )
    )


def _evolve(
    islands: DataFrame, capacity: int, evolution: EvolutionConfig, epoch: int
) -> DataFrame:
    """Run one epoch. Each island's RNG is seeded deterministically, so task retries produce the same packings."""

    def evolve_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (
            batch.slice(start, 1) for batch in batches for start in range(len(batch))
        ):
            rng = np.random.default_rng(
                [
                    evolution.seed,
                    row["pool"][0].as_py(),
                    row["island"][0].as_py(),
                    epoch,
                ]
            )
            island = Island(
                row["lengths"][0].values.to_numpy().astype(np.int64), capacity, rng
            )
            parents = [packing.values.to_numpy() for packing in row["packings"][0]]
            packings = island.evolve(
                parents, evolution.population, evolution.generations
            )
            evolved = row.drop_columns("packings").append_column(
                "packings", pa.array([packings])
            )
            yield evolved.append_column(
                "n_bins", pa.array([island.cost(packings[0])[0]])
            )

    schema = "pool bigint, island int, lengths array<int>, packings array<array<int>>, n_bins bigint"
    return islands.mapInArrow(evolve_batches, schema)
