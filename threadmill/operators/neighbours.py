"""Nearest-neighbour search by cosine similarity, over DataFrames with the columns `id` and `vector`.

To find the neighbours of every row, the table is split into shards of bounded size, and blocks of queries
are routed to the relevant shards. A task multiplies one block by one shard and keeps only the top
matches per query, so the full set of pairs is never materialized and no task holds more than a block and a shard.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    arrow_udf,
    broadcast,
    ceil,
    col,
    collect_list,
    collect_set,
    desc,
    explode,
    lit,
    min_by,
    pmod,
    sequence,
    size,
    struct,
    xxhash64,
)

from threadmill.functions.vectors import cosine, is_finite_nonzero
from threadmill.operators import neighbour_kernels as kernels
from threadmill.operators.joins import join_lookup
from threadmill.operators.ranking import top_k_per_group, top_k_rows
from threadmill.operators.shards import visit_shards
from threadmill.session import get_shuffle_partitions
from threadmill.sources.workspace import IterationCheckpointer, materialize

SHARD_ROWS = 32_768
PROBES = 4

# Cap the training sample collected to the driver at 32 MB, and the broadcast centroids at 8 MB.
_MAX_SAMPLE_VALUES = 1 << 22
_MAX_CENTROID_VALUES = 1 << 20
_SAMPLES_PER_CELL = 32
_TRIAL_QUERIES = 256
_NEIGHBOURHOODS_PER_TASK = 512
# Each NN-Descent round shuffles every vector up to 2k + 1 times.
_MAX_REFINEMENT_ROUNDS = 2
# The probe count is tuned on the trial queries. Add this margin so that other rows also reach the target recall.
_RECALL_MARGIN = 0.025
_MAX_PACK_VALUES = 1 << 20
_SCAN_TASKS_PER_BLOCK = 4
# Minimum neighbours kept during the search. Shorter lists yield too few candidates for NN-Descent to converge.
_MIN_CANDIDATES = 20

_log = logging.getLogger(__name__)


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    return vectors.select("id", "vector").filter(is_finite_nonzero(col("vector")))


def find_nearest_to(
    vectors: DataFrame, query_id: int | str | None, k: int, tie_decimals: int = 9
) -> DataFrame:
    """Return the exact `k` nearest neighbours of `query_id` (the smallest id if None), without shuffling the table.

    Similarities that are equal to `tie_decimals` decimal places count as ties, which are broken by smallest id.
    """
    valid = filter_valid_vectors(vectors)
    query_candidates = (
        valid if query_id is None else valid.filter(col("id") == query_id)
    )
    similarity = cosine(col("vector"), col("query.vector"))
    scored = (
        valid.withColumn(
            "query", query_candidates.agg(min_by(struct("id", "vector"), "id")).scalar()
        )
        .filter(
            (col("id") != col("query.id")) & (size("vector") == size("query.vector"))
        )
        .select(col("query.id").alias("query_id"), "id", similarity.alias("similarity"))
    )
    return top_k_rows(scored, [F.round("similarity", tie_decimals).desc(), "id"], k)


def find_exact_neighbours(
    vectors: DataFrame, k: int, shard_rows: int = SHARD_ROWS
) -> DataFrame:
    """Return each row's `k` nearest neighbours of the same dimension as `id`, `neighbor_id`, `similarity` and `rank`.

    This brute-force search suits vocabulary-sized inputs. Use `find_approximate_neighbours` for large tables.
    """
    valid = filter_valid_vectors(vectors)
    return _exact_search(valid, valid, valid.count(), k, shard_rows)


def find_approximate_neighbours(
    vectors: DataFrame, k: int, recall: float = 0.9, shard_rows: int = SHARD_ROWS
) -> DataFrame:
    """Approximate `find_exact_neighbours` at roughly the target `recall`. Reported similarities are exact.

    Each row first searches the cells of its `PROBES` nearest k-means centroids. Then NN-Descent (Dong et al.,
    "Efficient K-Nearest Neighbor Graph Construction for Generic Similarity Measures", 2011) compares each row's
    neighbours with each other, at a cost of (2k + 1)^2 comparisons. This runs at most twice, and only while
    a few hundred trial queries are projected to reach the target recall. Otherwise, every row scans more cells,
    with the probe count estimated from the trial queries.

    The bytes shuffled and stored per row are bounded. The number of comparisons is not: high-dimensional vectors
    without cluster structure require probing a large fraction of the cells.
    """
    valid = filter_valid_vectors(vectors)
    vector_size = size("vector")
    graphs = [
        _build_neighbour_graph(
            valid.filter(vector_size == width), rows, width, k, recall, shard_rows
        )
        for width, rows in valid.groupBy(vector_size)
        .count()
        .filter(col("count") > 1)
        .collect()
    ]
    return reduce(
        DataFrame.union,
        graphs,
        vectors.sparkSession.createDataFrame([], f"{_pairs_schema(valid)}, rank int"),
    )


def _build_neighbour_graph(
    vectors: DataFrame, rows: int, width: int, k: int, recall: float, shard_rows: int
) -> DataFrame:
    trial_queries = materialize(
        vectors.orderBy(xxhash64("id"), "id").limit(_TRIAL_QUERIES)
    )
    ground_truth = materialize(
        _exact_search(trial_queries, vectors, rows, k, shard_rows)
    )
    num_true_pairs = min(rows, _TRIAL_QUERIES) * min(rows - 1, k)

    num_candidates = max(k, _MIN_CANDIDATES)
    index = _IvfIndex.build(vectors, rows, width, num_candidates, shard_rows)
    checkpointer = IterationCheckpointer("neighbours", pairs=F.count("*"))
    num_probes = PROBES
    current_recall = 0.0
    rounds_left = _MAX_REFINEMENT_ROUNDS
    candidates = index.search(vectors, num_probes)
    while True:
        graph, _ = checkpointer.advance(_best(candidates, num_candidates))
        top_k = graph.filter(col("rank") <= k)
        hits = (
            top_k.join(broadcast(_min_similarities(ground_truth)), "id")
            .filter(col("similarity") >= col("floor"))
            .count()
        )
        recall_gain = hits / num_true_pairs - current_recall
        current_recall = hits / num_true_pairs
        _log.info(
            "Recall %.3f with %d of %d cells probed",
            current_recall,
            num_probes,
            index.cells,
        )
        if current_recall >= recall or num_probes >= index.cells:
            return top_k
        if current_recall + rounds_left * recall_gain >= recall:
            rounds_left -= 1
            new_candidates = _introductions(graph, vectors, rows, num_candidates)
        else:
            rounds_left = 0
            num_probes = max(
                2 * num_probes,
                index.probes_for(
                    min(1.0, recall + _RECALL_MARGIN), trial_queries, ground_truth
                ),
            )
            new_candidates = index.scan(
                vectors.join(_min_similarities(graph), "id"), rows, num_probes
            )
        candidates = graph.drop("rank").union(new_candidates)


@dataclass(frozen=True)
class _IvfIndex:
    """Inverted file (IVF) index that assigns each row to the `cell` of its nearest centroid. Large cells are sharded.

    An extra fallback cell holds k + 1 arbitrary rows. Every query searches it, so none has too few neighbours.
    """

    centroids: Broadcast
    members: DataFrame
    k: int
    shard_rows: int

    @classmethod
    def build(
        cls, vectors: DataFrame, rows: int, width: int, k: int, shard_rows: int
    ) -> _IvfIndex:
        # Among duplicate vectors, only the k + 1 smallest ids can be returned as neighbours.
        hashed = vectors.withColumn("hash", xxhash64("vector"))
        candidates = materialize(top_k_per_group(hashed, ["hash"], ["id"], k + 1))
        num_cells = max(1, min(math.isqrt(rows), _MAX_CENTROID_VALUES // width))
        sample_pool = candidates.orderBy("rank", "hash").select("id", "vector")
        sample = sample_pool.limit(
            max(1, min(_SAMPLES_PER_CELL * num_cells, _MAX_SAMPLE_VALUES // width))
        ).toArrow()
        centroid_matrix = kernels.train_centroids(
            kernels.normalize_rows(sample["vector"]), num_cells
        )
        centroids = vectors.sparkSession.sparkContext.broadcast(centroid_matrix)
        assigned = candidates.select(
            "id", "vector", _nearest_cells(centroids, 1)[0].alias("cell")
        )
        fallback = sample_pool.limit(k + 1).withColumn(
            "cell", lit(len(centroid_matrix))
        )
        return cls(centroids, materialize(assigned.union(fallback)), k, shard_rows)

    @property
    def cells(self) -> int:
        return len(self.centroids.value)

    @property
    def placed(self) -> DataFrame:
        return self.members.filter(col("cell") < self.cells)

    def probes_for(
        self, recall: float, trial_queries: DataFrame, ground_truth: DataFrame
    ) -> int:
        """Return the minimum probe count that achieves `recall` on the trial queries."""
        neighbour_cells = self.placed.select(
            col("id").alias("neighbor_id"), "cell"
        ).join(broadcast(ground_truth), "neighbor_id")
        target_cells = (
            neighbour_cells.groupBy("id")
            .agg(collect_list("cell").alias("cells"))
            .join(trial_queries, "id")
        )
        return kernels.estimate_probe_count(
            target_cells.toArrow(), self.centroids.value, recall
        )

    def search(self, queries: DataFrame, num_probes: int) -> DataFrame:
        shard_counts = broadcast(
            self.members.groupBy("cell").agg(
                ceil(F.count("*") / self.shard_rows).alias("parts")
            )
        )

        def assign_shards(rows: DataFrame, part: Column) -> DataFrame:
            shard = col("part") * (self.cells + 1) + col("cell")
            return (
                rows.join(shard_counts, "cell")
                .withColumn("part", part)
                .select("id", "vector", shard.alias("shard"))
            )

        probed_cells = array_append(
            _nearest_cells(self.centroids, min(num_probes, self.cells)), self.cells
        )
        routed_queries = queries.withColumn("cell", explode(probed_cells))
        sharded_queries = materialize(
            assign_shards(routed_queries, explode(sequence(lit(0), col("parts") - 1)))
        )
        members = assign_shards(self.members, pmod(xxhash64("id"), col("parts")))
        return _search(sharded_queries, members, self.k, self.shard_rows)

    def scan(self, queries: DataFrame, rows: int, num_probes: int) -> DataFrame:
        """Find pairs that meet a query's similarity `floor`. Unlike `search`, queries are not shuffled once per probe.

        Each query is assigned to one block, and the materialized shards are streamed against it one at a time. A fixed
        number of tasks share that work, and each emits only its top pairs, however many cells it has searched.
        """
        centroids, keep = self.centroids, self.k + 1
        max_pack_rows = max(1, _MAX_PACK_VALUES // centroids.value.shape[1])
        pack_rows = min(
            self.shard_rows, max_pack_rows, math.ceil(rows / _SCAN_TASKS_PER_BLOCK)
        )
        num_packs = math.ceil(rows / pack_rows)

        def pack_vectors(df: DataFrame, pack_id: Column, *extra_cols: str) -> DataFrame:
            partitioned = df.withColumn("pack", pack_id.cast("int")).repartitionById(
                num_packs, "pack"
            )
            return (
                partitioned.groupBy("pack")
                .agg(collect_list(struct("id", "vector", *extra_cols)))
                .drop("pack")
            )

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block_shard_pair in zip(batch["block"], batch["shard"]):
                    block, shard = (
                        pa.RecordBatch.from_struct_array(pack.values)
                        for pack in block_shard_pair
                    )
                    yield from kernels.search_cells(block, shard, centroids.value, keep)

        cell_offset = F.sum("count").over(Window.orderBy("cell")) - col("count")
        members = self.placed.join(
            broadcast(
                self.placed.groupBy("cell").count().withColumn("start", cell_offset)
            ),
            "cell",
        )
        position = col("start") + pmod(xxhash64("id"), col("count"))
        # Write one shard per file. Parquet is read in batches of thousands of rows, and each row here is a whole shard.
        shards = materialize(
            pack_vectors(members, position / pack_rows, "cell").toDF("shard"),
            {"maxRecordsPerFile": "1"},
        )
        with_thresholds = queries.withColumn(
            "reach", _probe_threshold(centroids, min(num_probes, self.cells))
        )
        blocks = pack_vectors(
            with_thresholds, pmod(xxhash64("id"), lit(num_packs)), "floor", "reach"
        ).toDF("block")
        # Spark streams the left side of this join and buffers a partition of the right side, which is one block.
        block_shard_pairs = (
            shards.coalesce(_SCAN_TASKS_PER_BLOCK)
            .hint("shuffle_replicate_nl")
            .crossJoin(blocks)
        )
        pairs = block_shard_pairs.mapInArrow(search_partition, _pairs_schema(queries))
        return top_k_per_group(
            pairs, ["id"], [desc("similarity"), "neighbor_id"], keep
        ).drop("rank")


def _nearest_cells(centroids: Broadcast, count: int) -> Column:
    @arrow_udf("array<bigint>")
    def nearest_cells_udf(vectors: pa.Array) -> pa.Array:
        return pa.array(
            list(
                kernels.find_nearest_cells(
                    kernels.normalize_rows(vectors), centroids.value, count
                )
            )
        )

    return nearest_cells_udf("vector")


def _probe_threshold(centroids: Broadcast, count: int) -> Column:
    @arrow_udf("double")
    def probe_threshold_udf(vectors: pa.Array) -> pa.Array:
        return pa.array(
            kernels.compute_probe_thresholds(
                kernels.normalize_rows(vectors), centroids.value, count
            )
        )

    return probe_threshold_udf("vector")


def _introductions(
    graph: DataFrame, vectors: DataFrame, rows: int, k: int
) -> DataFrame:
    """Run an NN-Descent local join to find closer pairs among each row, its neighbours and top `k` reverse neighbours."""
    reverse_neighbours = top_k_per_group(
        graph, ["neighbor_id"], [desc("similarity"), "id"], k
    ).select("neighbor_id", "id")
    memberships = (
        graph.select("id", "neighbor_id")
        .union(reverse_neighbours)
        .union(vectors.select("id", "id"))
        .toDF("host", "id")
    )
    task_id = pmod(
        F.hash("host"), lit(math.ceil(rows / _NEIGHBOURHOODS_PER_TASK))
    ).alias("task")
    task_members = memberships.groupBy(task_id, "id").agg(
        collect_set(xxhash64("host")).alias("circles")
    )
    return (
        join_lookup(task_members, vectors.join(_min_similarities(graph), "id"), "id")
        .repartition(get_shuffle_partitions(graph.sparkSession), "task")
        .groupBy("task")
        .applyInArrow(kernels.better_in_circles, _pairs_schema(vectors))
    )


def _exact_search(
    queries: DataFrame, vectors: DataFrame, rows: int, k: int, shard_rows: int
) -> DataFrame:
    num_shards = max(1, math.ceil(rows / shard_rows))
    members = vectors.withColumn("shard", pmod(F.hash("id"), lit(num_shards)))
    sharded_queries = queries.withColumn(
        "shard", explode(sequence(lit(0), lit(num_shards - 1)))
    )
    return _best(_search(sharded_queries, members, k, shard_rows), k)


def _search(
    visits: DataFrame, members: DataFrame, k: int, block_rows: int
) -> DataFrame:
    return visit_shards(
        visits,
        members,
        partial(kernels.best_in_shard, keep=k + 1),
        _pairs_schema(members),
        block_rows,
    )


def _best(pairs: DataFrame, k: int) -> DataFrame:
    non_self_pairs = pairs.filter(col("id") != col("neighbor_id")).repartition("id")
    deduplicated = non_self_pairs.groupBy("id", "neighbor_id").agg(
        F.max("similarity").alias("similarity")
    )
    return top_k_per_group(deduplicated, ["id"], [desc("similarity"), "neighbor_id"], k)


def _min_similarities(graph: DataFrame) -> DataFrame:
    return graph.groupBy("id").agg(F.min("similarity").alias("floor"))


def _pairs_schema(vectors: DataFrame) -> str:
    id_type = vectors.schema["id"].dataType.simpleString()
    return f"id {id_type}, neighbor_id {id_type}, similarity double"
