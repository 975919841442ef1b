"""Approximate nearest neighbour search using shifted space-filling curves.

Based on Liao et al., "High Dimensional Similarity Search with Space Filling Curves" (2001). Rows are sorted along
several Hilbert curves using range partitioning. Each query scans a window of rows around its key on every curve,
and the top candidates from all windows are merged by exact distance.

The required window size depends on the data, so it is calibrated: a bounded sample of rows is searched by brute
force, and the smallest window containing a `recall` fraction of their true neighbours is used. Clustered data gets
narrow windows. Data with no structure still reaches the target recall, but its windows cover much of the table.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    collect_list,
    count_if,
    explode,
    floor,
    greatest,
    inline,
    lit,
    posexplode_outer,
    sequence,
    size,
    struct,
    xxhash64,
)

from threadmill.functions.vectors import is_finite_nonzero
from threadmill.llm.hilbert import HilbertCurves
from threadmill.llm.vector_tables import (
    as_matrix,
    top_k_per_query,
    filter_valid_vectors,
)
from threadmill.operators.ordered import with_window_columns
from threadmill.operators.ranking import top_k_per_group
from threadmill.operators.shards import visit_shards
from threadmill.sources.workspace import (
    materialize,
    materialize_with_metrics,
    stores_result,
)

CURVES = 8
RECALL = 0.98
SAMPLE_ROWS = 256
PAGE_ROWS = 8_192

_PAIRS_SCHEMA = "query_id bigint, id bigint, distance double"
_TRIAL, _QUERY, _MEMBER = range(3)
_QUERY_BATCH_SIZE = 128
_MAX_BATCH_VALUES = 1 << 20
_ROUNDING_TOLERANCE = 1e-12

_log = logging.getLogger(__name__)


@stores_result
def nearest_on_curves(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    curves: int = CURVES,
    recall: float = RECALL,
    sample_rows: int = SAMPLE_ROWS,
    page_rows: int = PAGE_ROWS,
    seed: int = 42,
) -> DataFrame:
    """Return up to `k` approximate nearest neighbours per query: `query_id`, `id`, exact Euclidean `distance`, `rank`.

    Rows with the query's own id are excluded, and lower ids win ties. Zero vectors are ignored; see `vector_tables`
    for other edge cases. Curves and windows are fitted on `sample_rows` rows, but every row is indexed.
    """
    members, queries = (
        filter_valid_vectors(df.filter(is_finite_nonzero(col("vector"))))
        for df in (vectors, queries)
    )
    points, metrics = materialize_with_metrics(
        members.withColumn("role", lit(_MEMBER)).union(
            queries.withColumn("role", lit(_QUERY))
        ),
        members=count_if(col("role") == _MEMBER),
        width=F.max(size("vector")),
    )
    if not metrics["members"]:
        return vectors.sparkSession.createDataFrame([], f"{_PAIRS_SCHEMA}, rank int")
    members = points.filter(col("role") == _MEMBER)
    width = metrics["width"]
    trials = materialize(
        members.orderBy(xxhash64("id"), "id")
        .limit(sample_rows)
        .withColumn("role", lit(_TRIAL))
    )
    sample = trials.toArrow().sort_by("id")

    positions = _compute_curve_positions(
        points.union(trials),
        HilbertCurves.fit(as_matrix(sample["vector"], width), curves, seed),
        width,
    )
    radius = max(
        k + 1,
        _estimate_window_radius(
            recall, _find_exact_neighbours(members, sample, width, k), positions
        ),
    )
    _log.info(
        "A recall of %s takes %d rows on either side, of %d",
        recall,
        radius,
        metrics["members"],
    )
    candidates = _search_windows(points, positions, radius, width, k, curves, page_rows)
    deduplicated = candidates.groupBy("query_id", "id").agg(
        F.min("distance").alias("distance")
    )
    return top_k_per_group(deduplicated, ["query_id"], ["distance", "id"], k)


def _compute_curve_positions(
    points: DataFrame, curves: HilbertCurves, width: int
) -> DataFrame:
    """Compute `position`, the number of preceding members (indexed rows), for each `role`, `id` and `curve`.

    A query sorts before members with the same key, which are ordered by id. It therefore finds the lowest ids
    among any number of duplicate vectors, and range partitioning can split the duplicates across partitions.
    """

    @arrow_udf("array<binary>")
    def compute_keys(vectors: pa.Array) -> pa.Array:
        return pa.array(curves.keys(as_matrix(vectors, width)), pa.list_(pa.binary()))

    keyed = points.select(
        "role", "id", posexplode_outer(compute_keys("vector")).alias("curve", "key")
    )
    is_member = (col("role") == _MEMBER).cast("int")
    with_counts = with_window_columns(
        keyed, ["curve"], ["key", "role", "id"], running={"members": is_member}
    )
    return materialize(
        with_counts.select(
            "role", "id", "curve", (col("members") - is_member).alias("position")
        )
    )


def _find_exact_neighbours(
    members: DataFrame, sample: pa.Table, width: int, k: int
) -> DataFrame:
    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            full_windows = np.zeros(len(sample), np.int64), np.full(
                len(sample), len(batch)
            )
            yield pa.record_batch(
                _find_nearest_in_windows(sample, batch, *full_windows, width, k)
            )

    return materialize(
        top_k_per_group(
            members.mapInArrow(search_partition, _PAIRS_SCHEMA),
            ["query_id"],
            ["distance", "id"],
            k,
        )
    )


def _estimate_window_radius(
    recall: float, ground_truth: DataFrame, positions: DataFrame
) -> int:
    """Estimate the radius, in rows, that covers a `recall` fraction of true neighbours on at least one curve."""
    trials, members = (
        positions.filter(col("role") == role).drop("role") for role in (_TRIAL, _MEMBER)
    )
    pairs = ground_truth.join(trials.toDF("query_id", "curve", "centre"), "query_id")
    offset = col("position") - col("centre")
    by_pair = members.join(broadcast(pairs), ["id", "curve"]).groupBy("query_id", "id")
    radii = [
        row.reach
        for row in by_pair.agg(
            F.min(greatest(offset + 1, -offset)).alias("reach")
        ).collect()
    ]
    return int(np.quantile(radii or [0], recall, method="higher"))


def _search_windows(
    points: DataFrame,
    positions: DataFrame,
    radius: int,
    width: int,
    k: int,
    curves: int,
    page_rows: int,
) -> DataFrame:
    """Partition each curve into pages of rows and search the pages that overlap each query's window."""

    def search_page(queries: pa.Table, page: pa.Table) -> dict:
        queries, page = queries.sort_by("position"), page.sort_by("position")
        centres = queries["position"].to_numpy() - page["position"][0].as_py()
        starts, stops = (
            np.clip(centres + offset, 0, len(page)) for offset in (-radius, radius)
        )
        return _find_nearest_in_windows(queries, page, starts, stops, width, k)

    by_point = positions.groupBy("role", "id").agg(
        collect_list(struct("curve", "position")).alias("places")
    )
    with_positions = points.join(by_point, ["role", "id"]).select(
        "role", "id", "vector", inline("places")
    )
    first_shard, point_shard, last_shard = (
        floor(greatest(col("position") + offset, lit(0)) / page_rows) * curves
        + col("curve")
        for offset in (-radius, 0, radius - 1)
    )
    overlapping_shards = explode(sequence(first_shard, last_shard, lit(curves)))
    queries = with_positions.filter(col("role") == _QUERY).withColumn(
        "shard", overlapping_shards
    )
    pages = with_positions.filter(col("role") == _MEMBER).withColumn(
        "shard", point_shard
    )
    return visit_shards(
        materialize(queries), pages, search_page, _PAIRS_SCHEMA, page_rows
    )


def _find_nearest_in_windows(
    queries: pa.Table,
    rows: pa.Table | pa.RecordBatch,
    starts: np.ndarray,
    stops: np.ndarray,
    width: int,
    k: int,
) -> dict:
    """Find each query's `k` nearest rows in its `[start, stop)` window. `starts` and `stops` must be ascending.

    Candidates are prefiltered with a matrix product, then reranked by exact distance.
    """
    query_ids = queries["id"].to_numpy()
    ids = rows["id"].to_numpy()
    query_vecs = as_matrix(queries["vector"], width)
    row_vecs = as_matrix(rows["vector"], width)
    sq_norms = np.square(row_vecs).sum(axis=1)
    results = []
    for chunk in np.array_split(
        np.arange(len(query_vecs)), -(-len(query_vecs) // _QUERY_BATCH_SIZE)
    ):
        span = np.arange(starts[chunk[0]], stops[chunk[-1]])
        is_candidate = (span >= starts[chunk, None]) & (span < stops[chunk, None])
        is_candidate &= ids[span] != query_ids[chunk, None]
        if len(span) > k:
            estimates = np.where(
                is_candidate,
                sq_norms[span] - 2 * query_vecs[chunk] @ row_vecs[span].T,
                np.inf,
            )
            tol = _ROUNDING_TOLERANCE * (
                sq_norms[span].max()
                + np.square(query_vecs[chunk]).sum(axis=1, keepdims=True)
            )
            is_candidate &= (
                estimates <= np.partition(estimates, k - 1, axis=1)[:, k - 1 : k] + tol
            )
        query_idx, row_idx = np.nonzero(is_candidate)
        query_idx, row_idx = chunk[query_idx], span[row_idx]
        batches = np.array_split(
            np.arange(len(row_idx)), 1 + len(row_idx) * width // _MAX_BATCH_VALUES
        )
        distances = np.concatenate(
            [
                np.linalg.norm(
                    query_vecs[query_idx[batch]] - row_vecs[row_idx[batch]], axis=1
                )
                for batch in batches
            ]
        )
        top_k = top_k_per_query(query_idx, distances, ids[row_idx], k)
        results.append(
            (query_ids[query_idx[top_k]], ids[row_idx[top_k]], distances[top_k])
        )
    return dict(zip(("query_id", "id", "distance"), map(np.concatenate, zip(*results))))
