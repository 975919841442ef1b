"""Exact maximum inner product search (MIPS) over vectors bucketed by norm.

Based on Teflioudi et al., "LEMP: Fast Retrieval of Large Entries in a Matrix Product" (2015). Vectors are sorted by
descending norm and split into buckets, which are grouped into shards, the unit of work for a task. If a query's k-th
best score so far is t, a vector in a bucket can only match it if their cosine similarity reaches the local threshold
t / (|query| * the bucket's maximum norm). Above 1, that bucket and all later ones are skipped. Close to 1, few
directions qualify, so coordinate-based pruning works best. Otherwise norm-based pruning is used. Exact inner products
are computed for the remaining candidates.

Every query searches the first shard, and those results determine which other shards it is routed to.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    least,
    lit,
    sequence,
    size,
    when,
    zeroifnull,
)
from pyspark.sql.types import IntegralType

from threadmill.functions.arrays import count_below
from threadmill.functions.vectors import norm
from threadmill.llm.vector_tables import (
    as_matrix,
    top_k_per_query,
    filter_valid_vectors,
)
from threadmill.operators.ordered import with_row_number
from threadmill.operators.ranking import top_k_per_group
from threadmill.operators.shards import visit_shards
from threadmill.sources.workspace import (
    materialize,
    materialize_with_metrics,
    stores_result,
)

BUCKET_ROWS = 256
SHARD_ROWS = 16_384
BLOCK_ROWS = 2_048

_FOCUS_COORDINATES = 4
_COORDINATE_PRUNING_FROM = 0.9
_MAX_LENGTH_STEPS = 1_024
_ROUNDING_TOLERANCE = 1e-6


@stores_result
def largest_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    bucket_rows: int = BUCKET_ROWS,
    shard_rows: int = SHARD_ROWS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return up to `k` largest inner products per query as `query_id`, `id`, `score` and `rank`.

    Rows with the query's own id are excluded, and ties go to the smaller id. Zero and empty vectors score 0; see
    `vector_tables` for other edge cases. Integer vectors produce exact integer scores, or raise an error if the scores
    could overflow 64 bits. Other vectors are multiplied in double precision.
    """
    element_types = (
        df.schema["vector"].dataType.elementType for df in (vectors, queries)
    )
    is_integral = all(
        isinstance(element_type, IntegralType) for element_type in element_types
    )
    metrics = {
        "vectors": count("*"),
        "width": zeroifnull(F.max(size("vector"))),
        "longest": zeroifnull(F.max("length")),
    }
    members, queries = (
        filter_valid_vectors(df).withColumn("length", norm(col("vector")))
        for df in (vectors, queries)
    )
    members, stats = materialize_with_metrics(
        with_row_number(members, [], [-col("length"), "id"], "place"), **metrics
    )
    queries, query_stats = materialize_with_metrics(queries, **metrics)

    width = max(stats["width"], query_stats["width"], 1)
    score_bound = stats["longest"] * query_stats["longest"]
    if is_integral and score_bound * (1 + _ROUNDING_TOLERANCE) >= 2**63:
        raise ValueError("The inner products of these vectors may not fit 64 bits")
    # Multiplying doubles is much faster than multiplying integers, and is still exact below 2^53.
    dtype = np.int64 if is_integral and score_bound >= 2**52 else np.float64
    shards = members.withColumn("shard", floor((col("place") - 1) / shard_rows))

    def search(routed_queries: DataFrame) -> DataFrame:
        schema = (
            f"query_id bigint, id bigint, score {'bigint' if is_integral else 'double'}"
        )
        search_fn = partial(
            _search_shard, k=k, width=width, dtype=dtype, bucket_rows=bucket_rows
        )
        return visit_shards(routed_queries, shards, search_fn, schema, block_rows)

    initial_hits = materialize(
        search(
            queries.withColumns(
                {"shard": lit(0).cast("bigint"), "floor": lit(-math.inf)}
            )
        )
    )
    min_scores = initial_hits.groupBy(col("query_id").alias("id")).agg(
        when(count("*") == k, F.min("score")).alias("floor")
    )
    bounded_queries = queries.join(min_scores, "id", "left").withColumn(
        "floor", coalesce("floor", lit(-math.inf))
    )
    remaining_hits = search(
        _route_to_remaining_shards(
            bounded_queries,
            members,
            math.ceil(stats["vectors"] / shard_rows),
            shard_rows,
        )
    )
    return top_k_per_group(
        initial_hits.union(remaining_hits), ["query_id"], [desc("score"), "id"], k
    )


def _route_to_remaining_shards(
    queries: DataFrame, members: DataFrame, n_shards: int, shard_rows: int
) -> DataFrame:
    """Route each query to the shards after the first whose maximum norm allows a score of at least its `floor`."""
    stride = max(1, math.ceil(n_shards / _MAX_LENGTH_STEPS))
    boundaries = members.filter((col("place") - 1) % (stride * shard_rows) == 0).select(
        "length"
    )
    max_norms = sorted(
        row.length * (1 + _ROUNDING_TOLERANCE) for row in boundaries.collect()
    )
    required_norm = when(col("floor") > 0, col("floor") / col("length")).otherwise(0.0)
    n_eligible = len(max_norms) - count_below(
        lit(max_norms).cast("array<double>"), required_norm, len(max_norms)
    )
    last_shard = least(n_eligible.cast("bigint") * stride, lit(n_shards)) - 1
    return queries.withColumn(
        "shard", explode(when(last_shard > 0, sequence(lit(1), last_shard)))
    )


def _search_shard(
    block: pa.Table, shard: pa.Table, k: int, width: int, dtype: type, bucket_rows: int
) -> dict:
    """Return each query's top `k` shard rows scoring at least its `floor`, which rises as buckets are scanned."""
    shard = shard.sort_by("place")
    queries = as_matrix(block["vector"], width, dtype)
    vectors = as_matrix(shard["vector"], width, dtype)
    query_ids, query_lengths, min_scores = (
        block[name].to_numpy().copy() for name in ("id", "length", "floor")
    )
    ids = shard["id"].to_numpy()
    lengths = shard["length"].to_numpy()
    query_idx = np.empty(0, np.int64)
    row_idx = np.empty(0, np.int64)
    scores = np.empty(0, dtype)

    for start in range(0, len(ids), bucket_rows):
        bucket = slice(start, start + bucket_rows)
        new_query_idx, new_row_idx, new_scores = _search_bucket(
            queries, query_lengths, min_scores, vectors[bucket], lengths[bucket]
        )
        is_not_self = query_ids[new_query_idx] != ids[start + new_row_idx]
        query_idx = np.concatenate([query_idx, new_query_idx[is_not_self]])
        row_idx = np.concatenate([row_idx, start + new_row_idx[is_not_self]])
        scores = np.concatenate([scores, new_scores[is_not_self]])
        # Sorting costs more than scanning a bucket, so defer it until about half the candidates can be dropped.
        if len(query_idx) >= 2 * k * len(queries) or bucket.stop >= len(ids):
            top_idx = top_k_per_query(query_idx, -scores, ids[row_idx], k)
            query_idx = query_idx[top_idx]
            row_idx = row_idx[top_idx]
            scores = scores[top_idx]
            is_kth = (
                np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx)
                == k - 1
            )
            min_scores[query_idx[is_kth]] = scores[is_kth]
    return {"query_id": query_ids[query_idx], "id": ids[row_idx], "score": scores}


def _search_bucket(
    queries: np.ndarray,
    query_lengths: np.ndarray,
    min_scores: np.ndarray,
    vectors: np.ndarray,
    lengths: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Return the query indices, row indices and inner products of pairs that reach the query's minimum score.

    `lengths` holds the vector norms and must be sorted in descending order.
    """
    with np.errstate(divide="ignore", invalid="ignore"):
        required_lengths = np.where(
            min_scores > 0, min_scores / query_lengths * (1 - _ROUNDING_TOLERANCE), 0
        )
        local_thresholds = np.where(min_scores > 0, required_lengths / lengths[0], 0)

    length_query_idx = np.flatnonzero(local_thresholds < _COORDINATE_PRUNING_FROM)
    n_candidates = np.count_nonzero(
        lengths >= required_lengths[length_query_idx].min(initial=np.inf)
    )
    products = queries[length_query_idx] @ vectors[:n_candidates].T
    query_idx, row_idx = np.nonzero(products >= min_scores[length_query_idx, None])
    length_hits = length_query_idx[query_idx], row_idx, products[query_idx, row_idx]

    coord_query_idx = np.flatnonzero(
        (local_thresholds >= _COORDINATE_PRUNING_FROM) & (local_thresholds <= 1)
    )
    directions = queries[coord_query_idx] / query_lengths[coord_query_idx, None]
    feasible = feasible_by_coordinates(
        directions, local_thresholds[coord_query_idx], vectors, lengths
    )
    feasible &= lengths >= required_lengths[coord_query_idx, None]
    active_queries = np.flatnonzero(feasible.any(axis=1))
    active_rows = np.flatnonzero(feasible.any(axis=0))
    products = queries[coord_query_idx[active_queries]] @ vectors[active_rows].T
    query_idx, row_idx = np.nonzero(
        feasible[np.ix_(active_queries, active_rows)]
        & (products >= min_scores[coord_query_idx[active_queries], None])
    )
    coord_hits = (
        coord_query_idx[active_queries[query_idx]],
        active_rows[row_idx],
        products[query_idx, row_idx],
    )
    return tuple(map(np.concatenate, zip(length_hits, coord_hits)))


def feasible_by_coordinates(
    directions: np.ndarray,
    min_cosines: np.ndarray,
    vectors: np.ndarray,
    lengths: np.ndarray,
) -> np.ndarray:
    """Return a mask of the vectors that could reach each direction's minimum cosine, based on its largest coordinates.

    The angle between two directions is an upper bound on the difference between their angles to any axis.
    """
    feasible = np.ones((len(directions), len(vectors)), bool)
    max_angles = np.arccos(min_cosines)
    for axes in np.argsort(-np.abs(directions), axis=1)[:, :_FOCUS_COORDINATES].T:
        axis_angles = np.arccos(directions[np.arange(len(axes)), axes].clip(-1, 1))
        lower_bounds = (
            np.cos(np.minimum(axis_angles + max_angles, np.pi)) - _ROUNDING_TOLERANCE
        )
        upper_bounds = (
            np.cos(np.maximum(axis_angles - max_angles, 0)) + _ROUNDING_TOLERANCE
        )
        coordinates = vectors[:, axes].T
        feasible &= (coordinates >= lower_bounds[:, None] * lengths) & (
            coordinates <= upper_bounds[:, None] * lengths
        )
    return feasible
