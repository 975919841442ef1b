"""NumPy kernels used by nearest-neighbour search tasks."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MAX_MATRIX_VALUES = 1 << 21
_TRAINING_PASSES = 8
_ROUNDING_ERROR = float(np.finfo(np.float32).eps)


def normalize_rows(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    matrix = (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _round_to_float32(cosines: np.ndarray) -> np.ndarray:
    """Round to float32 so identical vectors tie. The last digits depend on a row's position in the matrix product."""
    return cosines.astype(np.float32)


def _iter_cosine_batches(
    left: np.ndarray, right: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield `left @ right.T` in batches of a few megabytes, each with its row offset in `left`."""
    batch_size = max(1, _MAX_MATRIX_VALUES // len(right))
    for start in range(0, len(left), batch_size):
        yield start, _round_to_float32(left[start : start + batch_size] @ right.T)


def find_nearest_cells(
    points: np.ndarray, centroids: np.ndarray, num_probes: int
) -> np.ndarray:
    """Return the indices of each point's `num_probes` nearest centroids, in no particular order."""
    return np.concatenate(
        [
            np.argpartition(-cosines, num_probes - 1)[:, :num_probes]
            for _, cosines in _iter_cosine_batches(points, centroids)
        ]
    )


def compute_probe_thresholds(
    points: np.ndarray, centroids: np.ndarray, num_probes: int
) -> np.ndarray:
    """Return a threshold per point, just below its cosine similarities to its `num_probes` nearest centroids."""
    thresholds = [
        np.partition(cosines, -num_probes)[:, -num_probes].astype(np.float64)
        for _, cosines in _iter_cosine_batches(points, centroids)
    ]
    return np.concatenate(thresholds) - _ROUNDING_ERROR


def estimate_probe_count(
    queries: pa.Table, centroids: np.ndarray, recall: float
) -> int:
    """Estimate the number of probes per query needed to cover a `recall` fraction of all listed `cells`."""
    cell_ranks = np.argsort(
        np.argsort(-normalize_rows(queries["vector"]) @ centroids.T)
    )
    target_ranks = cell_ranks[
        pc.list_parent_indices(queries["cells"]).to_numpy(),
        pc.list_flatten(queries["cells"]).to_numpy(),
    ]
    return int(np.quantile(target_ranks, recall, method="inverted_cdf")) + 1


def train_centroids(sample: np.ndarray, num_cells: int) -> np.ndarray:
    """Run spherical k-means, initialized with the distinct vectors among the first `num_cells` sample rows."""
    centroids = np.unique(sample[:num_cells], axis=0)
    for _ in range(_TRAINING_PASSES):
        sums = centroids * 1e-9
        np.add.at(sums, find_nearest_cells(sample, centroids, 1)[:, 0], sample)
        centroids = sums / np.linalg.norm(sums, axis=1, keepdims=True)
    return centroids


def _top_k_mask(cosines: np.ndarray, keep: int) -> np.ndarray:
    """Return a mask of the top `keep` values in each row, breaking ties by lowest column index."""
    k = min(keep, cosines.shape[1])
    threshold = np.partition(cosines, -k)[:, -k, None]
    max_ties = k - np.count_nonzero(cosines > threshold, axis=1, keepdims=True)
    return (cosines > threshold) | (cosines == threshold) & (
        (cosines == threshold).cumsum(axis=1) <= max_ties
    )


def best_in_shard(block: pa.Table, shard: pa.Table, keep: int) -> dict:
    """Find each query's top `keep` matches among shard vectors of the same dimension, breaking ties by smallest id."""
    shard = shard.sort_by("id")
    query_dims, shard_dims = (
        pc.list_value_length(table["vector"]).to_numpy() for table in (block, shard)
    )
    matches = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
    for dim in np.intersect1d(query_dims, shard_dims):
        query_rows = np.flatnonzero(query_dims == dim)
        member_rows = np.flatnonzero(shard_dims == dim)
        for start, cosines in _iter_cosine_batches(
            normalize_rows(block["vector"].take(query_rows)),
            normalize_rows(shard["vector"].take(member_rows)),
        ):
            query_idx, member_idx = np.nonzero(_top_k_mask(cosines, keep))
            matches.append(
                (
                    query_rows[start + query_idx],
                    member_rows[member_idx],
                    cosines[query_idx, member_idx],
                )
            )
    query_idx, member_idx, similarity = map(np.concatenate, zip(*matches))
    return {
        "id": block["id"].take(query_idx),
        "neighbor_id": shard["id"].take(member_idx),
        "similarity": similarity,
    }


def search_cells(
    block: pa.RecordBatch, shard: pa.RecordBatch, centroids: np.ndarray, keep: int
) -> Iterator[pa.RecordBatch]:
    """Yield each query's top `keep` matches per probed `cell`, among rows that may meet its similarity `floor`.

    A cell is probed if the query's similarity to its centroid is at least `reach`. A float32 prefilter, with a
    tolerance for rounding error, prunes most pairs. The rest are scored in float64.
    """
    shard = shard.sort_by([("cell", "ascending"), ("id", "ascending")])
    queries = normalize_rows(block["vector"])
    members = normalize_rows(shard["vector"])
    queries_f32 = queries.astype(np.float32)
    members_f32 = members.astype(np.float32)
    dim = queries.shape[1]
    probe_thresholds = block["reach"].to_numpy()
    min_similarities = _round_to_float32(
        block["floor"].to_numpy() - (dim + 2) * _ROUNDING_ERROR
    )
    for cell, offset, size in zip(
        *np.unique(shard["cell"], return_index=True, return_counts=True)
    ):
        query_rows = np.flatnonzero(queries @ centroids[cell] >= probe_thresholds)
        cell_slice = slice(offset, offset + size)
        batch_size = max(1, _MAX_MATRIX_VALUES // max(size, keep * dim))
        for start in range(0, len(query_rows), batch_size):
            batch_rows = query_rows[start : start + batch_size]
            candidate_mask = (
                queries_f32[batch_rows] @ members_f32[cell_slice].T
                >= min_similarities[batch_rows, None]
            )
            over_limit = np.flatnonzero(
                np.bincount(np.flatnonzero(candidate_mask) // size) > keep
            )
            candidate_mask[over_limit] = _top_k_mask(
                _round_to_float32(
                    queries[batch_rows[over_limit]] @ members[cell_slice].T
                ),
                keep,
            )
            row, column = np.divmod(np.flatnonzero(candidate_mask), size)
            query_idx = batch_rows[row]
            member_idx = offset + column
            cosines = _round_to_float32(
                np.einsum("ij,ij->i", queries[query_idx], members[member_idx])
            ).astype(np.float64)
            pairs = [block["id"].take(query_idx), shard["id"].take(member_idx), cosines]
            yield pa.record_batch(pairs, ["id", "neighbor_id", "similarity"])


def better_in_circles(members: pa.Table) -> pa.Table:
    """Return row pairs that share a neighbourhood (`circles`) and whose similarity exceeds the first row's `floor`."""
    row_idx = pc.list_parent_indices(members["circles"]).to_numpy()
    _, neighbourhoods, sizes = np.unique(
        pc.list_flatten(members["circles"]), return_inverse=True, return_counts=True
    )
    # Pad smaller neighbourhoods with their first member, which adds no new pairs.
    padded_offsets = np.minimum(np.arange(sizes.max()), sizes[:, None]) % sizes[:, None]
    member_idx = row_idx[np.argsort(neighbourhoods)][
        (sizes.cumsum() - sizes)[:, None] + padded_offsets
    ]

    points = normalize_rows(members["vector"])[member_idx]
    cosines = _round_to_float32(points @ points.transpose(0, 2, 1))
    group, left, right = np.nonzero(
        cosines > members["floor"].to_numpy()[member_idx, None]
    )
    pair_keys, first_idx = np.unique(
        member_idx[group, left] * len(members) + member_idx[group, right],
        return_index=True,
    )
    ids = (
        members["id"].take(indices) for indices in np.divmod(pair_keys, len(members))
    )
    return pa.table(
        [*ids, cosines[group, left, right][first_idx].astype(np.float64)],
        ["id", "neighbor_id", "similarity"],
    )
