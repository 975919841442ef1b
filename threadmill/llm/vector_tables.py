"""Shared helpers for vector search. Input tables have an integer `id` and a numeric array `vector`.

Rows are dropped if the id or vector is null, or if a component is null or not finite. Duplicate ids are
deduplicated to the vector that sorts first. Vectors of different lengths are compared as if zero-padded.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, forall

from threadmill.operators.ranking import first_per_group


def is_finite(vector: Column | str) -> Column:
    """Check that all components are non-null and finite. NaN fails because Spark orders it above infinity."""
    return forall(
        vector, lambda component: F.abs(component.cast("double")) < float("inf")
    )


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    valid_df = vectors.select(col("id").cast("bigint"), "vector").filter(
        col("id").isNotNull() & is_finite("vector")
    )
    return first_per_group(valid_df, ["id"], ["vector"])


def as_matrix(
    vectors: pa.Array | pa.ChunkedArray, width: int, dtype: type = np.float64
) -> np.ndarray:
    matrix = np.zeros((len(vectors), width), dtype)
    matrix[np.arange(width) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        pc.list_flatten(vectors).to_numpy()
    )
    return matrix


def top_k_per_query(
    queries: np.ndarray, costs: np.ndarray, ids: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of the `k` lowest-cost pairs per query, ordered by query, then cost, then id to break ties."""
    order = np.lexsort((ids, costs, queries))
    return order[
        np.arange(len(order)) - np.searchsorted(queries[order], queries[order]) < k
    ]
