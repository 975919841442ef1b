"""Column expressions for vectors stored as numeric arrays."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    forall,
    greatest,
    isnotnull,
    least,
    lit,
    sqrt,
    zip_with,
)


def dot(left: Column, right: Column) -> Column:
    products = zip_with(left, right, lambda a, b: a.cast("double") * b.cast("double"))
    return aggregate(products, lit(0.0), lambda total, product: total + product)


def norm(vector: Column) -> Column:
    return sqrt(
        aggregate(
            vector,
            lit(0.0),
            lambda total, x: total + x.cast("double") * x.cast("double"),
        )
    )


def cosine(left: Column, right: Column) -> Column:
    """Compute cosine similarity, clamped to [-1, 1] to guard against rounding error."""
    return greatest(
        lit(-1.0), least(lit(1.0), dot(left, right) / (norm(left) * norm(right)))
    )


def is_finite_nonzero(vector: Column) -> Column:
    """Check that a vector is finite, nonzero and has no nulls, as cosine similarity requires.

    Spark sorts NaN above infinity, so the upper-bound check also rejects NaN.
    """
    min_value = array_min(vector)
    max_value = array_max(vector)
    is_finite = (min_value > float("-inf")) & (max_value < float("inf"))
    return is_finite & ((min_value != 0) | (max_value != 0)) & forall(vector, isnotnull)
