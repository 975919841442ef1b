"""Array search expressions, and generators that prevent Catalyst from re-evaluating expensive columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    get,
    inline,
    lit,
    posexplode,
    size,
    struct,
    when,
)


def evaluate_once(*columns: Column) -> Column:
    """Wrap columns in a single-row generator so Catalyst does not inline them into every downstream filter."""
    return inline(array(struct(*columns)))


def posexplode_computed(array_col: str) -> Column:
    """Apply `posexplode` to a computed array column without evaluating it twice.

    For a plain column reference, Catalyst infers a size filter that recomputes the array. It infers no filter
    for an expression, so the array is passed as a full-length slice.
    """
    return posexplode(F.slice(array_col, 1, size(array_col)))


def count_below(sorted_array: Column, value: Column, max_length: int) -> Column:
    """Count the elements less than `value` by binary search in an ascending array of up to `max_length` elements."""
    steps = lit([1 << bit for bit in reversed(range(max_length.bit_length()))])
    return aggregate(
        steps,
        lit(0),
        lambda low, step: when(
            get(sorted_array, low + step - 1) < value, low + step
        ).otherwise(low),
    )
