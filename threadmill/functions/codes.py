"""Column expressions for a dump's type codes."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import lit, map_from_arrays, try_element_at


def decode_code(code_col: str, labels: Mapping[int, str]) -> Column:
    """Map a type code to its label, or null if the code is undocumented."""
    return try_element_at(
        map_from_arrays(lit(list(labels)), lit(list(labels.values()))), code_col
    )
