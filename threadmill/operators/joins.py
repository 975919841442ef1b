"""Many-to-one joins that handle skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, pmod, sequence, xxhash64


def join_lookup(
    facts: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join potentially skewed `facts` to a `lookup` with one row per key.

    Spark broadcasts the lookup if it is small enough. Otherwise, adaptive query execution (AQE) splits a skewed
    partition across many tasks, but only if both sides come directly from a shuffle and nothing
    downstream relies on the join's partitioning. A plain join adjacent to a `groupBy` on the same key violates that
    condition and silently processes the hot key in one task. Adding a copy of the key to the join keys matches the
    same rows but gives the join its own partitioning, so skewed partitions can always be split.

    Prefer pre-aggregating the facts by the join key where possible.
    """
    keys = [on] if isinstance(on, str) else list(on)
    key_copy = col(keys[0]).alias("_key_copy")
    return (
        facts.select("*", key_copy)
        .join(lookup.select("*", key_copy), [*keys, "_key_copy"], how)
        .drop("_key_copy")
    )


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    num_salts: int,
) -> DataFrame:
    """Perform a salted inner join, for stateful streaming queries where AQE is unavailable.

    Each key's facts are hashed into `num_salts` buckets by the column `salt_by`; its lookup row is replicated to all.
    """
    salted_facts = facts.withColumn(
        "_salt", pmod(xxhash64(salt_by), lit(num_salts)).cast("int")
    )
    replicated_lookup = lookup.withColumn(
        "_salt", explode(sequence(lit(0), lit(num_salts - 1)))
    )
    return salted_facts.join(replicated_lookup, [*keys, "_salt"]).drop("_salt")
