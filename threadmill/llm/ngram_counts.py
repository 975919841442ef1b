"""Corpus-wide word n-gram counts, held in hash-partitioned tables and joined back to the documents.

Text is tokenized on ASCII whitespace, with A-Z lowercased. Each n-gram is represented by a 63-bit hash.
One n-gram ends at every word; those at the start of a document are shorter, as if left-padded.

A corpus has as many n-grams as words, so one row per n-gram would be several times larger than the text.
Documents are therefore stored in blocks, and each block emits one packed row of distinct n-grams per hash
partition. However frequent an n-gram is, it is shuffled only once per block.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, replace
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    lit,
    monotonically_increasing_id,
    shiftright,
)
from xxhash import xxh3_64_intdigest

from threadmill.llm.documents import (
    KEY_TYPE,
    document_key,
    chunk_batches,
    lengths_to_offsets,
    text_bytes,
)
from threadmill.operators.statistics import total
from threadmill.session import get_shuffle_partitions
from threadmill.sources.workspace import materialize

BLOCK_BYTES = 4 << 20
GRAMS_PER_PARTITION = 1_500_000

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Packed rows can be megabytes each, so Parquet must check its buffer sizes every few rows.
_PACKED_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
}


class Occurrences(NamedTuple):
    """Per-word arrays describing the n-gram ending at each word: its frequency in a count table (`count`),
    its frequency within the document (`own`), and whether this is its first occurrence there (`is_first`).
    """

    gram: np.ndarray
    count: np.ndarray
    own: np.ndarray
    is_first: np.ndarray


class Block:
    """A batch of complete documents, with their word hashes concatenated in `words`."""

    def __init__(self, encoded: pa.Table | pa.RecordBatch):
        self.first_row = encoded["block"][0].as_py()
        self.keys = encoded["keys"][0].values
        self.lengths = encoded["lengths"][0].values.to_numpy()
        codes = (
            _unpack(encoded["codes"], np.uint8).reshape(4, -1).T.ravel().view(np.int32)
        )
        self.words = _unpack(encoded["vocabulary"], np.uint64).take(codes)
        self.starts = lengths_to_offsets(self.lengths)[:-1][self.lengths > 0]

    def grams(self, order: int) -> np.ndarray:
        """Return the hash of the n-gram ending at each word."""
        grams = self.words
        for _ in range(order - 1):
            grams = np.roll((grams ^ (grams >> 32)) * _HASH_MULTIPLIER, 1)
            grams[self.starts] = 0
            grams += self.words
        return (grams >> 1).view(np.int64)

    def occurrences(self, order: int, counts: np.ndarray) -> Occurrences:
        """Expand `counts`, one per distinct n-gram in ascending hash order, into per-word occurrences."""
        grams = self.grams(order)
        sort_indices, is_group_start = _group(grams)
        doc_indices = self.per_word(np.arange(len(self.lengths), dtype=np.int32)).take(
            sort_indices
        )
        is_first = is_group_start | (doc_indices != np.roll(doc_indices, 1))
        run_lengths = np.diff(np.flatnonzero(is_first), append=len(grams))
        inverse_indices = np.empty_like(sort_indices)
        inverse_indices[sort_indices] = np.arange(len(sort_indices))
        sorted_fields = (
            counts.take(is_group_start.cumsum() - 1),
            np.repeat(run_lengths, run_lengths),
            is_first,
        )
        return Occurrences(
            grams, *(values.take(inverse_indices) for values in sorted_fields)
        )

    def per_word(self, document_values: np.ndarray) -> np.ndarray:
        return np.repeat(document_values, self.lengths)

    def sum_per_document(self, word_values: np.ndarray) -> np.ndarray:
        sums = np.zeros(len(self.lengths), np.result_type(word_values, np.int64))
        sums[self.lengths > 0] = np.add.reduceat(
            word_values, self.starts, dtype=sums.dtype
        )
        return sums


@dataclass(frozen=True)
class CountTable:
    """N-gram counts of one order for a `corpus`. `rows` has columns `gram` and `count`, and at most `size` rows.

    `add_up` aggregates the per-block `partial_counts` of one hash partition into that partition of the table.
    `key_type` is the integer type of the n-gram keys in the shuffle.
    """

    order: int
    rows: DataFrame
    size: int
    corpus: Corpus
    partial_counts: GroupedData
    add_up: Callable[[pa.Table], pa.Table]
    key_type: type

    def stored(self) -> CountTable:
        """Materialize the table so that other corpora can join to it without recomputing the counts."""
        rows = materialize(self.rows)
        return replace(self, rows=rows, size=rows.count())


@dataclass(frozen=True)
class Corpus:
    """Tokenized documents stored in blocks. `documents` is the number of documents with at least one word."""

    blocks: DataFrame
    documents: int
    words: int

    @classmethod
    def from_documents(
        cls, documents: DataFrame, block_bytes: int = BLOCK_BYTES
    ) -> Corpus:
        rows = documents.select(
            monotonically_increasing_id().alias("row"), document_key(), text_bytes()
        )
        schema = f"block bigint, keys array<{KEY_TYPE}>, lengths array<bigint>, vocabulary binary, codes binary"
        encoded = rows.mapInArrow(
            lambda batches: map(_encode_block, chunk_batches(batches, block_bytes)),
            schema,
        )
        blocks = materialize(encoded, _PACKED_WRITE_OPTIONS)
        lengths = blocks.select(explode("lengths").alias("length"))
        return cls(
            blocks, *lengths.agg(count_if(col("length") > 0), total("length")).first()
        )

    def count(self, order: int, min_count: int = 1, exact: bool = True) -> CountTable:
        """Count the n-grams that occur at least `min_count` times across the corpus.

        If `exact` is false, n-grams are keyed by partition and the low 32 hash bits, which halves the shuffle.
        Colliding n-grams share a count, so counts may be overestimated but never underestimated. Partition size
        is bounded, so collisions stay rare at any scale. An approximate table can only be joined to this corpus.
        """
        key_type = np.int64 if exact else np.int32

        def aggregate_counts(packed: pa.Table) -> pa.Table:
            grams = _unpack(packed["grams"], key_type)
            sort_indices, is_group_start = _group(grams)
            starts = np.flatnonzero(is_group_start)
            sums = np.diff(
                lengths_to_offsets(
                    _unpack(packed["counts"], np.int32).take(sort_indices)
                )[np.append(starts, len(grams))]
            )
            is_frequent = sums >= min_count
            return pa.table(
                {
                    "gram": grams[sort_indices[starts[is_frequent]]].astype(np.int64),
                    "count": sums[is_frequent],
                }
            )

        num_partitions = self._partitions(self.words)
        partial_counts = _group_by_partition(
            self._explode(order, num_partitions, key_type), num_partitions
        )
        rows = partial_counts.applyInArrow(
            aggregate_counts, "gram bigint, count bigint"
        )
        return CountTable(
            order, rows, self.words, self, partial_counts, aggregate_counts, key_type
        )

    def join(self, table: CountTable) -> DataFrame:
        """Left join the exploded n-grams to a count table and materialize the result for `with_counts`."""
        return materialize(self._join(table), _PACKED_WRITE_OPTIONS)

    def join_own_repeats(self, order: int, exact: bool = True) -> DataFrame:
        """Like `join`, using this corpus's counts of repeated n-grams. The count table is not materialized."""
        return self.join(self.count(order, min_count=2, exact=exact))

    def with_counts(
        self,
        joined_by_order: Mapping[int, DataFrame],
        summarize: Callable[[Block, list[Occurrences]], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply `summarize` to each block and its occurrences, sorted by n-gram order. Unmatched n-grams count as 0."""
        orders = sorted(joined_by_order)

        def summarize_block(encoded: pa.Table, block_counts: pa.Table) -> pa.Table:
            block, occurrences = Block(encoded), []
            for order in orders:
                sorted_counts = block_counts.filter(
                    pc.equal(block_counts["order"], order)
                ).sort_by("partition")
                occurrences.append(
                    block.occurrences(order, _unpack(sorted_counts["counts"], np.int64))
                )
            return summarize(block, occurrences)

        all_counts = reduce(
            DataFrame.union,
            (
                df.withColumn("order", lit(order))
                for order, df in joined_by_order.items()
            ),
        )
        blocks, counts = (
            df.repartition(self._partitions(self.words), "block").groupBy("block")
            for df in (self.blocks, all_counts)
        )
        return blocks.cogroup(counts).applyInArrow(summarize_block, schema)

    def _partitions(self, grams: int) -> int:
        return max(
            get_shuffle_partitions(self.blocks.sparkSession),
            math.ceil(grams / GRAMS_PER_PARTITION),
        )

    def _explode(self, order: int, num_partitions: int, key_type: type) -> DataFrame:
        """Emit one row per block and hash partition, with the sorted distinct n-grams and their counts in the block."""

        def explode_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in (
                Block(batch.slice(row, 1))
                for batch in batches
                for row in range(len(batch))
            ):
                grams, counts = np.unique(block.grams(order), return_counts=True)
                partition_ids = (grams >> 32) * num_partitions >> 31
                starts = np.flatnonzero(np.diff(partition_ids, prepend=-1))
                nonempty_partitions = partition_ids[starts]
                sizes = np.diff(starts, append=len(grams))
                yield pa.record_batch(
                    {
                        "partition": nonempty_partitions.astype(np.int32),
                        "block": np.full(len(nonempty_partitions), block.first_row),
                        "grams": _pack(grams.astype(key_type, copy=False), sizes),
                        "counts": _pack(counts.astype(np.int32), sizes),
                    }
                )

        return self.blocks.mapInArrow(
            explode_blocks, "partition int, block bigint, grams binary, counts binary"
        )

    def _join(self, table: CountTable) -> DataFrame:
        """Look up each block's n-grams in `table` and return only the counts, aligned with the emitted n-grams."""
        aggregate_counts = table.add_up
        key_type = table.key_type

        def lookup_counts(packed: pa.Table, totals: pa.Table) -> pa.Table:
            match_indices = pd.Index(totals["gram"].to_numpy()).get_indexer(
                _unpack(packed["grams"], key_type)
            )
            counts = np.append(totals["count"].to_numpy(), 0)[match_indices]
            sizes = (
                pc.binary_length(packed["grams"]).to_numpy()
                // np.dtype(key_type).itemsize
            )
            return packed.select(["partition", "block"]).append_column(
                "counts", _pack(counts, sizes)
            )

        schema = "partition int, block bigint, counts binary"
        if table.corpus is self:
            # Self-join: the lookup keys are the n-grams shuffled for counting, so both sides are co-partitioned.
            return table.partial_counts.applyInArrow(
                lambda packed: lookup_counts(packed, aggregate_counts(packed)), schema
            )
        if key_type is not np.int64:
            raise ValueError("Only exact counts can be joined to another corpus")
        num_partitions = self._partitions(max(self.words, table.size))
        partition_id = shiftright(shiftright("gram", 32) * num_partitions, 31).cast(
            "int"
        )
        grouped_grams = _group_by_partition(
            self._explode(table.order, num_partitions, key_type).drop("counts"),
            num_partitions,
        )
        grouped_counts = _group_by_partition(
            table.rows.withColumn("partition", partition_id), num_partitions
        )
        return grouped_grams.cogroup(grouped_counts).applyInArrow(lookup_counts, schema)


def _group_by_partition(rows: DataFrame, num_partitions: int) -> GroupedData:
    return rows.repartitionById(num_partitions, "partition").groupBy("partition")


def _group(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the stable argsort of `grams` and a mask marking where each distinct n-gram starts in sorted order.

    Sorting values is several times faster than argsort, so each index is packed into the low bits of its n-gram.
    A second sort fixes the few entries misordered by overwriting those bits. Narrow keys are shifted left to make room.
    """
    index_mask = (1 << len(grams).bit_length()) - 1
    spare_bits = 64 - 8 * grams.itemsize
    sort_indices = (
        np.sort(
            (grams.astype(np.int64, copy=False) << spare_bits) & ~index_mask
            | np.arange(len(grams))
        )
        & index_mask
    )
    sorted_grams = grams.take(sort_indices)
    if (sorted_grams[1:] < sorted_grams[:-1]).any():
        sort_indices = sort_indices.take(np.argsort(sorted_grams, kind="stable"))
        sorted_grams = grams.take(sort_indices)
    is_group_start = np.ones(len(grams), bool)
    is_group_start[1:] = sorted_grams[1:] != sorted_grams[:-1]
    return sort_indices, is_group_start


def _encode_block(chunk: pa.RecordBatch) -> pa.RecordBatch:
    word_hashes = [
        np.fromiter(map(xxh3_64_intdigest, text.lower().split()), np.uint64)
        for text in chunk["text"].to_pylist()
    ]
    codes, vocabulary = pd.factorize(np.concatenate(word_hashes))
    return pa.record_batch(
        {
            "block": chunk["row"][:1],
            "keys": pa.ListArray.from_arrays([0, len(chunk)], chunk["key"]),
            "lengths": [list(map(len, word_hashes))],
            "vocabulary": [vocabulary.tobytes()],
            # Byte stream split: grouping bytes by position lets the high bytes compress to almost nothing.
            "codes": [codes.astype(np.int32).view(np.uint8).reshape(-1, 4).T.tobytes()],
        }
    )


def _pack(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Pack consecutive slices of `values`, with lengths given by `sizes`, into one binary value each."""
    offsets = (lengths_to_offsets(sizes) * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    )


def _unpack(column: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_numpy(zero_copy_only=False)), dtype)
