"""Mix sources by target weight, interleaved so that any contiguous range of the mix approximates those weights.

Each source's documents are shuffled, concatenated for as many epochs as its target requires, and split into
blocks with a fixed word count. Slots in the mix follow the van der Corput sequence: looking up a slot's point
in the cumulative targets selects its source, and the slot's rank within that source selects the block.

Sources and documents are only ever range-partitioned, so there is no limit on the size or number of
sources. Null is treated as a regular source. Every row is a separate document, even if its id is null
or duplicated. Text that is null or has no words has size 0 and is never sampled.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    ceil,
    col,
    conv,
    count,
    explode,
    greatest,
    isnull,
    least,
    lit,
    lpad,
    monotonically_increasing_id,
    regexp_count,
    reverse,
    sequence,
    struct,
    xxhash64,
    zeroifnull,
)

from threadmill.llm.documents import document_key, replicate_documents, text_or_empty
from threadmill.operators.joins import join_lookup
from threadmill.operators.ordered import with_row_number, with_window_columns
from threadmill.operators.statistics import total
from threadmill.sources.workspace import (
    materialize,
    materialize_with_metrics,
    stores_result,
)

BLOCK_WORDS = 2_048
MAX_EPOCHS = 3
SEED = 42

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_MAX_CELLS = 1 << 20


def compute_document_sizes(documents: DataFrame) -> DataFrame:
    """Return a unique `row` id, the `key`, the `source` and the `size` in words for each input row."""
    word_count = (
        regexp_count(text_or_empty(), lit(_WORD_PATTERN)).cast("bigint").alias("size")
    )
    row_id = monotonically_increasing_id().alias("row")
    return materialize(
        documents.select(
            row_id, document_key("source"), col("source").cast("string"), word_count
        )
    )


def compute_source_sizes(sizes: DataFrame) -> DataFrame:
    return sizes.groupBy("source").agg(F.sum("size").alias("source_size"))


def assign_round_robin_weights(
    sources: DataFrame, weights: Sequence[float]
) -> DataFrame:
    """Add a `weight` column by assigning `weights` round-robin to the sources in code point order, nulls last."""
    numbered = with_row_number(sources, [], [isnull("source"), "source"], "place")
    weight = lit(list(map(float, weights)))[
        ((col("place") - 1) % len(weights)).cast("int")
    ]
    return numbered.withColumn("weight", weight).drop("place")


@stores_result
def capped_targets(
    sources: DataFrame, share: float = 1.0, max_epochs: float = MAX_EPOCHS
) -> DataFrame:
    """Compute the `target` word count of each source that has a `source_size` and a positive `weight`.

    A budget of `share` times the total word count is allocated by weight. Each source is capped at `max_epochs`
    times its size, and the excess is redistributed among the rest (water-filling). Sources reach their caps in
    order of cap / weight, so one pass in that order finds the words per unit weight for the uncapped sources.
    """
    cap = max_epochs * col("source_size")
    weight = col("weight")
    weighted, totals = materialize_with_metrics(
        sources, words=total("source_size"), weight=total(weight)
    )
    cumulative = with_window_columns(
        weighted.filter(weight > 0),
        [],
        [cap / weight],
        running={"caps": cap, "weights": weight},
    )
    remaining_words = share * totals["words"] - (col("caps") - cap)
    remaining_weight = greatest(weight, totals["weight"] - (col("weights") - weight))
    words_per_weight = (
        cumulative.agg(F.max(remaining_words / remaining_weight)).first()[0] or 0.0
    )
    return weighted.withColumn(
        "target",
        least(cap.cast("double"), words_per_weight * greatest(weight, lit(0.0))),
    )


def build_source_schedule(
    targets: DataFrame, block_words: int = BLOCK_WORDS
) -> DataFrame:
    """Assign each `slot` a `source` and a zero-based `block` index within that source.

    The first 2^m van der Corput points are the multiples of 2^-m in bit-reversed order. Scaled to integers, they
    cover every position in the cumulative block counts exactly once, so each source gets its exact share.
    Points beyond the total match no source, which leaves gaps in the slot numbers.
    """
    n_blocks = ceil(_rounded_target() / block_words)
    cumulative = with_window_columns(
        targets.filter(n_blocks > 0), [], ["source"], running={"end": n_blocks}
    )
    intervals, metrics = materialize_with_metrics(
        cumulative.select("source", (col("end") - n_blocks).alias("start"), "end"),
        blocks=zeroifnull(F.max("end")),
    )
    n_bits = metrics["blocks"].bit_length() or 1
    point = conv(reverse(lpad(F.bin("id"), n_bits, "0")), 2, 10).cast("bigint")
    slots = targets.sparkSession.range(1 << n_bits).select(
        col("id").alias("slot"), point.alias("point")
    )

    # Bin points and intervals into grid cells so that the range join runs as an equi-join.
    cell_width = math.ceil((1 << n_bits) / _MAX_CELLS)
    cells = sequence(_div(col("start"), cell_width), _div(col("end") - 1, cell_width))
    assigned = (
        slots.withColumn("cell", _div(col("point"), cell_width))
        .join(intervals.withColumn("cell", explode(cells)), "cell")
        .filter((col("point") >= col("start")) & (col("point") < col("end")))
    )
    ranked = with_row_number(
        assigned.select("source", "slot"), ["source"], ["slot"], "rank"
    )
    return ranked.select("slot", "source", (col("rank") - 1).alias("block"))


def build_shuffled_blocks(
    sizes: DataFrame,
    targets: DataFrame,
    block_words: int = BLOCK_WORDS,
    seed: int = SEED,
) -> DataFrame:
    """Split each source into blocks, reshuffling every epoch and truncating the last block at the target.

    Each row maps a document span, starting at `first_word` with length `words`, to an `offset` in a `block`.
    """
    eligible = _join_on_source(sizes, targets).filter(
        (col("size") > 0) & (_rounded_target() > 0)
    )
    epochs = explode(
        sequence(lit(0), _div(_rounded_target() - 1, col("source_size")))
    ).alias("epoch")
    replicated = eligible.select(
        "source", "row", "key", "size", _rounded_target().alias("quota"), epochs
    )
    sort_keys = ["epoch", xxhash64(lit(seed), "epoch", "key"), "key", "row"]
    cumulative = with_window_columns(
        replicated, ["source"], sort_keys, running={"end": col("size")}
    )

    start = col("end") - col("size")
    stop = least("end", "quota")
    blocks = explode(sequence(_div(start, block_words), _div(stop - 1, block_words)))
    block_start = col("block") * block_words
    span_start = greatest(start, block_start)
    return (
        cumulative.filter(start < stop)
        .withColumn("block", blocks)
        .select(
            *("source", "block", "row", "key", "size", "epoch"),
            (span_start - block_start).alias("offset"),
            (span_start - start).alias("first_word"),
            (least(stop, block_start + block_words) - span_start).alias("words"),
        )
    )


@stores_result
def mix(
    sizes: DataFrame,
    targets: DataFrame,
    block_words: int = BLOCK_WORDS,
    seed: int = SEED,
) -> DataFrame:
    """Return the spans from `build_shuffled_blocks` with their `slot`. Order by `slot` and `offset` to read the mix.

    Each source contributes its target, rounded to whole words. The result is deterministic for the same
    documents and seed, regardless of partitioning.
    """
    blocks = build_shuffled_blocks(sizes, targets, block_words, seed)
    return _join_on_source(blocks, build_source_schedule(targets, block_words), "block")


def count_sampled_words(
    sizes: DataFrame, targets: DataFrame, spans: DataFrame
) -> DataFrame:
    """Return each input row's `doc_id`, `size` and sampled word count (`taken`), with its source's size and target."""
    sampled_counts = spans.groupBy("row").agg(F.sum("words").alias("taken"))
    return _join_on_source(sizes.join(sampled_counts, "row", "left"), targets).select(
        "key.doc_id",
        "size",
        "source_size",
        "target",
        zeroifnull("taken").alias("taken"),
        "source",
    )


def select_mixed_documents(documents: DataFrame, spans: DataFrame) -> DataFrame:
    """Return a mix as whole documents, once per epoch. A source's last document is kept if at least half is sampled."""
    sampled = spans.groupBy("row", "key", "size", "epoch").agg(
        F.sum("words").alias("words")
    )
    copy_counts = (
        sampled.filter(2 * col("words") >= col("size"))
        .groupBy("key")
        .agg(count("*").alias("copies"))
    )
    return replicate_documents(documents, document_key("source"), copy_counts)


def _rounded_target() -> Column:
    return F.round("target").cast("bigint")


def _div(dividend: Column, divisor: Column | int) -> Column:
    return call_function("div", dividend, lit(divisor))


def _join_on_source(facts: DataFrame, lookup: DataFrame, *extra_keys: str) -> DataFrame:
    """Inner join on `source` and any `extra_keys`, with null-safe equality for `source`."""
    join_key = struct("source")
    keyed_lookup = lookup.withColumn("_source", join_key).drop("source")
    return join_lookup(
        facts.withColumn("_source", join_key), keyed_lookup, ["_source", *extra_keys]
    ).drop("_source")
