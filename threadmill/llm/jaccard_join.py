"""Exact Jaccard similarity self-join on word shingles using vertical partitioning.

Based on Rong et al., "Fast and Scalable Distributed Set Similarity Joins for Big Data Analytics" (2017).
Shingles are ordered globally, rarest first, and range-partitioned into equally sized fragments. Each
document's set is split into one segment per fragment. The overlap of two documents is counted per
fragment and summed per pair, and only that sum determines whether they match.

Candidate pairs are selected by the prefix and positional filters of Xiao et al., "Efficient Similarity Joins for
Near Duplicate Detection" (2008), and the bitmap filter of Sandes et al., "Bitmap Filter: Speeding up Exact Set
Similarity Joins with Bitwise Operations" (2017). None produces false negatives. Identical sets share one node.

A document's set consists of its distinct `width`-word shingles, or its whole word sequence if that is shorter.
Text that is null or has no words yields the empty set and matches nothing. Every row is treated as a document,
even if its id is null or duplicated.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_sort,
    bit_count,
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    isnull,
    least,
    lit,
    max_by,
    min_by,
    percentile_approx,
    pmod,
    posexplode,
    sequence,
    struct,
    xxhash64,
)

from threadmill.llm.documents import (
    KEY_TYPE,
    document_key,
    lengths_to_offsets,
    replicate_documents,
)
from threadmill.llm.ngram_counts import Block, Corpus, Occurrences
from threadmill.operators.graphs import connected_components
from threadmill.operators.joins import join_lookup
from threadmill.operators.ranking import first_per_group
from threadmill.operators.statistics import total
from threadmill.sources.workspace import materialize, stores_result

WIDTH = 5
THRESHOLD = 0.8
FRAGMENTS = 8
ENTRIES_PER_TILE = 4_096
ENTRIES_PER_TASK = 100_000

# A shingle's rank in the global order is its frequency bucket, followed by this many bits of its hash.
_HASH_BITS = 56
_LAST_RANK = 2**63 - 1
_BITMAP_WORDS = tuple(f"bits_{word}" for word in range(8))
_SKETCH_FIELDS = ("private", *_BITMAP_WORDS)
_SKETCH_TYPE = f"struct<{', '.join(f'{name}: bigint' for name in _SKETCH_FIELDS)}>"


@stores_result
def similar_components(
    documents: DataFrame,
    width: int = WIDTH,
    threshold: float = THRESHOLD,
    fragments: int = FRAGMENTS,
) -> DataFrame:
    """Cluster documents into connected components of pairs with a similarity of at least `threshold`.

    Returns one row per input row: `doc_id`, `n_shingles`, and `component_id`, the lowest id in its component (null
    if all ids are null). `key` identifies the row, and `leader` is the key of the component's first document.
    A component of any size costs about one comparison per member rather than one per pair.
    """
    profiles = _profiles(documents, width, threshold)
    join = _SimilarityJoin.prepare(profiles, threshold, fragments)
    labelled = _with_component(join.nodes, join.components())
    min_leader = min_by("leader", struct(isnull("leader.doc_id"), "leader")).alias(
        "leader"
    )
    leaders = join_lookup(
        labelled.drop("leader"),
        labelled.groupBy("component").agg(min_leader),
        "component",
    )
    leader = coalesce("leader", "key")
    return join_lookup(
        profiles, leaders.select("fingerprint", "leader"), "fingerprint", "left"
    ).select(
        "key.doc_id",
        "n_shingles",
        leader["doc_id"].alias("component_id"),
        "key",
        leader.alias("leader"),
    )


def drop_near_duplicates(
    documents: DataFrame, width: int = WIDTH, threshold: float = THRESHOLD
) -> DataFrame:
    """Deduplicate similar documents, keeping the row with the lowest id (nulls last) in each component."""
    leaders = (
        similar_components(documents, width, threshold)
        .select(col("leader").alias("key"))
        .distinct()
    )
    return replicate_documents(
        documents, document_key(), leaders.withColumn("copies", lit(1))
    )


def find_similar_pairs(
    documents: DataFrame,
    width: int = WIDTH,
    threshold: float = THRESHOLD,
    fragments: int = FRAGMENTS,
) -> tuple[DataFrame, DataFrame]:
    """Return all matching pairs of distinct shingle sets, and the mapping from documents to sets.

    A set is identified by `set_id`, the lowest id among its documents. The first table has `set_id`, `other_set_id`
    and `similarity`; the second has `doc_id` and `set_id`. The pair count is quadratic in the size of a
    near-duplicate cluster, so prefer `similar_components` when only the clusters are needed.
    """
    profiles = _profiles(documents, width, threshold)
    join = _SimilarityJoin.prepare(profiles, threshold, fragments)
    edges = join.links(
        join.meetings(join.postings, join.postings).filter(
            col("a.node") < col("b.node")
        )
    )
    for endpoint in ("src", "dst"):
        set_ids = join.nodes.select(
            col("node").alias(endpoint), col("leader.doc_id").alias(f"{endpoint}_id")
        )
        edges = join_lookup(edges, set_ids, endpoint)
    sorted_ids = array_sort(array("src_id", "dst_id"))
    members = join_lookup(profiles, join.nodes, "fingerprint", "left")
    return (
        edges.select(
            sorted_ids[0].alias("set_id"),
            sorted_ids[1].alias("other_set_id"),
            "similarity",
        ),
        members.select(
            "key.doc_id", coalesce("leader", "key")["doc_id"].alias("set_id")
        ),
    )


def _to_integer_ratio(threshold: float) -> tuple[int, int]:
    """Convert a threshold to a numerator and denominator, so pairs exactly at it are compared without rounding."""
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    return Fraction(threshold).limit_denominator(1_000_000).as_integer_ratio()


@stores_result
def _profiles(documents: DataFrame, width: int, threshold: float) -> DataFrame:
    """Compute each `row`'s `key`, `n_shingles`, set `fingerprint` and `sketch`, and `shared` shingle ranks.

    A shingle unique to one document sorts first and cannot contribute to an overlap, so it only counts
    towards the set size. `shared` is empty for sets with too many such shingles to reach the threshold.
    Counts may be approximate: an overestimate is the same in every document and only changes the shingle's rank.
    """
    numerator, denominator = _to_integer_ratio(threshold)

    def profile_block(block: Block, occurrences: list[Occurrences]) -> pa.Table:
        ((ngrams, counts, in_doc_counts, is_first),) = occurrences
        first_shingles = (
            lengths_to_offsets(block.lengths)[:-1]
            + np.minimum(width, block.lengths)
            - 1
        )
        in_set = is_first & (np.arange(len(ngrams)) >= block.per_word(first_shingles))
        is_shared = in_set & (counts > in_doc_counts)
        sizes = block.sum_per_document(in_set)
        is_shared &= block.per_word(
            denominator * block.sum_per_document(is_shared) >= numerator * sizes
        )
        n_shared = block.sum_per_document(is_shared)
        frequency_buckets = (2 * np.log2(counts[is_shared])).astype(np.int64)
        ranks = frequency_buckets << _HASH_BITS | ngrams[is_shared] >> (63 - _HASH_BITS)
        doc_indices = np.repeat(np.arange(len(sizes)), n_shared)
        ranks = ranks[np.lexsort((ranks, doc_indices))]
        return pa.table(
            {
                "row": block.first_row + np.arange(len(sizes)),
                "key": block.keys,
                "n_shingles": sizes,
                "checksum": block.sum_per_document(ngrams * in_set),
                "shared": pa.ListArray.from_arrays(lengths_to_offsets(n_shared), ranks),
                "sketch": _build_sketches(sizes - n_shared, doc_indices, ranks),
            }
        )

    corpus = Corpus.from_documents(documents)
    ddl = f"row bigint, key {KEY_TYPE}, n_shingles bigint, checksum bigint, shared array<bigint>, sketch {_SKETCH_TYPE}"
    profiles = corpus.with_counts(
        {width: corpus.join_own_repeats(width, exact=False)}, profile_block, ddl
    )
    fingerprint = struct("checksum", xxhash64("n_shingles", "shared").alias("digest"))
    return profiles.withColumn("fingerprint", fingerprint).drop("checksum")


@dataclass(frozen=True)
class _SimilarityJoin:
    """Join state: the distinct sets that may match (`nodes`), with their `sketches`, `segments` and prefix `postings`.

    Only sets that share a posting list with another set are compared, so only those have segments.
    """

    threshold: float
    fragments: int
    nodes: DataFrame
    sketches: DataFrame
    segments: DataFrame
    postings: DataFrame

    @classmethod
    def prepare(
        cls, profiles: DataFrame, threshold: float, fragments: int
    ) -> _SimilarityJoin:
        eligible = profiles.filter(F.size("shared") > 0)
        leader = min_by("key", struct(isnull("key.doc_id"), "key")).alias("leader")
        nodes = materialize(
            eligible.groupBy("fingerprint").agg(F.min("row").alias("node"), leader)
        )
        sets = eligible.select(
            col("row").alias("node"), "n_shingles", "shared", "sketch"
        )
        prefixes = materialize(
            _build_prefixes(sets, threshold).join(nodes.select("node"), "node")
        )
        sketches = prefixes.select("node", "sketch")
        postings = materialize(
            join_lookup(_build_postings(prefixes, threshold), sketches, "node").drop(
                "node"
            )
        )
        indexed_nodes = postings.groupBy("entry.node").agg(
            F.max("entries").alias("longest_list")
        )
        candidates = materialize(
            join_lookup(sets.select("node", "shared"), indexed_nodes, "node")
        )
        return cls(
            threshold,
            fragments,
            nodes,
            sketches,
            materialize(_build_segments(candidates, fragments)),
            postings,
        )

    def meetings(self, left: DataFrame, right: DataFrame) -> DataFrame:
        """Return candidate pairs of entries `a` and `b` that share a posting list and pass the sketch filter.

        Long lists in `right` are salted into tiles and `left` is replicated to each tile, so no task gets a whole list.
        """
        all_tiles = explode(sequence(lit(0), col("tiles") - 1))
        hashed_tile = pmod(xxhash64("entry.node"), "tiles")
        replicated, salted = (
            postings.select("shingle", tile, "entry", "sketch").toDF(
                "shingle", "tile", side, f"{side}_sketch"
            )
            for side, postings, tile in (
                ("a", left, all_tiles),
                ("b", right, hashed_tile),
            )
        )
        return (
            replicated.join(salted, ["shingle", "tile"])
            .filter(_passes_sketch_filter(self.threshold))
            .select("a", "b")
        )

    def hub_meetings(self) -> DataFrame:
        """Pair each entry `a` with the hub `b` of its posting list, keeping pairs that pass the sketch filter."""
        entries = self.postings.select("hub.node", "entry", "hub", "sketch").toDF(
            "node", "a", "b", "a_sketch"
        )
        non_hub_entries = entries.filter(col("a.node") != col("b.node"))
        with_hubs = join_lookup(
            non_hub_entries, self.sketches.toDF("node", "b_sketch"), "node"
        )
        return with_hubs.filter(_passes_sketch_filter(self.threshold)).select("a", "b")

    def links(self, candidates: DataFrame) -> DataFrame:
        """Verify candidate pairs `a` and `b`, returning `src`, `dst` and `similarity` for those that match."""
        numerator, denominator = _to_integer_ratio(self.threshold)
        pairs = candidates.select(
            greatest("a.node", "b.node").alias("src"),
            least("a.node", "b.node").alias("dst"),
            (col("a.size") + col("b.size")).alias("sizes"),
        )
        segments = self.segments.select("node", "fragment", "ranks")
        # Both joins use node and fragment as the join key, so they reuse one shuffle of the segments.
        partial_overlaps = (
            pairs.distinct()
            .withColumn("fragment", explode(sequence(lit(0), lit(self.fragments - 1))))
            .join(segments.toDF("src", "fragment", "ours"), ["src", "fragment"])
            .join(segments.toDF("dst", "fragment", "theirs"), ["dst", "fragment"])
            .withColumn("overlap", F.size(array_intersect("ours", "theirs")))
        )
        overlap = col("overlap")
        union = col("sizes") - col("overlap")
        return (
            partial_overlaps.groupBy("src", "dst", "sizes")
            .agg(F.sum("overlap").alias("overlap"))
            .filter(denominator * overlap >= numerator * union)
            .select("src", "dst", (overlap / union).alias("similarity"))
        )

    def components(self) -> DataFrame:
        """Return the `component` of each matched `node`, skipping comparisons between already connected nodes.

        The first pass compares each entry with its posting list's hub, which finds most components. The second compares
        entries outside their list's largest component with all entries of other components, so no edge between
        components is missed. The first pass resolves all two-entry lists, so the second only needs the longer ones.
        """
        hub_components = connected_components(self.links(self.hub_meetings()))

        remaining = replace(
            self,
            postings=self.postings.filter(col("entries") > 2),
            segments=self.segments.filter(col("longest_list") > 2),
        )
        entry = struct("node", "size", "max_partner", "component").alias("entry")
        labelled = _with_component(
            remaining.postings.select("shingle", "tiles", "sketch", "entry.*"),
            hub_components,
        )
        postings = materialize(labelled.select("shingle", "tiles", "sketch", entry))
        sizes = postings.groupBy("shingle", "entry.component").count()
        largest = sizes.groupBy("shingle").agg(
            max_by("component", struct("count", "component")).alias("largest")
        )
        probes = join_lookup(postings, largest, "shingle").filter(
            col("entry.component") != col("largest")
        )
        cross_edges = remaining.links(
            remaining.meetings(probes, postings).filter(
                col("a.component") != col("b.component")
            )
        )
        return connected_components(
            cross_edges.select("src", "dst").union(hub_components)
        )


def _with_component(nodes: DataFrame, components: DataFrame) -> DataFrame:
    return join_lookup(nodes, components, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )


def _passes_sketch_filter(threshold: float) -> Column:
    """Check whether entries `a` and `b` can reach the threshold, given their sizes and sketches.

    The symmetric difference of two sets includes all their private shingles, plus at least one per differing
    bitmap bit. This prunes large groups of similar but below-threshold texts before the per-fragment joins.
    """
    numerator, denominator = _to_integer_ratio(threshold)
    a, b = col("a_sketch"), col("b_sketch")
    hamming_distance = sum(
        bit_count(a[word].bitwiseXOR(b[word])) for word in _BITMAP_WORDS
    )
    min_difference = a["private"] + b["private"] + hamming_distance
    total_size = col("a.size") + col("b.size")
    sizes_compatible = (col("a.size") <= col("b.max_partner")) & (
        col("b.size") <= col("a.max_partner")
    )
    return sizes_compatible & (
        (denominator + numerator) * min_difference
        <= (denominator - numerator) * total_size
    )


def _build_sketches(
    n_private: np.ndarray, doc_indices: np.ndarray, ranks: np.ndarray
) -> pa.StructArray:
    """Build each set's sketch: its `private` (unshared) shingle count and an XOR bitmap of its shared shingles."""
    bitmaps = np.zeros((len(_BITMAP_WORDS), len(n_private)), np.int64)
    np.bitwise_xor.at(
        bitmaps, ((ranks >> 6) % len(_BITMAP_WORDS), doc_indices), 1 << (ranks & 63)
    )
    return pa.StructArray.from_arrays([n_private, *bitmaps], _SKETCH_FIELDS)


def _build_segments(sets: DataFrame, fragments: int) -> DataFrame:
    """Split each `node`'s `ranks` by `fragment`, using quantile boundaries to balance fragment sizes."""
    probabilities = [i / fragments for i in range(fragments)]
    shingles = sets.select(explode("shared").alias("shingle"))
    (quantiles,) = shingles.agg(
        percentile_approx("shingle", probabilities, 100)
    ).first()
    boundaries = [0, *(quantiles or [])[1:], _LAST_RANK]

    def filter_ranks(low: int, high: int) -> Column:
        return F.filter("shared", lambda rank: (rank >= low) & (rank < high))

    segments = posexplode(
        array(*(filter_ranks(low, high) for low, high in pairwise(boundaries)))
    )
    return sets.select(
        "node", "longest_list", segments.alias("fragment", "ranks")
    ).filter(F.size("ranks") > 0)


def _build_prefixes(sets: DataFrame, threshold: float) -> DataFrame:
    """Truncate each set to a `prefix` of its rarest shared shingles. Any matching set contains at least one of them."""
    numerator, denominator = _to_integer_ratio(threshold)
    size = col("n_shingles")
    n_shared = F.size("shared")
    min_overlap = ceil(numerator * size / denominator)
    prefix = F.slice("shared", 1, (n_shared - min_overlap + 1).cast("int")).alias(
        "prefix"
    )
    return sets.select(
        "node",
        size.alias("size"),
        n_shared.cast("bigint").alias("n_shared"),
        prefix,
        "sketch",
    )


def _build_postings(prefixes: DataFrame, threshold: float) -> DataFrame:
    """Build posting lists with an `entry` per `shingle` in each `node`'s prefix. Matching sets always share a list.

    If a shingle is the first that two sets share, their overlap is at most the length of either suffix from there,
    which bounds the size of a matching set by `max_partner`. A list's `hub` is the entry with the highest ratio of
    `max_partner` to `size`, `entries` is the list's length, and `tiles` is its number of salt buckets.
    """
    numerator, denominator = _to_integer_ratio(threshold)
    # Stored prefixes are compact, so repartition them: a task reading a whole file split would sort millions of rows.
    (n_entries,) = (
        prefixes.select(F.size("prefix").alias("entries")).agg(total("entries")).first()
    )
    repartitioned = prefixes.repartition(
        max(math.ceil(n_entries / ENTRIES_PER_TASK), 1), "node"
    )
    shingles = repartitioned.select(
        "node", "size", "n_shared", posexplode("prefix").alias("place", "shingle")
    )
    max_partner = floor(
        (col("n_shared") - col("place")) * (denominator + numerator) / numerator
    ) - col("size")
    entries = shingles.select(
        "shingle",
        struct("node", "size", max_partner.alias("max_partner")).alias("entry"),
    )
    size_ratio = col("entry.max_partner") / col("entry.size")
    list_stats = entries.groupBy("shingle").agg(
        count("*").alias("entries"),
        bit_xor(xxhash64("entry.node")).alias("members"),
        F.min("entry.size").alias("smallest"),
        max_by("entry", struct(size_ratio, -col("entry.node"))).alias("hub"),
    )
    # Deduplicate lists with identical members: only the earliest can hold the first shingle that two members share.
    distinct_lists = first_per_group(
        list_stats.filter(col("entries") > 1),
        ["entries", "members", "smallest"],
        ["shingle"],
    )
    eligible = join_lookup(entries, distinct_lists, "shingle").filter(
        col("entry.max_partner") >= col("smallest")
    )
    tiles = ceil(col("entries") / ENTRIES_PER_TILE).alias("tiles")
    return eligible.select("entry.node", "shingle", "entries", tiles, "entry", "hub")
