"""Tests for tokenizer parity and for sequence packing validity, efficiency and round trips."""

import os
import random
from collections import Counter
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.helpers import create_df
from tests.llm.corpus import EDGE_CASE_ROWS, documents, random_text
from threadmill.llm.bin_evolution import Island
from threadmill.llm.packing import EvolutionConfig, assemble_sequences, pack_pieces
from threadmill.llm.tokenizing import build_text_encoder, tokenize_into_pieces


def vocabulary(filename="word_bpe_49k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer(name):
    rng = random.Random(10)
    tokenizer = Tokenizer.from_file(vocabulary(name))
    encode = build_text_encoder(Path(vocabulary(name)).read_text("utf-8"))
    parts = [
        *map(chr, range(0x180)),
        *" " * 120,
        *".,;:!?" * 10,
        *["the", "'s", "'LL", "ΟΔΟΣ", "é", "́"] * 9,
    ]
    parts += [
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        " ",
        "　",
        "漢字",
        "\U0001f600",
        "x" * 200,
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(5_000)]
    for text, ids in zip(texts, encode(pa.array(texts)).to_pylist(), strict=True):
        assert (
            np.frombuffer(ids, "<u4").tolist()
            == tokenizer.encode(text, add_special_tokens=False).ids
        )


def make_exact_fit_triplets(rng, num_bins):
    """Return lengths that exactly fill bins of 1,000 in triplets, an optimum that best-fit decreasing misses."""
    first = rng.integers(380, 490, num_bins)
    second = rng.integers(250, 256, num_bins)
    return np.sort(np.concatenate([first, second, 1_000 - first - second]))[::-1]


def test_mutation_and_crossover_produce_valid_packings():
    rng = np.random.default_rng(0)
    island = Island(np.sort(rng.integers(1, 100, 200))[::-1], 100, rng)
    parents = [
        island.best_fit(np.zeros(200, np.int32), rng.permutation(200)) for _ in range(2)
    ]
    for _ in range(100):
        parents = [island.mutate(parents[1]), island.cross(*parents)]
        assert all(
            0 < load <= 100
            for packing in parents
            for load in np.bincount(packing, island.lengths)
        )


def test_evolution_beats_best_fit_decreasing(spark, as_if_large):
    rng = np.random.default_rng(1)
    lengths = make_exact_fit_triplets(rng, 60)
    greedy_bin_count = (
        Island(lengths, 1_000, rng)
        .best_fit(np.zeros(180, np.int32), np.arange(180))
        .max()
        + 1
    )
    pieces = create_df(
        spark,
        "length int, row string, offset string",
        [(int(length), "x", "y") for length in lengths],
    )
    packed_df = pack_pieces(pieces, 1_000, EvolutionConfig(generations=300))
    bin_loads = [
        row[1] for row in packed_df.groupBy("sequence_id").sum("length").collect()
    ]
    assert packed_df.columns == ["length", "row", "offset", "sequence_id"]
    assert (
        sum(bin_loads) == 60_000
        and max(bin_loads) <= 1_000
        and len(bin_loads) < greedy_bin_count
    )


def test_packed_sequences_preserve_document_tokens(spark):
    rng = random.Random(11)
    tokenizer = Tokenizer.from_file(vocabulary())
    texts = [random_text(rng, rng.randrange(20)) for _ in range(300)] + [
        random_text(rng, 5_000),
        "a " * 63,
        "a " * 64,
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    expected = Counter()
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected.update(
            (doc_id, i, 64 * i, tokens) for i, tokens in enumerate(batched(ids, 64))
        )

    packed_df = pack_pieces(
        tokenize_into_pieces(documents(spark, rows), vocabulary(), 64, 1),
        64,
        EvolutionConfig(pool_pieces=120),
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed_df).collect()
    }
    actual = Counter(
        (
            row.doc_id,
            row.piece,
            row.start,
            tuple(sequences[row.sequence_id][row.offset : row.offset + row.length]),
        )
        for row in packed_df.collect()
    )
    lengths = list(map(len, sequences.values()))
    assert actual == expected
    assert max(lengths) <= 64 and len(lengths) <= 1.03 * sum(lengths) / 64


@pytest.mark.parametrize("pool_pieces", [100, 12], ids=["one merge", "two merges"])
def test_merges_underfilled_sequences_across_pools(spark, pool_pieces):
    pieces = create_df(
        spark, "number int, length int", [(number, 10) for number in range(600)]
    )
    packed_rows = pack_pieces(
        pieces, 100, EvolutionConfig(pool_pieces=pool_pieces)
    ).collect()
    assert sorted(row.number for row in packed_rows) == list(range(600))
    assert len({row.sequence_id for row in packed_rows}) == 60
    assert (
        len(
            {
                (row.sequence_id, row.offset)
                for row in packed_rows
                if row.offset in range(0, 100, 10)
            }
        )
        == 600
    )


def test_raises_on_invalid_piece_lengths(spark):
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(create_df(spark, "length int", [(0,), (5,), (11,), (None,)]), 10)


def test_empty_table(spark):
    assert (
        pack_pieces(
            tokenize_into_pieces(documents(spark, []), vocabulary(), 64, 1), 64
        ).collect()
        == []
    )
