"""Tokenize texts with a `tokenizers` vocabulary file and split the token ids into pieces of bounded length."""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length, make_valid_utf8
from tokenizers import Tokenizer

from threadmill.llm.documents import chunk_batches, lengths_to_offsets, text_or_empty

ID_BYTES = 4

Encoder = Callable[[pa.StringArray], pa.BinaryArray]

_CHUNK_BYTES = 16 << 20

# Preprocessing steps of a lowercasing, word-level tokenizer. None of them uses context across whitespace.
_WORD_LEVEL_STEPS = {
    "normalizer": {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {
                    "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
                },
                "behavior": "Removed",
                "invert": True,
            },
            {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "trim_offsets": True,
                "use_regex": False,
            },
        ],
    },
    "truncation": None,
    "padding": None,
}
_LATIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x100))))
_LATIN_PREFIX_PATTERN = (
    f"^(?P<letters>[{_LATIN_LETTERS}]+)(?P<rest>(?:[[:punct:]].*)?)$"
)


def build_text_encoder(tokenizer_json: str) -> Encoder:
    """Build an encoder from texts to token ids as little-endian 32-bit integers, without adding special tokens.

    With a word-level tokenizer, each distinct word is encoded only once, which is about ten times faster than encoding
    whole texts. Preprocessing only remaps a word's leading Latin letters one by one, so they are translated with a
    lookup table and passed directly to the model.
    """
    tokenizer = Tokenizer.from_str(tokenizer_json)
    config = json.loads(tokenizer_json)
    encode_full = _make_batch_encoder(
        lambda text: tokenizer.encode(text, add_special_tokens=False).ids
    )
    has_simple_added_tokens = all(
        re.fullmatch(r"<\S+>", token["content"]) and not token["single_word"]
        for token in config["added_tokens"]
    )
    if not has_simple_added_tokens or any(
        config[step] != expected for step, expected in _WORD_LEVEL_STEPS.items()
    ):
        return encode_full

    model = tokenizer.model
    pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
    char_map = {
        ord(letter): pre_tokenize(tokenizer.normalizer.normalize_str(letter))[0][0]
        for letter in _LATIN_LETTERS
    }
    encode_letters = _make_batch_encoder(
        lambda letters: [
            token.id for token in model.tokenize(letters.translate(char_map))
        ]
    )

    def encode_words(words: pa.StringArray) -> pa.BinaryArray:
        prefixes, suffixes = pc.extract_regex(words, _LATIN_PREFIX_PATTERN).flatten()
        prefix_ids = _encode_distinct_values(
            encode_letters, pc.ascii_lower(prefixes.fill_null(""))
        )
        return pc.binary_join_element_wise(
            prefix_ids,
            _encode_distinct_values(encode_full, pc.coalesce(suffixes, words)),
            b"",
        )

    def encode_texts(texts: pa.StringArray) -> pa.BinaryArray:
        words = pc.ascii_split_whitespace(texts)
        return pc.binary_join(
            pa.ListArray.from_arrays(
                words.offsets, _encode_distinct_values(encode_words, words.values)
            ),
            b"",
        )

    return encode_texts


def tokenize_into_pieces(
    documents: DataFrame, vocabulary_file: str, max_length: int, eos_token_id: int
) -> DataFrame:
    """Tokenize each row, append `eos_token_id` and split into pieces of `max_length`; only the last may be shorter.

    Each piece has its `doc_id`, a zero-based `piece` index, its `start` token offset in the document, its `length` and
    its token `ids` as little-endian 32-bit integers. A null or empty text yields only the EOS token. Document ids may
    be null or duplicated. The vocabulary file is read on the driver and broadcast to the executors.
    """
    tokenizer_broadcast = documents.sparkSession.sparkContext.broadcast(
        Path(vocabulary_file).read_text("utf-8")
    )

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = None
        for chunk in chunk_batches(batches, _CHUNK_BYTES):
            encode = encode or build_text_encoder(tokenizer_broadcast.value)
            token_ids = pc.binary_join_element_wise(
                encode(chunk["text"]), eos_token_id.to_bytes(ID_BYTES, "little"), b""
            )
            yield _split_into_pieces(chunk["doc_id"], token_ids, max_length * ID_BYTES)

    texts = documents.select(
        col("doc_id").cast("bigint"), make_valid_utf8(text_or_empty()).alias("text")
    )
    return texts.mapInArrow(tokenize, "doc_id bigint, piece int, ids binary").select(
        "doc_id",
        "piece",
        (col("piece").cast("bigint") * max_length).alias("start"),
        (length("ids") / ID_BYTES).cast("bigint").alias("length"),
        "ids",
    )


def _make_batch_encoder(encode: Callable[[str], list[int]]) -> Encoder:
    def encode_batch(texts: pa.StringArray) -> pa.BinaryArray:
        token_ids = (
            array("I", encode(text)).tobytes()
            for text in texts.to_numpy(zero_copy_only=False)
        )
        return pa.array(token_ids, pa.binary())

    return encode_batch


def _encode_distinct_values(encode: Encoder, values: pa.StringArray) -> pa.BinaryArray:
    dict_array = values.dictionary_encode()
    return encode(dict_array.dictionary).take(dict_array.indices)


def _split_into_pieces(
    doc_ids: pa.Array, token_ids: pa.BinaryArray, piece_bytes: int
) -> pa.RecordBatch:
    """Split each document's token ids into zero-copy pieces by adding offsets into the existing data buffer."""
    doc_offsets = lengths_to_offsets(pc.binary_length(token_ids).to_numpy())
    piece_counts = -(-np.diff(doc_offsets) // piece_bytes)
    doc_idx = np.repeat(np.arange(len(token_ids)), piece_counts)
    piece_idx = np.arange(len(doc_idx)) - lengths_to_offsets(piece_counts)[doc_idx]
    piece_offsets = np.append(
        doc_offsets[doc_idx] + piece_idx * piece_bytes, doc_offsets[-1]
    ).astype(np.int32)
    pieces = pa.Array.from_buffers(
        pa.binary(),
        len(doc_idx),
        [None, pa.py_buffer(piece_offsets), token_ids.buffers()[2]],
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "piece": piece_idx.astype(np.int32),
            "ids": pieces,
        }
    )
