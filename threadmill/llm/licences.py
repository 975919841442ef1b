"""Detect licence names and notices in text, including reworded or filled-in notices.

The tokenized templates are compiled into one suffix automaton, whose size depends only on the templates. Each text
is scanned once, in linear time and without a shuffle. Long matches are then chained into spans that cover a template.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from threadmill.llm.documents import split_alphanumeric_words, text_bytes
from threadmill.llm.licence_templates import TEMPLATES, Template
from threadmill.llm.suffix_automaton import Chain, SuffixAutomaton, chain_matches

MIN_MATCH = 4
MAX_GAP = 16
MIN_COVERAGE = 0.7

_SCAN_RESULT_SCHEMA = """n_words bigint, spans array<struct<
    template: int, label: string, first_word: bigint, last_word: bigint, coverage: double>>"""


def scan_licences(
    documents: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_match: int = MIN_MATCH,
    max_gap: int = MAX_GAP,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Return `doc_id`, `n_words` and the licence `spans` in text order for every input row, regardless of its id.

    Words are runs of letters, digits and non-ASCII characters, ASCII-lowercased and indexed from 0. Each span holds
    its `template` index and `label`, its `first_word` and `last_word`, and its `coverage`, the fraction of the
    template matched. A match must have at least `min_match` words, or the whole template if that is shorter.

    Full matches are always reported, even when nested. A partial match must reach `min_coverage` and is dropped if
    it overlaps a span that covers more words. Null or empty text has no words and no spans.
    """
    template_words = [
        split_alphanumeric_words(template.text.encode()) for template in templates
    ]
    labels = [template.label for template in templates]
    lengths = list(map(len, template_words))
    automaton = SuffixAutomaton(template_words, min_match)
    arrow_type = to_arrow_type(StructType.fromDDL(_SCAN_RESULT_SCHEMA))

    def coverage(chain: Chain) -> float:
        return chain.covered / lengths[chain.template]

    def scan_text(text: bytes) -> tuple[int, list[tuple]]:
        tokens = split_alphanumeric_words(text)
        chains = chain_matches(automaton.matches(tokens), max_gap)
        candidates = [chain for chain in chains if coverage(chain) >= min_coverage]
        covered_mask, spans = bytearray(len(tokens)), []
        for chain in sorted(
            candidates, key=lambda chain: (-chain.covered, -coverage(chain), chain)
        ):
            if coverage(chain) == 1 or 1 not in covered_mask[chain.start : chain.stop]:
                covered_mask[chain.start : chain.stop] = b"\1" * (
                    chain.stop - chain.start
                )
                spans.append(
                    (
                        chain.template,
                        labels[chain.template],
                        chain.start,
                        chain.stop - 1,
                        coverage(chain),
                    )
                )
        return len(tokens), sorted(spans, key=lambda span: (span[2], span[0]))

    @arrow_udf(_SCAN_RESULT_SCHEMA)
    def scan_batch(texts: pa.Array) -> pa.Array:
        return pa.array([scan_text(text.as_py()) for text in texts], arrow_type)

    scanned = documents.select(
        col("doc_id").cast("bigint"), scan_batch(text_bytes()).alias("findings")
    )
    return scanned.select("doc_id", "findings.*")
