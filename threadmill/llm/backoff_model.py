"""Stupid Backoff language model, based on Brants et al., "Large Language Models in Machine Translation" (2007).

A word's score is its n-gram count divided by the count of the n-gram's context. If the n-gram is unseen,
the score is `backoff` times the score at the next lower order. Unigram counts are divided by the corpus
word count, and an out-of-vocabulary word backs off once more, to a count of one. Counts come from one table
per order, which is joined to the documents' n-grams; no part of the model is broadcast or collected.

Both scorers return one row per input row, including rows with null or duplicate ids:

- `doc_id` and `n_words`;
- `log_score`, the sum of the natural logs of the word scores, or 0 for an empty document;
- `perplexity`, exp(-log_score / n_words), or null for an empty document;
- `matched`, the counts of words whose longest matching n-gram has length 0, 1, ... `order`.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import exp, try_divide

from threadmill.llm.ngram_counts import Block, Corpus, CountTable, Occurrences
from threadmill.sources.workspace import stores_result

ORDER = 3
BACKOFF = 0.4


@dataclass(frozen=True)
class BackoffModel:
    """N-gram count tables from a trusted reference corpus, starting with unigrams, used to score other documents."""

    tables: Sequence[CountTable]
    documents: int
    words: int

    @classmethod
    def fit(cls, documents: DataFrame, order: int = ORDER) -> BackoffModel:
        corpus = Corpus.from_documents(documents)
        return cls(
            [corpus.count(n).stored() for n in range(1, order + 1)],
            corpus.documents,
            corpus.words,
        )

    def score(self, documents: DataFrame, backoff: float = BACKOFF) -> DataFrame:
        corpus = Corpus.from_documents(documents)
        joined_counts = {table.order: corpus.join(table) for table in self.tables}
        return _score_documents(corpus, joined_counts, self, backoff, leave_out=False)


@stores_result
def score_against_others(
    documents: DataFrame, order: int = ORDER, backoff: float = BACKOFF
) -> DataFrame:
    """Score each document with a leave-one-out model, so that its own n-grams do not inflate its score.

    The document's counts are subtracted from the corpus counts. Singleton n-grams then always have a count of zero,
    so the tables can omit them. Duplicate rows count as separate documents, and empty input returns no rows.
    """
    corpus = Corpus.from_documents(documents)
    # The highest-order n-grams need the most disk space, so process them before anything else is materialized.
    joined_counts = {n: corpus.join_own_repeats(n) for n in range(order, 0, -1)}
    return _score_documents(corpus, joined_counts, corpus, backoff, leave_out=True)


def _score_documents(
    corpus: Corpus,
    joined_counts: Mapping[int, DataFrame],
    reference: BackoffModel | Corpus,
    backoff: float,
    leave_out: bool,
) -> DataFrame:
    n_documents = reference.documents
    n_words = reference.words

    def score_block(block: Block, occurrences_by_order: list[Occurrences]) -> pa.Table:
        if not leave_out:
            return _sum_scores(
                block,
                [ngrams.count for ngrams in occurrences_by_order],
                n_documents,
                n_words,
                backoff,
            )
        leave_one_out_counts = [
            np.maximum(ngrams.count - ngrams.own, 0) for ngrams in occurrences_by_order
        ]
        return _sum_scores(
            block,
            leave_one_out_counts,
            n_documents - 1,
            block.per_word(n_words - block.lengths),
            backoff,
        )

    output_schema = (
        "doc_id bigint, n_words bigint, log_score double, matched array<bigint>"
    )
    perplexity = exp(-try_divide("log_score", "n_words")).alias("perplexity")
    scored_df = corpus.with_counts(joined_counts, score_block, output_schema)
    return scored_df.select("doc_id", "n_words", "log_score", perplexity, "matched")


def _sum_scores(
    block: Block,
    counts: list[np.ndarray],
    documents: int,
    n_words: int | np.ndarray,
    backoff: float,
) -> pa.Table:
    """Sum log scores per document. `counts` holds, for each order, the count of the n-gram ending at each word."""
    context_counts = np.maximum(n_words, 1)
    scores = np.ones(len(block.words)) / context_counts
    longest_match = np.zeros(len(block.words), np.int8)
    for order, ngram_counts in enumerate(counts, 1):
        is_known = ngram_counts > 0
        scores = ngram_counts / context_counts + backoff * scores * ~is_known
        longest_match = np.maximum(longest_match, is_known * np.int8(order))
        # At the next order, the context is the n-gram ending at the previous word, or the start of the document.
        context_counts = np.roll(np.maximum(ngram_counts, 1), 1)
        context_counts[block.starts] = max(documents, 1)
    match_counts = np.column_stack(
        [
            block.sum_per_document(longest_match == order)
            for order in range(len(counts) + 1)
        ]
    )
    return pa.table(
        {
            "doc_id": block.keys.field("doc_id"),
            "n_words": block.lengths,
            "log_score": block.sum_per_document(np.log(scores)),
            "matched": match_counts.tolist(),
        }
    )
