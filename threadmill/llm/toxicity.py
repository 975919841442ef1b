"""Toxicity scoring with a k-nearest-neighbours classifier over labelled examples.

Texts are compared by the exact cosine similarity of their TF-IDF vectors. Hundreds of ordinary words would dilute
a few offensive ones, so feature selection keeps only the discriminative terms, as in Yang and
Pedersen, "A Comparative Study on Feature Selection in Text Categorization" (1997). Terms are words and
word prefixes, which match inflected forms not seen in training. Rare terms are down-weighted rather than
dropped, so that insults in a language with few labels are still detected.

The model is fitted on at most `max_examples` labelled texts and has at most `max_terms` terms. Document
frequencies are counted over all documents. Scoring reads each full text once and needs no shuffle.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count_if,
    desc,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from threadmill.llm.block_max import BlockMaxIndex
from threadmill.llm.documents import split_alphanumeric_words, text_bytes
from threadmill.operators.statistics import total
from threadmill.sources.workspace import materialize_with_metrics, scratch_space

MAX_EXAMPLES = 20_000
MAX_TERMS = 5_000
NEIGHBOURS = 15
THRESHOLD = 0.5

# The index is broadcast; at 12 bytes per posting, this caps it at about 100 MB.
MAX_POSTINGS = 8_000_000

_STEM_BYTES = (5, 7)
_FOLDS = 5
# A term is discriminative if its rate in one class is at least this many times its rate in the other.
_MIN_RATE_RATIO = 4
# Candidate pseudo-counts for smoothing a term's toxic rate towards the base rate. Cross-validation selects one.
_PRIOR_SIZES = (2, 8, 32)

_PREDICTION_SCHEMA = "score double, evidence array<struct<example_id: bigint, similarity: double, toxic: boolean>>"


@dataclass(frozen=True)
class Examples:
    """Labelled texts as a sparse COO matrix: term `terms[i]` occurs `counts[i]` times in text `rows[i]`."""

    ids: np.ndarray
    toxic: np.ndarray
    rows: np.ndarray
    terms: np.ndarray
    counts: np.ndarray

    def term_weights(
        self, example_mask: np.ndarray, n_terms: int, prior_size: float
    ) -> np.ndarray:
        """Return the squared deviation of each term's toxic rate from the base rate, within `example_mask`.

        Rates are shrunk towards the base rate, so that noisy terms do not outweigh well-supported ones in a long text.
        """
        masks = (example_mask & self.toxic, example_mask)
        toxic_freq, total_freq = (
            np.bincount(self.terms[mask[self.rows]], minlength=n_terms)
            for mask in masks
        )
        return (
            (toxic_freq - total_freq * _compute_base_rate(self.toxic[example_mask]))
            / (total_freq + prior_size)
        ) ** 2

    def index(self, example_mask: np.ndarray, idf: np.ndarray) -> BlockMaxIndex:
        entry_mask = example_mask[self.rows] & (idf[self.terms] > 0)
        rows = self.rows[entry_mask]
        terms = self.terms[entry_mask]
        weights = _compute_tfidf(self.counts[entry_mask], idf[terms])
        return BlockMaxIndex.build(
            rows,
            terms,
            weights / np.sqrt(np.bincount(rows, weights**2))[rows],
            len(idf),
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A k-NN toxicity classifier. `idf` is scaled by the term weights; `calibration` is a slope and an intercept."""

    vocabulary: Mapping[bytes, int]
    idf: np.ndarray
    examples: Examples
    calibration: np.ndarray
    neighbours: int

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        max_examples: int = MAX_EXAMPLES,
        max_terms: int = MAX_TERMS,
        neighbours: int = NEIGHBOURS,
    ) -> ToxicityModel:
        """Fit the model on `labels`, which has the columns `doc_id` and `toxic` (0 or 1).

        Labels that are null or match no document are ignored. Identical texts are deduplicated into one example,
        which is toxic if any copy is. If either class is missing, no terms are selected and all texts score the same.
        """
        with scratch_space(documents.sparkSession):
            texts, metrics = materialize_with_metrics(
                _sample_labelled_texts(documents, labels, max_examples),
                all=F.count("*"),
                toxic=count_if("toxic"),
            )
            vocabulary = _select_candidate_terms(
                texts, metrics["toxic"], metrics["all"] - metrics["toxic"], max_terms
            )
            examples = _collect_examples(texts, vocabulary)
        idf = _compute_idf(documents, vocabulary)
        prior_size, calibration = _cross_validate(examples, idf, neighbours)
        weights = examples.term_weights(
            np.ones(len(examples.ids), bool), len(idf), prior_size
        )
        return cls(vocabulary, idf * weights, examples, calibration, neighbours)

    def score(self, documents: DataFrame) -> DataFrame:
        """Return `doc_id`, `score` (the toxicity probability) and `evidence` (the nearest neighbours) for each row.

        The score depends only on the text. A text that is null, empty or has no discriminative terms has no
        neighbours and gets the calibrated base rate. Ties in similarity are broken by example id.
        """
        prediction = self._verdict(documents.sparkSession).alias("verdict")
        return documents.select(col("doc_id").cast("bigint"), prediction).select(
            "doc_id", "verdict.*"
        )

    def drop_toxic(
        self, documents: DataFrame, threshold: float = THRESHOLD
    ) -> DataFrame:
        """Return the rows that score below `threshold`, unchanged."""
        return documents.where(
            self._verdict(documents.sparkSession)["score"] < threshold
        )

    def _verdict(self, spark: SparkSession) -> Column:
        index = self.examples.index(np.ones(len(self.examples.ids), bool), self.idf)
        active_vocabulary = {
            term: term_id
            for term, term_id in self.vocabulary.items()
            if self.idf[term_id]
        }
        model_state = (
            active_vocabulary,
            self.idf,
            tuple(index),
            self.examples.ids,
            self.examples.toxic,
        )
        broadcast_state = spark.sparkContext.broadcast(model_state)
        (slope, intercept), k, arrow_type = (
            self.calibration,
            self.neighbours,
            to_arrow_type(StructType.fromDDL(_PREDICTION_SCHEMA)),
        )

        @arrow_udf(_PREDICTION_SCHEMA)
        def predict_batch(texts: pa.Array) -> pa.Array:
            vocabulary, idf, index_fields, ids, toxic = broadcast_state.value
            index = BlockMaxIndex(*index_fields)
            base_rate = _compute_base_rate(toxic)
            predictions = []
            for text in texts:
                rows, similarities = _find_nearest_examples(
                    index, idf, *term_counts(text.as_py(), vocabulary), k
                )
                score = _sigmoid(
                    slope * _compute_vote_log_odds(toxic[rows], similarities, base_rate)
                    + intercept
                )
                predictions.append(
                    (
                        score,
                        list(
                            zip(
                                ids[rows].tolist(),
                                similarities.tolist(),
                                toxic[rows].tolist(),
                            )
                        ),
                    )
                )
            return pa.array(predictions, arrow_type)

        return predict_batch(text_bytes())


def extract_terms(text: bytes) -> Iterator[bytes]:
    """Tokenize a text into lower-cased words, plus prefixes of the longer words."""
    words = split_alphanumeric_words(
        text if text.isascii() else text.decode(errors="replace").lower().encode()
    )
    return chain(
        words,
        *(
            [word[:size] + b"-" for word in words if len(word) > size]
            for size in _STEM_BYTES
        ),
    )


def term_counts(
    text: bytes, vocabulary: Mapping[bytes, int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids of the vocabulary terms in a text, in ascending order, and their counts."""
    counts = Counter(filter(vocabulary.__contains__, extract_terms(text)))
    pairs = np.array(
        sorted((vocabulary[term], count) for term, count in counts.items()), np.int32
    ).reshape(-1, 2)
    return pairs[:, 0], pairs[:, 1]


def _sample_labelled_texts(
    documents: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample labelled ids deterministically by hash and deduplicate their texts. Only sampled texts are shuffled."""
    texts = documents.select(col("doc_id").cast("bigint"), text_bytes())
    valid_labels = labels.select(col("doc_id").cast("bigint"), "toxic").where(
        col("toxic").isin(0, 1)
    )
    matched_labels = (
        valid_labels.groupBy("doc_id")
        .agg((F.max("toxic") == 1).alias("toxic"))
        .join(texts, "doc_id", "left_semi")
    )
    sampled_labels = matched_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    labelled = texts.join(broadcast(sampled_labels), "doc_id")
    deduplicated_by_id = labelled.groupBy("doc_id", "toxic").agg(
        F.max("text").alias("text")
    )
    return deduplicated_by_id.groupBy("text").agg(
        F.min("doc_id").alias("doc_id"), F.max("toxic").alias("toxic")
    )


def _select_candidate_terms(
    texts: DataFrame, n_toxic: int, n_clean: int, max_terms: int
) -> dict[bytes, int]:
    """Map up to `max_terms` terms with the highest G statistic to ids. There is no minimum document frequency."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch.slice(start, 1_000)
            for batch in batches
            for start in range(0, len(batch), 1_000)
        ):
            for label in (False, True):
                texts_with_label = (
                    chunk["text"].filter(pc.equal(chunk["toxic"], label)).to_pylist()
                )
                counts = Counter(
                    chain.from_iterable(
                        set(extract_terms(text)) for text in texts_with_label
                    )
                )
                yield pa.record_batch(
                    {
                        "term": pa.array(counts.keys(), pa.binary()),
                        "toxic": np.full(len(counts), label),
                        "texts": pa.array(counts.values(), pa.int64()),
                    }
                )

    @arrow_udf("double")
    def score_terms(toxic_freq: pa.Array, clean_freq: pa.Array) -> pa.Array:
        return pa.array(
            _compute_g_statistic(
                toxic_freq.to_numpy(), clean_freq.to_numpy(), n_toxic, n_clean
            )
        )

    counts_by_term = texts.mapInArrow(
        count_terms, "term binary, toxic boolean, texts bigint"
    ).groupBy("term")
    class_freqs = (
        total(when(col("toxic") == label, col("texts"))) for label in (True, False)
    )
    ranked = (
        counts_by_term.agg(score_terms(*class_freqs).alias("evidence"))
        .orderBy(desc("evidence"), "term")
        .limit(max_terms)
    )
    terms = [bytes(row.term) for row in ranked.collect() if row.evidence > 0]
    return {term: term_id for term_id, term in enumerate(terms)}


def _collect_examples(texts: DataFrame, vocabulary: Mapping[bytes, int]) -> Examples:
    @arrow_udf("terms array<int>, counts array<int>")
    def vectorize(batch: pa.Array) -> pa.Array:
        vector_type = pa.struct(
            dict.fromkeys(["terms", "counts"], pa.list_(pa.int32()))
        )
        return pa.array(
            [term_counts(text.as_py(), vocabulary) for text in batch], vector_type
        )

    vectors = texts.select("doc_id", "toxic", vectorize("text").alias("vector")).select(
        "doc_id", "toxic", "vector.*"
    )
    vectors, metrics = materialize_with_metrics(
        vectors, postings=total(F.size("terms"))
    )
    if metrics["postings"] > MAX_POSTINGS:
        raise ValueError(
            f"An index of {metrics['postings']:,} postings is too large; lower max_examples or max_terms"
        )
    table = vectors.toArrow().sort_by("doc_id")
    return Examples(
        table["doc_id"].to_numpy(),
        table["toxic"].to_numpy(),
        pc.list_parent_indices(table["terms"]).to_numpy().astype(np.int32),
        pc.list_flatten(table["terms"]).to_numpy(),
        pc.list_flatten(table["counts"]).to_numpy(),
    )


def _compute_idf(documents: DataFrame, vocabulary: Mapping[bytes, int]) -> np.ndarray:
    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequencies = np.zeros(len(vocabulary), np.int64)
        for text in chain.from_iterable(batch["text"] for batch in batches):
            frequencies[term_counts(text.as_py(), vocabulary)[0]] += 1
        yield pa.record_batch(
            {
                "term": np.flatnonzero(frequencies),
                "documents": frequencies[frequencies > 0],
            }
        )

    partial_counts = documents.select(text_bytes()).mapInArrow(
        count_documents, "term bigint, documents bigint"
    )
    doc_freq_by_term = dict(partial_counts.groupBy("term").sum("documents").collect())
    frequencies = np.array(
        [doc_freq_by_term.get(term_id, 0) for term_id in range(len(vocabulary))]
    )
    return np.log((1 + documents.count()) / (1 + frequencies)) + 1


def _compute_g_statistic(
    toxic_freq: np.ndarray, clean_freq: np.ndarray, n_toxic: int, n_clean: int
) -> np.ndarray:
    """Return the G statistic of term presence against the label, or 0 if the rate ratio is below `_MIN_RATE_RATIO`."""

    def log_likelihood(successes: np.ndarray, trials: int) -> np.ndarray:
        return sum(
            count * np.log(np.maximum(count, 1) / max(trials, 1))
            for count in (successes, trials - successes)
        )

    per_class_loglik = log_likelihood(toxic_freq, n_toxic) + log_likelihood(
        clean_freq, n_clean
    )
    rates = np.sort([toxic_freq * n_clean, clean_freq * n_toxic], axis=0)
    return (
        2
        * (
            per_class_loglik
            - log_likelihood(toxic_freq + clean_freq, n_toxic + n_clean)
        )
        * (rates[1] >= _MIN_RATE_RATIO * rates[0])
    )


def _compute_tfidf(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    return (1 + np.log(counts)) * idf


def _find_nearest_examples(
    index: BlockMaxIndex, idf: np.ndarray, terms: np.ndarray, counts: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    has_weight = idf[terms] > 0
    if not has_weight.any():
        return index.rows[:0], index.weights[:0]
    weights = _compute_tfidf(counts[has_weight], idf[terms[has_weight]])
    return index.search(terms[has_weight], weights / np.linalg.norm(weights), k)


def _compute_base_rate(toxic: np.ndarray) -> float:
    """Return the fraction of toxic examples, smoothed so that a model with no examples favours keeping texts."""
    return (toxic.sum() + 1) / (len(toxic) + 3)


def _compute_vote_log_odds(
    toxic: np.ndarray, similarities: np.ndarray, base_rate: float
) -> float:
    """Return the log-odds of the k-NN vote, weighted by squared similarity. The base rate is a prior of weight 1."""
    weights = similarities**2
    return np.log(
        (weights[toxic].sum() + base_rate) / (weights[~toxic].sum() + 1 - base_rate)
    )


def _cross_validate(
    examples: Examples, idf: np.ndarray, k: int
) -> tuple[int, np.ndarray]:
    """Return the prior size that minimizes the log loss of the calibrated votes, along with its calibration."""
    results = []
    for prior_size in _PRIOR_SIZES:
        log_odds = _compute_out_of_fold_votes(examples, idf, prior_size, k)
        slope, intercept = calibration = _fit_sigmoid(log_odds, examples.toxic)
        loss = np.logaddexp(
            0, np.where(examples.toxic, -1, 1) * (slope * log_odds + intercept)
        ).sum()
        results.append((loss, prior_size, calibration))
    return min(results)[1:]


def _compute_out_of_fold_votes(
    examples: Examples, idf: np.ndarray, prior_size: float, k: int
) -> np.ndarray:
    """Return each example's vote log-odds as if it were unseen, using weights and an index from the other folds."""
    folds = np.arange(len(examples.ids)) % _FOLDS
    base_rate = _compute_base_rate(examples.toxic)
    row_offsets = np.searchsorted(examples.rows, np.arange(len(folds) + 1))
    log_odds = np.zeros(len(folds))
    for fold in range(_FOLDS):
        fold_idf = idf * examples.term_weights(folds != fold, len(idf), prior_size)
        index = examples.index(folds != fold, fold_idf)
        for row in np.flatnonzero(folds == fold):
            entries = slice(row_offsets[row], row_offsets[row + 1])
            rows, similarities = _find_nearest_examples(
                index, fold_idf, examples.terms[entries], examples.counts[entries], k
            )
            log_odds[row] = _compute_vote_log_odds(
                examples.toxic[rows], similarities, base_rate
            )
    return log_odds


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _fit_sigmoid(
    log_odds: np.ndarray, toxic: np.ndarray, iterations: int = 500
) -> np.ndarray:
    """Fit the slope and intercept for Platt scaling, lightly regularized towards 1 and 0 respectively.

    Updates use an upper bound on the Hessian, so every step reduces the loss.
    """
    features = np.column_stack([log_odds, np.ones(len(log_odds))])
    prior_mean = np.array([1.0, 0.0])
    inv_hessian_bound = np.linalg.inv(features.T @ features / 4 + np.eye(2))
    params = prior_mean
    for _ in range(iterations):
        params = params - inv_hessian_bound @ (
            features.T @ (_sigmoid(features @ params) - toxic) + params - prior_mean
        )
    return params
