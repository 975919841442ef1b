"""Test the corpus jobs and the pipeline on the sample datasets."""

import os
import re
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.helpers import assert_rows_equal, pairwise_auc, collect_sorted_rows, run_sql
from tests.llm.corpus import EDGE_CASE_ROWS, documents, lower_ascii
from tests.test_lost_executors import assert_survives_losses
from threadmill.llm import jobs, jobs_sql
from threadmill.llm.packing import assemble_sequences
from threadmill.sources.workspace import materialize


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (jobs.similar_documents, jobs_sql.SIMILAR_DOCUMENTS),
        (jobs.shared_line_report, jobs_sql.SHARED_LINE_REPORT),
        (jobs.largest_inner_products, jobs_sql.LARGEST_INNER_PRODUCTS),
    ],
    ids=["similar_documents", "shared_line_report", "largest_inner_products"],
)
def test_jobs_match_reference_sql(spark, sample_dir, job, statement):
    columns, expected = run_sql(sample_dir, statement)
    result_df = job(spark, sample_dir)
    assert result_df.columns == columns
    assert_rows_equal(result_df, expected)


def test_licence_report_counts_every_base_phrase(spark, sample_dir):
    phrases = {
        "cc by": "cc-by",
        "general public license": "gpl",
        "all rights reserved": "reserved",
    }
    expected = []
    for doc_id, text in run_sql(sample_dir, "SELECT doc_id, text FROM documents")[1]:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))
        ngrams = (
            (start, " ".join(words[start : start + n]))
            for n in (2, 3)
            for start in range(len(words) - n + 1)
        )
        matches = {start: phrases[ngram] for start, ngram in ngrams if ngram in phrases}
        offset_bounds = min(matches, default=None), max(matches, default=None)
        expected.append(
            (
                doc_id,
                len(words),
                len(matches),
                *offset_bounds,
                ",".join(sorted(set(matches.values()))),
            )
        )
    report_df = jobs.licence_report(spark, sample_dir)
    assert_rows_equal(report_df.drop("labels", "score"), expected)
    assert {"", "mit", "apache-2.0", "gpl", "cc-by,cc-by-nc"} <= {
        row.labels for row in report_df.collect()
    }


def test_nearest_embeddings_meet_recall_target(
    spark, large_sample_dir, record_property
):
    ids, vectors = map(
        np.array,
        zip(*run_sql(large_sample_dir, "SELECT vec_id, embedding FROM embeddings")[1]),
    )
    ground_truth = {}
    for query_index in np.flatnonzero(ids % 100 == 0):
        distances = np.linalg.norm(vectors - vectors[query_index], axis=1)
        for neighbour_index in np.lexsort((ids, distances, ids == ids[query_index]))[
            :10
        ]:
            ground_truth[ids[query_index], ids[neighbour_index]] = distances[
                neighbour_index
            ]
    actual = jobs.nearest_embeddings(spark, large_sample_dir).collect()
    hits = [row for row in actual if (row.query_id, row.vec_id) in ground_truth]
    record_property("recall", len(hits) / len(ground_truth))
    assert len(actual) == len(ground_truth) and len(hits) >= 0.9 * len(ground_truth)
    assert [row.score for row in hits] == pytest.approx(
        [ground_truth[row.query_id, row.vec_id] for row in hits], rel=1e-12
    )


def test_toxicity_metrics_on_held_out_labels(spark, large_sample_dir):
    labels = dict(run_sql(large_sample_dir, "SELECT doc_id, toxic FROM labels")[1])
    scored_rows = (
        jobs.toxicity_scores(spark, large_sample_dir).filter("held_out").collect()
    )
    eval_rows = [
        (labels[row.doc_id], row) for row in scored_rows if row.doc_id in labels
    ]
    assert pairwise_auc((label, row.score) for label, row in eval_rows) >= 0.95
    assert sum(label == row.predicted for label, row in eval_rows) >= 0.97 * len(
        eval_rows
    )
    assert sum((label - row.score) ** 2 for label, row in eval_rows) <= 0.03 * len(
        eval_rows
    )


@pytest.mark.parametrize(
    ("training", "least_recall"), [("sample_dir", 0.1), ("large_sample_dir", 0.5)]
)
def test_toxicity_recall_per_language(
    spark, large_sample_dir, request, record_property, training, least_recall
):
    """The small sample has only three to six toxic examples per minority language, too few to use for evaluation."""
    labelled_rows = run_sql(
        large_sample_dir,
        "SELECT doc_id, lang, toxic FROM documents JOIN labels USING (doc_id)",
    )[1]
    model = jobs.fit_toxicity_model(spark, request.getfixturevalue(training))
    held_out_df = jobs.read_documents(spark, large_sample_dir).filter(
        jobs.is_held_out()
    )
    scores = dict(model.score(held_out_df).select("doc_id", "score").collect())
    eval_rows = [
        (lang, toxic, scores[doc_id] >= 0.5)
        for doc_id, lang, toxic in labelled_rows
        if doc_id in scores
    ]
    recall = {
        language: np.mean(
            [
                flagged
                for lang, toxic, flagged in eval_rows
                if toxic and lang == language
            ]
        )
        for language in ("en", "de", "fr", "es")
    }
    record_property("recall", recall)
    assert min(recall.values()) >= least_recall and recall["en"] >= 0.9
    assert np.mean([flagged for _, toxic, flagged in eval_rows if not toxic]) <= 0.02


def test_each_stage_transforms_input_and_handles_edge_cases(spark, sample_dir):
    query = "SELECT string_agg(text, ' ') FROM documents JOIN labels USING (doc_id) WHERE lang = 'en' AND toxic = 1"
    toxic_text = run_sql(sample_dir, query)[1][0][0]
    footer = "\nA footer that stands below several pages"
    article = " ".join(f"word{i}" for i in range(100))
    rows = [
        (1, toxic_text),
        (2, article),
        (3, article + " more"),
        *((n, f"page {n}{footer}") for n in (4, 5, 6)),
        *EDGE_CASE_ROWS,
    ]
    stage_dfs = [documents(spark, [*rows, (7, "a rare source", "books")])]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], sample_dir)))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])

    raw, non_toxic, line_deduped, deduped, mixed = (
        Counter(collect_sorted_rows(df["doc_id", "text"])) for df in stage_dfs[:-1]
    )
    assert raw - non_toxic == {(1, toxic_text): 1}
    assert (
        line_deduped - non_toxic == {(4, "page 4"): 1, (5, "page 5"): 1}
        and line_deduped.total() == non_toxic.total()
    )
    assert sorted(doc_id for doc_id, _ in line_deduped - deduped) == [3, 9_004, 9_006]
    assert mixed[7, "a rare source"] == 3 and set(mixed) <= set(deduped)
    assert Counter(row.doc_id for row in stage_dfs[-1].collect()) == Counter(
        doc_id for doc_id, _ in mixed.elements()
    )


def test_last_stage_output_is_sufficient_to_assemble_sequences(spark, sample_dir):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], jobs.VOCABULARY)
    )
    rows = [(1, "a long text " * 2_000), *EDGE_CASE_ROWS]
    expected = Counter()
    for doc_id, text in rows:
        token_ids = (
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            jobs.END_ID,
        )
        expected.update(
            (doc_id, token_ids[start : start + 4_096])
            for start in range(0, len(token_ids), 4_096)
        )

    _, last_stage = corpus_pipeline.STAGES[-1]
    actual = Counter(
        (doc_id, tuple(token_ids))
        for row in assemble_sequences(
            last_stage(spark, documents(spark, rows), sample_dir)
        ).collect()
        for doc_id, token_ids in zip(
            row.doc_ids,
            np.split(np.frombuffer(row.ids, "<u4"), row.offsets[1:]),
            strict=True,
        )
    )
    assert actual == expected


@pytest.mark.parametrize("job", [jobs.shared_line_report, jobs.packed_documents])
def test_jobs_recover_from_executor_loss(spark, sample_dir, as_if_large, job):
    assert_survives_losses(spark, job, sample_dir)


@pytest.mark.slow
def test_pipeline_meets_packing_efficiency_target(spark, sample_dir):
    lengths = [
        row[1]
        for row in corpus_pipeline.run(spark, sample_dir)
        .groupBy("sequence_id")
        .sum("length")
        .collect()
    ]
    assert max(lengths) <= 4_096 and sum(lengths) >= 0.99 * 4_096 * len(lengths)
