"""Test line deduplication against a pure-Python reference implementation."""

import random
import re
from collections import defaultdict

from tests.helpers import assert_rows_equal, get_executed_plan, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, lower_ascii, random_text
from threadmill.llm.line_dedup import apply_bitmaps, drop_shared_lines, keep_bitmaps


def brute_force(rows):
    def normalize(line):
        return lower_ascii(line).strip(" \t\n\x0b\x0c\r")

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)
    owner_by_line = {
        line: max(ids - {None})
        for line, ids in doc_ids_by_line.items()
        if len(line) >= 20 and len(ids) >= 3
    }
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept_lines = [
            line
            for line in lines
            if owner_by_line.get(normalize(line), doc_id) == doc_id
        ]
        yield doc_id, len(lines), len(lines) - len(kept_lines), "\n".join(kept_lines)


def test_dedup_rules_on_handwritten_examples(spark):
    at_min_length = "é" * 20
    too_short = "\U0001f600" * 19
    infrequent = "a line in only two documents"
    rows = [
        (
            1,
            f"Share this page with a friend\n{at_min_length}\n{too_short}\n{infrequent}\n{infrequent}",
        ),
        (
            2,
            f" SHARE THIS PAGE WITH A FRIEND\r\n{at_min_length}\n{too_short}\n{infrequent}\n",
        ),
        (
            3,
            f"share this page with a friend\n{at_min_length.upper()}\n{too_short}\nShare this page with a friend",
        ),
        (4, at_min_length),
        (None, at_min_length),
        (5, None),
    ]
    docs = documents(spark, rows)
    cleaned_df = drop_shared_lines(docs)
    assert cleaned_df.dtypes == docs.dtypes
    assert not re.search("Python|Pandas|Arrow", get_executed_plan(cleaned_df))
    assert collect_sorted_rows(cleaned_df.select("doc_id", "text")) == [
        (1, f"{too_short}\n{infrequent}\n{infrequent}"),
        (2, f"{too_short}\n{infrequent}\n"),
        rows[2],
        (4, at_min_length),
        (5, None),
        (None, ""),
    ]


def test_lines_spanning_multiple_ranges_match_brute_force(spark, as_if_large):
    rng = random.Random(4)
    line_pool = [random_text(rng, rng.randrange(2, 8)) for _ in range(300)]
    line_pool += ["the one line that nearly every page has"] * 300
    rows = [
        (doc_id, "\n".join(rng.choices(line_pool, k=rng.randrange(12))))
        for doc_id in range(300)
    ]
    rows += [
        (150_000, "\n".join(line_pool[:100] * 3)),
        (-1, "\n".join(rng.choices(line_pool, k=5_000))),
        *EDGE_CASE_ROWS,
    ]
    rows += [(doc_id, line_pool[-1]) for doc_id in (None, -(2**63), 7, 7)]
    docs = documents(spark, rows)
    result_df = apply_bitmaps(docs, keep_bitmaps(docs))
    assert_rows_equal(
        result_df.select("document.doc_id", "n_lines", "n_dropped", "kept_text"),
        brute_force(rows),
    )


def test_sparse_bitmaps_store_only_words_with_dropped_lines(spark):
    shared_line = "a line that three documents have"
    rows = [(1, "\n" * 191 + shared_line), (2, shared_line), (3, shared_line)]
    bitmaps = {
        row.key.doc_id: row.keep
        for row in keep_bitmaps(documents(spark, rows)).collect()
    }
    assert bitmaps == {1: {2: 2**63 - 1}, 2: {0: ~1}}


def test_handles_empty_input(spark):
    assert drop_shared_lines(documents(spark, [])).collect() == []
