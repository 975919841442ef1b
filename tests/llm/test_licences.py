"""Test the suffix automaton against brute-force matching, and the resulting licence spans."""

import random
from itertools import product, takewhile

from tests.llm.corpus import EDGE_CASE_ROWS, documents, random_text
from threadmill.llm.licence_templates import NOTICES, Template
from threadmill.llm.licences import scan_licences
from threadmill.llm.suffix_automaton import Chain, Match, SuffixAutomaton, chain_matches

NOTICES_BY_NAME = dict(NOTICES)


def maximal_matches(templates, text, min_length):
    for template_index, template in enumerate(templates):
        for start, offset in product(range(len(text)), range(len(template))):
            length = len(
                list(
                    takewhile(
                        lambda pair: pair[0] == pair[1],
                        zip(text[start:], template[offset:]),
                    )
                )
            )
            extends_left = start and offset and text[start - 1] == template[offset - 1]
            if length >= min(min_length, len(template)) and not extends_left:
                yield Match(template_index, start, offset, length)


def test_automaton_finds_all_maximal_matches():
    rng = random.Random(8)
    for _ in range(300):
        templates = [
            rng.choices("abc", k=rng.randrange(12)) for _ in range(rng.randrange(5))
        ]
        text = rng.choices("aabbccd", k=rng.randrange(40))
        assert SuffixAutomaton(templates, 3).matches(text) == sorted(
            maximal_matches(templates, text, 3)
        )


def test_chains_only_in_order_matches_within_max_gap():
    matches = [
        Match(0, 0, 0, 5),
        Match(0, 7, 4, 6),
        Match(0, 14, 0, 5),
        Match(0, 40, 6, 4),
        Match(1, 44, 10, 4),
    ]
    expected = [
        Chain(0, 0, 13, 10, 10),
        Chain(0, 14, 19, 5, 5),
        Chain(0, 40, 44, 10, 4),
        Chain(1, 44, 48, 14, 4),
    ]
    assert chain_matches(matches, max_gap=3) == expected


def spans_by_id(scanned_df):
    return {
        row.doc_id: [tuple(span)[1:] for span in row.spans]
        for row in scanned_df.collect()
        if row.spans
    }


def test_extracts_spans_for_licence_names_and_notices(spark):
    rows = [
        (1, "Text under CC-BY-SA. ALL rights\nreserved; cc_by"),
        (
            2,
            "two words "
            + NOTICES_BY_NAME["mit"]
            .replace("this software", "the Example Toolkit")
            .replace("sublicense,", ""),
        ),
        (3, NOTICES_BY_NAME["lgpl"]),
        (4, NOTICES_BY_NAME["mit"][:120]),
        (5, random_text(random.Random(9), 100_000) + " all rights reserved"),
        (6, "écc by, all rights, general public licenses"),
        *EDGE_CASE_ROWS,
    ]
    scanned_df = scan_licences(documents(spark, rows))
    spans = spans_by_id(scanned_df)
    assert scanned_df.count() == len(rows) and set(spans) == {1, 2, 3, 5}
    assert spans[1] == [
        ("cc-by", 2, 3, 1),
        ("cc-by-sa", 2, 4, 1),
        ("reserved", 5, 7, 1),
        ("cc-by", 8, 9, 1),
    ]
    assert spans[2] == [("mit", 2, 88, 84 / 87)]
    assert spans[3] == [("lgpl", 0, 43, 1), ("lgpl", 19, 22, 1), ("gpl", 20, 22, 1)]
    assert spans[5] == [("reserved", 100_000, 100_002, 1)]


def test_reports_all_overlapping_matches(spark):
    scanned_df = scan_licences(
        documents(spark, [(1, "no no no no")]),
        [Template("closed", "no no"), Template("none", "")],
    )
    assert spans_by_id(scanned_df) == {
        1: [("closed", start, start + 1, 1) for start in range(3)]
    }


def test_handles_empty_input(spark):
    assert scan_licences(documents(spark, [])).collect() == []
