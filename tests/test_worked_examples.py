"""Tests for ties, nulls, boundary values and duplicates, using small tables with hand-written expected rows."""

from datetime import date

from tests.helpers import assert_rows_equal, at, create_df, collect_sorted_rows
from threadmill.plans import activity, growth, history, tags, threads
from threadmill.schema import BADGES, COMMENTS, HISTORY, POSTS, USERS, VOTES
from threadmill.sources.workspace import materialize

JAN_1, JAN_2, JAN_3, JAN_4 = (at(f"2020-01-0{day}") for day in range(1, 5))


def table(spark, schema, columns, rows):
    return create_df(
        spark, schema.ddl, [dict(zip(columns.split(), row)) for row in rows]
    )


def changes(spark, rows):
    return table(
        spark,
        HISTORY,
        "history_id post_id post_history_type_id created_at new_text close_reason_id",
        rows,
    )


def create_votes_df(spark, rows):
    return table(spark, VOTES, "vote_id post_id vote_type_id created_at", rows)


def test_field_versions_are_ordered_by_time_then_id(spark):
    rows = [
        (5, 1, 1, JAN_1, "a"),
        (4, 1, 4, JAN_2, "c"),
        *[(3, 1, 7, JAN_2, "b")] * 2,
        (6, 1, 2, JAN_2, None),
    ]
    assert collect_sorted_rows(
        history.build_field_versions(
            changes(spark, [*rows, (7, 1, 4, None, "x"), (8, None, 4, JAN_3, "y")])
        )
    ) == [
        (3, 1, "title", 2, "b", JAN_2, JAN_2),
        (4, 1, "title", 3, "c", JAN_2, None),
        (5, 1, "title", 1, "a", JAN_1, JAN_2),
        (6, 1, "body", 1, None, JAN_2, None),
    ]


def test_closed_periods_ignore_redundant_close_and_reopen_events(spark):
    rows = [
        (1, 1, 11, JAN_1),
        (2, 1, 10, JAN_1, None, 2),
        (3, 1, 10, JAN_2, None, 1),
        (4, 1, 11, JAN_3),
    ]
    periods_df = history.compute_closed_periods(
        changes(spark, [*rows, rows[3], (5, 1, 11, JAN_4), (6, 1, 10, JAN_4)])
    )
    assert collect_sorted_rows(periods_df) == [
        (2, 1, JAN_1, 2, JAN_3, 172_800),
        (6, 1, JAN_4, None, None, None),
    ]


def test_tag_changes_compare_lowercased_tag_sets(spark):
    rows = [
        (1, 1, 3, JAN_1, "<A><b><b>"),
        (2, 1, 6, JAN_2, None),
        (3, 1, 6, JAN_3, "<a><c>"),
        (4, 1, 9, JAN_4, ""),
    ]
    assert collect_sorted_rows(history.count_tag_changes(changes(spark, rows))) == [
        ("a", 1, 0, 1),
        ("b", 1, 0, 1),
        ("c", 0, 1, 1),
    ]


def test_moderation_votes_allow_duplicate_keys_and_skip_malformed_json(spark):
    # The malformed voter lists are synthetic.
    payloads = [
        '{"Voters":[{"Id":1,"N":"a","N":"b"},{"Id":2}]}',
        '{"Voters":[{"Id":2},{"Id":2},{"Id":"3"},{"id":4}]}',
    ]
    payloads += ['{"Voters":[{"Id":5}', '{"Voters":[{"Id":6}]} x', None]
    rows = [
        (history_id, 1, 10, None, payload)
        for history_id, payload in enumerate(payloads)
    ]
    assert collect_sorted_rows(
        history.count_moderation_votes(changes(spark, rows * 2))
    ) == [(1, 10, 1, 1), (2, 10, 2, 1)]


def test_paginated_thread_is_reassembled(spark):
    rows = [
        (1, 1, None, 0, 7, JAN_1, 6, "why"),
        (2, 2, 1, None, 8),
        (3, 2, 1, 5),
        (4, 2, 1, 5, 7),
        (5, 2, 1, 9),
    ]
    rows += [(6, 2, 1, -1), (7, 2, 99), (8, 2, 2), (9, 1, None, None, None, None, 2)]
    columns = "post_id post_type_id parent_id score owner_user_id created_at accepted_answer_id title"
    posts_df = table(spark, POSTS, columns, rows)
    comment_rows = [
        (1, 1, 9, JAN_2),
        (1, 1, 9, JAN_2),
        (2, 2, None, JAN_3),
        (3, 6, 8, None),
        (4, 7, 5, JAN_4),
    ]
    comments_df = table(
        spark, COMMENTS, "comment_id post_id user_id created_at", comment_rows
    )
    pages_df = materialize(threads.assemble_threads(posts_df, comments_df, page_size=2))
    assert collect_sorted_rows(pages_df.select("question_id", "page")) == [
        (1, 0),
        (1, 1),
        (1, 2),
        (9, 0),
    ]
    summaries_df = threads.summarize_threads(pages_df)
    assert collect_sorted_rows(summaries_df) == [
        (1, "why", "6,5,3,4,2", 3, 3, JAN_3),
        (9, None, "", 0, 0, None),
    ]
    merged_df = threads.merge_thread_pages(pages_df).select(
        "question.post_id", "answers.post_id", "comments.comment_id"
    )
    assert collect_sorted_rows(merged_df) == [
        (1, [6, 5, 3, 4, 2], [3, 1, 2]),
        (9, [], []),
    ]


def test_score_timeline_ignores_duplicate_and_undated_votes(spark):
    votes = [
        (1, 1, 2, JAN_1),
        (1, 1, 2, JAN_1),
        (2, 1, 5, at("2020-01-01T23:59:59")),
        (3, 1, 3, JAN_3),
        (4, 1, 2, None),
    ]
    timeline_df = activity.build_score_timeline(
        create_votes_df(spark, [*votes, (5, 1, 6, JAN_2)])
    )
    assert collect_sorted_rows(timeline_df) == [
        (1, JAN_1.date(), 1, 1, 1),
        (1, JAN_3.date(), -1, 0, 1),
    ]


def test_response_times_ignore_accepted_answer_from_another_question(spark):
    rows = [(1, 1, None, JAN_2, 5), (2, 1, None, JAN_2, 5)]
    rows += [(4, 2, 1, JAN_1), (3, 2, 1, JAN_1), (5, 2, 1, JAN_4), (6, 2, 1)]
    posts_df = table(
        spark,
        POSTS,
        "post_id post_type_id parent_id created_at accepted_answer_id",
        rows,
    )
    assert collect_sorted_rows(activity.compute_response_times(posts_df)) == [
        (1, 4, 3, -86_400, 172_800),
        (2, 0, None, None, None),
    ]


def test_top_tags_count_every_occurrence_on_questions(spark):
    rows = [(1, 1, "<Z><z>"), (2, 1, "<b><a>"), (3, 2, "<b><b>"), (4, 1, None)]
    assert collect_sorted_rows(
        tags.top_tags(table(spark, POSTS, "post_id post_type_id tags_raw", rows), 2)
    ) == [
        ("a", 1, 2),
        ("z", 2, 1),
    ]


def test_prior_author_stats_include_only_earlier_days(spark):
    rows = [
        (1, 7, 1, JAN_1),
        (2, 7, 2, at("2020-01-01T23:00")),
        (3, 7, None, JAN_2),
        (4, 7, 1, JAN_3),
    ]
    posts_df = table(
        spark,
        POSTS,
        "post_id owner_user_id post_type_id created_at",
        [*rows, (5, None, 1, JAN_1)],
    )
    votes_df = create_votes_df(
        spark,
        [
            (1, 1, 2, JAN_1),
            (1, 1, 2, JAN_1),
            (2, 3, 3, JAN_1),
            (3, 1, 3, JAN_2),
            (4, 1, 2, None),
        ],
    )
    badges_df = table(
        spark, BADGES, "user_id awarded_at", [(7, JAN_2), (7, JAN_2), (7, None)]
    )
    assert collect_sorted_rows(
        growth.compute_prior_author_stats(posts_df, votes_df, badges_df)
    ) == [
        (1, 7, 1, 0, 0, 0, 0),
        (2, 7, 2, 0, 0, 0, 0),
        (3, 7, None, 1, 1, 0, 1),
        (4, 7, 1, 1, 1, 2, -1),
    ]


def test_monthly_report_distinguishes_retained_and_returning_users(spark):
    february = at("2020-02-29T23:59:59")
    april = at("2020-04-01")
    rows = [
        (1, 7, 1, JAN_1),
        (2, 8, 2, JAN_2, 3),
        (3, 7, 1, february),
        (4, 7, 2, april, 1),
        (5, 9, 2, None, 1),
    ]
    report_df = growth.build_monthly_report(
        table(spark, USERS, "user_id created_at", [(7, JAN_1), (8, None)]),
        table(
            spark,
            POSTS,
            "post_id owner_user_id post_type_id created_at parent_id",
            rows,
        ),
        table(
            spark,
            COMMENTS,
            "comment_id user_id created_at",
            [(1, 9, april), (1, 9, april), (2, None, april)],
        ),
        create_votes_df(spark, [(1, 99, 2, february)] * 2),
    )
    assert collect_sorted_rows(report_df) == [
        (date(2020, 1, 1), 1, 1, 1, 0, 0, 2, 2, 0, 0, 1),
        (date(2020, 2, 1), 0, 1, 0, 0, 1, 1, 0, 1, 0, 1),
        (date(2020, 4, 1), 0, 0, 1, 2, 0, 2, 1, 0, 1, 0),
    ]


def test_last_post_exactly_at_cutoff_counts_as_churn(spark):
    end = at("2020-06-01")
    rows = [
        (1, 1, 1, JAN_2),
        (2, 2, 1, JAN_3),
        (4, 3, 1, JAN_1),
        (3, 3, 2, JAN_1),
        (5, 3, 1, end),
        (6, 4, 1, JAN_4),
    ]
    posts_df = table(
        spark,
        POSTS,
        "post_id owner_user_id post_type_id created_at",
        [*rows, (7, 1, 5, at("2019-01-01"))],
    )
    users_df = table(
        spark,
        USERS,
        "user_id created_at",
        [(user_id, JAN_1) for user_id in range(1, 5)],
    )
    expected = [
        ("all", 1, 3, 1, 0, 2 / 3),
        ("all", 2, 2, 1, 1, 1 / 3),
        ("answer", 2, 1, 0, 1, 1.0),
    ]
    expected += [("question", 1, 2, 1, 0, 0.5), ("question", 2, 1, 1, 0, 0.0)]
    assert_rows_equal(growth.estimate_survival_curves(posts_df, users_df), expected)
