"""Tests for the main analyses on a dump small enough to verify by hand. Its one malformed line is synthetic."""

import pytest

from tests.helpers import (
    assert_rows_equal,
    at,
    get_executed_plan,
    collect_sorted_rows,
    write_file,
    xml_row,
)
from threadmill import cli, dump, schema
from threadmill.jobs.vectors import related_tags
from threadmill.plans import engagement
from threadmill.plans.cohorts import ActivityWindow
from threadmill.sources.lines import read_lines
from threadmill.sources.records import read_valid_records

ATTRIBUTES = (
    "OwnerUserId",
    "PostTypeId",
    "CreationDate",
    "Score",
    "ViewCount",
    "AnswerCount",
    "FavoriteCount",
)
POSTS = {
    "after 2.7 days": (1, 1, "2020-01-03T16:48:00.000", 10, 100, 2, 1),
    "exactly on day 100": (1, 2, "2020-04-10T00:00:00.000", 4),
    "five minutes short of day 3": (2, 1, "2020-01-03T23:55:00.000", 2, 20, 1, 1),
    "tied first question": (2, 1, "2020-01-03T23:55:00.000", 6, 60, 0),
    "another type, 0.9 seconds into day 150": (2, 5, "2020-05-30T00:00:00.900", 0),
    "a second before the window": (3, 1, "2020-04-09T23:59:59.000", -1, 10, 0, 0),
    "a second after the window": (3, 2, "2020-05-30T00:00:01.000", 3),
    "before sign-up, without score": (
        4,
        1,
        "2019-12-31T12:00:00.000",
        None,
        None,
        None,
        2,
    ),
    "by a veteran who never asks": (5, 2, "2020-05-01T00:00:00.000", 7),
    "without owner": (None, 1, "2020-02-01T00:00:00.000", 9, 90, 3, 2),
}
REPUTATIONS = {1: 900, 2: 700, 3: 700, 4: 500, 5: 300, 6: 100}
EXPECTED_COMPARISON = (6.0, 60.0, 1.0, 2 / 3, -0.5, 5.0, 0.0, 1.0)


@pytest.fixture
def folders(tmp_path):
    posts = [
        xml_row(Title=title, **dict(zip(ATTRIBUTES, values)))
        for title, values in POSTS.items()
    ]
    write_file(
        tmp_path / "posts/0.xml",
        ["<posts>", *posts[:5], '<row Id="1" Body="cut', *posts[5:], "</posts>"],
    )
    users = [
        xml_row(Id=user_id, Reputation=reputation, CreationDate=at("2020-01-01"))
        for user_id, reputation in REPUTATIONS.items()
    ]
    write_file(tmp_path / "users/0.xml", users)
    return str(tmp_path / "posts"), str(tmp_path / "users")


def test_report_matches_expected_metrics(spark, folders, tmp_path):
    dump.write_report(spark, *folders, str(tmp_path / "report"))
    report = dump.read_report(spark, str(tmp_path / "report"))
    assert collect_sorted_rows(report["malformed_row_count"]) == [(13, 11, 1)]
    assert report["favorites_vs_score"].collect() == [(0, -1.0), (1, 6.0), (2, 9.0)]
    shares = [(1, 0.5), (2, 0.0), (3, 0.5), (4, 0.0), (5, 1.0), (6, None)]
    assert_rows_equal(
        report["top_user_answer_share"],
        [(*share, False) for share in shares] + [(-1, 0.4, True)],
    )
    assert report["days_to_first_question"].collect() == [
        (1, 900, 2),
        (2, 700, 2),
        (3, 700, 99),
        (4, 500, -1),
    ]
    assert_rows_equal(report["veteran_comparison"], [EXPECTED_COMPARISON])


def test_report_is_overwritten_only_on_success(spark, folders, tmp_path):
    output = str(tmp_path / "report")
    dump.write_report(spark, *folders, output)
    write_file(tmp_path / "posts/1.xml", ["<row"])
    dump.write_report(spark, *folders, output)
    with pytest.raises(FileNotFoundError, match="Input folder not found: .*absent"):
        dump.write_report(spark, folders[0], str(tmp_path / "absent"), output)
    assert collect_sorted_rows(
        dump.read_report(spark, output)["malformed_row_count"]
    ) == [(14, 12, 2)]


def test_pooled_average_and_two_decimal_rounding_options(spark, folders):
    posts = read_valid_records(read_lines(spark, folders[0]), schema.DATED_POSTS)
    users = read_valid_records(read_lines(spark, folders[1]), schema.RANKED_DATED_USERS)
    assert_rows_equal(
        engagement.top_user_answer_share(posts, users, 1, "pooled"),
        [(1, 0.5, False), (-1, 0.375, True)],
    )
    rounded = engagement.days_to_first_question(posts, users, rounding="two_decimals")
    assert [row.days for row in rounded.collect()] == [2, 3, 100, 0]


def test_duplicate_users_match_on_any_signup_date_without_join_fanout(
    spark, folders, tmp_path
):
    duplicates = [
        (1, "2020-01-01"),
        (1, "2017-05-05"),
        (3, "2019-12-31T23:59:59"),
        (3, "2018-01-01"),
    ]
    write_file(
        tmp_path / "users/1.xml",
        [
            xml_row(Id=user_id, CreationDate=at(created_at))
            for user_id, created_at in duplicates
        ],
    )
    assert_rows_equal(
        dump.compare_veterans(spark, folders[:1], folders[1]),
        [(4.25, 47.5, 0.75, 0.5, 0.0, 0.0, 0.0, 2.0)],
    )


def test_empty_cohort_returns_nulls(spark, folders):
    result = dump.compare_veterans(
        spark, folders[:1], folders[1], ActivityWindow(900, 901)
    )
    assert_rows_equal(result, [(None, None, None, None, 3.4, 38.0, 0.6, 0.8)])


def test_comparison_scans_each_folder_once_without_python_udfs_or_windows(
    spark, folders
):
    plan = get_executed_plan(dump.compare_veterans(spark, folders[:1], folders[1]))
    assert plan.count("FileScan text") == 2
    assert "Python" not in plan and "Window" not in plan


def run_cli_and_read_output(spark, output_path, *args):
    cli.main([*map(str, args), "--save", str(output_path)])
    return spark.read.parquet(str(output_path))
