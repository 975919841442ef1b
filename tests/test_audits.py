"""Tests for data quality audits on small dumps with hand-written expected rows. Malformed lines are synthetic."""

from tests.helpers import create_df, create_lines_df, collect_sorted_rows, xml_row
from threadmill.plans import audits
from threadmill.schema import ANY_RECORD, POSTS, USERS, VOTES
from threadmill.sources.records import parse_typed_lines


def test_file_audit_accounts_for_every_line(spark):
    records = [
        xml_row(Id=7),
        xml_row(Id=7),
        xml_row(Id="+007"),
        xml_row(Id=-7),
        xml_row(Id="seven"),
        "<rows/>",
    ]
    skipped = ["<posts>", "", "<ROW/>", " \t</posts> "]
    complete_df = create_lines_df(spark, [*skipped, *records, '<row Id="8"'])
    truncated_df = create_lines_df(
        spark, ["</posts> and more", "\t<row"], "posts/1.xml"
    )
    assert collect_sorted_rows(audits.audit_files(complete_df.union(truncated_df))) == [
        ("posts/0.xml", 11, 4, 6, 1, 2, True),
        ("posts/1.xml", 2, 1, 0, 1, 0, False),
    ]


def test_reject_report_matches_valid_records_only_in_same_folder(spark):
    malformed_df = create_lines_df(
        spark, ['<row Id="1"', '<row Id="1"', '<row Id="2"', '<row PostId="1"']
    )
    same_folder_df = create_lines_df(
        spark, [xml_row(Id=1), xml_row(Id=1)], "posts/1.xml"
    )
    other_folder_df = create_lines_df(spark, [xml_row(Id=2)], "users/0.xml")
    parsed_df = parse_typed_lines(
        malformed_df.union(same_folder_df).union(other_folder_df), ANY_RECORD
    )
    assert collect_sorted_rows(
        audits.build_reject_report(
            parsed_df.filter("NOT is_valid"), parsed_df.filter("is_valid")
        )
    ) == [
        ("posts/0.xml", '<row Id="1"', 2, 1, True),
        ("posts/0.xml", '<row Id="2"', 1, 2, False),
        ("posts/0.xml", '<row PostId="1"', 1, None, False),
    ]


def test_attributes_are_profiled_by_exact_name_and_decoded_value(spark):
    lines = [
        '<row ParentID="1" Body="&lt;\U0001f600 "/>',
        *['<row ParentId="22" Body=""/>'] * 2,
        "<row/>",
    ]
    lines += ["<row Title=\"Inner='1'\"/>", '<row Unfinished="1"', "<posts>"]
    assert collect_sorted_rows(
        audits.profile_attributes(create_lines_df(spark, lines))
    ) == [
        ("posts", "Body", 3, 2, 2, 3),
        ("posts", "ParentID", 1, 4, 0, 1),
        ("posts", "ParentId", 2, 3, 0, 2),
        ("posts", "Title", 1, 4, 0, 9),
    ]


def test_duplicate_audit_counts_missing_attribute_as_conflict(spark):
    lines = [
        *[xml_row(Id=1, Score=5)] * 2,
        xml_row(Id=2, Score=5),
        xml_row(Id=2, Score=6, Title="a"),
    ]
    lines += [xml_row(Id=3, Body="once"), xml_row(Score=1), xml_row(Score=2)]
    assert collect_sorted_rows(
        audits.audit_duplicate_ids(create_lines_df(spark, lines))
    ) == [
        ("posts", "Id", 2, 0),
        ("posts", "Score", 2, 1),
        ("posts", "Title", 1, 1),
    ]


def test_missing_attribute_takes_precedence_over_unparseable_value(spark):
    base_attrs = {
        "OwnerUserId": 1,
        "PostTypeId": 2,
        "CreationDate": "2020-01-01T00:00:00",
    }
    complete = xml_row(**base_attrs, Id=1, Score=0, FavoriteCount=0, Body="", Tags="")
    lines = [
        complete,
        complete,
        xml_row(**base_attrs, Score=""),
        xml_row(Score="high", FavoriteCount=1),
        "<row",
    ]
    assert collect_sorted_rows(
        audits.count_rejects_by_profile(create_lines_df(spark, lines))
    ) == [
        ("classifier", 2, 2, 0),
        ("favorites", 2, 1, 1),
        ("first_question", 3, 1, 0),
        ("tags", 2, 2, 0),
        ("veterans", 2, 1, 1),
    ]


def test_foreign_keys_are_checked_only_against_referenced_table(spark):
    rows = {
        POSTS: [
            {"post_id": 1, "owner_user_id": -1},
            {"post_id": 2, "parent_id": 1, "owner_user_id": 2},
        ],
        USERS: [{"user_id": -1}],
        VOTES: [{"post_id": post_id} for post_id in (1, 9, 9, -1, None)],
    }
    tables = {
        table: create_df(spark, table.ddl, rows.get(table, []))
        for table in audits.LINKED_TABLES
    }
    audit = collect_sorted_rows(audits.audit_foreign_keys(tables))
    assert [row for row in audit if row[1]] == [
        ("posts.accepted_answer_id", 2, 2, 0, 0),
        ("posts.last_editor_user_id", 2, 2, 0, 0),
        ("posts.owner_user_id", 2, 0, 1, 1),
        ("posts.parent_id", 2, 1, 0, 0),
        ("votes.post_id", 5, 1, 3, 2),
        ("votes.user_id", 5, 5, 0, 0),
    ]
    assert [row[1:] for row in audit if not row[1]] == [(0, 0, 0, 0)] * 7
