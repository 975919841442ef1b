"""Tests for parsing XML lines into typed records. All malformed XML here is synthetic."""

import random
from xml.parsers import expat

import pytest

from tests.helpers import (
    at,
    create_df,
    create_lines_df,
    get_executed_plan,
    collect_sorted_rows,
    write_file,
    xml_row,
)
from threadmill.schema import FAVORITE_POSTS, POSTS_WITH_METRICS, OWNED_POSTS, POSTS
from threadmill.sources.lines import read_lines, write_lines
from threadmill.sources.records import (
    read_records,
    read_valid_questions,
    read_valid_records,
    validate_lines,
)

WELL_FORMED = [
    '<row Id="1" Body="é &lt;p&gt;a&#xA;b &amp;lt; &#128578;" />',
    ' \t<row Id="16" Body="  p  " Title="" />  ',
    '<row Id="22" Body="a > b /> c" />',
    "<row Id = '23' Body='say \"hi\"\tnow'/>",
    '<row\tId="18"></row>',
    '<rows Id="13" id="14" ID="15" />',
    "<row/>",
    '<row Id="25" /><!-- Score="3" --> <?note fine?>',
    '<row Id="1"><row Id="2">text</row><![CDATA[ <> ]]></row>',
    '<row xmlns:x="u" x:Id="3" y:Id="4" end="5" />',
]
MALFORMED = [
    '<row Id="3" Body="cut',
    '<row Id="8">',
    '<row Id="4" Body="a & b" />',
    '<row Id="5" Body="a < b" />',
    '<row Id="12" Body="&nbsp;" />',
    '<row Id="17" Body="&#x1;" />',
    '<row Id="17" Body="&#xD800;" />',
    '<row Id="17" Body="\x01" />',
    '<row Id="17" Body="\uffff" />',
    '<row Id="6" Id="7" />',
    "<row Id=19 />",
    '<row Id="1"Score="2" />',
    '<row Id="9" /> junk',
    '<row Id="9" /> junk />',
    '<row Id="9" //>',
    '<row Id="10" /><row Id="11" />',
    '<row Id="20" /></posts>',
    '<row Id="1"></row><row Id="2"></row>',
    '<row Id="1"></rows>',
    '<row Id="1" /><!-- a -- b -->',
]
SKIPPED = [
    '<?xml version="1.0"?>',
    "<posts>",
    "</posts>",
    "",
    '<Row Id="1" />',
    '<!-- <row Id="1" /> -->',
]


def parse_lines(spark, lines):
    return validate_lines(create_lines_df(spark, lines)).orderBy("line_no").collect()


def get_attributes(row):
    return row.attributes and {
        key[1:]: value for key, value in row.attributes.items() if key.startswith("_")
    }


def parse_strictly(line):
    parser, elements = expat.ParserCreate(), []
    parser.StartElementHandler = lambda name, attributes: elements.append(attributes)
    try:
        parser.Parse(line, True)
    except expat.ExpatError:
        return None
    return elements[0]


def test_classifies_lines_as_valid_malformed_or_skipped(spark):
    validity_flags = [
        row.is_valid for row in parse_lines(spark, WELL_FORMED + MALFORMED + SKIPPED)
    ]
    assert validity_flags == [True] * len(WELL_FORMED) + [False] * len(MALFORMED) + [
        None
    ] * len(SKIPPED)


def test_fuzzed_lines_match_strict_parser(spark):
    rng = random.Random(3)
    insertions = [
        *"<>/\"'&;= !-?[]#x:\t",
        "<a>",
        "</a>",
        "</row>",
        "<!--",
        "-->",
        "<row>",
        "/>",
    ]
    lines = list(WELL_FORMED)
    for _ in range(20_000):
        line = rng.choice(WELL_FORMED + MALFORMED)
        for _ in range(rng.randint(1, 2)):
            pos = rng.randint(line.index("<row") + 4, len(line))
            line = line[:pos] + (
                rng.choice(insertions) + line[pos:]
                if rng.random() < 0.5
                else line[pos + 1 :]
            )
        lines.append(line)
    for row in parse_lines(spark, lines):
        assert get_attributes(row) == parse_strictly(row.line_text), row.line_text


def test_oversized_body_is_not_truncated(spark):
    body = "<p>it's a & b</p>\n" * 120_000
    line = xml_row(Id=1, Body=body, Score=5)
    lines_df = create_lines_df(spark, [line, line.replace("Score", "Body"), line[:-20]])
    assert collect_sorted_rows(
        read_records(lines_df, POSTS).select("post_id", "body", "score")
    ) == [(1, body, 5)]


def test_oversized_attribute_values_match_strict_parser(spark):
    long_value = "a\tb ]]> &amp;&#xA; $1 \\ " * 40_000
    lines = [
        f"""<row Title='{long_value}"' Id="1" Body = "{long_value}'"></row><!-- fine -->""",
        f'<row Id="1" Body="{long_value}" /> junk',
        f'<row Id="1" Body="{long_value} & " />',
        f'<row Id="1" Body="{long_value}<b/>" />',
        f'<row Body="{long_value}" Body="{long_value}" />',
    ]
    for row in parse_lines(spark, lines):
        assert get_attributes(row) == parse_strictly(row.line_text), row.line_no


@pytest.mark.parametrize(
    ("attribute", "column", "readable", "unreadable"),
    [
        ("Score", "score", {"-3": -3, "+007": 7}, ["", " 7", "7\n", "1.5", "1e3", "٣"]),
        ("Id", "post_id", {str(2**63 - 1): 2**63 - 1}, [str(2**63)]),
        ("PostTypeId", "post_type_id", {"2147483647": 2**31 - 1}, ["2147483648"]),
        (
            "CreationDate",
            "created_at",
            {
                raw: at(raw)
                for raw in ("2020-03-08T02:30:00", "2020-02-29T23:59:59.123456")
            },
            [
                "2020-01-01",
                "2020-01-01 00:00:00",
                "2021-02-29T00:00:00",
                "2020-01-01T24:00:00",
                "2020-01-01T00:00:00Z",
            ],
        ),
    ],
)
def test_values_are_validated_against_column_type(
    spark, attribute, column, readable, unreadable
):
    lines_df = create_lines_df(
        spark,
        [xml_row(**{attribute: value}) for value in [*readable, *unreadable, None]],
    )
    records = (
        read_records(lines_df, POSTS)
        .orderBy("line_no")
        .select(column, "bad_fields")
        .collect()
    )
    assert records == [(value, "") for value in readable.values()] + [
        (None, column)
    ] * len(unreadable) + [(None, "")]


def test_parent_id_falls_back_only_if_primary_attribute_is_missing(spark):
    lines = [xml_row(ParentId=2, ParentID=primary) for primary in (1, None, "x")] + [
        xml_row(parentid=3)
    ]
    records = (
        read_records(create_lines_df(spark, lines), POSTS).orderBy("line_no").collect()
    )
    assert [record.parent_id for record in records] == [1, 2, None, None]


def test_each_schema_validates_only_its_own_fields(spark):
    base_attrs = {"OwnerUserId": 1, "PostTypeId": 1, "CreationDate": at("2020-01-01")}
    lines_df = create_lines_df(
        spark,
        [
            xml_row(**base_attrs, Score=1),
            xml_row(**base_attrs, Score=2, FavoriteCount=0, ViewCount="?"),
        ],
    )
    assert collect_sorted_rows(
        read_valid_records(lines_df, POSTS_WITH_METRICS).select("score", "view_count")
    ) == [(1, None)]
    assert collect_sorted_rows(read_valid_records(lines_df, FAVORITE_POSTS)) == [(0, 2)]


def test_line_prefilter_does_not_drop_questions(spark):
    question_attrs = [
        'PostTypeId="1"',
        "PostTypeId = '1'",
        'PostTypeId="+01"',
        'PostTypeId="&#49;"',
        """Body=' PostTypeId="2"' PostTypeId="1" OldPostTypeId="2" """,
    ]
    other_attrs = [
        'PostTypeId="2"',
        "PostTypeId='2'",
        'PostTypeId="11"',
        """Body=' PostTypeId="1"'""",
        "",
    ]
    lines = [
        f'<row OwnerUserId="{user_id}" {attrs} />'
        for user_id, attrs in enumerate(question_attrs + other_attrs)
    ]
    questions_df = read_valid_questions(create_lines_df(spark, lines), OWNED_POSTS)
    assert collect_sorted_rows(questions_df) == [
        (user_id, 1) for user_id in range(len(question_attrs))
    ]


def test_filters_do_not_duplicate_xml_parsing(spark, tmp_path):
    write_file(tmp_path / "posts/0.xml", [xml_row(Id=1)])
    lines_df = read_lines(spark, str(tmp_path))
    unfiltered_plan = get_executed_plan(validate_lines(lines_df))
    filtered_plan = get_executed_plan(read_valid_records(lines_df, POSTS_WITH_METRICS))
    assert filtered_plan.count("from_xml") == unfiltered_plan.count("from_xml") > 0


def test_reads_files_with_bom_and_crlf_line_endings(spark, tmp_path):
    write_file(
        tmp_path / "posts/a b+c.xml", ["\ufeff<posts>\r", "\r", '<row Id="1" />\r']
    )
    expected = [("posts/a b+c.xml", text) for text in ("", "<posts>", '<row Id="1" />')]
    assert collect_sorted_rows(read_lines(spark, str(tmp_path))) == expected
    assert collect_sorted_rows(read_lines(spark, f"{tmp_path}/*/*.xml")) == expected


def test_file_names_round_trip_without_path_traversal(spark, tmp_path):
    names = ["", "007", "../../escape.xml", "/abs", "_hidden/.x", "a=b/c*d?~%41 +é.xml"]
    archive_df = create_df(
        spark,
        "file_name string, line_no bigint, line_text string",
        [(name, 1, "a\rb") for name in names],
    )
    output_dir = write_lines(archive_df, str(tmp_path / "dump"))
    assert collect_sorted_rows(read_lines(spark, output_dir)) == [
        (name, "a\rb") for name in sorted(names)
    ]
    assert [path.name for path in tmp_path.iterdir()] == ["dump"]


def test_missing_directory_error_includes_path(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="nowhere"):
        read_lines(spark, str(tmp_path / "nowhere"))
