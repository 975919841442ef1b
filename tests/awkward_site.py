"""Generate a small dataset that is dense in edge cases.

All data, including the malformed XML and JSON, is synthetic. Values are sampled from short lists, so ties,
nulls, duplicates, orphaned foreign keys and timestamps exactly on window boundaries occur frequently.
"""

import random
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from tests.helpers import xml_row
from threadmill import schema

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "timestamp_ntz": pa.timestamp("us"),
    "string": pa.string(),
}
_LINES_SCHEMA = pa.schema(
    [("file_name", pa.string()), ("line_no", pa.int64()), ("line_text", pa.string())]
)

USER_IDS = [-1, *range(1, 30), 5_000_000_001]
POST_IDS = [-5, *range(1, 260), 6_000_000_001]

# The second timestamp falls in a New York DST gap; the third is before the Unix epoch.
_BASE_TIMESTAMPS = [
    datetime(2021, 7, 1),
    datetime(2020, 3, 8, 2, 30),
    datetime(1969, 12, 31, 23, 59, 59),
]
_DAY_OFFSETS = [0, 0, 0, 1, 30, 50, 100, 150, 200]
_SECOND_OFFSETS = [0, 0, 0, 0.9, -0.1, 1, 1_800, 1_800.001, 3_600, 3_600.001]
_TAGS = [
    "r",
    "R",
    "sql",
    "é",
    "É",
    " padded",
    "c++",
    "𝑥",
    "ｋ",
    *(f"t{n}" for n in range(8)),
]
_BODY_TOKENS = [
    "lo",
    "Lo",
    "vo_2",
    "k",
    "ka\n",
    "da\n\n",
    "mu,",
    "<p>pi",
    "a\tb",
    "cr\r",
    "é",
    "Élvu",
    "𝑥",
    "𝑥𝑦",
    "²²",
    "",
]
_VOTER_LISTS = [
    '{"Voters":[{"Id":1},{"Id":2},{"Id":1}]}',
    ' {"Voters":[{"Id":-1,"DisplayName":"Lo"},{"DisplayName":"Vo"},{"Id":5000000001}]} ',
    '{"Voters":[{"Id":"3"},{"Id":4.5},{"Id":true},{"Id":null},7,null,{"id":8},{"Id":{"Id":9}},{"Id":6}]}',
    '{"Voters":[{"Id":1}]} and more',
    '{"Voters":[{"Id":1}]}]',
    '{"Voters":[{"Id":1},{"Id":',
    "{'Voters':[{'Id':1}]}",
    '[{"Voters":[{"Id":1}]}]',
    '{"voters":[{"Id":1}]}',
    '{"Voters":{"Id":1}}',
    "",
]
_MIGRATIONS = [
    "to https://a.example/q/1",
    "to http://A.example:80",
    "from https://b.example?q",
    "from nowhere",
    None,
]
_LAST_LINES = {"0.xml": " </rows>", "_a b+%2F*é.xml": "</rows> x", "x/../1": ""}
_LINE_CORRUPTIONS = [
    lambda line: line[: len(line) // 2],
    lambda line: line + line.strip(),
    lambda line: line + " junk",
    lambda line: line + "<!-- fine -->",
    lambda line: "\t" + line.replace("<row", "<rows"),
    lambda line: line.replace("<row", "<Row"),
    lambda line: line.replace("/>", "></row>"),
    lambda line: line.replace("/>", 'Note="a & b" />'),
    lambda line: line.replace("/>", 'Note = \' Score="9" >\t&#x1F642;\' id="77" />'),
    lambda line: line.replace("/>", 'ParentId="3" Id="4" />'),
    lambda line: line.replace("ParentID=", "ParentId="),
    lambda line: line.replace(' Score="', ' Score="1.'),
    lambda line: line.replace(' Id="', ' Id="+00'),
    lambda line: line.replace('TypeId="', 'TypeId="9999999999'),
    lambda line: line.replace('Count="', 'Count=" '),
    lambda line: line.replace("-07-01T", "-02-30T"),
    lambda line: "<row/>",
]


class _SiteGenerator:
    def __init__(self, seed):
        self.random = random.Random(seed)

    def pick(self, values):
        return None if self.random.random() < 0.07 else self.random.choice(values)

    def time(self):
        base_time = self.random.choices(_BASE_TIMESTAMPS, [6, 2, 1])[0]
        return self.pick(
            [
                base_time
                + timedelta(
                    self.random.choice(_DAY_OFFSETS),
                    self.random.choice(_SECOND_OFFSETS),
                )
            ]
        )

    def user(self):
        return self.pick([*USER_IDS, *[7] * 15, 999])

    def post(self):
        return self.pick([*POST_IDS[:40], *[4] * 20, 9_999])

    def tags(self):
        return self.pick(
            [
                "".join(
                    f"<{tag}>"
                    for tag in self.random.choices(_TAGS, k=self.random.randint(0, 4))
                )
            ]
        )

    def body(self):
        return self.pick(
            [" ".join(self.random.choices(_BODY_TOKENS, k=self.random.randint(0, 9)))]
        )

    def rows(self, table, ids, **generators):
        """Generate rows with `ids` in the first column. Columns not in `generators` use a default for their name or type."""
        default_generators = {"timestamp_ntz": self.time, "string": self.body}

        def generate_value(field):
            if field.column in generators:
                return generators[field.column]()
            if field.column.endswith("user_id"):
                return self.user()
            if field.column.endswith(("post_id", "parent_id")):
                return self.post()
            return default_generators.get(
                field.type, lambda: self.pick([-2, 0, 0, 1, 1, 9, 10, 1_000])
            )()

        return [
            {field.column: generate_value(field) for field in table.fields}
            | {table.columns[0]: key}
            for key in ids
        ]

    def with_copies(self, rows):
        return rows + self.random.choices(rows, k=len(rows) // 5)

    def posts(self, ids):
        posts = self.rows(
            schema.POSTS,
            ids,
            post_type_id=lambda: self.pick([1, 1, 1, 2, 2, 2, 5]),
            tags_raw=self.tags,
        )
        for post in posts:
            answer_ids = [
                other["post_id"]
                for other in posts
                if other["parent_id"] == post["post_id"]
            ]
            post["accepted_answer_id"] = self.pick([*answer_ids, self.post()])
            if post["post_id"] == 4:
                post["post_type_id"] = schema.QUESTION
        return posts

    def history(self):
        changes = self.rows(
            schema.HISTORY,
            range(400),
            post_history_type_id=lambda: self.pick([*range(1, 18), 10, 11]),
        )
        for change in changes:
            is_moderation = change["post_history_type_id"] in schema.MODERATION_CHANGES
            change["new_text"] = (
                self.pick(_VOTER_LISTS) if is_moderation else self.tags()
            )
            change["revision_guid"] = [None, "", "a", "A", "b", "b"][
                change["history_id"] % 6
            ]
            if change["post_history_type_id"] == schema.MIGRATED:
                change["new_text"] = _MIGRATIONS[
                    change["history_id"] % len(_MIGRATIONS)
                ]
        return changes

    def tables(self):
        votes = self.rows(
            schema.VOTES, range(500), vote_type_id=lambda: self.pick([1, 2, 2, 3, 5, 9])
        )
        links = self.rows(
            schema.LINKS, range(80), post_link_type_id=lambda: self.pick([1, 3, 3, 3])
        )
        badge_user_ids = [self.user() for _ in range(120)]
        badges = self.rows(
            schema.BADGES,
            badge_user_ids,
            badge_name=lambda: self.pick(["Helper", "helper", "Helper ", ""]),
        )
        return {
            schema.POSTS: self.posts(POST_IDS),
            schema.USERS: self.rows(schema.USERS, USER_IDS),
            schema.VOTES: self.with_copies(votes),
            schema.COMMENTS: self.with_copies(self.rows(schema.COMMENTS, range(250))),
            schema.HISTORY: self.with_copies(self.history()),
            schema.LINKS: self.with_copies(links),
            schema.BADGES: self.with_copies(badges),
        }

    def lines(self, folder, rows):
        fields = schema.TABLE_BY_FOLDER.get(folder, schema.VOTES).fields
        valid_xml = [
            xml_row(**{field.attribute: row[field.column] for field in fields})
            for row in rows
        ]
        texts = self.with_copies(
            [
                (
                    self.random.choice(_LINE_CORRUPTIONS)(t)
                    if self.random.random() < 0.3
                    else t
                )
                for t in valid_xml
            ]
        )
        lines = []
        for file_index, (name, last_line) in enumerate(_LAST_LINES.items()):
            content = [
                '\ufeff<?xml version="1.0"?>',
                "<table>",
                "",
                *texts[file_index::3],
                last_line,
            ]
            lines += [
                dict(zip(_LINES_SCHEMA.names, (f"{folder}/{name}", n, text)))
                for n, text in enumerate(content, 1)
            ]
        return lines

    def archives(self):
        tables = self.tables()
        activity_lines = [
            line
            for folder in ("votes", "comments", "badges", "posthistory", "postlinks")
            for line in self.lines(folder, tables[schema.TABLE_BY_FOLDER[folder]][:60])
        ]
        return {
            "post_lines": self.lines(
                "posts", self.posts(self.random.choices([*POST_IDS, None], k=300))
            ),
            "train_lines": self.lines("train", self.posts(POST_IDS)),
            "test_lines": self.lines("test", self.posts(POST_IDS[:60] * 2)),
            "user_lines": self.lines(
                "users", self.rows(schema.USERS, [self.user() for _ in range(80)])
            ),
            "activity_lines": activity_lines
            + self.lines("votes_old", tables[schema.VOTES][:9]),
        }

    def embeddings(self):
        invalid_vectors = [
            None,
            [],
            [0.0, 0.0, 0.0],
            [1.0, None, 2.0],
            [1.0, float("nan"), 2.0],
            [float("-inf"), 1.0, 2.0],
        ]
        valid_vectors = [
            [
                float(self.random.randint(-2, 3))
                for _ in range(self.random.choice([3, 3, 4]))
            ]
            for _ in range(70)
        ]
        return [
            {"vec_id": vec_id, "embedding": vector}
            for vec_id, vector in enumerate(invalid_vectors + valid_vectors)
        ]


def write_edge_case_site(output_dir, seed=1, empty=False):
    """Write every table to `output_dir` as Parquet (schema only if `empty`) and return the directory path."""
    generator = _SiteGenerator(seed)

    def write_table(name, rows, columns):
        pq.write_table(
            pa.Table.from_pylist([] if empty else rows, pa.schema(columns)),
            output_dir / f"{name}.parquet",
        )

    for table, rows in generator.tables().items():
        write_table(
            table.name,
            rows,
            [(field.column, _ARROW_TYPES[field.type]) for field in table.fields],
        )
    for name, lines in generator.archives().items():
        write_table(name, lines, _LINES_SCHEMA)
    write_table(
        "embeddings",
        generator.embeddings(),
        [("vec_id", pa.int64()), ("embedding", pa.list_(pa.float32()))],
    )
    return str(output_dir)
