"""Helpers for building test DataFrames and comparing results."""

import re
from datetime import datetime
from pathlib import Path
from xml.sax.saxutils import quoteattr

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

at = datetime.fromisoformat

# Disable broadcast joins and AQE partition coalescing so small inputs get the same query plans as large ones.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def create_df(spark, ddl, rows):
    """Create a DataFrame from tuples or dicts. Missing dict keys become nulls."""
    schema = StructType.fromDDL(ddl)
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def create_lines_df(spark, lines, file_name="posts/0.xml"):
    rows = [(file_name, line_no, line) for line_no, line in enumerate(lines, 1)]
    return create_df(spark, "file_name string, line_no bigint, line_text string", rows)


def xml_row(**attributes):
    def quote_value(value):
        return quoteattr(
            value.isoformat() if isinstance(value, datetime) else str(value)
        )

    return (
        "  <row "
        + "".join(
            f"{name}={quote_value(v)} "
            for name, v in attributes.items()
            if v is not None
        )
        + "/>"
    )


def write_file(path, lines):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")


def _sort_key(row):
    return [
        (value is None, round(value, 6) if isinstance(value, float) else value)
        for value in row
    ]


def collect_sorted_rows(df):
    return sorted(map(tuple, df.collect()), key=_sort_key)


def assert_rows_equal(df, expected):
    """Assert that `df` has exactly the expected rows, ignoring order and comparing floats with a tolerance."""
    actual = collect_sorted_rows(df)
    expected = sorted(map(tuple, expected), key=_sort_key)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == tuple(
            pytest.approx(v, rel=1e-9, abs=1e-11) if isinstance(v, float) else v
            for v in expected_row
        )


def run_sql(data_dir, sql):
    """Run a DuckDB query over the Parquet tables in `data_dir` and return the column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            source = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{source}'")
        cursor = connection.execute(sql)
        return [column[0] for column in cursor.description], cursor.fetchall()


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def reference_tokenize(body, min_length=1):
    tokens = (token.removesuffix("\n") for token in body.split(" "))
    return [
        token.lower()
        for token in tokens
        if len(token) >= min_length and re.fullmatch(r"\w+", token)
    ]


def reference_split_tags(tags_raw):
    return tags_raw.replace("<", " ").replace(">", " ").split()


def pairwise_auc(labels_and_scores):
    labels_and_scores = list(labels_and_scores)
    positives, negatives = (
        [score for label, score in labels_and_scores if label == target]
        for target in (1, 0)
    )
    return sum((p > n) + (p == n) / 2 for p in positives for n in negatives) / (
        len(positives) * len(negatives)
    )
