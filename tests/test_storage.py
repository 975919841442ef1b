"""Tests for loads, merges and the workspace, with fault injection. All malformed XML here is synthetic."""

import gzip
import itertools
import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64

from tests.helpers import at, create_lines_df, collect_sorted_rows, write_file, xml_row
from threadmill.concurrency import run_concurrently
from threadmill.schema import POSTS
from threadmill.sources import files, keyed_table, workspace
from threadmill.sources.upserts import POST_UPSERT_SPEC

TRUNCATED_ROW = '<row Id="3" Score="'
EXPECTED_SUMMARY = [
    ("badges/0.xml", "badges", 1, 0, None, None),
    ("notes/0.xml", "notes", 1, 0, 9, 9),
    ("votes/0.xml", "votes", 2, 1, 1, 1),
    ("votes/[1].xml", "votes", 2, 0, 5, 5),
]


def stop(*args):
    raise InterruptedError


@pytest.fixture
def dump_dir(tmp_path):
    write_file(tmp_path / "dump/badges/0.xml", [xml_row(UserId=1, Name="Helper")])
    write_file(tmp_path / "dump/notes/0.xml", [xml_row(Id=9, Remark="undocumented")])
    write_file(
        tmp_path / "dump/votes/0.xml",
        ["<votes>", xml_row(Id=1), TRUNCATED_ROW, xml_row(Id=1)],
    )
    write_file(tmp_path / "dump/votes/[1].xml", [xml_row(Id=5), xml_row(Id="five")])
    return str(tmp_path / "dump")


def versions(spark, *posts):
    lines = [
        xml_row(Id=post_id, Score=score, LastActivityDate=day and at(day))
        for post_id, score, day in posts
    ]
    return POST_UPSERT_SPEC.versions(create_lines_df(spark, lines))


def read_scores(table):
    return collect_sorted_rows(table.read().select("post_id", "score"))


def test_merge_is_order_independent_and_idempotent(spark, tmp_path):
    batch_a = versions(
        spark, (1, 10, "2020-03-01"), (2, 20, None), (3, 31, "2020-01-01")
    )
    batch_b = versions(
        spark,
        (1, 11, "2020-02-01"),
        (2, 21, "1999-01-01"),
        (3, 30, "2020-01-01"),
        (4, 40, None),
    )
    for index, (first_batch, second_batch) in enumerate(
        itertools.permutations([batch_a, batch_b])
    ):
        table = POST_UPSERT_SPEC.open(spark, str(tmp_path / str(index)))
        for batch in (first_batch, second_batch, first_batch):
            table.merge(batch)
        assert read_scores(table) == [(1, 10), (2, 21), (3, 31), (4, 40)]


def test_interrupted_merge_leaves_table_unchanged(spark, tmp_path, monkeypatch):
    table = POST_UPSERT_SPEC.open(spark, str(tmp_path))
    table.merge(versions(spark, (1, 10, "2020-01-01")))
    update_df = versions(spark, (1, 11, "2020-02-01"))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "move", stop)
        table.merge(update_df)
    assert read_scores(table) == [(1, 10)]
    table.merge(update_df)
    assert read_scores(table) == [(1, 11)]


def test_small_merges_keep_snapshot_until_compaction_threshold(
    spark, tmp_path, monkeypatch
):
    def make_batch(ids, version):
        df = spark.range(ids.start, ids.stop, ids.step, numPartitions=1)
        return df.select(
            lit(version).alias("version"),
            "id",
            xxhash64("id", lit(version)).alias("payload"),
        )

    def merge_and_verify(ids, version):
        table.merge(make_batch(ids, version))
        expected.update({key: max(version, expected.get(key, 0)) for key in ids})
        assert collect_sorted_rows(table.read().select("id", "version")) == sorted(
            expected.items()
        )
        assert table.read().columns == ["version", "id", "payload"]
        return table.live_folders()

    monkeypatch.setattr(keyed_table, "MAX_PENDING_BATCHES", 2)
    table = keyed_table.KeyedTable(
        spark, str(tmp_path), make_batch(range(0), 0).schema, ["id"], ["version"]
    )
    expected = {}
    (snapshot,) = merge_and_verify(range(10_000), 5)
    for version, expected_dir_count in [(7, 2), (3, 3), (6, 2)]:
        live_dirs = merge_and_verify(range(0, 12_000, 100 * version), version)
        assert snapshot in live_dirs and len(live_dirs) == expected_dir_count
    (compacted_snapshot,) = merge_and_verify(range(0, 12_000, 3), 6)
    assert compacted_snapshot != snapshot


def test_scratch_space_removes_only_its_own_tables(spark):
    shared_dir = Path(workspace.get_shared_folder(spark))
    existing_df = workspace.materialize(spark.range(3))
    paths_before = set(shared_dir.iterdir())
    with workspace.scratch_space(spark):
        workspace.materialize(spark.range(5))
        run_concurrently(workspace.materialize, [spark.range(7)])
        assert len(set(shared_dir.iterdir()) - paths_before) == 2
    assert set(shared_dir.iterdir()) == paths_before
    assert existing_df.count() == 3


def test_iteration_checkpointer_keeps_only_latest_checkpoint(spark):
    shared_dir = Path(workspace.get_shared_folder(spark))
    checkpointer = workspace.IterationCheckpointer("doubling", total=F.sum("id"))
    df = spark.range(3)
    for _ in range(3):
        df, metrics = checkpointer.advance(df.withColumn("id", 2 * col("id")))
    assert metrics.total == 24 and collect_sorted_rows(df) == [(0,), (8,), (16,)]
    assert len(list(shared_dir.glob("*-doubling-*"))) == 1


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_checkpoint_dir(master):
    sc = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(SimpleNamespace(conf={}, sparkContext=sc))
