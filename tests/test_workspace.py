"""Tests that operators clean up intermediate tables in the shared directory and shuffle files on executors."""

import time
from pathlib import Path

from threadmill.sources.files import list_data_entries
from threadmill.sources.workspace import materialize, get_shared_folder, stores_result


def list_shuffle_files(spark):
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().getLocalDiskDirs()
    )
    return {
        file
        for local_dir in local_dirs
        for file in Path(local_dir).rglob("shuffle_*.data")
    }


def test_stores_result_cleans_up_intermediate_tables_and_shuffle_files(spark):
    @stores_result
    def distinct_halves(df):
        return materialize(df.repartition(3)).selectExpr("id div 2 AS half").distinct()

    tables_before = set(list_data_entries(spark, get_shared_folder(spark)))
    shuffle_files_before = list_shuffle_files(spark)
    assert sorted(distinct_halves(spark.range(4)).collect()) == [(0,), (1,)]
    (result_table,) = (
        set(list_data_entries(spark, get_shared_folder(spark))) - tables_before
    )
    assert "distinct_halves" in result_table

    deadline = time.monotonic() + 5
    while list_shuffle_files(spark) - shuffle_files_before:
        assert time.monotonic() < deadline
        time.sleep(0.05)
