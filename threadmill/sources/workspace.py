"""Intermediate tables in the shared folder named by `spark.checkpoint.dir`.

Whatever is read more than once, or ends a long lineage, is written there as Parquet. Such a table
outlives any executor, lets each reader prune columns, and tells the planner its true size.
"""

from __future__ import annotations

import logging
import re
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import Column, DataFrame, Row, SparkSession

from threadmill.session import changed_settings
from threadmill.sources.files import resolve_hadoop_path

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_log = logging.getLogger(__name__)
_scratch_folders: ContextVar[list[str]] = ContextVar("scratch_folders")


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach. Only a single-machine session may leave it unset."""
    context = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", context.master):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="threadmill-"))
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """A path in the shared folder that nothing else uses."""
    folder = f"{get_shared_folder(spark)}/threadmill-{spark.sparkContext.applicationId}-{purpose}-{uuid.uuid4().hex}"
    _scratch_folders.get([]).append(folder)
    return folder


def _remove_scratch_folder(spark: SparkSession, folder: str) -> None:
    """Remove a folder that came from `new_folder`."""
    file_system, path = resolve_hadoop_path(spark, folder)
    file_system.delete(path, True)


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """On leaving, remove the folders that `new_folder` handed out inside the block.

    Results are lazy and may read those folders, so write or collect them inside the block.
    """
    folders: list[str] = []
    token = _scratch_folders.set(folders)
    try:
        yield
    finally:
        _scratch_folders.reset(token)
        for folder in folders:
            _remove_scratch_folder(spark, folder)


def stores_result(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Make an operator on a DataFrame run at once and leave nothing on disk but its result.

    The shuffle files of each step go as soon as its table is written, and those tables when the result is.
    """

    @wraps(operator)
    def run(rows: DataFrame, /, *arguments, **options) -> DataFrame:
        spark = rows.sparkSession
        folder = new_scratch_path(spark, operator.__name__.strip("_"))
        with scratch_space(spark), changed_settings(spark, _SHUFFLE_CLEANUP_SETTINGS):
            return write_and_reload(operator(rows, *arguments, **options), folder)

    return run


def write_and_reload(
    rows: DataFrame, path: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Write a new table and return it as read back. An existing path is an error."""
    rows.write.options(**(options or {})).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, options: Mapping[str, str] | None = None) -> DataFrame:
    """Compute `rows` now and cut their lineage. `options` go to the Parquet writer."""
    return write_and_reload(rows, new_scratch_path(rows.sparkSession, "step"), options)


def materialize_with_metrics(
    rows: DataFrame, **measures: Column
) -> tuple[DataFrame, Row]:
    """Like `materialize`, and also return some aggregates over the whole table."""
    table = materialize(rows)
    return table, _collect_metrics(table, measures)


def _collect_metrics(table: DataFrame, measures: Mapping[str, Column]) -> Row:
    return table.agg(
        *(measure.alias(name) for name, measure in measures.items())
    ).first()


class IterationCheckpointer:
    """The successive tables of an iterative algorithm. However many steps it takes, at most two are stored."""

    def __init__(self, purpose: str, **measures: Column):
        self._purpose, self._measures = purpose, measures
        self._folder: str | None = None

    def advance(self, rows: DataFrame) -> tuple[DataFrame, Row]:
        """Store and measure the next table. The one before is removed and must not be read again."""
        spark = rows.sparkSession
        superseded, self._folder = self._folder, new_scratch_path(spark, self._purpose)
        table = write_and_reload(rows, self._folder)
        if superseded:
            _remove_scratch_folder(spark, superseded)
        measured = _collect_metrics(table, self._measures)
        _log.info("%s: %s", self._purpose, measured.asDict())
        return table, measured


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Keep rows on the executors for a few actions in a row. Lost partitions are computed again."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
