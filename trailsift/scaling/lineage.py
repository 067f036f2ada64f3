"""Materialize intermediate tables in the cluster's shared checkpoint directory.

An intermediate result is written as Parquet rather than cached. It survives the loss of any executor, later
steps read only the columns they need, and its exact size is known when a join is planned.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

from trailsift.storage import ScratchPath, TemporaryFolder

# Writer options for a table that is only read after its write completes, and so needs no ``_SUCCESS`` marker.
NO_SUCCESS_FILE = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}

_scope: ContextVar[TemporaryFolder | None] = ContextVar("scratch_scope", default=None)
_materialized_paths: WeakKeyDictionary[DataFrame, ScratchPath] = WeakKeyDictionary()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``.

    Only a local session, whose tasks run in its own process, may leave it unset. It then uses the folder that
    Spark keeps for the application's files.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return SparkFiles.getRootDirectory()


@functools.lru_cache(maxsize=8)
def _session_folder(spark: SparkSession, parent: str) -> TemporaryFolder:
    return TemporaryFolder(spark, parent)


def _new_scratch_path(spark: SparkSession, name: str) -> ScratchPath:
    scratch_dir = _scope.get() or _session_folder(spark, get_checkpoint_dir(spark))
    return ScratchPath(spark, scratch_dir.path, name)


def scratch_path(spark: SparkSession, name: str) -> str:
    """Return an unused path on shared storage, deleted when the ``scratch_scope`` or the application ends."""
    return _new_scratch_path(spark, name).path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate tables created in the block on exit, so long-running jobs do not accumulate them."""
    with TemporaryFolder(spark, get_checkpoint_dir(spark)) as scratch_dir:
        token = _scope.set(scratch_dir)
        try:
            yield
        finally:
            _scope.reset(token)


def _store(rows: DataFrame, spark: SparkSession, place: ScratchPath) -> DataFrame:
    rows.write.options(**NO_SUCCESS_FILE).parquet(place.path)
    materialized_df = spark.read.schema(rows.schema).parquet(place.path)
    _materialized_paths[materialized_df] = place
    return materialized_df


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to Parquet once and read it back with ``spark``, which defaults to the DataFrame's session."""
    spark = spark or rows.sparkSession
    return _store(rows, spark, _new_scratch_path(spark, "table"))


def materialize_alone(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and delete the intermediate tables it created."""
    output_path = _new_scratch_path(spark, "table")
    with scratch_scope(spark):
        return _store(compute(), spark, output_path)


def release(*tables: DataFrame) -> None:
    """Delete the files of ``materialize`` results that are no longer needed. Other DataFrames are ignored."""
    for table in tables:
        if path := _materialized_paths.pop(table, None):
            path.remove()
