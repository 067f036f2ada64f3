"""Read and write bucketed Parquet folders, which can be joined and grouped on their bucket columns without a shuffle.

Spark only supports bucketing through its catalog, so a folder is registered as an external table just long enough to
write it or plan its scan. Dropping an external table does not delete its files.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from trailsift import storage
from trailsift.scaling import scratch_path, shuffle_width

# Number of delta folders at which a log compacts them into one.
MAX_ADDITIONS = 8


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"trailsift_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def write_buckets(
    rows: DataFrame, folder: str, columns: Sequence[str], n_buckets: int
) -> None:
    """Write a new folder with one sorted file per bucket."""
    spark = rows.sparkSession
    writer = (
        rows.repartition(n_buckets, *columns)
        .write.bucketBy(n_buckets, *columns)
        .sortBy(*columns)
    )
    with _temp_table_name(spark) as table_name:
        writer.saveAsTable(
            table_name, format="parquet", path=storage.qualified_path(spark, folder)
        )


def read_buckets(
    spark: SparkSession,
    parent: str,
    folders: Sequence[str],
    schema: str,
    columns: Sequence[str],
    n_buckets: int,
) -> DataFrame:
    """Read ``folders`` under ``parent`` as one table. They must all have the same bucket spec."""
    pattern = f"{storage.escape_glob(storage.qualified_path(spark, parent))}/{{{','.join(folders)}}}"
    escaped_pattern = pattern.replace("\\", "\\\\").replace("'", "\\'")
    bucket_spec = f"CLUSTERED BY ({', '.join(columns)}) INTO {n_buckets} BUCKETS"
    with _temp_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema}) USING parquet {bucket_spec} LOCATION '{escaped_pattern}'"
        )
        return spark.table(table_name)


class BucketedLog:
    """An append-only, bucketed intermediate table for loops that change few rows per iteration.

    The first append is the base and later ones are deltas. ``merge`` reduces rows to a smaller, equivalent set by
    grouping on at least the bucket columns. It is used to compact the deltas periodically, so readers open few folders
    and the base is never rewritten. Previously returned DataFrames remain valid.
    """

    def __init__(
        self,
        spark: SparkSession,
        columns: Sequence[str],
        max_buckets: int,
        merge: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> None:
        self._spark = spark
        self._columns = columns
        self._merge = merge
        self._path = scratch_path(spark, "log")
        self._n_buckets = min(max_buckets, shuffle_width(spark))
        self._folders: list[str] = []
        self._newest: DataFrame | None = None
        self._schema = ""

    def append(self, rows: DataFrame, merged: bool = False) -> DataFrame:
        """Append ``rows`` and return them as stored. With ``merged``, merge them first, in the bucketing shuffle."""
        if len(self._folders) > MAX_ADDITIONS:
            self._folders[1:] = [
                self._write(self._merge(self._read(self._folders[1:])))
            ]
        self._schema = ", ".join(f"`{name}` {dtype}" for name, dtype in rows.dtypes)
        repartitioned = rows.repartition(self._n_buckets, *self._columns)
        self._folders.append(
            self._write(self._merge(repartitioned) if merged else rows)
        )
        self._newest = self._read(self._folders[-1:])
        return self._newest

    def read(self) -> DataFrame:
        """Return all rows appended so far. Requires at least one prior append."""
        return self._read(self._folders) if len(self._folders) > 1 else self._newest

    def read_merged(self, keys: DataFrame | None = None) -> DataFrame:
        """Return the merged rows, optionally filtered to those matching ``keys`` on the bucket columns.

        The first append is assumed to be merged already.
        """
        rows = (
            self.read()
            if keys is None
            else self.read().join(keys, list(self._columns), "left_semi")
        )
        return self._merge(rows) if len(self._folders) > 1 else rows

    def _write(self, rows: DataFrame) -> str:
        folder = uuid.uuid4().hex
        write_buckets(rows, f"{self._path}/{folder}", self._columns, self._n_buckets)
        return folder

    def _read(self, folders: Sequence[str]) -> DataFrame:
        return read_buckets(
            self._spark,
            self._path,
            folders,
            self._schema,
            self._columns,
            self._n_buckets,
        )
