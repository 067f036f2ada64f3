"""Parquet state tables that a daily or streaming job updates incrementally.

Each step writes only its new and changed rows to new folders, followed by a small commit file that lists the folders of
each table. The commit is atomic across all of a job's tables, and readers never see the output of an interrupted step.
Tables are bucketed by their lookup columns, so a step of any size shuffles only its own rows, never the history. Steps
with few keys also use predicate pushdown to skip files and pages. Time-partitioned tables, which may be heavily skewed
towards one key, are partitioned by day and written in sorted ranges.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, chain, takewhile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from trailsift import storage
from trailsift.frames import create_local_df
from trailsift.scaling import (
    estimated_bytes,
    first_per_group,
    fits_broadcast,
    lookup,
    run_together,
    shuffle_width,
)
from trailsift.sources.buckets import read_buckets, write_buckets

# When a tier reaches this many folders, they are compacted into one folder in the next tier. This keeps both the
# number of folders read and the write amplification logarithmic in the number of steps.
TIER_FOLDERS = 16

# Maximum key count and step size for pushing a key filter down into the history scan. Both affect performance only,
# not results.
PUSHED_KEYS = 256
SMALL_STEP_BYTES = 32 << 10

_VERSION = "_version"
_DAY = "_day"

# Increment whenever the layout or a job's tables change, so that older state is rejected rather than misread.
FORMAT = 3


class StateFormatError(ValueError):
    """Raised when a state folder was written by an incompatible version of the library."""


@dataclass(frozen=True)
class StateTable:
    """Definition of a job state table. Rows are upserted by ``key``; without a key, the table is append-only.

    An append-only table can set ``found_by`` to lookup columns that have few rows per value. Alternatively, it can set
    ``timed_by`` to a string column and a ``timestamp_ntz`` column, if steps read only specific days of specific values.
    """

    name: str
    schema: str
    key: tuple[str, ...] = ()
    found_by: tuple[str, ...] = ()
    timed_by: tuple[str, str] | None = None

    @property
    def bucket_columns(self) -> tuple[str, ...]:
        """The columns that the table is bucketed by, if any."""
        return self.key or self.found_by

    @property
    def leading_column(self) -> str | None:
        """The first sort column of the table's files, if any."""
        return next(iter(self.bucket_columns or self.timed_by or ()), None)


class JobState:
    """The state tables under one folder, as of the latest commit. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        commits = storage.list_names(spark, f"{path}/commits")
        self.steps = [name.removesuffix(".json").partition("_")[2] for name in commits]
        last_commit = (
            json.loads(storage.read_bytes(spark, f"{path}/commits/{commits[-1]}"))
            if commits
            else None
        )
        if last_commit and last_commit.get("format") != FORMAT:
            raise StateFormatError(
                f"{path} is not in state format {FORMAT}; build it again in a new folder"
            )
        self._tiers: dict[str, list[list[str]]] = (
            last_commit["tiers"] if last_commit else {}
        )
        self._n_buckets: int = (
            last_commit["n_buckets"] if last_commit else shuffle_width(spark)
        )
        self._staged: dict[str, tuple[DataFrame, str]] = {}

    def stage(self, table: StateTable, df: DataFrame) -> DataFrame:
        """Stage ``df`` for the next commit to ``table`` and return a DataFrame that reads the staged rows.

        This saves a step from materializing the rows separately to reuse them. They stay invisible to readers until the
        returned DataFrame is passed to ``commit``, which reuses the staged folder.
        """
        folder = self._write_folder(table, self._stamped(table, df))
        staged = self._versioned(table, [folder]).drop(_VERSION, _DAY)
        self._staged[table.name] = staged, folder
        return staged

    def commit(self, step: str, changes: Mapping[StateTable, DataFrame]) -> None:
        """Atomically upsert ``changes`` and record ``step`` as applied."""
        if step in self.steps:
            raise ValueError(f"step {step} is already applied to {self.path}")
        write_fns = [partial(self._write, table, df) for table, df in changes.items()]
        write_results = zip(changes, run_together(self.spark, *write_fns), strict=True)
        tiers = self._tiers | {
            table.name: table_tiers for table, table_tiers in write_results
        }
        commit_file = f"{self.path}/commits/{len(self.steps):010d}_{step}.json"
        commit_json = json.dumps(
            {"format": FORMAT, "n_buckets": self._n_buckets, "tiers": tiers}
        )
        storage.write_bytes(self.spark, commit_file, commit_json.encode())
        self.steps.append(step)
        self._tiers = tiers
        self._staged.clear()

    def read(self, table: StateTable, keys: DataFrame | None = None) -> DataFrame:
        """Return the current rows of ``table``, optionally semi-joined to ``keys`` on all columns of ``keys``."""
        folders = self._folders(table)
        df = self._versioned(table, folders)
        if keys is not None and folders:
            df = (
                _prune_by_keys(df, keys, table.leading_column)
                if _is_small(keys)
                else df
            )
            join_fn = (
                df.join
                if set(keys.columns) == set(table.bucket_columns)
                else partial(lookup, df)
            )
            df = join_fn(keys, keys.columns, "left_semi").select(*df.columns)
        if len(folders) > 1:
            df = _newest(table, df)
        return df.drop(_VERSION, _DAY)

    def has(self, table: StateTable) -> bool:
        """Return whether any committed step has written to ``table``."""
        return table.name in self._tiers

    def attach(self, table: StateTable, df: DataFrame) -> DataFrame:
        """Left join ``df`` to ``table`` on the table's bucket columns. ``df`` must be unique on those columns."""
        join_keys = list(table.bucket_columns)
        return df.join(
            self.read(table, df.select(*join_keys) if _is_small(df) else None),
            join_keys,
            "left",
        )

    def read_days(self, table: StateTable, key_days: DataFrame) -> DataFrame:
        """Return a superset of the rows in a time-partitioned table that match ``key_days`` on string key and ``day``.

        ``key_days`` should be materialized. Other day partitions are pruned. For the days with the fewest keys, a key
        filter is pushed down, so a late record reads only its own pages of an old day, whatever else the step needs.
        """
        stored = self._versioned(table, self._folders(table))
        day = F.col(_DAY)
        if not self.has(table):
            return stored.drop(_VERSION, _DAY)
        key_days = key_days.select(table.leading_column, "day").distinct()
        day_counts = sorted(
            key_days.groupBy("day").count().collect(), key=lambda row: row["count"]
        )
        n_sparse = sum(
            total <= PUSHED_KEYS
            for total in accumulate(row["count"] for row in day_counts)
        )
        sparse_days, dense_days = (
            [row.day for row in rows]
            for rows in (day_counts[:n_sparse], day_counts[n_sparse:])
        )
        pruned = _prune_by_keys(
            stored,
            key_days.filter(F.col("day").isin(sparse_days)),
            table.leading_column,
        )
        return (
            stored.filter(day.isin(dense_days))
            .union(pruned.filter(day.isin(sparse_days)))
            .drop(_VERSION, _DAY)
        )

    def unseen(self, table: StateTable, df: DataFrame) -> DataFrame:
        """Anti-join ``df`` against the full history of ``table``, on all columns of ``df``.

        For a small step, the history is first filtered to the matching rows to avoid sorting it.
        """
        if not self.has(table):
            return df
        history = self._versioned(table, self._folders(table))
        if _is_small(df):
            history = _prune_by_keys(history, df, table.leading_column)
        if fits_broadcast(df):
            history = lookup(history, df, df.columns, "left_semi")
        return df.join(history, df.columns, "left_anti")

    def accumulated(
        self,
        table: StateTable,
        deltas: DataFrame,
        stored: DataFrame | None = None,
        **merge: Callable[[str], Column],
    ) -> DataFrame:
        """Merge ``deltas`` (one row per key) with the stored rows, summing each column unless ``merge`` overrides it.

        Pass ``stored`` if the rows for these keys have already been read, to avoid scanning the history twice.
        """
        if not self.has(table):
            return deltas
        if stored is None:
            stored = self.read(table, deltas.select(*table.key))
        agg_exprs = [
            merge.get(name, F.sum)(name).alias(name)
            for name in stored.columns
            if name not in table.key
        ]
        return stored.unionByName(deltas).groupBy(*table.key).agg(*agg_exprs)

    def _folders(self, table: StateTable) -> list[str]:
        return [folder for tier in self._tiers.get(table.name, []) for folder in tier]

    def _versioned(self, table: StateTable, folders: list[str]) -> DataFrame:
        schema = f"{table.schema}, {_VERSION} int" + (
            f", {_DAY} date" if table.timed_by else ""
        )
        base_path = f"{self.path}/{table.name}"
        if not folders:
            return create_local_df(self.spark, [], schema)
        if table.bucket_columns:
            return read_buckets(
                self.spark,
                base_path,
                folders,
                schema,
                table.bucket_columns,
                self._n_buckets,
            )
        paths = (f"{base_path}/{folder}" for folder in folders)
        return (
            self.spark.read.schema(schema)
            .option("basePath", base_path)
            .parquet(*paths)
            .drop("step")
        )

    def _write(self, table: StateTable, df: DataFrame) -> list[list[str]]:
        """Write a step's rows, compacting any tiers that become full, and return the table's updated tiers."""
        tiers = self._tiers.get(table.name, [])
        full_tiers = list(takewhile(lambda tier: len(tier) + 1 >= TIER_FOLDERS, tiers))
        staged, folder = self._staged.get(table.name, (None, None))
        if full_tiers:
            merged = self._stamped(table, df).unionByName(
                self._versioned(table, list(chain(*full_tiers)))
            )
            folder = self._write_folder(table, _newest(table, merged))
        elif df is not staged:
            folder = self._write_folder(table, self._stamped(table, df))
        target_tier, *higher_tiers = tiers[len(full_tiers) :] or [[]]
        return [*([] for _ in full_tiers), [*target_tier, folder], *higher_tiers]

    def _stamped(self, table: StateTable, df: DataFrame) -> DataFrame:
        columns = [
            F.col(field.name).cast(field.dataType)
            for field in StructType.fromDDL(table.schema)
        ]
        df = df.select(*columns, F.lit(len(self.steps)).alias(_VERSION))
        return (
            df.withColumn(_DAY, F.col(table.timed_by[1]).cast("date"))
            if table.timed_by
            else df
        )

    def _write_folder(self, table: StateTable, df: DataFrame) -> str:
        folder = f"step={len(self.steps):010d}-{uuid.uuid4().hex}"
        path = f"{self.path}/{table.name}/{folder}"
        if table.bucket_columns:
            write_buckets(df, path, table.bucket_columns, self._n_buckets)
        elif table.timed_by:
            sort_cols = list(dict.fromkeys([_DAY, *table.timed_by, *df.columns]))
            df.repartitionByRange(*sort_cols).sortWithinPartitions(
                *sort_cols
            ).write.partitionBy(_DAY).parquet(path)
        else:
            df.write.parquet(path)
        return folder


def _is_small(df: DataFrame) -> bool:
    return estimated_bytes(df) <= SMALL_STEP_BYTES


def _prune_by_keys(
    stored: DataFrame, keys: DataFrame, sort_col: str | None
) -> DataFrame:
    """Push a filter on ``sort_col`` down into ``stored``, if it is a string column and there are few ``keys``."""
    if sort_col not in keys.columns or keys.schema[sort_col].dataType != StringType():
        return stored
    values = [
        value for (value,) in keys.select(sort_col).dropna().take(PUSHED_KEYS + 1)
    ]
    # Invalid UTF-8 bytes become U+FFFD in a pushed-down filter, which would then miss the matching rows.
    if len(values) > PUSHED_KEYS or any("\ufffd" in value for value in values):
        return stored
    return stored.filter(F.col(sort_col).isin(values))


def _newest(table: StateTable, df: DataFrame) -> DataFrame:
    return first_per_group(df, table.key, [F.desc(_VERSION)], 1) if table.key else df
