"""Utilities for mitigating data skew, especially in joins where one key holds a large share of the rows."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from trailsift.scaling.lineage import materialize

# Approximate row count at which a key is hot. Sampling only affects partitioning, never the results.
HOT_KEY_ROWS = 20_000
SAMPLE_FRACTION = 0.005
MAX_HOT_KEYS = 4096

# Approximate number of salts per shuffle partition, divided among a join's hot keys in proportion to row count.
SALTS_PER_PARTITION = 8

# A key need not be split if its rows make up at most this fraction of an average shuffle partition.
WHOLE_KEY_SHARE = 1 / 8

# Spark's minimum file split size, and the minimum input size that justifies a compute-heavy task.
MIN_SPLIT_BYTES = 4 << 20
MIN_TASK_BYTES = 256 << 10

# Minimum input size that justifies a lightweight task.
FULL_TASK_BYTES = 2 << 20

# A key with many rows on both sides of a join is processed in tiles of about this many rows per side.
TILE_ROWS = 256

# A broadcast table may take MAX_EXPANSION_FACTOR times the broadcast threshold in memory. Measuring is skipped only
# if it would fit even at DEFAULT_EXPANSION_FACTOR, which is three times Snappy's maximum compression ratio.
MAX_EXPANSION_FACTOR = 6
DEFAULT_EXPANSION_FACTOR = 64

_SALT = "_salt"

_memory_bytes_cache: WeakKeyDictionary[DataFrame, int] = WeakKeyDictionary()
_hot_keys_cache: WeakKeyDictionary[DataFrame, dict[tuple, dict[int, float]]] = (
    WeakKeyDictionary()
)


def shuffle_width(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for ``rows``, which is based on file sizes for a stored table."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _broadcast_threshold(table: DataFrame) -> int:
    return (
        table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def _estimate_memory_bytes(table: DataFrame) -> int:
    """Estimate the in-memory size of ``table``: 8 bytes per value, plus the length of variable-length values."""
    sizes = [F.lit(8 * len(table.columns))]
    renamed_df = table.toDF(*(f"c{i}" for i in range(len(table.columns))))
    for field in renamed_df.schema:
        if isinstance(
            field.dataType, (StringType, BinaryType, ArrayType, MapType, StructType)
        ):
            sizes.append(
                F.coalesce(
                    F.octet_length(F.col(field.name).cast("string")).cast("bigint"),
                    F.lit(0),
                )
            )
    return renamed_df.agg(F.sum(sum(sizes))).first()[0] or 0


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether ``table`` is small enough to broadcast.

    Its input files must fit within ``spark.sql.autoBroadcastJoinThreshold``. Unless they are far below that, its
    in-memory size is also measured, since highly compressible text can take many times its stored size in memory.
    """
    stored_bytes = estimated_bytes(table)
    threshold = _broadcast_threshold(table)
    if (
        stored_bytes > threshold
        or stored_bytes * DEFAULT_EXPANSION_FACTOR <= threshold * MAX_EXPANSION_FACTOR
    ):
        return stored_bytes <= threshold
    if table not in _memory_bytes_cache:
        _memory_bytes_cache[table] = _estimate_memory_bytes(table)
    return _memory_bytes_cache[table] <= threshold * MAX_EXPANSION_FACTOR


def task_count(rows: DataFrame) -> int:
    """Return the maximum useful number of tasks or buckets for the stored size of ``rows``."""
    return min(max(1, math.ceil(estimated_bytes(rows) / FULL_TASK_BYTES)), 2**31 - 1)


def spread(rows: DataFrame) -> DataFrame:
    """Repartition ahead of expensive per-row work if the input is too small to give each core a file split."""
    if rows.isStreaming:
        return rows
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimated_bytes(rows)
    n_partitions = min(n_cores, size_bytes // MIN_TASK_BYTES)
    return (
        rows.repartition(n_partitions)
        if n_partitions > max(1, size_bytes // MIN_SPLIT_BYTES)
        else rows
    )


def _find_hot_keys(
    rows: DataFrame, keys: Sequence[str], weight: str | None
) -> dict[int, float]:
    """Estimate each hot key's row count, most frequent first, from a sample or the counts in column ``weight``.

    Keys are identified by hash, so the result is small regardless of key length. A key that isn't among the
    ``MAX_HOT_KEYS`` most frequent cannot hold more than about ``1 / MAX_HOT_KEYS`` of the rows.
    """
    source_df = rows if weight else rows.select(*keys).sample(SAMPLE_FRACTION, seed=0)
    n_rows = F.sum(weight) if weight else F.count("*") / SAMPLE_FRACTION
    hot_keys_df = (
        source_df.groupBy(F.xxhash64(*keys))
        .agg(n_rows.alias("n_rows"))
        .filter(F.col("n_rows") >= HOT_KEY_ROWS)
    )
    return dict(hot_keys_df.orderBy(F.desc("n_rows")).take(MAX_HOT_KEYS))


def _get_hot_keys(
    rows: DataFrame, keys: Sequence[str], weight: str | None = None
) -> dict[int, float]:
    """Memoize ``_find_hot_keys`` per DataFrame, so iterative jobs do not rescan a static input on every iteration."""
    cache = _hot_keys_cache.setdefault(rows, {})
    cache_key = (*keys, weight)
    if cache_key not in cache:
        cache[cache_key] = _find_hot_keys(rows, keys, weight)
    return cache[cache_key]


def hot_key_test(
    rows: DataFrame, keys: Sequence[str], weight: str | None = None
) -> Column | None:
    """Return a predicate matching the hot keys in the columns ``keys``, or None if there are none.

    ``weight`` names the count column if ``rows`` is pre-aggregated.
    """
    hot_keys = _get_hot_keys(rows, keys, weight)
    return F.xxhash64(*keys).isin(list(hot_keys)) if hot_keys else None


def oversized_key_test(rows: DataFrame, key: str, weight: str) -> Column:
    """Return a predicate matching the values of column ``key`` that would skew a shuffle unless split across tasks.

    Column ``weight`` holds the amount of work each row represents. At most ``MAX_HOT_KEYS`` values are matched.
    """
    key_weights = (
        rows.select(F.xxhash64(key).alias("hash"), weight)
        .rollup("hash")
        .agg(F.sum(weight).alias("n_rows"))
    )
    top_keys = dict(
        key_weights.filter(F.col("n_rows") > 0)
        .orderBy(F.desc("n_rows"))
        .take(MAX_HOT_KEYS + 1)
    )
    # Hashes are never null, so the null key is the rollup's grand total.
    total = top_keys.pop(None, 0)
    threshold = WHOLE_KEY_SHARE * total / shuffle_width(rows.sparkSession)
    return F.xxhash64(key).isin(
        [key_hash for key_hash, n_rows in top_keys.items() if n_rows > threshold]
    )


def _salt_count(
    keys: Sequence[str], hot_keys: dict[int, float], n_partitions: int
) -> Column:
    """Return the number of salts for a row's key: scaled by row count for hot keys, and 1 otherwise."""
    rows_per_salt = sum(hot_keys.values()) / (SALTS_PER_PARTITION * n_partitions)
    entries = ", ".join(
        f"{key}L, {min(n_partitions, math.ceil(n_rows / rows_per_salt))}"
        for key, n_rows in hot_keys.items()
    )
    key_hash = F.xxhash64(*keys)
    return F.when(
        key_hash.isin(list(hot_keys)), F.expr(f"map({entries})")[key_hash]
    ).otherwise(1)


def part_counts(
    rows: DataFrame, key: str, weight: str | None = None
) -> Callable[[str], Column]:
    """Return a function mapping a column of ``key`` values to salt counts, based on their frequency in ``rows``."""
    hot_keys = _get_hot_keys(rows, [key], weight)
    n_partitions = shuffle_width(rows.sparkSession)
    return lambda column: (
        _salt_count([column], hot_keys, n_partitions) if hot_keys else F.lit(1)
    )


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    like: DataFrame | None = None,
    weight: str | None = None,
) -> DataFrame:
    """Join ``rows``, whose join keys may be skewed, to a lookup ``table`` with few rows per key.

    A stored table, or a filter or aggregate of one, is broadcast if it is small enough. Otherwise hot keys
    are salted across the shuffle partitions and only their lookup rows are replicated.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. ``like`` is a cheaper DataFrame with the same key
    distribution as ``rows``, used to detect hot keys, and ``weight`` is its count column if it is pre-aggregated. A
    stream cannot be sampled, so it is salted only if ``like`` is given; otherwise its batch size bounds the skew.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a lookup cannot be a {how} join")
    join_keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(table):
        return rows.join(F.broadcast(table), join_keys, how)

    def prevent_broadcast(df: DataFrame) -> DataFrame:
        # Without the hint, Spark would still auto-broadcast the table based on its stored size.
        return (
            df.hint("merge")
            if estimated_bytes(table) <= _broadcast_threshold(table)
            else df
        )

    key_source_df = rows if like is None else like
    hot_keys = (
        {}
        if key_source_df.isStreaming
        else _get_hot_keys(key_source_df, join_keys, weight)
    )
    if not hot_keys:
        return rows.join(prevent_broadcast(table), join_keys, how)

    # Salting by input partition ID also distributes identical rows, and is deterministic across task retries.
    n_salts = _salt_count(join_keys, hot_keys, shuffle_width(rows.sparkSession))
    salted_df = rows.withColumn(_SALT, F.spark_partition_id() % n_salts)
    type_aligned_df = table.withColumns(
        {key: F.col(key).cast(rows.schema[key].dataType) for key in join_keys}
    )
    replicated_df = type_aligned_df.withColumn(
        _SALT, F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return salted_df.join(
        prevent_broadcast(replicated_df), [*join_keys, _SALT], how
    ).drop(_SALT)


def tiled_join(left: DataFrame, right: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Perform a many-to-many inner join of two DataFrames of distinct rows. Both inputs are read twice.

    Each key's cross product is split into tiles that are joined independently, so tasks are balanced by output size.
    The partition count is fixed because the join's input size does not predict its output size.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    sides = {"_row": left, "_column": right}
    tile_counts = [
        df.groupBy(*join_keys).agg(F.ceil(F.count("*") / TILE_ROWS).alias(f"{axis}s"))
        for axis, df in sides.items()
    ]
    tile_grid = materialize(tile_counts[0].join(tile_counts[1], join_keys))

    def partition_by_tile(axis: str, other_axis: str) -> DataFrame:
        df = sides[axis]
        tile_index = F.pmod(F.xxhash64(*df.columns), F.col(f"{axis}s")).alias(axis)
        other_indices = F.explode(
            F.sequence(F.lit(0), F.col(f"{other_axis}s") - 1)
        ).alias(other_axis)
        tiled_df = lookup(df, tile_grid, join_keys).select(
            *df.columns, tile_index, other_indices
        )
        return tiled_df.repartition(shuffle_width(df.sparkSession), *join_keys, *sides)

    return (
        partition_by_tile("_row", "_column")
        .join(partition_by_tile("_column", "_row").hint("merge"), [*join_keys, *sides])
        .drop(*sides)
    )
