from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows, executed_plan, create_df
from trailsift.scaling import (
    first_per_group,
    hot_key_test,
    lookup,
    materialize,
    number_rows,
    rank_within,
    rebatch,
    release,
    run_together,
    scratch_scope,
    skew,
    tiled_join,
)
from trailsift.scaling.lineage import get_checkpoint_dir


def create_skewed_df(spark, n_rows):
    key = F.when(F.col("id") % 3 == 0, 0).when(F.col("id") % 100 != 1, F.col("id"))
    return spark.range(0, n_rows, numPartitions=8).select(key.alias("key"))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_unsalted_join(spark, as_if_huge, how):
    df = create_skewed_df(spark, 600)
    lookup_df = create_df(
        spark,
        "key int, value string",
        (0, "hot"),
        (0, "twice"),
        (2, "cold"),
        (None, "null"),
        (-1, "unused"),
    )
    salted_df = lookup(df, lookup_df, "key", how)
    assert "_salt" in executed_plan(salted_df)
    assert_rows(salted_df, df.join(lookup_df, "key", how).collect())


def test_lookup_spreads_identical_hot_key_rows_across_partitions(
    spark, as_if_huge, many_partitions
):
    joined_df = lookup(
        create_skewed_df(spark, 9000), spark.range(9000).toDF("key"), "key"
    )
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < 9000 / 4


def test_lookup_broadcasts_only_small_tables(spark):
    df = create_skewed_df(spark, 100)
    assert "BroadcastHashJoin" in executed_plan(
        lookup(df, spark.range(1000).toDF("key"), "key", "left")
    )
    assert "Broadcast" not in executed_plan(
        lookup(df, spark.range(10**9).toDF("key"), "key", "left")
    )


def test_lookup_does_not_broadcast_table_with_large_uncompressed_size(spark):
    df = materialize(
        spark.range(120_000).select(F.concat(F.lit("x" * 1200), "id").alias("key"))
    )
    assert (
        sum(Path(urlparse(file).path).stat().st_size for file in df.inputFiles())
        < 10 << 20
    )
    assert "Broadcast" not in executed_plan(lookup(df, df, "key", "left_semi"))
    assert "BroadcastHashJoin" in executed_plan(
        lookup(df, df.filter("key LIKE '%00'"), "key", "left_semi")
    )


def test_only_frequent_keys_are_hot(spark):
    df = create_skewed_df(spark, 300_000)
    assert_rows(df.filter(hot_key_test(df, ["key"])).distinct(), [(0,)])
    assert hot_key_test(spark.range(300_000), ["id"]) is None


def test_row_numbers_are_consecutive_across_partitions(spark, many_partitions):
    numbered_df = number_rows(spark.range(1000), [F.desc("id")], "number", start=5)
    assert len(numbered_df.inputFiles()) == 8
    assert_rows(numbered_df, [(n, 1004 - n) for n in range(1000)])


def test_rank_within_handles_groups_spanning_partitions(spark, many_partitions):
    df = spark.range(100).withColumn("late", F.col("id") >= 90)
    expected = [(n, False, n, 89 - n) for n in range(90)] + [
        (n, True, n - 90, 99 - n) for n in range(90, 100)
    ]
    assert_rows(rank_within(df, ["late"], ["id"]), expected)


def test_first_per_group_applies_partial_limit_before_shuffle(spark):
    df = spark.range(0, 100, numPartitions=4).withColumn("parity", F.col("id") % 2)
    limited_df = first_per_group(df, ["parity"], ["id"], 2)
    assert "row_number(), 2, Partial" in executed_plan(limited_df)
    assert_rows(limited_df, [(0, 0), (2, 0), (1, 1), (3, 1)])


def test_intermediate_tables_stay_in_checkpoint_dir_until_scope_exits(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        (inner_df,) = run_together(spark, lambda: materialize(spark.range(3)))
        file = Path(urlparse(inner_df.inputFiles()[0]).path)
        assert file.exists()
        assert file.is_relative_to(urlparse(get_checkpoint_dir(spark)).path)
    assert not file.exists()
    assert outer_df.count() == 3


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match=r"spark\.checkpoint\.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
    assert (
        get_checkpoint_dir(
            SimpleNamespace(
                sparkContext=context, conf={"spark.checkpoint.dir": "/shared"}
            )
        )
        == "/shared"
    )


def test_tiled_join_spreads_hot_key_output_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(skew, "TILE_ROWS", 10)
    left_df, right_df = (
        spark.range(150).select(F.greatest("id", F.lit(120)), "id").toDF("key", name)
        for name in "ab"
    )
    joined_df = tiled_join(left_df, right_df, "key")
    assert_rows(joined_df, left_df.join(right_df, "key").collect())
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 4


def test_release_deletes_only_materialized_tables(spark, tmp_path):
    spark.range(3).write.parquet(f"{tmp_path}/given")
    dfs = materialize(spark.range(3)), spark.read.parquet(f"{tmp_path}/given")
    files = [Path(urlparse(df.inputFiles()[0]).path) for df in dfs]
    release(*dfs)
    assert [file.exists() for file in files] == [False, True]


def test_rebatch_splits_and_merges_batches_by_weight():
    batches = [
        pa.record_batch({"n": pa.array(values, pa.int64())})
        for values in ([1, 2], [], [3, 9, 1, 1], [1])
    ]
    rebatched = rebatch(batches, 5, lambda batch: batch["n"].to_numpy())
    assert [batch["n"].to_pylist() for batch in rebatched] == [
        [1, 2, 3],
        [9],
        [1, 1, 1],
    ]
