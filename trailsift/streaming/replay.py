"""Replay historical data through a streaming job for backfills or backtesting."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trailsift import storage
from trailsift.scaling import scratch_path

REPLAY_BATCHES = 3


def replay(
    df: DataFrame,
    arrival_order: Column,
    start_query: Callable[[str], StreamingQuery],
    n_batches: int = REPLAY_BATCHES,
) -> None:
    """Replay ``df`` unchanged through the query returned by ``start_query(inbox)``, then stop the query.

    ``arrival_order`` is a numeric column that increases in arrival order. Its range is split into ``n_batches``
    equal-width buckets. Each bucket is moved into the input directory once the previous one has been processed.
    """
    spark = df.sparkSession
    position = arrival_order.cast("double")
    lower_bound, upper_bound = df.agg(F.min(position), F.max(position)).first()
    bucket = F.width_bucket(
        position,
        F.lit(lower_bound).cast("double"),
        F.lit(upper_bound).cast("double"),
        n_batches,
    )
    staging_dir = scratch_path(spark, "waiting")
    inbox = scratch_path(spark, "inbox")
    df.withColumn("delivery", F.least(bucket, F.lit(n_batches))).write.partitionBy(
        "delivery"
    ).parquet(staging_dir)

    storage.make_folder(spark, inbox)
    query = start_query(inbox)
    try:
        for bucket_id in sorted(
            int(name.removeprefix("delivery="))
            for name in storage.list_names(spark, staging_dir)
        ):
            storage.rename(
                spark, f"{staging_dir}/delivery={bucket_id}", f"{inbox}/{bucket_id}"
            )
            # Wait twice: a directory listing that started before the move can make the first call return early.
            query.processAllAvailable()
            query.processAllAvailable()
    finally:
        query.stop()
