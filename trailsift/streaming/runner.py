"""Read file streams and apply each micro-batch to a job's state exactly once."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from trailsift.scaling import scratch_scope
from trailsift.sources.state import JobState, StateTable

# Approximate input size per micro-batch when processing a backlog.
BATCH_BYTES = 64 << 30

Changes = Mapping[StateTable, DataFrame]


def read_parquet_stream(spark: SparkSession, inbox: str, schema: str) -> DataFrame:
    """Stream Parquet files from ``inbox`` and its subdirectories using an explicit schema."""
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", BATCH_BYTES)
    # With the default maxFileAge, Spark would skip files more than a week older than the newest one.
    return reader.option("maxFileAge", "36500d").parquet(
        inbox, recursiveFileLookup=True
    )


def start_upserts(
    stream: DataFrame,
    output: str,
    compute_changes: Callable[[JobState, DataFrame, int], Changes],
) -> StreamingQuery:
    """Start a query that commits ``compute_changes(state, batch_df, batch_id)`` to the ``JobState`` in ``output``.

    Spark replays a batch if the query stopped before its completion was checkpointed. The state tracks committed
    batches, so replays are idempotent.
    """
    spark = stream.sparkSession
    state = JobState(spark, output)

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        step = f"batch-{batch_id}"
        if step in state.steps:
            # The batch must still be evaluated, or Spark's own aggregation state would miss its rows.
            batch_df.write.format("noop").mode("append").save()
            return
        with scratch_scope(spark):
            state.commit(step, compute_changes(state, batch_df, batch_id))

    writer = stream.writeStream.outputMode("update").option(
        "checkpointLocation", f"{output}/checkpoint"
    )
    return writer.foreachBatch(apply_batch).start()


def drain(query: StreamingQuery) -> None:
    """Wait for ``query`` to process all available files, then stop it."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()
