"""Represent a forest's subtrees as ranges of one Euler tour, so the number of rounds is independent of tree depth."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailsift.operators.components import NotConvergedError
from trailsift.scaling import lookup, materialize, number_rows, rebatch, release

# List nodes per batch. Limits a task's memory use and does not affect the result.
BATCH_STOPS = 1_000_000

MAX_PASSES = 200


def linked_list_prefix_sums(nodes: DataFrame, weights: Sequence[str]) -> DataFrame:
    """Compute exclusive prefix sums of ``weights`` over linked lists with node ID ``stop`` and a nullable ``next``.

    Each pass partitions a node by its own ID or its successor's, whichever hashes lower, and contracts each run of
    consecutive nodes in a batch into one node. That removes at least a third of the nodes, so total work is linear.
    """

    def contract(
        batches: Iterator[pa.RecordBatch], batch_size: int = BATCH_STOPS
    ) -> Iterator[pa.RecordBatch]:
        return (
            _contract_runs(batch, weights) for batch in rebatch(batches, batch_size)
        )

    names = ["stop", "next", *weights, "head", *(f"{name}_before" for name in weights)]
    nodes = nodes.select(
        *(F.col(name).cast("bigint") for name in names[: 2 + len(weights)])
    )
    passes = []
    for seed in range(MAX_PASSES):
        hashes = (
            F.struct(F.xxhash64(F.lit(seed), end).alias("lot"), F.col(end).alias("end"))
            for end in names[:2]
        )
        partitioned = (
            nodes.withColumn("at", F.least(*hashes)["end"])
            .repartition("at")
            .sortWithinPartitions("at")
        )
        passes.append(
            materialize(
                partitioned.mapInArrow(
                    contract, ", ".join(f"{name} bigint" for name in names)
                )
            )
        )
        nodes = passes[-1].filter(F.col("stop") == F.col("head")).select(*nodes.columns)
        if nodes.dropna(subset="next").isEmpty():
            break
    else:
        raise NotConvergedError(f"the tour is unfinished after {MAX_PASSES} passes")

    sums = passes.pop().select(
        "stop", *(F.col(f"{name}_before").alias(name) for name in weights)
    )
    for runs in reversed(passes):
        sum_cols = (
            (F.col(name) + F.col(f"{name}_before")).alias(name) for name in weights
        )
        joined = runs.drop(*weights).join(
            sums.withColumnRenamed("stop", "head"), "head"
        )
        previous_sums = sums
        sums = materialize(joined.select("stop", *sum_cols))
        release(previous_sums, runs)
    return sums


def _contract_runs(batch: pa.RecordBatch, weights: Sequence[str]) -> pa.RecordBatch:
    """Return each node with its run's successor, total weights and ``head``, and its prefix sums within the run."""
    values = np.column_stack([batch[name].to_numpy() for name in weights])
    successor = pc.index_in(batch["next"], batch["stop"]).fill_null(-1).to_numpy()
    non_tails = np.flatnonzero(successor >= 0)
    tails = np.flatnonzero(successor < 0)
    head = np.arange(len(batch))
    prefix = np.zeros_like(values)
    head[successor[non_tails]], prefix[successor[non_tails]] = (
        non_tails,
        values[non_tails],
    )
    for _ in range(len(batch).bit_length()):
        if np.array_equal(next_head := head[head], head):
            break
        prefix, head = prefix + prefix[head], next_head
    tail = np.zeros_like(head)
    tail[head[tails]] = tails
    last = tail[head]
    columns = [
        batch["stop"],
        batch["next"].take(last),
        *(prefix + values)[last].T,
        batch["stop"].take(head),
        *prefix.T,
    ]
    return pa.record_batch(
        columns,
        ["stop", "next", *weights, "head", *(f"{name}_before" for name in weights)],
    )


def subtree_ranges(forest: DataFrame) -> DataFrame:
    """Add each vertex's Euler tour range and ``total`` subtree weight, and materialize the result.

    ``forest`` has the columns ``vertex``, ``parent`` (null for roots) and ``weight``. One tour covers all trees. It
    enters a vertex at step ``first``, exits at step ``last``, and visits exactly that vertex's subtree in between.
    """
    numbered = number_rows(forest, ["parent", "vertex"], "number")
    number = F.col("number")
    last_root = numbered.filter(F.col("parent").isNull()).count()
    child_ranges = numbered.groupBy("parent").agg(
        F.min(number).alias("eldest"), F.max(number).alias("youngest")
    )
    vertices = materialize(
        numbered.join(
            child_ranges.withColumnRenamed("parent", "vertex"), "vertex", "left"
        )
    )
    last_children = vertices.select(
        F.col("youngest").alias("number"), number.alias("parent_number")
    ).dropna()

    # The tour enters a vertex at list node 2 * number and exits it at node 2 * number + 1. Siblings have consecutive
    # numbers.
    entries = vertices.select(
        2 * number, F.coalesce(2 * F.col("eldest"), 2 * number + 1), F.lit(1), "weight"
    )
    successor = F.when(
        number != last_root,
        F.coalesce(2 * F.col("parent_number") + 1, 2 * (number + 1)),
    )
    exits = vertices.join(last_children, "number", "left").select(
        2 * number + 1, successor, F.lit(1), F.lit(0)
    )
    sums = linked_list_prefix_sums(
        entries.union(exits).toDF("stop", "next", "steps", "weight"),
        ["steps", "weight"],
    )
    ranges = sums.groupBy(F.shiftright("stop", 1).alias("number")).agg(
        F.min("steps").alias("first"),
        F.max("steps").alias("last"),
        (F.max("weight") - F.min("weight")).alias("total"),
    )
    return materialize(numbered.join(ranges, "number").drop("number"))


def range_min_max(ranges: DataFrame, points: DataFrame) -> DataFrame:
    """Return the min (``low``) and max (``high``) of the points ``(step, value)`` in each range ``[first, last)``.

    ``ranges`` must be materialized and unique on ``first``. Ranges without points are omitted. Each range decomposes
    into at most two aligned spans per power-of-two length, and the min and max are computed once per span.
    """
    length = F.col("last") - F.col("first")
    n_levels = (ranges.agg(F.max(length)).first()[0] or 1).bit_length()
    low = F.min("low").alias("low")
    high = F.max("high").alias("high")
    step_bounds = points.groupBy("step").agg(
        F.min("value").alias("low"), F.max("value").alias("high")
    )
    # Range-partition by step so that a span's points are partially aggregated before the shuffle.
    levels = step_bounds.repartitionByRange("step")
    levels = levels.withColumn(
        "level", F.explode(F.sequence(F.lit(0), F.lit(n_levels - 1)))
    )
    spans = levels.groupBy(
        "level", F.expr("shiftright(step, level)").alias("span")
    ).agg(low, high)

    start = F.expr("-shiftright(-first, level)")
    stop = F.expr("shiftright(last, level)")
    unpaired = F.array_compact(
        F.array(F.when(start % 2 == 1, start), F.when(stop % 2 == 1, stop - 1))
    )
    probes = ranges.select(
        "first",
        "last",
        F.explode(F.sequence(F.lit(0), F.length(F.bin(length)) - 1)).alias("level"),
    )
    probes = probes.filter(start < stop).select(
        "first", "level", F.explode(unpaired).alias("span")
    )
    return (
        lookup(probes, materialize(spans), ["level", "span"])
        .groupBy("first")
        .agg(low, high)
    )
