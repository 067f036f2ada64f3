"""Pack tokenized documents into fixed-capacity sequences using minimum bin slack bin packing.

Uses the heuristic of Gupta and Ho (1999), seeded with the longest piece as in Fleszar and Hindi (2002). Pieces of
equal length are interchangeable, so planning runs on the length histogram, whose size depends on the capacity rather
than the corpus, and one plan covers all documents. Each piece is then assigned a slot by its rank within its length.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trailsift.frames import create_local_df
from trailsift.llm.arrays import counts_to_offsets, pack_binary_column, ragged_range
from trailsift.llm.joins import get_columns, join_numeric_lookup
from trailsift.llm.tokenizing import SharedTokenizer
from trailsift.llm.words import prepare_for_python_workers
from trailsift.scaling import materialize

CAPACITY = 2048

# Bytes of text to tokenize for each batch returned to the JVM.
BATCH_BYTES = 2 << 20

PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"

# Each row maps a rank range of equal-length pieces to the same offsets in ``n_sequences`` consecutive sequences.
_SLOTS_SCHEMA = "length bigint, first_rank bigint, n_pieces bigint, first_sequence bigint, n_sequences bigint, first_offset bigint"


def split_into_pieces(
    documents: DataFrame, tokenizer: SharedTokenizer, capacity: int = CAPACITY
) -> DataFrame:
    """Tokenize each ``text`` in full and split it into pieces of ``capacity`` tokens; only the first may be shorter.

    Returns ``doc_id``, the zero-based ``piece`` index, ``start`` (token offset in the document), ``length``, and
    ``ids`` as little-endian uint32. A null or empty text yields one piece holding only the end token. Every row is
    processed independently, including duplicates and rows with a null id. Other columns are ignored.
    """

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, ids, doc_offsets in tokenizer.encode_batches(batches, BATCH_BYTES):
            n_full, remainder = np.divmod(np.diff(doc_offsets) - 1, capacity)
            row = np.repeat(np.arange(len(batch)), n_full + 1)
            piece = ragged_range(n_full + 1)
            lengths = np.where(piece == 0, remainder[row] + 1, capacity)
            offsets = counts_to_offsets(lengths)
            metadata = {
                "piece": piece.astype(np.int32),
                "start": offsets[:-1] - doc_offsets[row],
                "length": lengths,
            }
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row),
                    **metadata,
                    "ids": pack_binary_column(ids, offsets),
                }
            )

    return prepare_for_python_workers(
        documents.select(F.col("doc_id").cast("bigint"), "text")
    ).mapInArrow(split_batches, PIECES_SCHEMA)


def find_best_fit_combination(
    available: Mapping[int, int], lengths: list[int], free_space: int
) -> list[int]:
    """Return the available piece lengths that best fill ``free_space``, preferring longer pieces.

    ``lengths`` must be sorted ascending. Solves subset sum with a bitset: bit ``s`` is set if some subset of the
    pieces considered so far sums to ``s``.
    """
    sums = 1
    capacity_mask = (2 << free_space) - 1
    history = []
    for length in reversed(lengths[: bisect_right(lengths, free_space)]):
        for _ in range(min(available[length], free_space // length)):
            history.append((length, sums))
            sums |= sums << length & capacity_mask
        if sums >> free_space:
            break
    total, selected = sums.bit_length() - 1, []
    for length, prev_sums in reversed(history):
        if not prev_sums >> total & 1:
            selected.append(length)
            total -= length
    return selected


def plan_sequences(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter[int], int]]:
    """Yield length combinations that cover ``histogram``, each with the number of sequences it fills.

    A combination remains the best fit until its pieces run out, so all its repetitions are allocated in one step.
    """
    available = dict(histogram)
    lengths = sorted(histogram)
    while lengths:
        longest = lengths[-1]
        available[longest] -= 1
        combination = Counter(
            [
                longest,
                *find_best_fit_combination(available, lengths, capacity - longest),
            ]
        )
        available[longest] += 1
        n_sequences = min(
            available[length] // count for length, count in combination.items()
        )
        for length, count in combination.items():
            available[length] -= count * n_sequences
            if not available[length]:
                lengths.remove(length)
        yield combination, n_sequences


def _slots(histogram: Mapping[int, int], capacity: int) -> Iterator[tuple[int, ...]]:
    n_assigned, first_sequence = Counter(), 0
    for combination, n_sequences in plan_sequences(histogram, capacity):
        offset = 0
        for length, count in combination.items():
            yield length, n_assigned[
                length
            ], count * n_sequences, first_sequence, n_sequences, offset
            n_assigned[length] += count * n_sequences
            offset += count * length
        first_sequence += n_sequences


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Assign each row a zero-based ``sequence_id`` and a contiguous ``offset`` within it, based on its ``length``.

    Existing columns with these two names are replaced; all others are preserved. Duplicate rows each get their own
    slot, rows of equal length are assigned in input order, and empty input returns no rows. Raises ``ValueError`` if
    a length is null or not between 1 and ``capacity``, which ``split_into_pieces`` never produces.
    """
    pieces = pieces.drop("sequence_id", "offset")
    rows = pieces.select(
        F.struct(*get_columns(pieces)).alias("row"), F.col("length").cast("bigint")
    )
    id_cols = {
        "part": F.spark_partition_id(),
        "serial": F.monotonically_increasing_id(),
    }
    # Sort longest first: Parquet estimates page size from earlier rows, so ascending sizes would create huge pages.
    rows = materialize(rows.sortWithinPartitions(F.desc("length")).withColumns(id_cols))

    runs = rows.groupBy("length", "part").agg(
        F.count("*").alias("n_pieces"), F.min("serial").alias("first_serial")
    )
    n_preceding = F.sum("n_pieces").over(
        Window.partitionBy("length").orderBy("part")
    ) - F.col("n_pieces")
    runs = materialize(runs.withColumn("shift", n_preceding - F.col("first_serial")))
    histogram = dict(runs.groupBy("length").sum("n_pieces").take(capacity + 1))
    if not all(length is not None and 1 <= length <= capacity for length in histogram):
        raise ValueError(f"every piece must have a length from 1 to {capacity}")

    # The plan is safe to broadcast: it has a few rows per length, regardless of the number of pieces.
    slots = F.broadcast(
        create_local_df(pieces.sparkSession, _slots(histogram, capacity), _SLOTS_SCHEMA)
    )
    ranked = join_numeric_lookup(
        rows, runs.select("length", "part", "shift"), ["length", "part"]
    )
    candidates = ranked.join(slots, "length").withColumn(
        "turn", F.col("serial") + F.col("shift") - F.col("first_rank")
    )
    return candidates.filter(
        (F.col("turn") >= 0) & (F.col("turn") < F.col("n_pieces"))
    ).select(
        "row.*",
        (F.col("first_sequence") + F.col("turn") % F.col("n_sequences")).alias(
            "sequence_id"
        ),
        (
            F.col("first_offset") + F.expr("turn div n_sequences") * F.col("length")
        ).alias("offset"),
    )


def assemble_sequences(placed: DataFrame) -> DataFrame:
    """Group packed pieces by ``sequence_id`` into ordered ``doc_ids`` and ``lengths`` and concatenated ``ids``."""
    pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    ).alias("pieces")
    sequences = placed.groupBy("sequence_id").agg(pieces)
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    output_cols = (
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.length").alias("lengths"),
        ids.alias("ids"),
    )
    return sequences.select("sequence_id", *output_cols)
