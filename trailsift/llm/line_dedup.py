"""Deduplicate lines such as menus and licence notes across documents, keeping them only in their first document.

Only hashes are sorted. They are range-partitioned by hash, document and position together, so a hot line that makes up
a third of the corpus is spread over many partitions. Each task streams through its partition and takes a hash's first
document from the first row of its run. Only a partition's first run can have started in an earlier partition; that case
is resolved with a table of two boundary rows per partition.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailsift.llm import keep_bitmaps
from trailsift.llm.arrays import counts_to_offsets, ragged_range, find_run_offsets
from trailsift.llm.joins import get_columns, unique_column_name
from trailsift.llm.words import prepare_for_python_workers, text_batches
from trailsift.scaling import lookup, materialize, release

# Shorter lines, such as blank ones and closing brackets, recur without being boilerplate.
MIN_KEY_LENGTH = 10

# Characters trimmed from both ends of a line.
WHITE_SPACE = " \t\n\v\f\r"

_HASH_COLUMNS = ("high", "low")
_SORT_COLUMNS = (*_HASH_COLUMNS, "doc_id", "position")
_OCCURRENCE_SCHEMA = (
    "high bigint, low bigint, doc_id bigint, position int, text_hash bigint"
)

# Partition-local status of an occurrence: a duplicate; a duplicate unless its document is the first with that hash
# across all partitions; or the partition's first occurrence of a hash that may also appear in another partition.
_REPEATED, _UNDECIDED, _BORDER = 0, 1, 2


def _split_lines(texts: pa.Array) -> pa.Array:
    return pc.split_pattern(texts.fill_null(""), "\n")


def hash_lines(documents: DataFrame, min_length: int = MIN_KEY_LENGTH) -> DataFrame:
    """Return the 128-bit key hash, document and ``position`` of each line whose key is at least ``min_length`` long."""

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches):
            lines = _split_lines(batch["text"])
            keys = pc.ascii_lower(pc.ascii_trim(lines.flatten(), WHITE_SPACE))
            is_eligible = pc.greater_equal(pc.utf8_length(keys), min_length)
            digests = b"".join(
                map(
                    xxhash.xxh3_128_digest,
                    keys.filter(is_eligible).cast(pa.large_binary()).to_pylist(),
                )
            )
            high, low = np.frombuffer(digests, "<i8").reshape(-1, 2).T
            row_indices = pc.list_parent_indices(lines).filter(is_eligible)
            positions = pa.array(
                ragged_range(lines.value_lengths().to_numpy()), pa.int32()
            ).filter(is_eligible)
            columns = [
                high,
                low,
                batch["doc_id"].take(row_indices),
                positions,
                batch["text_hash"].take(row_indices),
            ]
            yield pa.record_batch(columns, [*_SORT_COLUMNS, "text_hash"])

    texts = documents.select(
        F.col("doc_id").cast("bigint"), F.xxhash64("text").alias("text_hash"), "text"
    )
    return prepare_for_python_workers(texts.dropna(subset="doc_id")).mapInArrow(
        hash_batches, _OCCURRENCE_SCHEMA
    )


def range_partition_and_sort(occurrences: DataFrame) -> DataFrame:
    """Range-partition the output of ``hash_lines`` roughly evenly and sort it by hash, document and position."""
    return occurrences.repartitionByRange(*_SORT_COLUMNS).sortWithinPartitions(
        *_SORT_COLUMNS
    )


def _find_duplicates_in_partition(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Flag duplicates in one sorted partition, carrying over only the current run's first row between batches."""

    def with_status(rows: pa.RecordBatch, status: int) -> pa.RecordBatch:
        return rows.append_column(
            "finding", pa.array(np.full(len(rows), status, np.int8))
        )

    first_row = run_start_row = None
    for batch in filter(len, batches):
        if first_row is None:
            first_row = run_start_row = batch[:1]
        rows = pa.concat_batches([run_start_row, batch])
        high, low, doc_ids = (
            rows[name].to_numpy() for name in (*_HASH_COLUMNS, "doc_id")
        )
        run_offsets = find_run_offsets(high, low)
        is_duplicate = doc_ids != np.repeat(
            doc_ids[run_offsets[:-1]], np.diff(run_offsets)
        )
        in_first_run = (high == first_row["high"][0].as_py()) & (
            low == first_row["low"][0].as_py()
        )
        yield with_status(batch.filter(is_duplicate[1:]), _REPEATED)
        yield with_status(batch.filter((in_first_run & ~is_duplicate)[1:]), _UNDECIDED)
        run_start_row = rows.slice(run_offsets[-2], 1)
    if first_row is not None:
        yield with_status(pa.concat_batches([first_row, run_start_row]), _BORDER)


def find_repeated_lines(occurrences: DataFrame) -> DataFrame:
    """Filter materialized ``hash_lines`` output to rows whose hash also occurs in a document with a smaller id."""
    flagged = materialize(
        range_partition_and_sort(occurrences).mapInArrow(
            _find_duplicates_in_partition, f"{_OCCURRENCE_SCHEMA}, finding tinyint"
        )
    )
    status = F.col("finding")
    first_docs = (
        flagged.filter(status == _BORDER)
        .groupBy(*_HASH_COLUMNS)
        .agg(F.min("doc_id").alias("owner"))
    )
    undecided = lookup(
        flagged.filter(status == _UNDECIDED), materialize(first_docs), _HASH_COLUMNS
    )
    cross_partition_duplicates = undecided.filter(
        F.col("doc_id") != F.col("owner")
    ).drop("owner")
    return (
        flagged.filter(status == _REPEATED)
        .unionByName(cross_partition_duplicates)
        .drop("finding")
    )


def find_keep_bitmaps(
    documents: DataFrame, min_length: int = MIN_KEY_LENGTH
) -> DataFrame:
    """Materialize the ``doc_id``, ``text_hash`` and ``keep`` bitmap of every text that has lines to drop.

    Texts are split on ``\\n``; a null or empty text is one empty line. A line's deduplication key is the line with
    ASCII whitespace trimmed and A-Z lowercased. Lines whose key has at least ``min_length`` code points are dropped
    from all documents except the one with the smallest ``doc_id``, which keeps all its occurrences. Keys are compared
    by a 128-bit hash of the full key. No text is shuffled.

    Rows that share an id count as one document, and each of their distinct texts gets its own bitmap. Rows with a null
    id are excluded from deduplication. Other columns are ignored, and empty input yields no rows.
    """
    occurrences = materialize(hash_lines(documents, min_length))
    duplicates_by_text = find_repeated_lines(occurrences).groupBy("doc_id", "text_hash")
    release(occurrences)
    # A text has fewer lines than bytes, so this list is bounded by the size of one input row.
    positions = duplicates_by_text.agg(
        F.sort_array(F.collect_set("position")).alias("positions")
    )
    bitmap = F.arrow_udf(keep_bitmaps.encode, "binary")("positions")
    return materialize(positions.select("doc_id", "text_hash", bitmap.alias("keep")))


def _filter_lines(texts: pa.Array, bitmaps: pa.Array) -> pa.Array:
    lines = _split_lines(texts)
    n_lines = lines.value_lengths().to_numpy().astype(np.int64)
    keep_mask = keep_bitmaps.decode(bitmaps, n_lines)
    offsets = counts_to_offsets(keep_mask)[counts_to_offsets(n_lines)]
    kept_lines = pa.LargeListArray.from_arrays(
        offsets, lines.flatten().filter(keep_mask)
    )
    cleaned_texts = pc.binary_join(kept_lines, pa.scalar("\n", texts.type))
    return pa.StructArray.from_arrays(
        [cleaned_texts, n_lines, n_lines - np.diff(offsets)],
        ["text", "n_lines", "n_dropped"],
    )


def apply_keep_bitmaps(documents: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Filter each ``text`` to its kept lines, adding the original line count ``n_lines`` and ``n_dropped``.

    A bitmap applies only to the text it was computed for; a row without one keeps all its lines. A text that is null
    or has all its lines dropped becomes empty. Columns with the two new names are overwritten; others are preserved.
    """
    hash_col, bitmap_col, result_col = (
        unique_column_name(documents, base_name)
        for base_name in ("text_hash", "keep", "kept")
    )
    hashed = prepare_for_python_workers(documents).withColumn(
        hash_col, F.xxhash64("text")
    )
    joined = lookup(
        hashed,
        bitmaps.toDF("doc_id", hash_col, bitmap_col),
        ["doc_id", hash_col],
        "left",
    )
    filter_lines_udf = F.arrow_udf(
        _filter_lines, "text string, n_lines bigint, n_dropped bigint"
    )
    cleaned = joined.select(
        *get_columns(documents), filter_lines_udf("text", bitmap_col).alias(result_col)
    )
    return cleaned.withColumns(
        {name: F.col(result_col)[name] for name in ("text", "n_lines", "n_dropped")}
    ).drop(result_col)


def drop_repeated_lines(
    documents: DataFrame, min_length: int = MIN_KEY_LENGTH
) -> DataFrame:
    """Deduplicate lines across documents. See ``find_keep_bitmaps`` and ``apply_keep_bitmaps`` for edge cases."""
    return apply_keep_bitmaps(documents, find_keep_bitmaps(documents, min_length))
