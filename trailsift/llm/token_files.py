"""Read and write a corpus as range-coded token ids, ordered by ``doc_id``.

``blocks`` stores one ``range_coder`` block per Parquet row, along with the ids and lengths of its documents.
Parquet is only a container: it lets Spark commit the files safely on any storage and split them for reading.
Each range partition of documents is one *part*, and ``parts`` records its starting token offset.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailsift.frames import create_local_df
from trailsift.llm.arrays import (
    counts_to_offsets,
    pack_binary_column,
    unpack_binary_column,
)
from trailsift.llm.range_coder import CorruptBlockError, decode_block, encode_block
from trailsift.llm.tokenizing import TOKEN_ID_DTYPE, SharedTokenizer
from trailsift.llm.words import limit_arrow_batch_size
from trailsift.scaling import lookup, rebatch
from trailsift.sources.sinks import require_path_absent

BLOCK_IDS = 3_200_000

BLOCKS_SCHEMA = "start bigint, n_ids bigint, doc_ids array<bigint>, lengths array<bigint>, block binary"
PARTS_SCHEMA = "part int, part_start bigint"
DOCUMENT_IDS_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"

# Blocks are already compressed, and are large enough that the writer must check its page size after every row.
_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.page.size.row.check.min": "1",
}


def write_token_files(
    documents: DataFrame,
    path: str,
    tokenizer: SharedTokenizer,
    block_ids: int = BLOCK_IDS,
) -> None:
    """Tokenize each ``text`` without truncation and write the token ids to ``path``, which must not exist.

    A block ends with the document that brings it to ``block_ids`` tokens, so a very long text produces a larger block.
    A null or empty text produces only the end token. All rows are written, including duplicates; null ids sort first,
    and rows that share an id are ordered by a hash of their text. Other columns are ignored, and empty input produces
    files with no blocks.
    """
    spark = documents.sparkSession
    require_path_absent(spark, path)
    limit_arrow_batch_size(spark)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenized = (
            pa.record_batch(
                {"doc_id": batch["doc_id"], "ids": pack_binary_column(ids, offsets)}
            )
            for batch, ids, offsets in tokenizer.encode_batches(batches)
        )
        start = 0
        for rows in rebatch(
            tokenized,
            4 * block_ids,
            lambda batch: pc.binary_length(batch["ids"]).to_numpy(),
        ):
            ids, offsets = unpack_binary_column(rows["ids"], TOKEN_ID_DTYPE)
            doc_ids = pa.ListArray.from_arrays([0, len(rows)], rows["doc_id"])
            block_columns = {
                "doc_ids": doc_ids,
                "lengths": [np.diff(offsets)],
                "block": [encode_block(ids)],
            }
            yield pa.record_batch(
                {"start": [start], "n_ids": [len(ids)], **block_columns}
            )
            start += len(ids)

    # Using the input partition id as the last sort key lets range partitioning split even large runs of identical rows.
    sort_keys = {
        "doc_id": F.col("doc_id").cast("bigint"),
        "draw": F.xxhash64("text"),
        "origin": F.spark_partition_id(),
    }
    partitioned = (
        documents.select("doc_id", "text")
        .withColumns(sort_keys)
        .repartitionByRange(*sort_keys)
    )
    blocks = (
        partitioned.sortWithinPartitions(*sort_keys)
        .select("doc_id", "text")
        .mapInArrow(encode_partition, BLOCKS_SCHEMA)
    )
    blocks.withColumn("part", F.spark_partition_id()).write.options(
        **_PARQUET_OPTIONS
    ).parquet(f"{path}/blocks")

    part_sizes = dict(
        sorted(_read_blocks(spark, path).groupBy("part").sum("n_ids").collect())
    )
    parts = create_local_df(
        spark, zip(part_sizes, accumulate(part_sizes.values(), initial=0)), PARTS_SCHEMA
    )
    parts.repartition(1).write.parquet(f"{path}/parts")


def _read_blocks(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(f"{BLOCKS_SCHEMA}, part int").parquet(f"{path}/blocks")


def _decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for row in (row for batch in batches for row in batch.to_struct_array()):
        ids = decode_block(row["block"].as_py())
        lengths = row["lengths"].values
        offsets = counts_to_offsets(lengths.to_numpy())
        if offsets[-1] != len(ids):
            raise CorruptBlockError(
                "a block of token ids does not match the lengths of its documents"
            )
        starts = row["part_start"].as_py() + row["start"].as_py() + offsets[:-1]
        doc_columns = {
            "doc_id": row["doc_ids"].values,
            "start": starts,
            "n_tokens": lengths,
        }
        yield pa.record_batch({**doc_columns, "ids": pack_binary_column(ids, offsets)})


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per document: ``doc_id``, ``start`` (its global token offset), ``n_tokens`` and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers, with the end token last. A corrupt block fails the read.
    """
    parts = spark.read.schema(PARTS_SCHEMA).parquet(f"{path}/parts")
    return lookup(_read_blocks(spark, path), parts, "part").mapInArrow(
        _decode_batches, DOCUMENT_IDS_SCHEMA
    )
