"""Restore collector files from archived line tables, so that jobs can be run on historical data.

Lines round-trip exactly. The text reader strips a byte-order mark (BOM) at the start of a file, so an extra BOM is
prepended when the first line starts with one. A large file is restored as multiple part files, one per task that holds
some of its lines. Part files stay where their tasks wrote them and the original names are derived from their paths, so
the driver never has to list or move them individually.
"""

from __future__ import annotations

import hashlib
from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trailsift import storage
from trailsift.scaling import lookup, run_together

MAX_LAYOUTS = 10_000

BYTE_ORDER_MARK = "\ufeff"

# Partition columns that appear in the paths of restored part files.
LOG_LEVEL = "restored_log"
_LAYOUT_LEVEL = "restored_layout"
_FILE_LEVEL = "restored_file"


def _escape_first_line(is_first: Column) -> Column:
    needs_bom = is_first & F.col("raw_line").startswith(BYTE_ORDER_MARK)
    return F.concat(F.when(needs_bom, BYTE_ORDER_MARK).otherwise(""), "raw_line").alias(
        "raw_line"
    )


def _write_parts(
    lines: DataFrame,
    folder: str,
    partition_exprs: Mapping[str, Column],
    compression: str,
) -> None:
    """Write ``raw_line`` partitioned by ``partition_exprs``. The last partition value may end in ``~<number>``."""
    *_, last_col = key_cols = list(partition_exprs)
    keyed = lines.select(*partition_exprs.values(), "raw_line").toDF(
        *key_cols, "raw_line"
    )
    has_bom = F.col("raw_line").startswith(BYTE_ORDER_MARK)
    # Write the rare lines with a BOM to separate part files, where the first line can be identified.
    row_num = F.row_number().over(Window.partitionBy(*key_cols).orderBy("raw_line"))
    bom_df = keyed.filter(has_bom).withColumn(
        last_col, F.concat_ws("~", last_col, F.spark_partition_id().cast("string"))
    )
    numbered = (
        keyed.filter(~has_bom)
        .withColumn("place", F.lit(0))
        .union(bom_df.withColumn("place", row_num))
    )
    escaped = numbered.sortWithinPartitions(*key_cols, "place").select(
        *key_cols, _escape_first_line(F.col("place") == 1)
    )
    escaped.write.partitionBy(*key_cols).text(folder, compression=compression)


def _folder_key(path: Column, column: str) -> Column:
    """Extract the value of partition ``column`` from a restored part file's path, or null for any other path."""
    suffix = F.substring_index(path, f"/{column}=", -1)
    return F.when(
        path.contains(f"/{column}="),
        F.substring_index(F.substring_index(suffix, "/", 1), "~", 1),
    )


def layout_key(layout: str) -> str:
    """Return the partition value that ``restore_link_files`` uses for a layout."""
    return hashlib.sha256(layout.encode()).hexdigest()


def restored_link_names(path: Column) -> tuple[Column, Column]:
    """Extract the log name and ``layout_key`` from a path written by ``restore_link_files``; null for other paths."""
    return _folder_key(path, LOG_LEVEL), _folder_key(path, _LAYOUT_LEVEL)


def restore_link_files(
    lines: DataFrame, folder: str, by_layout: bool = False
) -> dict[date, str]:
    """Write archived link lines as gzip part files of ``links-<day>.csv.gz`` and return a glob pattern per day.

    With ``by_layout``, each part file contains a single layout.
    """
    layout = F.sha2("layout", 256) if by_layout else F.lit("all")
    log_name = F.concat(
        F.lit("links-"), F.col("log_day").cast("string"), F.lit(".csv.gz")
    )
    _write_parts(lines, folder, {LOG_LEVEL: log_name, _LAYOUT_LEVEL: layout}, "gzip")
    log_dirs = storage.list_names(lines.sparkSession, folder)
    days = (
        log_dir.removeprefix(f"{LOG_LEVEL}=links-").removesuffix(".csv.gz")
        for log_dir in log_dirs
    )
    return {
        date.fromisoformat(day): f"{folder}/{log_dir}/*"
        for day, log_dir in zip(days, log_dirs, strict=True)
    }


def restore_access_files(lines: DataFrame, folder: str) -> str:
    """Write archived access lines to ``folder`` and return it. Readers must be called with ``archived`` set.

    A ``file_name`` can be any string, so the output is partitioned by its digest and a manifest table stores the names.
    """
    digest = F.sha2("file_name", 256)
    manifest = (
        lines.select("file_name").distinct().select(digest.alias("digest"), "file_name")
    )
    run_together(
        lines.sparkSession,
        lambda: _write_parts(lines, f"{folder}/parts", {_FILE_LEVEL: digest}, "none"),
        lambda: manifest.write.parquet(f"{folder}/manifest"),
    )
    return folder


def read_restored_access_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``file_name`` and ``raw_line`` for every line that ``restore_access_files`` wrote to ``folder``."""
    manifest = spark.read.schema("digest string, file_name string").parquet(
        f"{folder}/manifest"
    )
    digest = _folder_key(F.col("_metadata.file_path"), _FILE_LEVEL).alias("digest")
    lines = spark.read.text(f"{folder}/parts", recursiveFileLookup=True).select(
        digest, "value"
    )
    return lookup(lines, manifest, "digest", "left").select(
        "file_name", F.col("value").alias("raw_line")
    )


def restore_entity_map(lines: DataFrame, folder: str) -> str:
    """Write archived entity map lines as text files in ``line_id`` order and return the output folder."""
    numbered = lines.orderBy("line_id").withColumn(
        "serial", F.monotonically_increasing_id()
    )
    # The low 33 bits of the ID are the row index within the partition, and therefore within the output file.
    numbered.select(_escape_first_line(F.col("serial") % (1 << 33) == 0)).write.text(
        folder
    )
    return folder


def restore_headers(headers: DataFrame, folder: str) -> dict[str, str]:
    """Write one header file per layout and return the paths keyed by layout."""
    rows = headers.take(MAX_LAYOUTS + 1)
    if len(rows) > MAX_LAYOUTS:
        raise ValueError(f"more than {MAX_LAYOUTS} layouts")
    header_paths = {
        row.layout: f"{folder}/header-{index}.csv" for index, row in enumerate(rows)
    }
    for row in rows:
        storage.write_bytes(
            headers.sparkSession,
            header_paths[row.layout],
            f"{row.header_line}\n".encode(),
        )
    return header_paths
