"""Read and write entity maps as text, with one ``(entity,canonical)`` pair per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailsift.functions.fields import (
    split_bracketed_fields,
    prevent_inlining,
    is_present,
)
from trailsift.scaling import lookup, materialize


def read_entity_map_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each ``raw_line`` under ``path``, with a ``line_id`` that sorts by file name, then position in the file."""
    line_id = F.struct(
        F.col("_metadata.file_name").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("serial"),
    )
    return spark.read.text(path).select(
        line_id.alias("line_id"), F.col("value").alias("raw_line")
    )


def parse_entity_map_lines(lines: DataFrame) -> DataFrame:
    """Add ``entity_id``, ``canonical_id`` and ``is_entry``, which is false if either ID is missing or empty."""
    entity = F.get("fields", 0)
    canonical = F.get("fields", 1)
    return lines.withColumn(
        "fields", prevent_inlining(split_bracketed_fields("raw_line"))
    ).select(
        *lines.columns,
        entity.alias("entity_id"),
        canonical.alias("canonical_id"),
        (is_present(entity) & is_present(canonical)).alias("is_entry"),
    )


def get_latest_entries(parsed: DataFrame) -> DataFrame:
    """Return the last ``canonical_id`` for each ``entity_id``, and its number of distinct targets as ``n_targets``."""
    targets = (
        parsed.filter("is_entry")
        .groupBy("entity_id", "canonical_id")
        .agg(F.max("line_id").alias("line_id"))
    )
    return targets.groupBy("entity_id").agg(
        F.max_by("canonical_id", "line_id").alias("canonical_id"),
        F.count("*").alias("n_targets"),
    )


def flag_chains(entries: DataFrame) -> DataFrame:
    """Add ``is_chained`` to materialized entries: true if the target is itself mapped to another entity."""
    remapped = entries.filter(F.col("entity_id") != F.col("canonical_id"))
    chain_flags = remapped.select(
        F.col("entity_id").alias("canonical_id"), F.lit(True).alias("is_chained")
    )
    flagged = lookup(entries, chain_flags, "canonical_id", "left")
    return flagged.select(
        *entries.columns, F.col("is_chained").isNotNull().alias("is_chained")
    )


def read_entity_map(spark: SparkSession, path: str) -> DataFrame:
    """Read an entity map and materialize the latest entry for each entity. Malformed lines are skipped."""
    return materialize(
        get_latest_entries(parse_entity_map_lines(read_entity_map_lines(spark, path)))
    )


def write_entity_map(mapping: DataFrame, path: str) -> None:
    """Write an entity map as text. The format has no quoting, so a comma or line break in an ID fails the job."""
    line = F.concat(F.lit("("), "entity_id", F.lit(","), "canonical_id", F.lit(")"))
    has_delimiter = F.concat("entity_id", "canonical_id").rlike(r"[,\r\n]")
    error_expr = F.raise_error(F.concat(F.lit("cannot be saved as a map line: "), line))
    mapping.select(F.when(has_delimiter, error_expr).otherwise(line)).write.text(path)
