"""Ingest raw lines into tables. Every line is written to either ``output/table`` or ``output/quarantine``."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailsift.scaling import run_together
from trailsift.sources import entity_maps, link_logs
from trailsift.sources.access_logs import (
    ACCESS_FIELDS,
    parse_access_lines,
    read_access_lines,
    read_access_log,
)
from trailsift.sources.link_logs import DEFAULT_LAYOUT, HEADER_FIELDS, LinkLayout
from trailsift.sources.sinks import (
    replace_partitions,
    require_path_absent,
    write_report,
    write_table,
)
from trailsift.sources.tables import SchemaError, read_validated_parquet
from trailsift.storage import Paths


def _write_valid_and_quarantine(
    parsed: DataFrame, output: str, table: Sequence[str], quarantine: Sequence[str]
) -> list[DataFrame]:
    """Write ``ok`` rows to the table and all other rows to quarantine, selecting the given columns for each."""
    is_valid = F.col("status") == "ok"
    return run_together(
        parsed.sparkSession,
        lambda: write_table(parsed.filter(is_valid).select(*table), f"{output}/table"),
        lambda: write_table(
            parsed.filter(~is_valid).select(*quarantine, "status"),
            f"{output}/quarantine",
        ),
    )


def ingest_link_logs(
    spark: SparkSession,
    logs: Paths,
    output: str,
    layout: LinkLayout = DEFAULT_LAYOUT,
    quoted: bool = False,
) -> DataFrame:
    """Load daily link logs, with quote-aware parsing if ``quoted``. Reloading a day overwrites only its partition."""
    lines = link_logs.read_link_lines(spark, logs)
    days = {link_logs.day_of_file(path) for path in lines.inputFiles()}
    parsed = (
        link_logs.parse_quoted_link_lines if quoted else link_logs.parse_link_lines
    )(lines, layout)
    is_valid = F.col("status") == "ok"
    valid_rows = parsed.filter(is_valid).select("link_id", "entity_id", "log_day")
    invalid_rows = parsed.filter(~is_valid).drop("link_id", "entity_id", "differs")
    run_together(
        spark,
        lambda: replace_partitions(valid_rows, f"{output}/table", "log_day", days),
        lambda: replace_partitions(
            invalid_rows, f"{output}/quarantine", "log_day", days
        ),
    )
    return parsed.drop("source_file")


def ingest_link_lines_by_header(
    spark: SparkSession,
    lines: Paths,
    header_files: Mapping[str, str],
    output: str,
    fields: Mapping[str, str] = HEADER_FIELDS,
    strict: bool = False,
) -> DataFrame:
    """Load archived link lines with mixed layouts, resolving fields by name from header files.

    ``header_files`` maps layouts to header files, and ``fields`` maps output columns to header names. Missing fields
    are reported in ``output/unknown_fields.json`` before any line is read; ``strict`` raises ``SchemaError`` instead.
    """
    require_path_absent(spark, output)
    headers = {
        layout: link_logs.read_header(spark, path)
        for layout, path in header_files.items()
    }
    missing = {
        layout: [name for name in fields.values() if name not in header]
        for layout, header in headers.items()
    }
    unknown_fields = {layout: names for layout, names in missing.items() if names}
    if unknown_fields and strict:
        raise SchemaError(f"unknown field names, by layout: {unknown_fields}")
    write_report(spark, f"{output}/unknown_fields.json", unknown_fields)

    raw_lines = read_validated_parquet(spark, lines, "layout string, raw_line string")
    parsed = link_logs.parse_lines_by_header(raw_lines, headers, fields)
    _write_valid_and_quarantine(
        parsed, output, table=["layout", *fields], quarantine=raw_lines.columns
    )
    return parsed


def ingest_quoted_link_lines(
    spark: SparkSession, lines: Paths, output: str, layout: LinkLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Load archived link lines with quote-aware parsing, flagging those that a plain comma split would misparse."""
    require_path_absent(spark, output)
    raw_lines = read_validated_parquet(spark, lines, "line_id bigint, raw_line string")
    parsed = link_logs.parse_quoted_link_lines(raw_lines, layout)
    table, quarantine = _write_valid_and_quarantine(
        parsed,
        output,
        ["line_id", "link_id", "entity_id", "differs"],
        raw_lines.columns,
    )
    valid_rows = table.withColumn("status", F.lit("ok"))
    return valid_rows.unionByName(quarantine.drop("raw_line"), allowMissingColumns=True)


def ingest_access_logs(
    spark: SparkSession,
    logs: Paths,
    output: str,
    strict: bool = False,
    archived: bool = False,
) -> DataFrame:
    """Load backtick-delimited access logs, partitioned by source file. ``strict`` fails on lines with too few fields."""
    require_path_absent(spark, output)
    sign_ins = read_access_log(spark, logs, "fail" if strict else "drop", archived)
    parsed = parse_access_lines(read_access_lines(spark, logs, archived))
    malformed_lines = parsed.filter(F.col("status") == "short").drop(*ACCESS_FIELDS)
    run_together(
        spark,
        lambda: sign_ins.write.partitionBy("file_name").parquet(f"{output}/table"),
        lambda: malformed_lines.write.parquet(f"{output}/quarantine"),
    )
    return parsed


def read_map_with_quarantine(
    spark: SparkSession, saved_map: str, quarantine: str
) -> DataFrame:
    """Return the entries of a saved text entity map, writing lines with no valid entry to ``quarantine``."""
    parsed = entity_maps.parse_entity_map_lines(
        entity_maps.read_entity_map_lines(spark, saved_map)
    )
    invalid_rows = parsed.filter(~F.col("is_entry")).select(
        F.col("line_id.file").alias("source_file"), "raw_line"
    )
    entries, _ = run_together(
        spark,
        lambda: entity_maps.read_entity_map(spark, saved_map),
        lambda: invalid_rows.write.parquet(quarantine),
    )
    return entries


def load_entity_map(spark: SparkSession, saved_map: str, output: str) -> DataFrame:
    """Load a saved text entity map into a lookup table, flagging conflicting and chained entries."""
    require_path_absent(spark, output)
    entries = read_map_with_quarantine(spark, saved_map, f"{output}/quarantine")
    return write_table(entity_maps.flag_chains(entries), f"{output}/table")
