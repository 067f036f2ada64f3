"""Evaluate each named field in raw link logs as a candidate link key for the growth detector."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailsift.functions.fields import is_present
from trailsift.operators import growth
from trailsift.operators.growth import GROWTH_THRESHOLD
from trailsift.operators.links import combine_periods
from trailsift.scaling import materialize, run_together
from trailsift.sources import link_logs
from trailsift.sources.link_logs import HEADER_FIELDS
from trailsift.sources.sinks import require_path_absent, write_report, write_table
from trailsift.storage import Paths


def screen_fields(
    spark: SparkSession,
    baseline: Paths,
    detection: Paths,
    header_files: Mapping[str, str],
    output: str,
    fields: Sequence[str] = (),
    entity: str = HEADER_FIELDS["entity_id"],
    threshold: int = GROWTH_THRESHOLD,
) -> DataFrame:
    """Run the growth detector with each of ``fields`` as the link key (default: all fields except ``entity``).

    A log file's layout is the name of its parent directory, and ``header_files`` maps each layout to its header file.
    Fields missing from every header are reported in ``unknown_fields.json`` before any log line is read. Writes a
    ``summary`` and ``alerts`` per field. Lines with no matching header or no entity are written to ``quarantine``.
    """
    require_path_absent(spark, output)
    growth.validate_threshold(threshold)
    headers = {
        layout: link_logs.read_header(spark, path)
        for layout, path in header_files.items()
    }
    known_fields = {name for header in headers.values() for name in header}
    write_report(
        spark,
        f"{output}/unknown_fields.json",
        {"unknown": sorted({entity, *fields} - known_fields)},
    )

    lines = combine_periods(
        *(link_logs.read_layout_lines(spark, logs) for logs in (baseline, detection))
    )
    parsed = link_logs.parse_named_links(
        lines, headers, entity, sorted(set(fields or known_fields) - {entity, ""})
    )
    links = parsed.filter(is_present("entity_id")).select(
        "entity_id", "in_baseline", F.inline("links")
    )
    pairs = links.filter(is_present("link_id")).groupBy(
        "link_kind", "link_id", "entity_id"
    )
    pairs, _ = run_together(
        spark,
        lambda: materialize(
            pairs.agg(*growth.period_flags(), F.count("*").alias("n_lines"))
        ),
        lambda: parsed.filter(~is_present("entity_id"))
        .select(*lines.columns)
        .write.parquet(f"{output}/quarantine"),
    )

    degrees = materialize(growth.period_degrees(pairs))
    alerts = growth.growing_links(degrees, threshold).withColumnRenamed(
        "link_kind", "field_name"
    )
    alerts.write.parquet(f"{output}/alerts")
    field_stats = degrees.groupBy("link_kind").agg(
        F.count("*").alias("n_links"),
        F.count_if(F.col("union_degree") > 1).alias("n_shared_links"),
        F.max("union_degree").alias("max_degree"),
        F.count_if(F.col("raw_growth") >= threshold).alias("n_alerts"),
    )
    summary = (
        pairs.groupBy("link_kind")
        .agg(F.sum("n_lines").alias("n_lines"))
        .join(field_stats, "link_kind")
    )
    return write_table(
        summary.withColumnRenamed("link_kind", "field_name"), f"{output}/summary"
    )
