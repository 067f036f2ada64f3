"""Read and parse raw link logs: headerless, gzipped CSV files with the date in the file name."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trailsift import storage
from trailsift.frames import create_local_df
from trailsift.functions.fields import (
    split_comma_fields,
    prevent_inlining,
    is_well_formed_csv,
    extract_csv_field,
    has_simple_leading_fields,
)
from trailsift.scaling import lookup
from trailsift.sources.archive import LOG_LEVEL, restored_link_names
from trailsift.sources.malformed import handle_malformed
from trailsift.sources.tables import SchemaError
from trailsift.storage import Paths

# Columns loaded by default, mapped to their field names in a header file.
HEADER_FIELDS = {"link_id": "linkId", "entity_id": "entityId", "activity": "action"}

_DAY_PATTERN = r"\d{4}-\d{2}-\d{2}"
_MAX_HEADER_BYTES = 1 << 20


def read_header(spark: SparkSession, path: str) -> list[str]:
    """Read the field names from the first line of a header file."""
    first_line = next(
        iter(storage.read_bytes(spark, path, _MAX_HEADER_BYTES).splitlines()), b""
    )
    if len(first_line) == _MAX_HEADER_BYTES:
        raise SchemaError(f"{path} doesn't start with a header line")
    return first_line.decode().split(",")


@dataclass(frozen=True)
class LinkLayout:
    """The link and entity fields of a line, given by zero-based position or by name in a ``header`` file."""

    link: int | str = 0
    entity: int | str = 3
    header: str | None = None

    @classmethod
    def parse(cls, spec: str) -> LinkLayout:
        """Parse positions, such as ``0,3``, or names and a header file, such as ``linkId,entityId@header.csv``."""
        fields, _, header = spec.partition("@")
        link, entity = fields.split(",")
        return cls(link, entity, header) if header else cls(int(link), int(entity))

    def located(self, spark: SparkSession) -> LinkLayout:
        """Return this layout with field names resolved to positions."""
        return (
            self.from_header(spark, self.header, self.link, self.entity)
            if self.header
            else self
        )

    @classmethod
    def from_header(
        cls,
        spark: SparkSession,
        path: str,
        link: str = "linkId",
        entity: str = "entityId",
    ) -> LinkLayout:
        """Build a layout from the positions of ``link`` and ``entity`` in a header file."""
        header = read_header(spark, path)
        if missing := [name for name in (link, entity) if name not in header]:
            raise SchemaError(f"{path} has no field {' or '.join(missing)}")
        return cls(header.index(link), header.index(entity))


DEFAULT_LAYOUT = LinkLayout()


def day_of_file(path: str) -> date:
    """Parse the date from a log file's name, or from the original log name for a restored part file."""
    partition_prefix = f"/{LOG_LEVEL}="
    match = re.search(
        _DAY_PATTERN,
        path.rpartition(partition_prefix if partition_prefix in path else "/")[2],
    )
    if not match:
        raise ValueError(f"{path} is not named by a day, as in links-2025-03-06.csv.gz")
    return date.fromisoformat(match.group())


def _file_name() -> Column:
    return F.coalesce(
        restored_link_names(F.col("_metadata.file_path"))[0], "_metadata.file_name"
    )


def read_link_lines(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read each ``raw_line`` with its ``source_file`` and ``log_day`` (the date in the file name, if any)."""
    if not paths:
        return create_local_df(
            spark, [], "log_day date, source_file string, raw_line string"
        )
    file_name = _file_name()
    day = F.regexp_extract(file_name, _DAY_PATTERN, 0).try_cast("date")
    lines = spark.read.text(storage.as_list(paths))
    return lines.select(
        day.alias("log_day"),
        file_name.alias("source_file"),
        F.col("value").alias("raw_line"),
    )


def read_layout_lines(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read each ``raw_line`` with its ``source_file`` and ``layout`` (taken from the parent folder's name)."""
    if not paths:
        return create_local_df(
            spark, [], "layout string, source_file string, raw_line string"
        )
    folder = F.substring_index(
        F.substring_index("_metadata.file_path", "/", -2), "/", 1
    )
    _, restored_layout = restored_link_names(F.col("_metadata.file_path"))
    layout = F.coalesce(
        restored_layout, F.url_decode(F.replace(folder, F.lit("+"), F.lit("%2B")))
    )
    lines = spark.read.text(storage.as_list(paths)).select(
        layout, _file_name(), "value"
    )
    return lines.toDF("layout", "source_file", "raw_line")


def parse_link_lines(
    lines: DataFrame, layout: LinkLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Add ``link_id``, ``entity_id``, ``n_fields`` and a ``status`` of ``ok``, ``empty_id`` or ``short``.

    Quotes are removed before splitting, so a quoted comma shifts the fields after it.
    """
    layout = layout.located(lines.sparkSession)
    is_short = F.size("fields") <= max(layout.link, layout.entity)
    link, entity = (
        F.when(~is_short, F.get("fields", position))
        for position in (layout.link, layout.entity)
    )
    status = (
        F.when(is_short, "short")
        .when((link == "") | (entity == ""), "empty_id")
        .otherwise("ok")
    )
    return lines.withColumn(
        "fields", prevent_inlining(split_comma_fields("raw_line"))
    ).select(
        *lines.columns,
        link.alias("link_id"),
        entity.alias("entity_id"),
        F.size("fields").alias("n_fields"),
        status.alias("status"),
    )


def parse_quoted_link_lines(
    lines: DataFrame, layout: LinkLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Add ``link_id``, ``entity_id``, ``differs`` and a ``status`` of ``ok``, ``short`` or ``bad_quotes``.

    CSV quoting is respected. ``differs`` flags lines for which ``parse_link_lines`` returns a different link or entity.
    """
    layout = layout.located(lines.sparkSession)
    positions = (layout.link, layout.entity)
    # Fast path: nearly all lines take the first branch, which costs a single regex match.
    extracted = F.when(
        has_simple_leading_fields("raw_line", max(positions) + 1),
        F.array(*(F.get("plain", pos) for pos in positions)),
    ).when(
        is_well_formed_csv("raw_line"),
        F.array(*(extract_csv_field("raw_line", pos) for pos in positions)),
    )
    link = F.get("wanted", 0)
    entity = F.get("wanted", 1)
    is_valid = link.isNotNull() & entity.isNotNull()
    differs = (link != F.get("plain", layout.link)) | (
        entity != F.get("plain", layout.entity)
    )
    return (
        lines.withColumn("plain", prevent_inlining(split_comma_fields("raw_line")))
        .withColumn("wanted", prevent_inlining(extracted))
        .select(
            *lines.columns,
            F.when(is_valid, link).alias("link_id"),
            F.when(is_valid, entity).alias("entity_id"),
            F.when(is_valid, differs).alias("differs"),
            F.when(is_valid, "ok")
            .when(F.col("wanted").isNull(), "bad_quotes")
            .otherwise("short")
            .alias("status"),
        )
    )


def parse_lines_by_header(
    lines: DataFrame,
    headers: Mapping[str, Sequence[str]],
    fields: Mapping[str, str] = HEADER_FIELDS,
) -> DataFrame:
    """Add the columns in ``fields``, resolving each by name against the header for the line's ``layout``.

    ``status`` is ``no_header`` if the header is missing or lacks a requested field, ``short`` if the line has too few
    fields, and ``ok`` otherwise.
    """
    positions = [
        (layout, [header.index(name) for name in fields.values()])
        for layout, header in headers.items()
        if all(name in header for name in fields.values())
    ]
    layouts = create_local_df(
        lines.sparkSession, positions, "layout string, positions array<int>"
    )
    is_valid = F.size("fields") > F.array_max("positions")
    field_cols = [
        F.when(is_valid, F.get("fields", F.get("positions", i))).alias(column)
        for i, column in enumerate(fields)
    ]
    status = (
        F.when(is_valid, "ok")
        .when(F.col("positions").isNull(), "no_header")
        .otherwise("short")
    )
    return (
        lookup(lines, layouts, "layout", "left")
        .withColumn("fields", prevent_inlining(split_comma_fields("raw_line")))
        .select(*lines.columns, *field_cols, status.alias("status"))
    )


def parse_named_links(
    lines: DataFrame,
    headers: Mapping[str, Sequence[str]],
    entity_field: str,
    link_fields: Sequence[str],
) -> DataFrame:
    """Add ``entity_id`` and a ``links`` array of (``link_kind``, ``link_id``) for the ``link_fields`` in the header.

    A duplicate header name resolves to its first position. Values missing from a line or its header are null.
    """
    positions = [
        (
            layout,
            header.index(entity_field),
            [(name, header.index(name)) for name in link_fields if name in header],
        )
        for layout, header in headers.items()
        if entity_field in header
    ]
    schema = "layout string, entity_at int, wanted array<struct<name: string, position: int>>"

    def build_link(field: Column) -> Column:
        return F.struct(
            field["name"].alias("link_kind"),
            F.get("fields", field["position"]).alias("link_id"),
        )

    cols = F.get("fields", F.col("entity_at")).alias("entity_id"), F.transform(
        "wanted", build_link
    ).alias("links")
    joined = lookup(
        lines, create_local_df(lines.sparkSession, positions, schema), "layout", "left"
    )
    return joined.withColumn(
        "fields", prevent_inlining(split_comma_fields("raw_line"))
    ).select(*lines.columns, *cols)


def read_link_log(
    spark: SparkSession,
    paths: Paths,
    layout: LinkLayout = DEFAULT_LAYOUT,
    quoted: bool = False,
    on_malformed: str = "fail",
) -> DataFrame:
    """Read ``entity_id``, ``link_id`` and ``log_day`` for each line. ``on_malformed`` is ``fail`` or ``drop``."""
    parse = parse_quoted_link_lines if quoted else parse_link_lines
    parsed = parse(read_link_lines(spark, paths), layout)
    valid_df = handle_malformed(
        parsed, F.col("status").isin("short", "bad_quotes"), "source_file", on_malformed
    )
    return valid_df.select("entity_id", "link_id", "log_day")
