"""Read raw access logs: one sign-in per line, with five unquoted, backtick-delimited fields."""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailsift import storage
from trailsift.frames import create_local_df
from trailsift.functions.fields import split_backtick_fields, prevent_inlining
from trailsift.sources.archive import read_restored_access_lines
from trailsift.sources.malformed import handle_malformed
from trailsift.storage import Paths

# The fields of a line, in order.
ACCESS_FIELDS = ("org_id", "user_id", "ip", "browser_id", "chad")


def read_access_lines(
    spark: SparkSession, paths: Paths, archived: bool = False
) -> DataFrame:
    """Read each ``raw_line`` and its ``file_name`` from the given files, directories and glob patterns.

    The name starts at the last path component before any wildcard: ``/logs/testing`` and ``/logs/testing/*``
    both give names such as ``testing/2025-03-05``. Set ``archived`` for directories written by
    ``archive.restore_access_files``: the names of their part files are resolved from the manifest.
    """
    dfs = [
        (read_restored_access_lines if archived else _read_path)(spark, path)
        for path in storage.as_list(paths)
    ]
    return (
        reduce(DataFrame.union, dfs)
        if dfs
        else create_local_df(spark, [], "file_name string, raw_line string")
    )


def _read_path(spark: SparkSession, path: str) -> DataFrame:
    uri = F.col("_metadata.file_path")
    absolute_path = storage.absolute_path(spark, path)
    literal_prefix = re.match(r"(?:\\.|[^*?\[{])*", absolute_path)[0]
    depth = max(1, literal_prefix.count("/") - (literal_prefix != absolute_path))
    parent_uri = F.when(uri.contains("://"), F.substring_index(uri, "/", depth + 2))
    relative_path = F.replace(
        uri,
        F.concat(parent_uri.otherwise(F.substring_index(uri, "/", depth)), F.lit("/")),
    )
    # Escape plus signs: they are literal in a path, but form decoding would turn them into spaces.
    file_name = F.url_decode(F.replace(relative_path, F.lit("+"), F.lit("%2B")))
    lines = spark.read.text(path, recursiveFileLookup=True)
    return lines.select(file_name.alias("file_name"), F.col("value").alias("raw_line"))


def parse_access_lines(lines: DataFrame) -> DataFrame:
    """Add the five fields, ``n_fields`` and a ``status`` of ``ok`` or ``short``. Extra fields are ignored."""
    is_valid = F.size("fields") >= len(ACCESS_FIELDS)
    return lines.withColumn(
        "fields", prevent_inlining(split_backtick_fields("raw_line"))
    ).select(
        *lines.columns,
        *(
            F.when(is_valid, F.get("fields", position)).alias(name)
            for position, name in enumerate(ACCESS_FIELDS)
        ),
        F.size("fields").alias("n_fields"),
        F.when(is_valid, "ok").otherwise("short").alias("status"),
    )


def read_access_log(
    spark: SparkSession,
    paths: Paths,
    on_malformed: str = "fail",
    archived: bool = False,
) -> DataFrame:
    """Read each line's five fields and ``file_name``. Short lines follow ``on_malformed``: ``fail`` or ``drop``."""
    parsed_df = parse_access_lines(read_access_lines(spark, paths, archived))
    valid_df = handle_malformed(
        parsed_df, F.col("status") == "short", "file_name", on_malformed
    )
    return valid_df.select(*ACCESS_FIELDS, "file_name")
