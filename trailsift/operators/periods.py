"""Split a log into a baseline period for training and a detection period for scoring."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailsift.functions.fields import is_present
from trailsift.scaling import materialize, number_rows

# The historical seed file included in every baseline, and the default number of daily files added to it.
SEED_FILE = "baseline.df"
BASELINE_FILES = 5


def split_at_day(
    log: DataFrame, detection_start: date, column: str = "log_day"
) -> tuple[DataFrame, DataFrame]:
    """Split the log into rows before ``detection_start`` and rows on or after it."""
    return log.filter(F.col(column) < detection_start), log.filter(
        F.col(column) >= detection_start
    )


def _is_seed(column: str, seed_file: str) -> Column:
    return F.col(column).cast("string") == seed_file


def earliest_periods(
    log: DataFrame,
    n_periods: int,
    column: str = "file_name",
    seed_file: str = SEED_FILE,
) -> list:
    """Return the first ``n_periods`` distinct values of ``column`` in ascending order, excluding ``seed_file``."""
    if n_periods < 0:
        raise ValueError(f"a baseline cannot have {n_periods} periods")
    periods = log.filter(~_is_seed(column, seed_file)).select(column).distinct()
    return [row[0] for row in periods.orderBy(column).take(n_periods)]


def in_baseline(
    periods: list, column: str = "file_name", seed_file: str = SEED_FILE
) -> Column:
    """Return a predicate matching rows from ``seed_file`` or any of ``periods``."""
    return F.col(column).isNotNull() & (
        _is_seed(column, seed_file) | F.col(column).isin(periods)
    )


def split_periods(
    log: DataFrame,
    duration: int = BASELINE_FILES,
    column: str = "file_name",
    seed_file: str = SEED_FILE,
) -> tuple[DataFrame, DataFrame]:
    """Split the log into baseline rows (``seed_file`` plus the first ``duration`` other periods) and detection rows.

    Both are simple filters on ``column``, so partition pruning applies if the log is partitioned by it.
    """
    is_baseline = in_baseline(
        earliest_periods(log, duration, column, seed_file), column, seed_file
    )
    return log.filter(is_baseline), log.filter(~is_baseline)


def describe_files(
    log: DataFrame, duration: int = BASELINE_FILES, seed_file: str = SEED_FILE
) -> DataFrame:
    """Summarize an access log by ``file_name``: file number, period, and counts of rows, orgs and first-seen orgs."""
    org_id = F.when(is_present("org_id"), F.col("org_id")).alias("org_id")
    org_counts = materialize(log.groupBy("file_name", org_id).count())
    is_daily = ~_is_seed("file_name", seed_file)
    new_org_counts = (
        org_counts.dropna(subset="org_id")
        .groupBy("org_id")
        .agg(F.min(F.struct(is_daily, "file_name"))["file_name"].alias("file_name"))
        .groupBy("file_name")
        .agg(F.count("*").alias("n_new_orgs"))
    )
    totals = org_counts.groupBy("file_name").agg(
        F.sum("count").alias("n_rows"), F.count("org_id").alias("n_orgs")
    )
    files = number_rows(
        totals.join(new_org_counts, "file_name", "left").fillna(0),
        [~is_daily, "file_name"],
        "number",
    )
    file_no = F.when(is_daily, F.col("number")).otherwise(0)
    period_name = F.when(file_no <= duration, "baseline").otherwise("detection")
    return files.select(
        "file_name",
        file_no.alias("file_no"),
        period_name.alias("period_name"),
        "n_rows",
        "n_orgs",
        "n_new_orgs",
    )
