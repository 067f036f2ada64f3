"""Incrementally apply a log to a job's state, one day at a time."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailsift import storage
from trailsift.scaling import scratch_path, scratch_scope
from trailsift.sources.sinks import ChangedInputError
from trailsift.sources.state import JobState, StateTable

log = logging.getLogger(__name__)

_STEP_PREFIX = "day-"


def get_applied_days(state: JobState) -> dict[date, int]:
    """Return the row count of each day applied to ``state``, in commit order."""
    steps = (
        step.removeprefix(_STEP_PREFIX).split("-rows-")
        for step in state.steps
        if step.startswith(_STEP_PREFIX)
    )
    return {date.fromisoformat(day): int(n_rows) for day, n_rows in steps}


def _require_unchanged(
    applied_days: Mapping[date, int], df: DataFrame, date_col: str
) -> None:
    for day, n_rows in (
        df.filter(F.col(date_col).isin(list(applied_days)))
        .groupBy(date_col)
        .count()
        .collect()
    ):
        if n_rows != applied_days[day]:
            raise ChangedInputError(
                f"{day} was applied with {applied_days[day]} rows but now has {n_rows}"
            )


def apply_days(
    state: JobState,
    df: DataFrame,
    date_col: str,
    compute_changes: Callable[[date, DataFrame], Mapping[StateTable, DataFrame]],
) -> None:
    """Commit ``compute_changes(day, day_df)`` for each day in ``date_col`` not yet in ``state``, earliest first.

    Each day is committed atomically and exactly once, so reruns are idempotent and interrupted runs resume. Raises
    ``ChangedInputError`` if an applied day appears in ``df`` with a different row count. Pending days are staged,
    so each is computed only once regardless of backlog size. Prune ``df`` to the data the job needs beforehand.
    """
    spark = state.spark
    applied_days = get_applied_days(state)
    if applied_days:
        _require_unchanged(applied_days, df, date_col)
    with scratch_scope(spark):
        staging_path = scratch_path(spark, "days")
        is_pending = (
            ~F.col(date_col).isin(list(applied_days)) | F.col(date_col).isNull()
        )
        df.filter(is_pending).write.partitionBy(date_col).parquet(staging_path)
        if storage.exists(
            spark, f"{staging_path}/{date_col}=__HIVE_DEFAULT_PARTITION__"
        ):
            raise ValueError(f"some rows have no {date_col}")
        for partition_dir in storage.list_names(spark, staging_path):
            day = date.fromisoformat(partition_dir.removeprefix(f"{date_col}="))
            day_df = spark.read.schema(df.drop(date_col).schema).parquet(
                f"{staging_path}/{partition_dir}"
            )
            with scratch_scope(spark):
                state.commit(
                    f"{_STEP_PREFIX}{day}-rows-{day_df.count()}",
                    compute_changes(day, day_df),
                )
            log.info("applied %s to %s", day, state.path)
