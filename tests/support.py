"""Test helpers for comparing results against reference SQL and expected rows."""

from __future__ import annotations

import gzip
import io
import math
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from itertools import count
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from trailsift.frames import create_local_df


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            f"{path}/*.parquet" if path.is_dir() else str(path)
        ).create_view(path.stem)
    return connection


def run_sql(data_dir: str, sql: str) -> list[tuple]:
    with connect_duckdb(data_dir) as connection:
        return connection.execute(sql).fetchall()


def _sort_key(value):
    if isinstance(value, (list, tuple)):
        floats_last = sorted(value, key=lambda item: isinstance(item, float))
        return 1, [_sort_key(item) for item in floats_last]
    if isinstance(value, float):
        return 1, float(f"{value:.7g}")
    return (0, 0) if value is None else (2, value)


def _values_match(actual, expected) -> bool:
    if isinstance(actual, (list, tuple)) and isinstance(expected, (list, tuple)):
        return len(actual) == len(expected) and all(
            map(_values_match, actual, expected)
        )
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-15)
    return actual == expected


def assert_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    rows = actual.collect() if isinstance(actual, DataFrame) else actual
    actual_rows, expected_rows = (
        sorted(map(tuple, side), key=_sort_key) for side in (rows, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _values_match(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(actual: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that ``actual`` has the same column names and rows as ``sql`` run on the tables in ``data_dir``."""
    with connect_duckdb(data_dir) as connection:
        result = connection.execute(sql)
        assert actual.columns == [column[0] for column in result.description]
        assert_rows(actual, result.fetchall())


def assert_approx_quantile(
    values: Sequence[float], value: float, quantile: float, slack: float
) -> None:
    """Assert that the rank of ``value`` among the ``n`` values is within ``slack * n + 1`` of ``quantile * n``."""
    ranks = [
        rank
        for rank, candidate in enumerate(sorted(values), 1)
        if _values_match(value, candidate)
    ]
    assert any(
        abs(rank - quantile * len(values)) <= slack * len(values) + 1 for rank in ranks
    )


def read_text_lines(directory: Path) -> list[str]:
    """Read all lines from a Spark output directory, in part-file order."""
    return [
        line
        for part in sorted(directory.glob("part-*"))
        for line in part.read_text().splitlines()
    ]


def write_lines(path: Path, *lines: str) -> str:
    """Write a text file, gzipped if the suffix is ``.gz``, and return its path."""
    content = "".join(f"{line}\n" for line in lines).encode()
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(gzip.compress(content) if path.suffix == ".gz" else content)
    return str(path)


def query_name(value) -> str:
    """Return the pytest ID for a ``(query, sql)`` parameter."""
    return getattr(value, "__name__", "sql")


def create_df(spark: SparkSession, schema: str, *rows: Sequence) -> DataFrame:
    """Create a DataFrame from literal rows."""
    return create_local_df(spark, rows, schema)


def create_links_df(
    spark: SparkSession, pairs: str | Iterable[Sequence[str]]
) -> DataFrame:
    """Create a links DataFrame from ``(entity, link)`` pairs or a string such as ``"A:l1 B:l1"``."""
    rows = (
        [pair.split(":") for pair in pairs.split()] if isinstance(pairs, str) else pairs
    )
    return create_local_df(spark, rows, "entity_id string, link_id string")


def executed_plan(df: DataFrame) -> str:
    """Return the physical plan printed by ``explain``."""
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def crash_on_nth_call(monkeypatch, target: object, name: str, n: int) -> None:
    """Patch ``target.name`` to raise ``SimulatedCrash`` on the ``n``-th call. All other calls run normally."""
    original = getattr(target, name)
    call_counter = count(1)

    def wrapper(*args, **kwargs):
        if next(call_counter) == n:
            raise SimulatedCrash
        return original(*args, **kwargs)

    monkeypatch.setattr(target, name, wrapper)


def sum_plan_metric(df: DataFrame, node_prefix: str, metric: str) -> int:
    """Execute ``df`` and sum ``metric`` over the physical plan nodes whose names start with ``node_prefix``."""

    def sum_subtree(node) -> int:
        class_name = node.getClass().getSimpleName()
        if class_name == "AdaptiveSparkPlanExec" or class_name.endswith(
            "QueryStageExec"
        ):
            return sum_subtree(
                node.executedPlan()
                if class_name == "AdaptiveSparkPlanExec"
                else node.plan()
            )
        node_value = (
            node.metrics().apply(metric).value()
            if node.nodeName().startswith(node_prefix)
            else 0
        )
        return node_value + sum(
            sum_subtree(node.children().apply(index))
            for index in range(node.children().size())
        )

    df.collect()
    return sum_subtree(df._jdf.queryExecution().executedPlan())
