from collections import defaultdict
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_matches_sql,
    assert_approx_quantile,
    query_name,
    run_sql,
)
from trailsift.operators import sessions
from trailsift.plans import pages, pages_sql

EXACT_MATCH_CASES = [
    (pages.extract_page_transitions, pages_sql.PAGE_TRANSITIONS),
    (pages.page_events_to_sequences, pages_sql.DAILY_SEQUENCES),
    (pages.build_session_vectors, pages_sql.LAPSE_CELLS),
    (pages.session_count_vectors, pages_sql.COUNT_CELLS),
    (pages.least_likely_page_sessions, pages_sql.LEAST_LIKELY_SESSIONS),
]


@pytest.mark.parametrize(("query", "sql"), EXACT_MATCH_CASES, ids=query_name)
def test_query_matches_sql(finished, data_dir, query, sql):
    assert_matches_sql(finished[query, data_dir].result(), data_dir, sql)


@pytest.mark.parametrize(("query", "sql"), EXACT_MATCH_CASES[:3], ids=query_name)
def test_query_matches_sql_when_hot_sessions_are_sliced(
    spark, awkward_dir, as_if_huge, monkeypatch, query, sql
):
    monkeypatch.setattr(sessions, "SLICE_EVENTS", 5)
    assert_matches_sql(query(spark, awkward_dir), awkward_dir, sql)


def test_hot_session_with_identical_timestamps_is_spread_across_partitions(
    spark, many_partitions
):
    n = 200_000
    events_df = spark.range(n).selectExpr(
        "id AS event_id",
        "'robot' AS session_key",
        "'home' AS page",
        "TIMESTAMP_NTZ '2025-03-01' AS event_time",
    )
    transitions_df = sessions.session_transitions(events_df).filter(
        "next_event_id = event_id + 1"
    )
    partition_sizes = [
        row["count"]
        for row in transitions_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == n - 1
    assert max(partition_sizes) < n / 3


def test_lapse_quantiles_are_within_rank_tolerance(spark, data_dir):
    lapses = defaultdict(list)
    for *_, from_page, to_page, lapse in run_sql(data_dir, pages_sql.PAGE_TRANSITIONS):
        lapses[from_page, to_page].append(lapse)
    rows = pages.approx_lapse_quantiles(spark, data_dir).collect()
    assert len(rows) == len(lapses)
    for row in rows:
        values = lapses[row.from_page, row.to_page]
        assert (row.n_transitions, row.mean_lapse) == (
            len(values),
            pytest.approx(fmean(values)),
        )
        for quantile, probability in ((row.p05, 0.05), (row.p50, 0.5), (row.p95, 0.95)):
            assert_approx_quantile(values, quantile, probability, slack=0.01)


def test_session_errors_cover_all_later_sessions_and_are_comparable_to_mean_baseline(
    spark, data_dir
):
    expected = {
        key: metrics
        for key, *metrics in run_sql(data_dir, pages_sql.MEAN_BASELINE_SESSION_ERRORS)
    }
    rows = pages.page_events_to_session_errors(spark, data_dir).collect()
    assert sorted(row.session_key for row in rows) == sorted(expected)
    for row in rows:
        assert [row.n_transitions, row.plain_rmse] == pytest.approx(
            expected[row.session_key], rel=1e-6
        )
    assert fmean(row.rmse for row in rows) <= 1.5 * fmean(
        row.plain_rmse for row in rows
    )
