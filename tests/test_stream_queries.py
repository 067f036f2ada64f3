from statistics import fmean

import pytest

from tests.support import assert_matches_sql, query_name, run_sql
from trailsift.plans import sequences_sql, streams, streams_sql

EXACT_MATCH_CASES = [
    (streams.stream_access_ingest, streams_sql.DISTINCT_SIGN_INS),
    (streams.stream_page_transitions, streams_sql.TRANSITION_LAPSES),
    (streams.stream_session_scores, sequences_sql.SESSION_SCORES),
    (streams.stream_link_growth_alerts, streams_sql.GROWTH_ALERTS),
    (streams.stream_hourly_shared_links, streams_sql.SHARED_HOURS),
    (streams.stream_entity_map, streams_sql.COMPLETE_ENTITY_MAP),
    (streams.stream_shared_browser_alerts, streams_sql.CROSS_COMMUNITY_BROWSERS),
    (streams.stream_vector_errors, streams_sql.VECTOR_VERDICTS),
]


@pytest.mark.parametrize(("query", "sql"), EXACT_MATCH_CASES, ids=query_name)
def test_query_matches_sql(finished, data_dir, query, sql):
    assert_matches_sql(finished[query, data_dir].result(), data_dir, sql)


def test_autoencoder_scores_each_batch_before_training_on_it(spark, larger_sample_dir):
    baseline_rmse = {
        key: rmse
        for key, rmse, _ in run_sql(larger_sample_dir, streams_sql.VECTOR_VERDICTS)
        if rmse
    }
    rows = streams.stream_autoencoder_updates(spark, larger_sample_dir).collect()
    assert sorted(row.vector_id for row in rows) == sorted(baseline_rmse)
    batch_0, batch_1, batch_2 = (
        [row for row in rows if row.batch_no == batch_no] for batch_no in range(3)
    )

    assert all(
        (row.n_learned, row.rmse) == (0, pytest.approx(baseline_rmse[row.vector_id]))
        for row in batch_0
    )
    assert {row.n_learned for row in batch_2} == {len(batch_0) + len(batch_1)}
    assert fmean(row.rmse**2 for row in batch_2) < fmean(
        baseline_rmse[row.vector_id] ** 2 for row in batch_2
    )
