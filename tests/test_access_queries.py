from collections import Counter

import pytest

from tests import brute_force
from tests.support import assert_matches_sql, query_name, run_sql
from trailsift.plans import access, access_sql

EXACT_MATCH_CASES = [
    (access.ingest_access_lines, access_sql.LOADED_LINES),
    (access.community_alert_efficacy, access_sql.COMMUNITY_ALERTS),
    (access.community_drift, access_sql.COMMUNITY_OVERLAP),
    (access.split_access_periods, access_sql.FILE_PERIODS),
    (access.browser_and_ip_growth, access_sql.TYPED_GROWTH),
    (access.org_risk_overview, access_sql.ORG_RISKS),
    (access.org_link_multigraph, access_sql.MULTIGRAPH_EDGES),
    (access.org_communities, access_sql.ORG_LABELS),
    (access.label_changes_by_round, access_sql.LABEL_CHANGES),
    (access.largest_communities, access_sql.LARGEST_COMMUNITIES),
    (access.label_detection_activity, access_sql.LABELLED_SIGN_INS),
    (access.browser_org_fanout, access_sql.ORG_FANOUT),
    (access.browser_community_fanout, access_sql.COMMUNITY_FANOUT),
    (access.efficacy_by_duration, access_sql.ALERT_COUNTS_BY_DURATION),
    (access.component_alert_efficacy, access_sql.COMPONENT_ALERTS),
]


@pytest.mark.parametrize(("query", "sql"), EXACT_MATCH_CASES, ids=query_name)
def test_query_matches_sql(finished, data_dir, query, sql):
    assert_matches_sql(finished[query, data_dir].result(), data_dir, sql)


def test_orgs_with_oscillating_labels_converge_to_one_community(spark, sample_dir):
    links = run_sql(
        sample_dir,
        f"WITH {access_sql.ACCESS_TABLES} SELECT org_id, link_kind, link_id FROM base",
    )
    *_, odd_round, even_round = brute_force.label_history(
        brute_force.compute_neighbour_votes(links), 60
    )
    orgs = [vertex for vertex in odd_round if vertex[1] == "Org"]
    oscillating = [
        (a[0], b[0])
        for a in orgs
        for b in orgs
        if odd_round[a] == even_round[b] != odd_round[b] == even_round[a]
    ]
    rows = access.settled_org_communities(spark, sample_dir).collect()
    labels = {row.org_id: (row.label_name, row.label_kind) for row in rows}

    assert len(rows) == len(labels) == len(orgs)
    assert oscillating
    assert all(labels[a] == labels[b] for a, b in oscillating)
    sizes = Counter(labels.values())
    assert all(row.community_size == sizes[labels[row.org_id]] for row in rows)
