import math
from collections import Counter

import pytest

from tests.support import assert_matches_sql, assert_rows, query_name, run_sql
from trailsift.plans import links, links_sql, raw_links, raw_links_sql

EXACT_MATCH_CASES = [
    (raw_links.link_growth_alerts, raw_links_sql.GROWTH_ALERTS),
    (raw_links.resolve_entities, raw_links_sql.ENTITY_GROUPS),
    (raw_links.resolved_link_growth_alerts, raw_links_sql.RESOLVED_GROWTH_ALERTS),
    (raw_links.saved_map_degree_alerts, raw_links_sql.SAVED_MAP_ALERTS),
    (raw_links.hub_graph_export, raw_links_sql.HUB_GRAPH),
    (raw_links.baseline_graph_export, raw_links_sql.NUMBERED_EDGES),
    (raw_links.ingest_link_lines, raw_links_sql.LINES_BY_POSITION),
    (raw_links.ingest_link_lines_by_header, raw_links_sql.LINES_BY_HEADER),
    (raw_links.ingest_quoted_link_lines, raw_links_sql.QUOTED_LINES),
    (raw_links.load_saved_entity_map, raw_links_sql.SAVED_MAP_ENTRIES),
    (raw_links.screen_link_fields, raw_links_sql.FIELD_SUMMARIES),
    (links.shared_link_pairs, links_sql.SHARED_LINK_PAIRS),
    (links.entity_similarity, links_sql.ENTITY_SIMILARITY),
    (links.cooccurrence_degrees, links_sql.COOCCURRENCE_DEGREES),
    (links.link_graph_triplets, links_sql.LINK_TRIPLETS),
    (links.link_graph_core, links_sql.GRAPH_CORE),
    (links.link_graph_sizes, links_sql.GRAPH_SIZES),
    (links.canonical_link_log, links_sql.CANONICAL_LOG),
    (links.entity_cluster_profiles, links_sql.CLUSTER_PROFILES),
    (links.resolve_without_hubs, links_sql.HUB_FREE_GROUPS),
    (links.resolve_by_similarity, links_sql.DOUBLY_LINKED_GROUPS),
    (links.entity_map_upsert, links_sql.UPDATED_ENTITY_MAP),
    (links.growth_alert_evidence, links_sql.GROWTH_EVIDENCE),
    (links.daily_link_growth, links_sql.DAILY_GROWTH),
    (links.resolved_growth_without_hubs, links_sql.HUB_FREE_GROWTH),
    (links.growth_threshold_sweep, links_sql.ALERTS_BY_THRESHOLD),
    (links.approx_similar_entities, links_sql.SIMILAR_ENTITIES),
]


@pytest.mark.parametrize(("query", "sql"), EXACT_MATCH_CASES, ids=query_name)
def test_query_matches_sql(finished, data_dir, query, sql):
    assert_matches_sql(finished[query, data_dir].result(), data_dir, sql)


def test_hashed_graph_assigns_one_unique_id_per_vertex(spark, data_dir):
    edges = links.hashed_link_graph(spark, data_dir)
    assert_matches_sql(edges.drop("src", "dst"), data_dir, links_sql.PERIOD_EDGES)
    rows = edges.collect()
    vertex_ids = {(("entity", row.entity_id), row.src) for row in rows} | {
        (("link", row.link_id), row.dst) for row in rows
    }
    assert (
        len(vertex_ids)
        == len({vertex for vertex, _ in vertex_ids})
        == len({vertex_id for _, vertex_id in vertex_ids})
    )


def test_fanout_estimates_are_within_tolerance_and_zero_is_exact(spark, data_dir):
    exact = {
        link: counts for link, *counts in run_sql(data_dir, links_sql.EXACT_FANOUT)
    }
    rows = links.approx_link_fanout(spark, data_dir).collect()
    assert sorted(row.link_id for row in rows) == sorted(exact)
    for row in rows:
        n_days, n_baseline, n_union, _ = exact[row.link_id]
        assert row.n_days == n_days
        assert row.baseline_estimate == pytest.approx(n_baseline, rel=0.05)
        assert row.union_estimate == pytest.approx(n_union, rel=0.05)


def test_growth_screen_has_no_false_positives_and_few_false_negatives(spark, data_dir):
    exact = {
        link: (n_detection, n_union - n_baseline)
        for link, _, n_baseline, n_union, n_detection in run_sql(
            data_dir, links_sql.EXACT_FANOUT
        )
        if n_union - n_baseline >= 3
    }
    rows = links.approx_link_growth_screen(spark, data_dir).collect()
    assert len(exact) - len(rows) <= math.ceil(0.02 * len(exact))
    for row in rows:
        assert row.detection_degree == exact[row.link_id][0]
        assert 3 <= row.new_entities <= exact[row.link_id][1]


def test_merge_evidence_matches_kruskal_spanning_forest(spark, data_dir):
    groups, forest_edges = {}, []
    for entity, link, weight in run_sql(data_dir, links_sql.RANKED_SIGHTINGS):
        entity_group, link_group = (
            groups.setdefault(vertex, {vertex})
            for vertex in (("entity", entity), ("link", link))
        )
        if entity_group is not link_group:
            forest_edges.append((entity, link, weight))
            entity_group |= link_group
            groups.update(dict.fromkeys(link_group, entity_group))
    link_degrees = Counter(link for _, link, _ in forest_edges)
    expected = [
        (*edge, min(groups["entity", edge[0]])[1])
        for edge in forest_edges
        if link_degrees[edge[1]] > 1
    ]
    assert_rows(links.merge_evidence_forest(spark, data_dir), expected)
