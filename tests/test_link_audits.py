"""Test alert exposure and critical links against brute-force reference implementations."""

import random
from collections import defaultdict
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.support import assert_rows, create_df, create_links_df, run_sql, write_lines
from trailsift.jobs import links as jobs
from trailsift.operators import paths, tours
from trailsift.operators.components import NotConvergedError
from trailsift.operators.critical_links import find_critical_links
from trailsift.operators.exposure import trace_exposure
from trailsift.plans import links, raw_links


def entities_by_link(pairs):
    return brute_force.links_by_entity((link, entity) for entity, link in pairs)


def reference_exposure(pairs, alerts):
    entity_links = brute_force.links_by_entity(pairs)
    members = entities_by_link(pairs)
    visited = frontier = {
        entity: (1, min(entity_links[entity] & alerts), None, None)
        for entity in entity_links
        if entity_links[entity] & alerts
    }
    while frontier:
        candidates_by_entity = defaultdict(list)
        for via, (hops, alert, *_) in frontier.items():
            for link in entity_links[via]:
                for entity in members[link] - visited.keys():
                    candidates_by_entity[entity].append((hops + 1, alert, via, link))
        frontier = {
            entity: min(candidates)
            for entity, candidates in candidates_by_entity.items()
        }
        visited = visited | frontier
    return [(entity, *row) for entity, row in visited.items()]


def reference_critical_links(pairs):
    entity_links = brute_force.links_by_entity(pairs)
    members = entities_by_link(pairs)

    def find_component(start, excluded_link):
        component = [start]
        visited_links = {excluded_link}
        for entity in component:
            for link in entity_links[entity] - visited_links:
                visited_links.add(link)
                component.extend(members[link])
        return set(component)

    for link, entities in members.items():
        components = []
        for entity in entities if len(entities) > 1 else ():
            if not any(entity in component for component in components):
                components.append(find_component(entity, link))
        if len(components) > 1:
            group = set().union(*components)
            yield link, min(group), len(group), len(entities), len(components), len(
                group
            ) - max(map(len, components))


def build_chain(prefix, length):
    entity_ids = random.Random(length).sample(range(length + 1), length + 1)
    return {
        (f"{prefix}{entity_ids[n + offset]}", f"{prefix}{n}")
        for n in range(length)
        for offset in (0, 1)
    }


def build_mixed_graph():
    """Build a random core with a long chain, a long cycle, two cycles sharing a link, a ladder and an isolated entity."""
    pairs = (
        brute_force.generate_skewed_links(5, 150, 260, 260)
        | build_chain("tail", 300)
        | {("tail7", "l0"), ("alone", "alone")}
    )
    pairs |= {
        (f"ring{(n + offset) % 90}", f"ring{n}") for n in range(90) for offset in (0, 1)
    } | {("ring3", "l1")}
    pairs |= {
        (entity, link)
        for link in ("both", "ab", "cd")
        for entity in ("abcd" if link == "both" else link)
    }
    return pairs | {
        (f"{side}{n + offset}", f"rung{n}")
        for n in range(20)
        for side in "xy"
        for offset in (0, 1)
    }


@pytest.fixture
def small_blocks(monkeypatch):
    monkeypatch.setattr(paths, "BLOCK_EDGES", 400)
    monkeypatch.setattr(tours, "BATCH_STOPS", 900)


def test_exposure_follows_long_chains_across_blocks_in_few_rounds(spark, small_blocks):
    pairs = build_mixed_graph()
    alerts = {"l3", "l20", "rung0", "rung19", "alone", "unknown"}
    expected = reference_exposure(pairs, alerts)
    assert max(row[1] for row in expected) > 150
    alerts_df = create_df(spark, "link_id string", *zip(alerts))
    assert_rows(
        trace_exposure(create_links_df(spark, pairs), alerts_df, max_rounds=25),
        expected,
    )


def test_trace_exposure_raises_when_not_converged(spark, small_blocks):
    with pytest.raises(NotConvergedError, match="after 1 rounds"):
        trace_exposure(
            create_links_df(spark, build_chain("c", 300)),
            create_df(spark, "link_id string", ("c0",)),
            max_rounds=1,
        )


def test_critical_links_across_blocks_and_batches(spark, small_blocks):
    expected = list(reference_critical_links(build_mixed_graph()))
    assert ("both", "a", 4, 4, 2, 2) in expected
    assert_rows(
        find_critical_links(
            create_links_df(spark, [*build_mixed_graph(), *build_mixed_graph()])
        ),
        expected,
    )


def test_high_degree_link_is_evaluated_without_pairwise_expansion(spark, as_if_huge):
    entity = F.format_string("%05d", "id")
    pair_link = F.expr("string(id div 2)")
    links_df = (
        spark.range(30_000)
        .select(entity, F.explode(F.array(F.lit("all"), pair_link)))
        .toDF("entity_id", "link_id")
    )
    assert_rows(
        find_critical_links(links_df),
        [("all", "00000", 30_000, 30_000, 15_000, 29_998)],
    )


def test_linked_list_prefix_sums_across_batches(spark, monkeypatch):
    monkeypatch.setattr(tours, "BATCH_STOPS", 100)
    node_ids = random.Random(0).sample(range(10_000), 301)
    linked_lists = node_ids[:200], node_ids[200:300], node_ids[300:]
    rows = [
        (node, next_node, node % 7)
        for nodes in linked_lists
        for node, next_node in zip(nodes, [*nodes[1:], None])
    ]
    expected = [
        (node, sum(prev % 7 for prev in nodes[:n]))
        for nodes in linked_lists
        for n, node in enumerate(nodes)
    ]
    assert_rows(
        tours.linked_list_prefix_sums(
            create_df(spark, "stop int, next int, weight int", *rows), ["weight"]
        ),
        expected,
    )


def test_trace_job_writes_alerts_entities_and_quarantine(spark, tmp_path):
    # Synthetic log lines.
    baseline = write_lines(
        tmp_path / "2025-03-09.csv.gz", "home,t,v,b", "home,t,v,c", "short"
    )
    detection = write_lines(tmp_path / "2025-03-10.csv.gz", "new,t,v,a", "new,t,v,b")
    jobs.trace_alerts(spark, baseline, detection, f"{tmp_path}/out", threshold=2)
    assert_rows(spark.read.parquet(f"{tmp_path}/out/alerts"), [("new", 0, 2)])
    exposed = [
        ("a", 1, "new", None, None),
        ("b", 1, "new", None, None),
        ("c", 2, "new", "b", "home"),
    ]
    assert_rows(spark.read.parquet(f"{tmp_path}/out/entities"), exposed)
    assert_rows(
        spark.read.parquet(f"{tmp_path}/out/quarantine"),
        [("2025-03-09.csv.gz", "short", 1)],
    )


@pytest.mark.parametrize("query", [raw_links.trace_alert_exposure])
def test_trace_alert_exposure(finished, data_dir, query):
    lines = run_sql(
        data_dir,
        "SELECT string_split(replace(raw_line, '\"', ''), ','), log_day FROM link_lines",
    )
    rows = {
        (fields[3], fields[0], day)
        for fields, day in lines
        if len(fields) > 3 and fields[0] and fields[3]
    }
    pairs = {row[:2] for row in rows}
    baseline = entities_by_link(row[:2] for row in rows if row[2] < date(2025, 3, 10))
    alerts = {
        link
        for link, entities in entities_by_link(pairs).items()
        if len(entities - baseline[link]) >= 3
    }
    assert alerts
    assert_rows(finished[query, data_dir].result(), reference_exposure(pairs, alerts))


@pytest.mark.parametrize("query", [links.critical_merge_links])
def test_critical_merge_links(finished, data_dir, query):
    baseline_sql = "SELECT entity_id, link_id FROM link_log WHERE log_day < '2025-03-10' AND '' NOT IN (entity_id, link_id)"
    assert_rows(
        finished[query, data_dir].result(),
        reference_critical_links(run_sql(data_dir, baseline_sql)),
    )
