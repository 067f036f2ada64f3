"""Test the outputs written by the link and access jobs. All log lines, including malformed ones, are synthetic."""

import json
from datetime import date

import pytest

from tests.support import (
    SimulatedCrash,
    assert_rows,
    create_df,
    crash_on_nth_call,
    read_text_lines,
    write_lines,
)
from trailsift import storage
from trailsift.jobs import access, entity_map, fields, link_tables, links
from trailsift.operators import growth, resolution
from trailsift.scaling import skew
from trailsift.sources.sinks import ChangedInputError
from trailsift.sources.tables import ACCESS_LOG_SCHEMA

DAILY_LINK_SCHEMA = "entity_id string, link_id string, log_day date"


def to_csv_lines(pairs: str) -> list[str]:
    return [
        f"{link},t,view,{entity}"
        for entity, link in (pair.split(":") for pair in pairs.split())
    ]


def read_json_rows(folder) -> list[dict]:
    return [json.loads(line) for line in read_text_lines(folder)]


def write_daily_log(spark, path, pairs_by_day: dict[int, str]) -> str:
    rows = [
        (*pair.split(":"), date(2025, 3, day))
        for day, pairs in pairs_by_day.items()
        for pair in pairs.split()
    ]
    create_df(spark, DAILY_LINK_SCHEMA, *rows).write.parquet(str(path))
    return str(path)


@pytest.fixture
def logs(tmp_path):
    baseline = [
        *to_csv_lines("A:l1 A:l1 B:l1 A:l2 B:l2 B:l3 C:l3 D:l4"),
        "short",
        "short",
    ]
    detection = [*to_csv_lines("A:l5 B:l5 C:l5 A:l6 D:l6 E:l6 A:l1 C:l1"), ""]
    lines_by_day = {"2025-03-09": baseline, "2025-03-10": detection}
    return [
        write_lines(tmp_path / f"{day}.csv.gz", *lines)
        for day, lines in lines_by_day.items()
    ]


def test_growth_job_writes_alerts_quarantine_and_graph_size(spark, logs, tmp_path):
    output = tmp_path / "out"
    links.detect_growth(spark, *logs, str(output))
    assert_rows(spark.read.parquet(f"{output}/alerts"), [("l5", 0, 3), ("l6", 0, 3)])
    quarantine = spark.read.parquet(f"{output}/quarantine")
    assert_rows(
        quarantine, [("2025-03-09.csv.gz", "short", 2), ("2025-03-10.csv.gz", "", 1)]
    )
    assert json.loads((output / "graph_size.json").read_text()) == {
        "n_vertices": 11,
        "n_edges": 14,
    }


def test_resolution_job_saves_the_map_and_rewrites_both_periods(spark, logs, tmp_path):
    output = tmp_path / "out"
    links.resolve_entities(spark, *logs, str(output))
    assert sorted(read_text_lines(output / "entity_map")) == ["(A,A)", "(B,A)", "(C,A)"]
    assert_rows(
        spark.read.parquet(f"{output}/baseline").select("entity_id"), zip("AAAAAAAD")
    )
    assert_rows(
        spark.read.parquet(f"{output}/detection").select("entity_id"), zip("AAAAAADE")
    )
    assert_rows(
        links.detect_with_saved_map(
            spark, f"{output}/entity_map", *logs, f"{tmp_path}/alerts"
        ),
        [("l6", 0, 3)],
    )


def test_resolved_growth_resumes_only_from_fully_written_map(
    spark, logs, tmp_path, monkeypatch
):
    output = str(tmp_path / "out")

    def write_partial_map_and_crash(_mapping, path):
        write_lines(tmp_path / path / "part-00000", "(D,A)")
        raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(links, "write_entity_map", write_partial_map_and_crash)
        links.detect_resolved_growth(spark, *logs, output)
    crash_on_nth_call(monkeypatch, growth, "growing_links", 1)
    with pytest.raises(SimulatedCrash):
        links.detect_resolved_growth(spark, *logs, output)
    crash_on_nth_call(monkeypatch, resolution, "resolve_entities", 1)
    with pytest.raises(ChangedInputError, match="baseline was"):
        links.detect_resolved_growth(spark, *reversed(logs), output)
    assert_rows(links.detect_resolved_growth(spark, *logs, output), [("l6", 0, 3, 3)])


def test_hub_export_lists_nodes_in_order_and_links_by_node_id(spark, tmp_path):
    log = write_lines(
        tmp_path / "log.csv.gz", *(f"l,t,view,e{n:02d}" for n in range(13))
    )
    links.export_hub_graph(spark, log, f"{tmp_path}/out")
    assert read_json_rows(tmp_path / "out/nodes") == [
        {"entity_id": "e11", "node_id": 0, "in_degree": 11, "component": 0},
        {"entity_id": "e12", "node_id": 1, "in_degree": 12, "component": 0},
    ]
    assert read_json_rows(tmp_path / "out/links") == [{"source": 0, "target": 1}]


def test_graph_export_orders_entity_before_link_with_same_name(spark, tmp_path):
    links.export_link_graph(
        spark,
        write_lines(tmp_path / "log.csv.gz", *to_csv_lines("x:x x:x")),
        f"{tmp_path}/out",
    )
    assert_rows(
        spark.read.parquet(f"{tmp_path}/out/vertices"),
        [(1, "x", "entity"), (2, "x", "link")],
    )
    assert read_json_rows(tmp_path / "out/edges") == [{"src": 1, "dst": 2, "weight": 2}]


def test_daily_growth_recovers_from_crash_between_alert_and_history_writes(
    spark, tmp_path, monkeypatch
):
    log = write_daily_log(
        spark,
        tmp_path / "log",
        {2: "A:l B:l C:l", 3: "A:l D:l E:l F:l", 4: "G:l A:m B:m C:m"},
    )
    output = str(tmp_path / "out")
    crash_on_nth_call(monkeypatch, storage, "write_bytes", 2)
    with pytest.raises(SimulatedCrash):
        link_tables.detect_daily_growth(spark, log, output)

    expected = [(date(2025, 3, 3), "l", 3, 3), (date(2025, 3, 4), "m", 0, 3)]
    assert_rows(link_tables.detect_daily_growth(spark, log, output), expected)
    assert_rows(link_tables.detect_daily_growth(spark, log, output), expected)
    with pytest.raises(ValueError, match="too late"):
        link_tables.detect_daily_growth(
            spark, write_daily_log(spark, tmp_path / "late", {1: "D:l"}), output
        )
    with pytest.raises(
        ChangedInputError, match="2025-03-02 was applied with 3 rows but now has 4"
    ):
        link_tables.detect_daily_growth(
            spark,
            write_daily_log(spark, tmp_path / "grown", {2: "A:l B:l C:l D:l"}),
            output,
        )


def test_entity_map_updates_incrementally_without_previous_logs(spark, tmp_path):
    map_path = write_lines(tmp_path / "map.txt", "(d,c)", "(y,x)")
    state_dir = str(tmp_path / "state")
    entity_map.update_entity_map(
        spark,
        map_path,
        write_daily_log(spark, tmp_path / "first", {2: "d:l1 b:l2"}),
        state_dir,
    )
    new_log = write_daily_log(spark, tmp_path / "later", {1: "e:l1 e:l2 z:l3"})

    expected = [
        ("b", "b", "inserted"),
        ("c", "b", "inserted"),
        ("d", "b", "updated"),
        ("e", "b", "inserted"),
    ]
    expected += [
        ("x", "x", "inserted"),
        ("y", "x", "unchanged"),
        ("z", "z", "inserted"),
    ]
    assert_rows(
        entity_map.update_entity_map(spark, map_path, new_log, state_dir), expected
    )
    assert_rows(
        entity_map.update_entity_map(spark, map_path, new_log, state_dir), expected
    )


def test_efficacy_job_reports_counts_communities_and_ordered_alerts(spark, tmp_path):
    def make_sign_ins(orgs, ip, browser):
        return [f"{org}`u`{ip}`{browser}`c" for org in orgs]

    seed_file = write_lines(tmp_path / "baseline.df", *make_sign_ins("ABC", "i1", "b1"))
    write_lines(tmp_path / "baseline/1", "only`short")
    write_lines(
        tmp_path / "testing/2",
        *make_sign_ins("DEF", "i2", "b2"),
        *make_sign_ins("G", "i3", "b3"),
    )
    orgs_by_browser = {"x": "AB", "y": "ABD", "z": "AG", "w": "CZ"}
    detection = [
        line
        for browser, orgs in orgs_by_browser.items()
        for line in make_sign_ins(orgs, "i", browser)
    ]
    write_lines(tmp_path / "testing/3", *detection)
    output = tmp_path / "out"
    paths = [seed_file, f"{tmp_path}/baseline", f"{tmp_path}/testing"]

    alerts = access.measure_community_efficacy(spark, paths, str(output), duration=2)
    assert [tuple(row) for row in alerts.collect()] == [
        ("y", 3, 2),
        ("x", 2, 1),
        ("z", 2, 2),
    ]
    assert json.loads((output / "alert_counts.json").read_text()) == {
        "old_alerts": 3,
        "new_alerts": 2,
        "improved": 2,
    }
    assert [
        row["community_size"] for row in read_json_rows(output / "largest_communities")
    ] == [3, 3, 1]
    assert_rows(
        spark.read.parquet(f"{output}/quarantine"), [("baseline/1", "only`short", 1)]
    )


def test_split_job_writes_every_row_to_one_of_the_periods(spark, tmp_path):
    rows = [
        (org, None, None, None, None, name)
        for org, name in [("o", "a"), ("o", "b"), (None, "b")]
    ]
    create_df(spark, ACCESS_LOG_SCHEMA, *rows).write.parquet(f"{tmp_path}/log")
    files = access.split_access_log(
        spark, f"{tmp_path}/log", f"{tmp_path}/out", duration=1
    )
    assert_rows(files, [("a", 1, "baseline", 1, 1, 1), ("b", 2, "detection", 2, 1, 0)])
    assert_rows(spark.read.parquet(f"{tmp_path}/out/baseline"), rows[:1])
    assert_rows(spark.read.parquet(f"{tmp_path}/out/detection"), rows[1:])


def test_resolution_does_not_scan_raw_logs_for_hot_keys(
    spark, logs, tmp_path, as_if_huge, monkeypatch
):
    sampled_files = []
    original_find = skew._find_hot_keys
    monkeypatch.setattr(
        skew,
        "_find_hot_keys",
        lambda *args: sampled_files.extend(args[0].inputFiles())
        or original_find(*args),
    )
    links.resolve_entities(spark, *logs, str(tmp_path / "out"))
    assert sampled_files and not any(path.endswith(".gz") for path in sampled_files)


def test_core_export_writes_subgraph_of_high_degree_vertices(spark, tmp_path):
    log = write_daily_log(spark, tmp_path / "log", {2: "A:l A:l A:m B:l C:n C:o"})
    link_tables.export_graph_core(
        spark, log, date(2025, 3, 3), f"{tmp_path}/out", threshold=1
    )
    nodes = read_json_rows(tmp_path / "out/nodes")
    assert [(node["name"], node["component"]) for node in nodes] == [
        ("A", 0),
        ("C", 1),
        ("l", 0),
    ]
    link = {"source": 0, "target": 2, "weight": 2, "entity_id": "A", "link_id": "l"}
    assert read_json_rows(tmp_path / "out/links") == [link]
    assert json.loads((tmp_path / "out/graph_size.json").read_text()) == {
        "n_vertices": 3,
        "n_edges": 1,
    }


def test_field_screen_merges_layouts_and_reports_bad_lines_and_unknown_fields(
    spark, tmp_path
):
    header_lines = {"v 1": "entityId,ip,ip,,note", "v2": "note,ip,entityId"}
    headers = {
        layout: write_lines(tmp_path / f"{layout}.csv", header)
        for layout, header in header_lines.items()
    }
    baseline = write_lines(tmp_path / "old/v 1/log.csv.gz", "a,i,second", ",i")
    write_lines(tmp_path / "new/v2/log.csv.gz", "n,i,b", '"n","i","c"', "n,,d")
    write_lines(tmp_path / "new/v3/log.csv.gz", "no,header")
    output = tmp_path / "out"
    summary = fields.screen_fields(
        spark,
        baseline,
        f"{tmp_path}/new/*",
        headers,
        str(output),
        ["ip", "x"],
        threshold=2,
    )
    assert_rows(summary, [("ip", 3, 1, 1, 3, 1)])
    assert_rows(spark.read.parquet(f"{output}/alerts"), [("ip", "i", 1, 3)])
    assert_rows(
        spark.read.parquet(f"{output}/quarantine").select("raw_line"),
        [(",i",), ("no,header",)],
    )
    assert json.loads((output / "unknown_fields.json").read_text()) == {
        "unknown": ["x"]
    }
