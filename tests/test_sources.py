"""Tests for readers and ingestion jobs. All log lines, including malformed ones, are synthetic."""

import json
from datetime import date

import pytest
from pyspark.errors import PySparkException

from tests.support import assert_rows, create_df, write_lines
from trailsift import storage
from trailsift.jobs import ingest
from trailsift.jobs.links import detect_growth
from trailsift.plans import access, raw_links
from trailsift.sources import archive
from trailsift.sources.access_logs import read_access_lines, read_access_log
from trailsift.sources.entity_maps import read_entity_map, write_entity_map
from trailsift.sources.link_logs import LinkLayout, read_link_lines, read_link_log
from trailsift.sources.tables import SCHEMAS, SchemaError, table_path

DAY_1, DAY_2 = date(2025, 3, 1), date(2025, 3, 2)


def test_quoted_comma_shifts_fields_unless_quoting_is_enabled(spark, tmp_path):
    dated_path = write_lines(
        tmp_path / "app-2025-03-01.csv.gz",
        '"l1","t","view","e1"',
        'l2,"t,u",view,e2,extra',
    )
    undated_path = write_lines(tmp_path / "old.csv", "l3,t,view,")
    common_rows = [("e1", "l1", DAY_1), ("", "l3", None)]
    assert_rows(
        read_link_log(spark, [dated_path, undated_path]),
        [*common_rows, ("view", "l2", DAY_1)],
    )
    assert_rows(
        read_link_log(spark, [dated_path, undated_path], quoted=True),
        [*common_rows, ("e2", "l2", DAY_1)],
    )


def test_malformed_line_raises_unless_drop_mode_is_set(spark, tmp_path):
    log_path = write_lines(tmp_path / "log.csv.gz", "l,t,view,e", "too,short")
    with pytest.raises(
        PySparkException, match=r"malformed line in log\.csv\.gz: too,short"
    ):
        read_link_log(spark, log_path).collect()
    assert read_link_log(spark, log_path, on_malformed="drop").count() == 1


def test_layout_resolves_field_names_from_first_header_line(spark, tmp_path):
    header_path = write_lines(
        tmp_path / "header.csv", "entityId,linkId,linkId\r", "ignored"
    )
    layout = LinkLayout.from_header(spark, header_path)
    assert_rows(
        read_link_log(spark, write_lines(tmp_path / "log.csv", "e,l"), layout),
        [("e", "l", None)],
    )
    with pytest.raises(SchemaError, match="no field ignored"):
        LinkLayout.from_header(spark, header_path, link="ignored")


def test_reingesting_day_overwrites_only_its_table_and_quarantine_partitions(
    spark, tmp_path
):
    output_dir = str(tmp_path / "out")
    day_1_path = write_lines(tmp_path / "links-2025-03-01.csv.gz", "l,t,v,old", "short")
    day_2_path = write_lines(
        tmp_path / "links-2025-03-02.csv.gz", "l,t,v,kept", ",t,v,e"
    )
    ingest.ingest_link_logs(spark, [day_1_path, day_2_path], output_dir)
    ingest.ingest_link_logs(
        spark,
        write_lines(tmp_path / "fixed-2025-03-01.csv.gz", "l,t,v,new"),
        output_dir,
    )

    assert_rows(
        spark.read.parquet(f"{output_dir}/table"),
        [("l", "new", DAY_1), ("l", "kept", DAY_2)],
    )
    quarantine_df = spark.read.parquet(f"{output_dir}/quarantine")
    assert_rows(
        quarantine_df, [("links-2025-03-02.csv.gz", ",t,v,e", 4, "empty_id", DAY_2)]
    )
    with pytest.raises(ValueError, match="not named by a day"):
        ingest.ingest_link_logs(
            spark, write_lines(tmp_path / "undated.csv.gz", "l,t,v,e"), output_dir
        )


def test_unknown_field_names_are_reported_before_any_line_is_read(spark, tmp_path):
    headers = {
        "v1": write_lines(tmp_path / "v1.csv", "a,b"),
        "v2": write_lines(tmp_path / "v2.csv", "a"),
    }
    lines_path = str(tmp_path / "lines")
    output_dir = tmp_path / "out"
    with pytest.raises(SchemaError, match="v2"):
        ingest.ingest_link_lines_by_header(
            spark, lines_path, headers, str(output_dir), {"second": "b"}, strict=True
        )

    create_df(
        spark,
        "layout string, raw_line string",
        ("v1", "1,2"),
        ("v1", "1"),
        ("v2", "1,2"),
    ).write.parquet(lines_path)
    ingest.ingest_link_lines_by_header(
        spark, lines_path, headers, str(output_dir), {"second": "b"}
    )
    assert json.loads((output_dir / "unknown_fields.json").read_text()) == {"v2": ["b"]}
    assert_rows(spark.read.parquet(f"{output_dir}/table"), [("v1", "2")])
    assert_rows(
        spark.read.parquet(f"{output_dir}/quarantine"),
        [("v1", "1", "short"), ("v2", "1,2", "no_header")],
    )


def test_access_lines_preserve_file_names_across_directories_globs_and_part_files(
    spark, tmp_path
):
    names = [
        "baseline.df",
        "baseline/day 1",
        "testing/day 1",
        "testing/day+2%",
        "old/part-00000",
        "old/part-00001",
    ]
    for name in names:
        write_lines(tmp_path / "some logs" / name, name)
    write_lines(tmp_path / "elsewhere/la[te/big/one", "la[te/big/one")
    paths = [
        f"{tmp_path}/some logs/{pattern}"
        for pattern in ("baseline.df", "baseline/*", "testing/day*", "old/")
    ]
    lines_df = read_access_lines(
        spark, [*paths, rf"file://{tmp_path}/elsewhere/la\[te"]
    )
    assert_rows(lines_df, [(name, name) for name in [*names, "la[te/big/one"]])


def test_short_access_lines_are_quarantined_or_raise_in_strict_mode(spark, tmp_path):
    log_path = write_lines(tmp_path / "day", "o`u`i`b`", "o`u`i`b`c`more", "o`u")
    expected = [("o", "u", "i", "b", chad, "day") for chad in ("", "c")]
    assert_rows(read_access_log(spark, log_path, on_malformed="drop"), expected)

    ingest.ingest_access_logs(spark, log_path, f"{tmp_path}/out")
    assert_rows(
        spark.read.parquet(f"{tmp_path}/out/table/file_name=day"),
        [row[:-1] for row in expected],
    )
    assert_rows(
        spark.read.parquet(f"{tmp_path}/out/quarantine"), [("day", "o`u", 2, "short")]
    )
    with pytest.raises(PySparkException, match="malformed line in day"):
        ingest.ingest_access_logs(spark, log_path, f"{tmp_path}/strict", strict=True)
    assert not list((tmp_path / "strict/table").glob("file_name=*"))


def test_entity_map_keeps_last_entry_across_files_and_splits(spark, tmp_path):
    write_lines(
        tmp_path / "map/part-00000",
        *(f"(early,{n})" for n in range(3000)),
        "(e,first)",
        "broken",
    )
    write_lines(tmp_path / "map/part-00001", "(e,second)", "(e,early)")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    try:
        mapping_df = ingest.load_entity_map(spark, f"{tmp_path}/map", f"{tmp_path}/out")
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert_rows(mapping_df, [("early", "2999", 3000, False), ("e", "early", 3, True)])
    assert_rows(
        spark.read.parquet(f"{tmp_path}/out/quarantine"), [("part-00000", "broken")]
    )


def test_entity_map_round_trips_and_rejects_ambiguous_ids(spark, tmp_path):
    schema = "entity_id string, canonical_id string"
    entries = [(" a", "(b)"), ("\U0001f600", "é")]
    write_entity_map(create_df(spark, schema, *entries), f"{tmp_path}/map")
    assert_rows(read_entity_map(spark, f"{tmp_path}/map").drop("n_targets"), entries)
    with pytest.raises(PySparkException, match="cannot be saved"):
        write_entity_map(
            create_df(spark, schema, ("a,b", "c")), f"{tmp_path}/ambiguous"
        )


def test_restore_preserves_arbitrary_file_names_without_path_traversal(spark, tmp_path):
    names = [
        "a[1]",
        "a:b",
        "k=v/part-1",
        " back\\slash ",
        "x/*",
        "x",
        "../outside",
        "/absolute",
        "_hidden",
        "",
        "/",
    ]
    rows = [
        (name, name) for name in [*names, "a+/=b%2F", "x/part+00000.txt", "é" * 600]
    ]
    log_dir = archive.restore_access_files(
        create_df(spark, "file_name string, raw_line string", *rows), f"{tmp_path}/logs"
    )
    assert_rows(read_access_lines(spark, log_dir, archived=True), rows)
    assert [path.name for path in tmp_path.iterdir()] == ["logs"]


def test_restore_avoids_per_file_storage_calls(spark, tmp_path, monkeypatch):
    calls, original_locate = [], storage._locate
    monkeypatch.setattr(
        storage,
        "_locate",
        lambda *args: calls.append(args[1]) or original_locate(*args),
    )
    columns = (
        "string(id) raw_line",
        "string(id % 10) file_name",
        "date '2025-03-01' + int(id % 2) log_day",
    )
    lines_df = spark.range(0, 240, numPartitions=24).selectExpr(*columns)

    log_dir = archive.restore_access_files(lines_df, f"{tmp_path}/access")
    assert_rows(
        read_access_lines(spark, log_dir, archived=True),
        ((str(n % 10), str(n)) for n in range(240)),
    )
    day_2_df = read_link_lines(
        spark, archive.restore_link_files(lines_df, f"{tmp_path}/links")[DAY_2]
    )
    assert_rows(
        day_2_df, ((DAY_2, "links-2025-03-02.csv.gz", str(n)) for n in range(1, 240, 2))
    )
    assert [path[-3:] for path in day_2_df.inputFiles()] == [".gz"] * 24
    assert calls == [f"{tmp_path}/links"]


def test_byte_order_mark_is_preserved_on_first_line_of_restored_file(spark, tmp_path):
    bom = archive.BYTE_ORDER_MARK
    day = date(2025, 3, 10)
    link_rows = [(n, day, "v1", f"{bom}l,t,v,e{n}") for n in range(20)] + [
        (20, day, "v1", bom * 2),
        (21, day, "v1", ""),
    ]
    tables = {
        "link_lines": link_rows,
        "access_lines": [
            (n, f"file{n % 2}", row[-1]) for n, row in enumerate(link_rows)
        ],
        "entity_map_lines": [(n, f"{bom}e{n},c)") for n in range(3)],
    }
    for name, rows in tables.items():
        create_df(spark, SCHEMAS[name], *rows).write.parquet(table_path(tmp_path, name))

    expected_lines = [row[-1:] for row in link_rows]
    assert_rows(
        raw_links.ingest_link_lines(spark, tmp_path).select("raw_line"), expected_lines
    )
    assert_rows(
        access.ingest_access_lines(spark, tmp_path).select("raw_line"), expected_lines
    )
    assert_rows(raw_links.link_growth_alerts(spark, tmp_path), [(f"{bom}l", 0, 20)])
    assert_rows(
        raw_links.load_saved_entity_map(spark, tmp_path).select("entity_id"),
        [("e0",), ("e1",), ("e2",)],
    )


def test_ingestion_and_detection_resolve_reordered_fields_by_name(spark, tmp_path):
    layout = LinkLayout.parse(
        f"device,user@{write_lines(tmp_path / 'header.csv', 'user,note,device')}"
    )
    log_path = write_lines(
        tmp_path / "links-2025-03-01.csv.gz", "a,x,l", "b,x,l", "c,x,l", 'd,"y,z",l'
    )
    assert_rows(
        detect_growth(spark, [], log_path, f"{tmp_path}/alerts", layout=layout),
        [("l", 0, 3)],
    )
    ingest.ingest_link_logs(spark, log_path, f"{tmp_path}/out", layout, quoted=True)
    assert_rows(
        spark.read.parquet(f"{tmp_path}/out/table"),
        [("l", entity, DAY_1) for entity in "abcd"],
    )
