import re
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tests.support import (
    SimulatedCrash,
    assert_rows,
    executed_plan,
    create_df,
    sum_plan_metric,
    crash_on_nth_call,
)
from trailsift import storage
from trailsift.scaling import materialize
from trailsift.sources import state as state_module
from trailsift.sources.state import JobState, StateTable

TOTALS = StateTable("totals", "name string, n bigint", key=("name",))
SEEN = StateTable("seen", "name string")


def build_state_changes(spark, *rows):
    totals_df = create_df(spark, TOTALS.schema, *rows)
    return {TOTALS: totals_df, SEEN: totals_df}


def test_commit_upserts_keyed_tables_and_appends_to_unkeyed_tables(spark, tmp_path):
    state = JobState(spark, str(tmp_path))
    assert_rows(state.read(TOTALS), [])
    state.commit("one", build_state_changes(spark, ("a", 5), ("b", 1)))
    state.commit("two_b", build_state_changes(spark, ("a", 2)))

    reopened = JobState(spark, str(tmp_path))
    assert reopened.steps == ["one", "two_b"]
    assert_rows(reopened.read(TOTALS), [("a", 2), ("b", 1)])
    assert_rows(reopened.read(SEEN), zip("aab"))
    assert_rows(
        reopened.unseen(SEEN, create_df(spark, SEEN.schema, *zip("ac"))), [("c",)]
    )
    deltas_df = create_df(spark, TOTALS.schema, ("a", 10), ("c", 1))
    assert_rows(reopened.accumulated(TOTALS, deltas_df), [("a", 12), ("c", 1)])
    assert_rows(reopened.accumulated(TOTALS, deltas_df, n=F.min), [("a", 2), ("c", 1)])
    with pytest.raises(ValueError, match="already applied"):
        reopened.commit("one", {})


def test_failed_commit_leaves_no_visible_changes(spark, tmp_path, monkeypatch):
    crash_on_nth_call(monkeypatch, storage, "rename", 1)
    with pytest.raises(SimulatedCrash):
        JobState(spark, str(tmp_path)).commit(
            "one", build_state_changes(spark, ("lost", 1))
        )
    state = JobState(spark, str(tmp_path))
    assert state.steps == []
    state.commit("one", build_state_changes(spark, ("kept", 1)))
    assert_rows(state.read(SEEN), [("kept",)])


def test_tiered_compaction_merges_step_directories(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(state_module, "TIER_FOLDERS", 2)
    names, dir_counts = "abacabd", []
    for n, name in enumerate(names):
        state = JobState(spark, str(tmp_path))
        state.commit(str(n), build_state_changes(spark, (name, n)))
        dir_counts.append(
            len({file.rpartition("/")[0] for file in state.read(TOTALS).inputFiles()})
        )
    assert dir_counts == [1, 1, 2, 1, 2, 2, 3]
    assert_rows(state.read(TOTALS), [("a", 4), ("b", 5), ("c", 3), ("d", 6)])
    assert_rows(state.read(SEEN), zip(names))


def test_staged_rows_are_written_once_and_visible_only_after_commit(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(state_module, "TIER_FOLDERS", 2)
    state = JobState(spark, str(tmp_path))
    first_staged_df = state.stage(SEEN, create_df(spark, SEEN.schema, ("a",)))
    assert_rows(state.read(SEEN), [])
    state.commit("one", {SEEN: first_staged_df})
    assert state.read(SEEN).inputFiles() == first_staged_df.inputFiles()

    second_staged_df = state.stage(SEEN, create_df(spark, SEEN.schema, ("b",)))
    assert_rows(second_staged_df, [("b",)])
    state.commit("merged with one", {SEEN: second_staged_df})
    state.stage(SEEN, create_df(spark, SEEN.schema, ("never committed",)))
    state.commit("three", {SEEN: create_df(spark, SEEN.schema, ("c",))})
    assert_rows(JobState(spark, str(tmp_path)).read(SEEN), zip("abc"))


def test_non_broadcast_lookup_does_not_shuffle_bucketed_state(
    spark, tmp_path, as_if_huge
):
    state = JobState(spark, f"{tmp_path}/it's here")
    lookup_table = StateTable("found", "name string", found_by=("name",))
    for n, name in enumerate("aba"):
        state.commit(
            str(n),
            dict.fromkeys(
                (TOTALS, lookup_table), create_df(spark, TOTALS.schema, (name, n))
            ),
        )
    keys_df = create_df(spark, lookup_table.schema, *zip("ac"))
    for result_df, expected in (
        (state.read(TOTALS, keys_df), ("a", 2)),
        (state.unseen(lookup_table, keys_df), ("c",)),
    ):
        plan = executed_plan(result_df)
        assert "Bucketed: true" in plan and plan.count("Exchange ") == 1
        assert_rows(result_df, [expected])


def test_lookup_with_few_keys_prunes_buckets(spark, tmp_path, monkeypatch):
    state = JobState(spark, str(tmp_path))
    keys_df = create_df(spark, SEEN.schema, ("7",), ("it's new",), (None,))
    state.commit("one", build_state_changes(spark, *((str(n), n) for n in range(100))))
    state.commit("two", build_state_changes(spark, ("8", 0)))
    plan = executed_plan(state.read(TOTALS, keys_df))
    assert "In(name, [" in plan and re.search(
        "SelectedBucketsCount: [12] out of 8", plan
    )
    assert_rows(state.read(TOTALS, keys_df.limit(0)), [])
    for max_pushdown_keys in (2, 1):
        monkeypatch.setattr(state_module, "PUSHED_KEYS", max_pushdown_keys)
        assert_rows(state.read(TOTALS, keys_df), [("7", 7)])
        assert_rows(state.unseen(TOTALS, keys_df), [("it's new",), (None,)])


def test_late_arriving_key_avoids_full_scan_of_old_day(
    spark, tmp_path, many_partitions
):
    visits_table = StateTable(
        "visits", "name string, at timestamp_ntz", timed_by=("name", "at")
    )
    state = JobState(spark, str(tmp_path))
    n_names = 4000
    for day in (1, 2, 3):
        visits_df = spark.range(n_names).selectExpr(
            "string(id) name", f"timestamp_ntz '2025-03-0{day} 12:00:00' at"
        )
        state.commit(str(day), {visits_table: visits_df})
    lookup_keys = [
        ("77", date(2025, 3, 1)),
        *((str(n), date(2025, 3, 3)) for n in range(1000)),
    ]
    result_df = state.read_days(
        visits_table, create_df(spark, "name string, day date", *lookup_keys)
    )
    assert (
        n_names < sum_plan_metric(result_df, "Scan", "numOutputRows") < 1.25 * n_names
    )
    assert_rows(result_df.filter("day(at) < 3"), [("77", datetime(2025, 3, 1, 12))])
    assert_rows(
        state.read_days(visits_table, create_df(spark, "name string, day date")), []
    )


def test_rejects_incompatible_state_format(spark, tmp_path):
    storage.write_bytes(
        spark,
        f"{tmp_path}/commits/0000000000_batch-0.json",
        b'{"n_buckets": 8, "tiers": {}}',
    )
    with pytest.raises(state_module.StateFormatError, match="build it again"):
        JobState(spark, str(tmp_path))


def test_lookup_matches_invalid_utf8_key(spark, tmp_path):
    # Synthetic corrupted identifier. Materialize it, since Spark itself would push down a literal.
    state = JobState(spark, str(tmp_path))
    df = materialize(spark.sql("select string(x'61ff') as name, 1L as n"))
    state.commit("one", {TOTALS: df})
    assert_rows(state.accumulated(TOTALS, df).select("n"), [(2,)])
