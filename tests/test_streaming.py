"""Tests for streaming jobs, simulating a failure just before each run's last checkpoint commit.

All log lines, including the malformed ones, are synthetic.
"""

import random
from datetime import date, datetime, timedelta
from functools import partial
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows, create_df
from trailsift.jobs.entity_groups import current_entity_map
from trailsift.operators import sequences
from trailsift.scaling import skew
from trailsift.sources import tables
from trailsift.sources.sequences import save_transitions
from trailsift.sources.state import JobState
from trailsift.streaming import access, links, sessions, vectors
from trailsift.streaming.runner import drain

BASELINE_DAY = date(2025, 3, 9)
DETECTION_DAY = date(2025, 3, 10)


def timestamp_at(hour: int, minute: int = 0) -> datetime:
    return datetime(2025, 3, 9, hour, minute)


def make_link_events(
    pairs: str, logged_at: datetime | None = None, day: date = DETECTION_DAY
) -> list[tuple]:
    return [
        (link, logged_at, None, entity, day)
        for entity, link in (pair.split(":") for pair in pairs.split())
    ]


@pytest.fixture
def deliver(spark, tmp_path):
    """Append input rows, run the job, and delete its last checkpoint commit so the next run replays that batch."""

    def run(job, schema, *rows) -> JobState:
        create_df(spark, schema, *rows).coalesce(1).write.mode("append").parquet(
            f"{tmp_path}/inbox"
        )
        drain(job(inbox=f"{tmp_path}/inbox", output=f"{tmp_path}/out"))
        commits_dir = tmp_path / "out/checkpoint/commits"
        last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
        for name in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)
        return JobState(spark, f"{tmp_path}/out")

    return run


def test_counts_sign_ins_and_quarantines_short_lines_exactly_once(spark, deliver):
    run_batch = partial(
        deliver, partial(access.ingest_sign_ins, spark), tables.ACCESS_LINES_SCHEMA
    )
    run_batch((7, "f", "o`u`i`b`"), (8, "f", "short"))
    state = run_batch((3, "f", "o`u`i`b``extra"), (4, "g", "o`u`i`b`"))
    assert_rows(
        state.read(access.SIGN_INS),
        [(3, "f", "o", "u", "i", "b", "", 2), (4, "g", "o", "u", "i", "b", "", 1)],
    )
    assert_rows(state.read(access.MALFORMED_LINES), [(8, "f", "short")])


def test_late_event_splits_existing_transition(spark, deliver):
    def run_batch(*events):
        rows = [
            (
                event_id,
                key,
                f"p{event_id}",
                timestamp_at(event_id),
                timestamp_at(23),
                None,
            )
            for event_id, key in events
        ]
        state = deliver(
            partial(sessions.track_page_transitions, spark),
            tables.PAGE_EVENTS_SCHEMA,
            *rows,
        )
        return (
            state.read(sessions.TRANSITIONS).select("event_id", "next_event_id"),
            state,
        )

    assert_rows(
        run_batch((1, "s"), (2, "s"), (6, "s"), (7, "s"), (9, None))[0],
        [(1, 2), (2, 6), (6, 7)],
    )
    assert_rows(run_batch((4, "s"))[0], [(1, 2), (2, 4), (4, 6), (6, 7)])
    transitions, state = run_batch((0, "s"), (2, "s"), (5, "s"))
    assert_rows(transitions, [(0, 1), (1, 2), (2, 4), (4, 5), (5, 6), (6, 7)])
    assert state.read(sessions.INCOMPLETE_EVENTS).count() == 1


def test_transitions_handle_long_gaps_ties_and_out_of_order_events(spark, deliver):
    rng = random.Random(0)
    gaps = [
        timedelta(0),
        timedelta(microseconds=1),
        timedelta(hours=5),
        timedelta(days=40),
    ]
    rows, expected = [], []
    for session in range(60):
        event_time, event_ids = timestamp_at(0), range(
            len(rows), len(rows) + rng.randint(1, 6)
        )
        rows += [
            (
                event_id,
                f"s{session}",
                "p",
                event_time := event_time + rng.choice(gaps),
                timestamp_at(23),
                None,
            )
            for event_id in event_ids
        ]
        expected += pairwise(event_ids)
    rows += rng.sample(rows, 20)
    rng.shuffle(rows)
    for batch in range(3):
        state = deliver(
            partial(sessions.track_page_transitions, spark),
            tables.PAGE_EVENTS_SCHEMA,
            *rows[batch::3],
        )
    assert_rows(
        state.read(sessions.TRANSITIONS).select("event_id", "next_event_id"), expected
    )


def test_very_late_event_reads_only_nearby_days_of_its_session(
    spark, deliver, monkeypatch
):
    def make_page_view(event_id, key, day):
        return (
            event_id,
            key,
            "p",
            datetime(2025, 1, day, event_id % 24),
            timestamp_at(23),
            None,
        )

    run_batch = partial(
        deliver,
        partial(sessions.track_page_transitions, spark),
        tables.PAGE_EVENTS_SCHEMA,
    )
    run_batch(
        *(
            make_page_view(100 * n + day, f"s{n}", day)
            for n in range(5)
            for day in (1, 2, 6, 7, 8)
        )
    )
    fetched_rows, read_days = [], JobState.read_days

    def spy_read_days(*args):
        df = read_days(*args)
        fetched_rows.extend(df.collect())
        return df

    monkeypatch.setattr(JobState, "read_days", spy_read_days)
    state = run_batch(
        make_page_view(4, "s0", 4),
        make_page_view(9, "s0", 9),
        make_page_view(109, "s1", 9),
    )
    assert sorted(row.event_id for row in fetched_rows) == [2, 6]
    session_transitions = state.read(sessions.TRANSITIONS).filter("session_key = 's0'")
    assert_rows(
        session_transitions.select("event_id", "next_event_id"),
        pairwise([1, 2, 4, 6, 7, 8, 9]),
    )


def test_page_views_are_stored_once_without_redundant_sampling_or_lookups(
    spark, deliver, monkeypatch
):
    run_batch = partial(
        deliver,
        partial(sessions.track_page_transitions, spark),
        tables.PAGE_EVENTS_SCHEMA,
    )
    run_batch((1, "s", "p", timestamp_at(1), timestamp_at(23), None))
    transition_calls = []
    hot_key_calls = []
    read_calls = []

    def record_calls(calls, target, name):
        original = getattr(target, name)
        monkeypatch.setattr(
            target, name, lambda *args: calls.append(args) or original(*args)
        )

    record_calls(transition_calls, sessions, "session_transitions")
    record_calls(hot_key_calls, skew, "_find_hot_keys")
    record_calls(read_calls, JobState, "read")
    state = run_batch((2, "s", "p", timestamp_at(2), timestamp_at(23), None))

    assert [table for _, table, *_ in read_calls] == [sessions.SESSION_INDEX]
    stored_files = set(state.read(sessions.EVENTS).inputFiles())
    assert [
        bool(stored_files & set(events.inputFiles())) for events, *_ in transition_calls
    ] == [True]
    assert [bool(stored_files & set(df.inputFiles())) for df, *_ in hot_key_calls] == [
        False
    ]


def test_handles_hot_sessions_duplicates_empty_strings_and_all_invalid_batch(
    spark, deliver, as_if_huge
):
    def run_batch(*views):
        rows = [(*view, timestamp_at(23), None) for view in views]
        return deliver(
            partial(sessions.track_page_transitions, spark),
            tables.PAGE_EVENTS_SCHEMA,
            *rows,
        )

    incomplete = [
        (20, None, "p", timestamp_at(1)),
        (20, None, "p", timestamp_at(1)),
        (21, "hot", None, timestamp_at(1)),
        (22, "hot", "p", None),
    ]
    assert_rows(run_batch(*incomplete).read(sessions.TRANSITIONS), [])
    run_batch(
        *((n, "hot", "p", timestamp_at(4, n)) for n in (1, 3, 3, 4, 6)),
        (10, "", "", timestamp_at(5)),
    )
    state = run_batch(
        *((n, "hot", "p", timestamp_at(4, n)) for n in (2, 4, 5)),
        (11, "", "", timestamp_at(5)),
        (11, "", "", timestamp_at(5)),
    )
    expected = [
        *((n, n + 1, "hot", "p", "p", 60.0) for n in range(1, 6)),
        (10, 11, "", "", "", 0.0),
    ]
    assert_rows(state.read(sessions.TRANSITIONS).drop("event_time"), expected)
    assert_rows(
        state.read(sessions.INCOMPLETE_EVENTS).drop("received_at", "agent"), incomplete
    )


def test_score_is_updated_when_session_continues(spark, deliver, tmp_path):
    model = create_df(
        spark,
        "bigram string, unigram string, cp double",
        ("a b", "a", 0.25),
        ("b a", "b", 1.0),
    )
    model.write.parquet(f"{tmp_path}/model")
    job = partial(sessions.score_arriving_sessions, spark, f"{tmp_path}/model")
    run_batch = partial(deliver, job, tables.DAILY_SEQUENCES_SCHEMA)
    run_batch(("s", ["a", "b"], DETECTION_DAY), ("other", ["x", "y"], DETECTION_DAY))
    state = run_batch(("s", ["b", "a"], DETECTION_DAY), ("short", ["a"], DETECTION_DAY))
    assert_rows(state.read(sessions.SCORES), [("s", 2, 0.5), ("other", 1, 1e-6)])


def test_growth_notice_is_emitted_once_when_link_reaches_threshold(
    spark, deliver, tmp_path
):
    create_df(
        spark, tables.LINK_LOG_SCHEMA, *make_link_events("A:l", day=BASELINE_DAY)
    ).write.parquet(f"{tmp_path}/history")
    job = partial(links.watch_link_growth, spark, f"{tmp_path}/history", DETECTION_DAY)
    run_batch = partial(deliver, job, tables.LINK_LOG_SCHEMA)
    assert_rows(
        run_batch(*make_link_events("A:l B:l C:l")).read(links.GROWTH_ALERTS), []
    )
    run_batch(*make_link_events("C:l D:l"))
    state = run_batch(*make_link_events("E:l"))
    assert_rows(state.read(links.GROWTH_NOTICES), [("l", 1, 4, 1)])
    assert_rows(state.read(links.GROWTH_ALERTS), [("l", 1, 5)])


def test_late_rows_update_their_hourly_window(spark, deliver):
    run_batch = partial(
        deliver, partial(links.watch_hourly_sharing, spark), tables.LINK_LOG_SCHEMA
    )
    run_batch(
        *make_link_events("A:l A:l", timestamp_at(2)),
        *make_link_events("B:l", timestamp_at(3)),
        *make_link_events("A:m B:m", timestamp_at(23)),
    )
    state = run_batch(
        *make_link_events("A:l B:l", timestamp_at(2, 59)), *make_link_events("C:l")
    )
    assert_rows(
        state.read(links.SHARED_HOURS),
        [(timestamp_at(2), "l", 2, 4), (timestamp_at(23), "m", 2, 2)],
    )


def test_existing_members_are_remapped_when_groups_merge(spark, deliver):
    run_batch = partial(
        deliver, partial(links.track_entity_map, spark), tables.LINK_LOG_SCHEMA
    )
    assert_rows(
        current_entity_map(run_batch(*make_link_events("d:1 e:1 c:2 z:z"))),
        zip("decz", "ddcz"),
    )
    assert_rows(
        current_entity_map(run_batch(*make_link_events("f:1 f:2"))),
        zip("cdefz", "ccccz"),
    )
    assert_rows(
        current_entity_map(run_batch(*make_link_events("a:1"))), zip("acdefz", "aaaaaz")
    )


def test_browser_alert_fires_when_second_community_uses_it(spark, deliver, tmp_path):
    labels = [("A", "x", "Org"), ("B", "x", "Org"), ("C", "x", "IP")]
    create_df(
        spark, "org_id string, label_name string, label_kind string", *labels
    ).write.parquet(f"{tmp_path}/labels")

    def run_batch(orgs):
        job = partial(access.watch_shared_browsers, spark, f"{tmp_path}/labels")
        return deliver(
            job,
            tables.ACCESS_LOG_SCHEMA,
            *((org, None, None, "b", None, "f") for org in orgs),
        )

    assert_rows(run_batch("ABZ").read(access.BROWSER_ALERTS), [])
    assert_rows(run_batch("AC").read(access.BROWSER_ALERTS), [("b", 3, 2)])


def test_each_vector_is_written_once_to_its_verdict_partition(
    spark, deliver, sample_dir, tmp_path
):
    job = partial(
        vectors.score_arriving_vectors,
        spark,
        tables.table_path(sample_dir, "autoencoder_weights"),
        0.2,
    )
    deliver(
        job, tables.SESSION_VECTORS_SCHEMA, (1, "test", [0.1] * 64), (2, "test", None)
    )
    deliver(job, tables.SESSION_VECTORS_SCHEMA, (3, "test", [1.0] * 64))
    expected = [(1, "normal"), (2, "unusable"), (3, "outlier")]
    assert_rows(
        vectors.read_verdicts(spark, f"{tmp_path}/out").select("vector_id", "verdict"),
        expected,
    )
    assert_rows(
        spark.read.parquet(f"{tmp_path}/out/verdicts/verdict=outlier").drop("rmse"),
        [(3, [1.0] * 64)],
    )


def test_online_training_is_idempotent_on_batch_replay(spark, deliver, sample_dir):
    job = partial(
        vectors.learn_from_arrivals,
        spark,
        tables.table_path(sample_dir, "autoencoder_weights"),
    )
    run_batch = partial(deliver, job, tables.SESSION_VECTORS_SCHEMA)
    before_replay, _ = vectors.load_learner_state(run_batch((1, "train", [0.9] * 64)))
    after_replay, n_trained = vectors.load_learner_state(run_batch((2, "train", [])))
    assert n_trained == 1
    assert np.array_equal(
        before_replay.network.parameters, after_replay.network.parameters
    )

    state = run_batch((3, "train", [0.9] * 64))
    first, second = sorted(state.read(vectors.ONLINE_ERRORS).collect())
    assert second.rmse < first.rmse
    assert_rows(state.read(vectors.UNUSABLE_VECTORS), [(2, "train", [], "wrong_width")])


def test_unseen_hot_pair_is_spread_across_partitions(
    spark, tmp_path, as_if_huge, monkeypatch, many_partitions
):
    next_token = F.when(F.col("id") % 3 == 0, "flood").otherwise(
        F.col("id").cast("string")
    )
    df = spark.range(0, 9000, numPartitions=8).select(
        F.lit("s"), F.array(F.lit("start"), next_token)
    )
    df = df.toDF("session_key", "token")
    df.write.parquet(f"{tmp_path}/inbox")
    save_transitions(
        sequences.fit_transitions(df.filter("token[1] != 'flood'")), f"{tmp_path}/model"
    )
    partition_sizes = []
    session_likelihood = sequences.session_likelihood

    def spy_session_likelihood(scored_pairs):
        partition_sizes.extend(
            size
            for _, size in scored_pairs.groupBy(F.spark_partition_id())
            .count()
            .collect()
        )
        return session_likelihood(scored_pairs)

    monkeypatch.setattr(sequences, "session_likelihood", spy_session_likelihood)
    drain(
        sessions.score_arriving_sessions(
            spark, f"{tmp_path}/model", f"{tmp_path}/inbox", f"{tmp_path}/out"
        )
    )
    assert sum(partition_sizes) == 9000 and max(partition_sizes) < 9000 / 4
    assert_rows(
        JobState(spark, f"{tmp_path}/out").read(sessions.SCORES),
        [("s", 9000, (1e-6 / 6000**2) ** (1 / 3))],
    )
