from datetime import date

import pytest

from tests.support import (
    SimulatedCrash,
    assert_rows,
    create_df,
    crash_on_nth_call,
    read_text_lines,
)
from trailsift import storage
from trailsift.jobs import sequences as jobs
from trailsift.operators import evidence, sequences
from trailsift.scaling import materialize, skew
from trailsift.sources.tables import DAILY_SEQUENCES_SCHEMA, SchemaError, table_path

SEQUENCE_SCHEMA = "session_key string, token array<string>"


@pytest.fixture(scope="module")
def model(spark):
    train_rows = [("k", list(text)) for text in ("abc", "aba", "ac", "a")]
    return sequences.fit_transitions(create_df(spark, SEQUENCE_SCHEMA, *train_rows))


def test_transition_probabilities_are_conditional_on_first_token(model):
    assert_rows(
        model.select("bigram", "cp"),
        [("a b", 2 / 3), ("a c", 1 / 3), ("b a", 0.5), ("b c", 0.5)],
    )


def test_ranks_sessions_by_geometric_mean_and_skips_short_sessions(spark, model):
    test_df = create_df(
        spark,
        SEQUENCE_SCHEMA,
        *((text, list(text)) for text in ("abc", "ca", "acb", "a")),
        ("none", None)
    )
    ranked_df = sequences.rank_sessions(sequences.score_sequences(test_df, model))
    assert_rows(
        ranked_df,
        [
            ("ca", 1, 1, 1e-6, 1),
            ("acb", 2, 1, (1e-6 / 3) ** 0.5, 2),
            ("abc", 2, 0, 3**-0.5, 3),
        ],
    )


def test_floor_applies_only_to_unseen_bigrams(spark, model):
    scores_df = sequences.score_sequences(
        create_df(spark, SEQUENCE_SCHEMA, ("seen", ["a", "c"]), ("new", ["c", "c"])),
        model,
        0.9,
    )
    assert_rows(
        scores_df.select("session_key", "score"), [("seen", 1 / 3), ("new", 0.9)]
    )


@pytest.mark.parametrize("floor", [0, -1, 1.5])
def test_rejects_out_of_range_floor(spark, model, floor):
    with pytest.raises(ValueError, match="unseen pair"):
        sequences.score_sequences(create_df(spark, SEQUENCE_SCHEMA), model, floor)


def test_bigrams_with_null_tokens_are_skipped(spark):
    bigrams_df = sequences.bigrams(
        create_df(spark, SEQUENCE_SCHEMA, ("k", ["a b", "", None, "c", "d"]))
    )
    assert_rows(bigrams_df, [("k", 0, "a b", ""), ("k", 3, "c", "d")])


def test_owner_evidence_is_reported_per_session(spark, model):
    test_df = create_df(
        spark,
        SEQUENCE_SCHEMA,
        ("o-1", ["a", "b"]),
        ("o-2", ["b", "c"]),
        ("o-2", ["b", "c"]),
    )
    expected = [
        ("o", "o-1", "a", "b", 1, 2 / 3, 2 / 3),
        ("o", "o-2", "b", "c", 2, 0.5, 0.5),
    ]
    assert_rows(evidence.owner_evidence(test_df, model), expected)


@pytest.mark.parametrize(
    "share", [0, 4, 1000], ids=["all owners large", "one large", "none large"]
)
def test_owner_models_handle_skew_edge_case_keys_and_duplicates(
    spark, model, as_if_huge, monkeypatch, share
):
    monkeypatch.setattr(skew, "WHOLE_KEY_SHARE", share)
    hot_row = ("big-1", list("abac"))
    with_null = ["a", None, "b"]
    train_rows = [
        hot_row,
        hot_row,
        ("big-2", list("ab")),
        ("", list("ac")),
        ("o-1", with_null),
        ("o-2", None),
        (None, list("ab")),
    ]
    owner_models = sequences.fit_owner_transitions(
        create_df(spark, SEQUENCE_SCHEMA, *train_rows)
    ).drop("bigram")
    expected_models = [
        ("big", "a", "b", 3, 0.6),
        ("big", "a", "c", 2, 0.4),
        ("big", "b", "a", 2, 1.0),
        ("", "a", "c", 1, 1.0),
    ]
    assert_rows(owner_models, expected_models)

    duplicate = ("big-3", list("ab"))
    test_rows = [
        duplicate,
        duplicate,
        ("big-3", list("bc")),
        ("-1", list("ac")),
        ("o", list("ca")),
        (None, list("ab")),
    ]
    test_rows += [("big-4", with_null), ("big-5", []), ("big-6", None)]
    expected_scores = [
        ("big-3", "big", (2 / 9) ** (1 / 3), 7, (0.36 * 1e-6) ** (1 / 3)),
        ("-1", "", 1 / 3, 1, 1.0),
        ("o", "o", 1e-6, 0, None),
        (None, None, 2 / 3, 0, None),
    ]
    scores_df = sequences.score_against_owners(
        create_df(spark, SEQUENCE_SCHEMA, *test_rows), model, materialize(owner_models)
    )
    assert_rows(scores_df, expected_scores)


def test_owner_scoring_handles_empty_training_data(spark, model, as_if_huge):
    owner_models = sequences.fit_owner_transitions(create_df(spark, SEQUENCE_SCHEMA))
    scores_df = sequences.score_against_owners(
        create_df(spark, SEQUENCE_SCHEMA, ("o-1", list("ab"))), model, owner_models
    )
    assert_rows(scores_df, [("o-1", "o", 2 / 3, 0, None)])


def test_jobs_write_scores_in_rank_order_and_reject_existing_output(
    spark, sample_dir, tmp_path
):
    train_path, test_path = (
        table_path(sample_dir, name) for name in ("training_seqs", "testing_seqs")
    )
    model_path = str(tmp_path / "model")
    scores_path = tmp_path / "scores"
    jobs.train_model(spark, train_path, model_path)
    ranked_rows = (
        jobs.score_sessions(spark, model_path, test_path, str(scores_path))
        .orderBy("score_rank")
        .collect()
    )

    assert 1 < len(list(scores_path.glob("part-*"))) <= 10
    written_rows = [
        line.removeprefix("[").removesuffix("]").rsplit(",", 1)
        for line in read_text_lines(scores_path)
    ]
    assert [(key, float(score)) for key, score in written_rows] == [
        row[:2] for row in ranked_rows
    ]
    with pytest.raises(FileExistsError):
        jobs.train_model(spark, train_path, model_path)
    with pytest.raises(FileExistsError):
        jobs.score_sessions(spark, model_path, test_path, str(scores_path))


def test_train_model_validates_input_schema(spark, tmp_path):
    create_df(
        spark, "key string, token array<string>", ("k", ["a", "b"])
    ).write.parquet(str(tmp_path / "in"))
    with pytest.raises(
        SchemaError, match="session_key should be string but is missing"
    ):
        jobs.train_model(spark, str(tmp_path / "in"), str(tmp_path / "model"))
    model = jobs.train_model(
        spark, str(tmp_path / "in"), str(tmp_path / "model"), key="key"
    )
    assert_rows(model, [("a", "b", "a b", 1.0)])


def test_daily_merge_handles_crashes_reruns_and_late_partitions(
    spark, tmp_path, monkeypatch
):
    day_1, day_2, day_3 = (date(2025, 3, day) for day in (1, 2, 3))
    sessions_path = str(tmp_path / "sessions")
    state_path = str(tmp_path / "state")

    def append_sessions(*rows):
        create_df(spark, DAILY_SEQUENCES_SCHEMA, *rows).write.mode(
            "append"
        ).partitionBy("batch_day").parquet(sessions_path)

    append_sessions(("k", ["a", "b"], day_2), ("k", ["a", "b", "a", "c"], day_3))
    crash_on_nth_call(monkeypatch, storage, "write_bytes", 2)
    with pytest.raises(SimulatedCrash):
        jobs.merge_training_days(spark, sessions_path, state_path)
    append_sessions(("k", ["a", "b"], day_1))

    expected = [
        ("a", "b", 3, 0.75, day_1, day_3),
        ("a", "c", 1, 0.25, day_3, day_3),
        ("b", "a", 1, 1.0, day_3, day_3),
    ]
    assert_rows(jobs.merge_training_days(spark, sessions_path, state_path), expected)
    assert_rows(jobs.merge_training_days(spark, sessions_path, state_path), expected)
    append_sessions(("k", ["a", "b"], None))
    with pytest.raises(ValueError, match="no batch_day"):
        jobs.merge_training_days(spark, sessions_path, state_path)
