# All chat turns and insults are synthetic test data.
import json

import numpy as np
import pytest

from tests.llm.support import random_text
from tests.llm.test_hard_negatives import brute_force_hard_negatives
from tests.support import SimulatedCrash, assert_rows, create_df, crash_on_nth_call
from trailsift.llm import hard_negatives, jobs, language_model, line_dedup
from trailsift.llm.__main__ import main
from trailsift.llm.tables import SCHEMAS
from trailsift.sources.sinks import ChangedInputError

VECTOR_SCHEMA = "vec_id bigint, label int, embedding array<float>"


@pytest.fixture
def table(spark, tmp_path):
    def write_table(name, schema, *rows):
        create_df(spark, schema, *rows).write.parquet(
            path := f"{tmp_path}/{name}.parquet"
        )
        return path

    return write_table


def test_line_dedup_resumes_from_saved_bitmaps_and_reports_dropped_lines(
    spark, tmp_path, table, monkeypatch
):
    rows = [
        (1, "own line\nshared notice", "a"),
        (2, "Shared notice\nmore", "b"),
        (3, "shared notice", None),
    ]
    paths = (
        table("documents", f"{jobs.TEXT_SCHEMA}, keep string", *rows, (4, None, "d")),
        f"{tmp_path}/out",
    )
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        crash_on_nth_call(patch, line_dedup, "apply_keep_bitmaps", 1)
        jobs.remove_repeated_lines(spark, *paths)

    crash_on_nth_call(monkeypatch, line_dedup, "find_keep_bitmaps", 1)
    expected = [
        (*rows[0], 2, 0),
        (2, "more", "b", 2, 1),
        (3, "", None, 1, 1),
        (4, "", "d", 1, 0),
    ]
    assert_rows(jobs.remove_repeated_lines(spark, *paths), expected)
    expected_report = {
        "n_documents": 4,
        "n_changed": 2,
        "n_emptied": 1,
        "n_lines": 6,
        "n_dropped": 2,
    }
    assert json.loads((tmp_path / "out/report.json").read_text()) == expected_report
    with pytest.raises(ChangedInputError, match="min_length"):
        jobs.remove_repeated_lines(spark, *paths, min_length=3)


def test_exported_trie_reports_duplicates_and_forks(spark, tmp_path, table):
    answers = {1: "yes", 2: "yes", 3: "no"}
    turns = [(n, 0, "user", "is it so") for n in range(1, 5)] + [
        (n, 1, "assistant", a) for n, a in answers.items()
    ]
    messages_path = table("messages", SCHEMAS["conversations"], *turns)
    main(
        [
            "export-prefix-trie",
            "--messages",
            messages_path,
            "--output",
            f"{tmp_path}/out",
        ]
    )
    expected_report = {
        "n_nodes": 4,
        "n_forks": 1,
        "n_convs": 4,
        "n_leaves": 2,
        "saved_tokens": 10,
    }
    assert json.loads((tmp_path / "out/report.json").read_text()) == expected_report
    end_nodes, nodes = (
        spark.read.parquet(f"{tmp_path}/out/{name}") for name in ("ends", "nodes")
    )
    representatives = end_nodes.join(
        nodes.selectExpr("node", "conv_id as first", "depth"), "node"
    ).drop("node")
    assert_rows(representatives, [(1, 1, 2), (2, 1, 2), (3, 3, 2), (4, 1, 1)])


def test_mining_from_saved_index_resumes_and_handles_known_and_new_anchors(
    spark, tmp_path, table, monkeypatch
):
    embeddings = np.random.default_rng(0).integers(-64, 64, (81, 4)) / 64
    *rows, new_anchor = [
        (n, n % 3, vector.tolist()) for n, vector in enumerate(embeddings)
    ]
    vectors_path = table("vectors", VECTOR_SCHEMA, *rows, (90, 0, None))
    anchors_path = table("anchors", VECTOR_SCHEMA, rows[0], new_anchor)
    jobs.index_candidates(
        spark, vectors_path, index_path := f"{tmp_path}/index", block_rows=32
    )
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        crash_on_nth_call(patch, hard_negatives, "find_negatives", 1)
        jobs.mine_negatives(
            spark, index_path, anchors_path, f"{tmp_path}/out", min_percent=50
        )

    crash_on_nth_call(monkeypatch, hard_negatives, "find_positives", 1)
    config = hard_negatives.MiningConfig(min_percent=50)
    expected = [
        *brute_force_hard_negatives(rows, [0], config),
        *brute_force_hard_negatives([*rows, new_anchor], [80], config),
    ]
    assert {row[0] for row in expected} == {0, 80}
    assert_rows(
        jobs.mine_negatives(
            spark, index_path, anchors_path, f"{tmp_path}/out", min_percent=50
        ),
        expected,
    )


def test_saved_toxicity_chain_flags_toxic_documents_in_new_batch(
    spark, tmp_path, table
):
    texts = {n: random_text(n, 40) + " you idiot" * (n >= 40) for n in range(52)}
    table(
        "documents",
        SCHEMAS["documents"],
        *((n, text, None, None, None) for n, text in texts.items()),
    )
    table("labels", SCHEMAS["labels"], *((n, int(n >= 40)) for n in texts))
    jobs.train_toxicity_chain(spark, str(tmp_path), chain_path := f"{tmp_path}/chain")
    rows = [
        (1, random_text(100, 40), "clash"),
        (2, f"{random_text(101, 40)} you idiot", None),
        (3, None, None),
    ]
    batch_path = table("later", f"{jobs.TEXT_SCHEMA}, rejected string", *rows)
    screened = jobs.screen_toxicity(spark, chain_path, batch_path, f"{tmp_path}/out")
    assert_rows(
        screened.select("doc_id", "rejected"), [(1, False), (2, True), (3, False)]
    )


def test_saved_language_model_scores_match_refitted_model(spark, tmp_path, table):
    corpus_path = table(
        "corpus", jobs.TEXT_SCHEMA, *((n, "one two three four") for n in range(20))
    )
    batch_path = table(
        "later",
        jobs.TEXT_SCHEMA,
        (1, "one two three four"),
        (2, "four two one three"),
        (3, None),
    )
    jobs.train_language_model(spark, corpus_path, model_path := f"{tmp_path}/model")
    scores = jobs.score_documents(spark, model_path, batch_path, f"{tmp_path}/out")
    refitted_model = language_model.fit_ngram_model(spark.read.parquet(corpus_path))
    assert_rows(
        scores.drop("perplexity"),
        language_model.score_texts(
            spark.read.parquet(batch_path), refitted_model
        ).collect(),
    )
    perplexity = dict(scores.select("doc_id", "perplexity").collect())
    assert 1 <= perplexity[1] < perplexity[2]
