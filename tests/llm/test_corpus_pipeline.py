# All documents, including their insults and email addresses, are synthetic test data.
from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.support import (
    as_bytes,
    encode_text,
    random_text,
    load_reference_tokenizer,
)
from tests.support import SimulatedCrash, create_df, crash_on_nth_call
from trailsift.llm import personal_data, toxicity
from trailsift.llm.tables import SCHEMAS
from trailsift.sources.sinks import ChangedInputError


def write_tables(spark, data_dir, rows, labels):
    documents = [(doc_id, text, None, source, None) for doc_id, text, source in rows]
    create_df(spark, SCHEMAS["documents"], *documents).write.parquet(
        str(data_dir / "documents.parquet")
    )
    create_df(spark, SCHEMAS["labels"], *labels).write.parquet(
        str(data_dir / "labels.parquet")
    )


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean = [(n, random_text(n, 40), f"s{n % 3}") for n in range(60)]
    toxic = [(n, f"{random_text(n, 40)} you idiot", "s0") for n in range(100, 120)]
    duplicates = [(200, f"{clean[5][1]} again", "s1"), clean[6]]
    edge_cases = [
        (None, "no id", "s0"),
        (300, None, None),
        (301, "", "s0"),
        (302, "ab " * 100_000, "long"),
    ]
    pii_row = (303, "write to jo [at] example [dot] org", "s0")
    labels = (
        [(n, 0) for n in range(40)]
        + [(n, 1) for n in range(100, 112)]
        + [(None, 1), (300, None)]
    )
    write_tables(
        spark, tmp_path, [*clean, *toxic, *duplicates, *edge_cases, pii_row], labels
    )

    docs = spark.read.parquet(str(tmp_path / "documents.parquet")).selectExpr(
        "*", "1 as kept", "2 as size", "3 as row"
    )
    columns, results = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        results[name] = docs.collect()

    id_counts = {
        name: Counter(row.doc_id for row in rows) for name, rows in results.items()
    }
    assert id_counts["toxicity"] == Counter(
        row[0] for row in [*clean, *duplicates, *edge_cases, pii_row]
    )
    assert (
        id_counts["near_dedup"]
        == id_counts["pii"]
        == Counter(row[0] for row in [*clean, *edge_cases, pii_row])
    )
    assert [
        (row.text, row.n_chars) for row in results["mixing"] if row.doc_id == 303
    ] == [("write to <EMAIL>", 16)] * 2
    assert (
        Counter(row.doc_id for row in results["packing"] if row.piece == 0)
        == id_counts["mixing"]
    )
    redacted = as_bytes(
        encode_text(
            load_reference_tokenizer("byte_bpe_50k.json"), "write to <EMAIL>", 0
        )
    )
    assert [row.ids for row in results["packing"] if row.doc_id == 303] == [
        redacted
    ] * 2


def test_interrupted_build_resumes_from_last_stage_unless_input_changed(
    spark, tmp_path, monkeypatch
):
    write_tables(
        spark,
        tmp_path,
        [(n, random_text(n // 2, 10), "s") for n in range(20)],
        [(0, 0)],
    )
    paths = str(tmp_path), str(tmp_path / "out")
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        crash_on_nth_call(patch, personal_data, "redact_personal_data", 1)
        corpus_pipeline.build_sequences(spark, *paths)

    crash_on_nth_call(monkeypatch, toxicity, "fit_chain", 1)
    expected_counts = {
        "toxicity": 20,
        "near_dedup": 10,
        "pii": 10,
        "mixing": 15,
        "packing": 15,
        "sequences": 1,
    }
    assert corpus_pipeline.build_sequences(spark, *paths) == expected_counts

    create_df(spark, SCHEMAS["labels"], (1, 1)).write.mode("append").parquet(
        str(tmp_path / "labels.parquet")
    )
    with pytest.raises(ChangedInputError, match="labels"):
        corpus_pipeline.build_sequences(spark, *paths)


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    write_tables(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
