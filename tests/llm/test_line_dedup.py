import random
import string

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.support import TEXT_SCHEMA, random_text
from tests.support import assert_matches_sql, assert_rows, create_df
from trailsift.llm import keep_bitmaps, line_dedup, queries, queries_sql


def reference_line_dedup(rows):
    """Yield the expected ``(doc_id, text, n_lines, n_dropped)`` by mapping each line key to its lowest ``doc_id``."""

    def normalize(line):
        return line.strip(" \t\n\v\f\r").translate(
            str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
        )

    doc_lines, first_doc_ids = [
        (doc_id, (text or "").split("\n")) for doc_id, text in rows
    ], {}
    for doc_id, lines in sorted(row for row in doc_lines if row[0] is not None):
        first_doc_ids = {
            key: doc_id for key in map(normalize, lines) if len(key) >= 10
        } | first_doc_ids
    for doc_id, lines in doc_lines:
        kept_lines = [
            line
            for line in lines
            if doc_id is None or first_doc_ids.get(normalize(line), doc_id) == doc_id
        ]
        yield doc_id, "\n".join(kept_lines), len(lines), len(lines) - len(kept_lines)


@settings(deadline=None)
@given(
    st.lists(
        st.sets(st.integers(0, 12) | st.integers(120, 135) | st.integers(0, 40_000)),
        max_size=6,
    )
)
def test_bitmap_round_trip(dropped):
    bitmaps = keep_bitmaps.encode(
        pa.array(list(map(sorted, dropped)), pa.list_(pa.int32()))
    )
    sizes = [max(lines, default=0) + 1 + len(lines) % 2 for lines in dropped]
    keep_mask = keep_bitmaps.decode(bitmaps, np.array(sizes, np.int64))
    assert keep_mask.tolist() == [
        line not in lines for lines, size in zip(dropped, sizes) for line in range(size)
    ]


def test_long_run_encodes_compactly_and_decode_validates_length():
    bitmaps = keep_bitmaps.encode(pa.array([range(5, 100_000)], pa.list_(pa.int32())))
    assert len(bitmaps[0].as_py()) == 4
    with pytest.raises(ValueError, match="longer than its text"):
        keep_bitmaps.decode(bitmaps, np.array([99_999]))


def test_dedup_normalizes_lines_keeps_first_document_and_handles_edge_cases(spark):
    rows = [
        (
            5,
            "All rights reserved\nnine char\n\nown line here\nown line here\nall rights reserved",
        ),
        (7, " \tALL RIGHTS RESERVED\r\nnine char\n\nten  chars\n"),
        (-2, "Ten  Chars\n" + "\U0001f600" * 9 + "\nÉcole normale"),
        (8, "\U0001f600" * 9 + "\nécole normale\n ten  chars\nten chars "),
        (9, "all rights reserved"),
        (9, "all rights reserved"),
        (9, "only in nine\nall rights reserved"),
        (9, "only in nine"),
        (10, None),
        (11, ""),
        (None, "all rights reserved\nfirst without an id"),
        (12, "first without an id"),
    ]
    expected = list(reference_line_dedup(rows))
    assert [row[3] for row in expected] == [0, 2, 0, 0, 1, 1, 1, 0, 0, 0, 0, 0]
    assert_rows(
        line_dedup.drop_repeated_lines(create_df(spark, TEXT_SCHEMA, *rows)), expected
    )


def test_deduplicates_hot_key_across_partitions_and_batches(
    spark, many_partitions, as_if_huge, small_batches
):
    rng = random.Random(0)
    shared = [random_text(seed, 5) for seed in range(40)]
    lines = [*shared, *[shared[0]] * 40]
    rows = [
        (i, "\n".join([*rng.choices(lines, k=6), random_text(100 + i, 5)]))
        for i in range(1, 150)
    ]
    rows += [
        (0, "\n".join([shared[0]] * 700)),
        (200, "\n".join(rng.choices([*lines, "", "x" * 50_000], k=900))),
    ]
    documents = create_df(spark, TEXT_SCHEMA, *rows)
    partition_counts = (
        line_dedup.range_partition_and_sort(line_dedup.hash_lines(documents))
        .groupBy(F.spark_partition_id())
        .count()
    )
    sizes = [size for _, size in partition_counts.collect()]
    assert max(sizes) < sum(sizes) / 4
    assert_rows(line_dedup.drop_repeated_lines(documents), reference_line_dedup(rows))


def test_apply_keep_bitmaps_preserves_other_columns_and_skips_modified_text(spark):
    schema = "keep string, doc_id int, text_hash string, text string, `a.b` int, n_lines string, kept int"
    documents = create_df(
        spark, schema, *(("k", i, "h", "a shared footer\nx", 1, "n", 2) for i in (1, 2))
    )
    bitmaps = line_dedup.find_keep_bitmaps(documents)
    assert_rows(bitmaps.drop("text_hash"), [(2, bytes([0, 1]))])
    cleaned = line_dedup.apply_keep_bitmaps(documents, bitmaps)
    assert cleaned.columns == [*documents.columns, "n_dropped"]
    assert_rows(
        cleaned,
        [
            ("k", 1, "h", "a shared footer\nx", 1, 2, 2, 0),
            ("k", 2, "h", "x", 1, 2, 2, 1),
        ],
    )
    edited = line_dedup.apply_keep_bitmaps(
        documents.withColumn("text", F.lit("edited\nx")), bitmaps
    )
    assert_rows(edited.select("text"), [("edited\nx",)] * 2)


def test_empty_input_returns_no_rows(spark):
    assert line_dedup.drop_repeated_lines(create_df(spark, TEXT_SCHEMA)).collect() == []


def test_deduplicated_lines(spark, sample_dir):
    result = queries.deduplicated_lines(spark, sample_dir)
    assert_matches_sql(result, sample_dir, queries_sql.DEDUPLICATED_LINES_SQL)
    assert result.filter("n_dropped > 0").count()
