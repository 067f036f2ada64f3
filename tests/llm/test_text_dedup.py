import random
from itertools import combinations

import numpy as np
import pytest

from tests.llm.support import (
    TEXT_SCHEMA,
    random_text,
    random_words,
    reference_text_groups,
)
from tests.support import assert_matches_sql, assert_rows, create_df
from trailsift.llm import hamming_join, queries, queries_sql, text_dedup, tiles
from trailsift.llm.hamming_join import HammingJoin, MultiIndex
from trailsift.llm.minhash import SYMBOL_DTYPE


def apply_random_edits(words, seed, n_edits):
    positions = random.Random(seed).sample(range(len(words)), n_edits)
    return " ".join(
        f"edit{seed}" if i in positions else word for i, word in enumerate(words)
    )


@pytest.mark.parametrize(
    "index", [MultiIndex(), MultiIndex(3, 4, 0), MultiIndex(4, 6, 2)]
)
def test_signatures_with_evenly_spread_mismatches_share_a_bucket(index):
    rng = np.random.default_rng(0)
    for matching_chunk in range(index.chunks):
        mismatches = rng.permuted(
            np.tile(np.arange(index.chunk_length), (index.chunks, 1)), axis=1
        )
        mismatches = (
            mismatches
            <= index.chunk_errors - (np.arange(index.chunks) == matching_chunk)[:, None]
        )
        signature = rng.integers(60_000, size=index.length)
        left_buckets, right_buckets = index.buckets(
            np.stack([signature, signature + mismatches.ravel()])
        )
        assert (
            mismatches.sum() == index.radius
            and np.sum(left_buckets == right_buckets) == 1
        )


@pytest.mark.parametrize(
    "n_symbols", [2, 4], ids=["crowded buckets", "mostly small buckets"]
)
def test_hamming_join_returns_each_close_cross_label_pair_once(
    spark, small_tiles, no_broadcasts, n_symbols
):
    index = MultiIndex(2, 4, 1)
    signatures = (
        np.random.default_rng(0).integers(n_symbols, size=(120, 8)).astype(SYMBOL_DTYPE)
    )
    join = HammingJoin(
        create_df(
            spark, "doc_id bigint, signature binary", *enumerate(map(bytes, signatures))
        ),
        index,
    )
    labels = create_df(
        spark, "doc_id bigint, label bigint", *((i, 60) for i in range(60, 120))
    )
    close_pairs = {
        (i, j)
        for i, j in combinations(range(120), 2)
        if np.sum(signatures[i] != signatures[j]) <= index.radius
    }
    assert_rows(join.pairs(labels), (pair for pair in close_pairs if pair[0] < 60))
    assert set() < set(map(tuple, join.representative_pairs().collect())) <= close_pairs


def test_shared_boilerplate_does_not_inflate_candidate_pairs_or_hide_duplicates(
    spark, monkeypatch
):
    pair_counts = []
    original_fn = hamming_join.deal_tiles
    boilerplate = random_text(0, 60)

    def deal_tiles_spy(members, *args):
        pair_counts.append(
            sum(size**2 // 2 for _, size in members.groupBy("bucket").count().collect())
        )
        return original_fn(members, *args)

    monkeypatch.setattr(hamming_join, "deal_tiles", deal_tiles_spy)
    monkeypatch.setattr(hamming_join, "SIEVED_ANCHORS", 64)
    rows = [(n, f"{boilerplate} {random_text(n, 60)}") for n in range(1, 3001)]
    rows += [(5000 + n, f"{boilerplate} {random_text(n, 58)}") for n in range(1, 21)]
    rows += [
        (6000 + n, f"{boilerplate} {random_text(6000 + n, n)}") for n in range(1, 31)
    ]
    expected = reference_text_groups(rows[:20] + rows[3000:]) + [
        (n, 116, n, True) for n in range(21, 3001)
    ]
    assert_rows(
        text_dedup.group_similar_texts(create_df(spark, TEXT_SCHEMA, *rows)), expected
    )
    assert pair_counts[0] < 30 * len(rows)


@pytest.mark.parametrize(
    ("sieved_anchors", "seats_each"), [(512, 6), (32, 2)], ids=["pooled", "sieved too"]
)
def test_near_misses_are_not_compared_with_cluster_in_every_bucket(
    spark, monkeypatch, sieved_anchors, seats_each
):
    assignment_counts = []
    original_fn = hamming_join.deal_tiles
    base_words = random_words(1, 150)
    monkeypatch.setattr(
        hamming_join,
        "deal_tiles",
        lambda *args: assignment_counts.append(original_fn(*args).count())
        or original_fn(*args),
    )
    monkeypatch.setattr(hamming_join, "SIEVED_ANCHORS", sieved_anchors)
    monkeypatch.setattr(tiles, "STRIPE_ROWS", 64)
    rows = [
        (n, apply_random_edits(base_words, n, (1, 4, 6)[n % 3])) for n in range(300)
    ]
    assert_rows(
        text_dedup.group_similar_texts(create_df(spark, TEXT_SCHEMA, *rows)),
        reference_text_groups(rows),
    )
    # Each row has 120 buckets but is assigned to one pool of up to six stripes, where pruning drops almost all anchors.
    assert assignment_counts[-1] <= seats_each * len(rows)


def test_groups_match_all_pairs_reference(spark, small_tiles):
    base_words = random_words(1, 150)
    boilerplate = random_text(2, 70)
    long_doc_words = random_words(3, 60_000)
    texts = [apply_random_edits(base_words, seed, seed % 7) for seed in range(70)]
    texts += [f"{boilerplate} {random_text(100 + n, n)}" for n in range(1, 40)]
    texts += [
        " ".join(random_words(4, 400)[start : start + 100])
        for start in range(0, 200, 12)
    ]
    texts += [random_text(5, n) for n in (64, 84)] + [
        random_text(6, n) for n in (64, 85)
    ]
    texts += [
        " ".join(long_doc_words),
        apply_random_edits(long_doc_words, 0, 50),
        " ".join(long_doc_words[:30_000]),
    ]
    texts += [
        None,
        None,
        "",
        " \n",
        "Few  Words",
        "few\twords",
        "few words more",
        "É",
        "é",
        "a a a a a a",
        "a a a a a",
    ]
    rows = [*zip(random.Random(0).sample(range(-50, 500), len(texts)), texts)]
    rows += [
        rows[0],
        (None, "few words"),
        (900, "two versions"),
        (900, "few words"),
        (901, "two versions"),
    ]
    documents = create_df(
        spark,
        f"{TEXT_SCHEMA}, kept string, label int",
        *((*row, "clash", 0) for row in rows),
    )
    assert_rows(text_dedup.group_similar_texts(documents), reference_text_groups(rows))


def test_large_cluster_deduplicates_to_one_row_without_comparing_all_pairs(
    spark, monkeypatch
):
    candidate_counts = []
    original_fn = text_dedup._confirm
    monkeypatch.setattr(
        text_dedup,
        "_confirm",
        lambda *args: candidate_counts.append(args[0].count()) or original_fn(*args),
    )
    cluster = [
        (f"copy {n}", n, apply_random_edits(random_words(1, 200), n, 1))
        for n in range(600)
    ]
    other_rows = [
        ("no id", None, "same"),
        ("no id", None, "same"),
        ("empty", 700, None),
        ("own", 701, "its own words"),
    ]
    documents = create_df(
        spark, f"`row.note` string, {TEXT_SCHEMA}", *cluster, cluster[0], *other_rows
    )
    assert_rows(text_dedup.drop_near_duplicates(documents), [cluster[0], *other_rows])
    assert sum(candidate_counts) <= hamming_join.REPRESENTATIVES_TRIED * 600


def test_empty_input_returns_no_rows(spark):
    assert_rows(text_dedup.drop_near_duplicates(create_df(spark, TEXT_SCHEMA)), [])


def test_near_duplicate_documents_get_most_edges_from_full_hamming_join(
    spark, larger_sample_dir, monkeypatch
):
    edge_counts, original_fn = [], text_dedup._confirm

    def confirm_spy(*args):
        edges = original_fn(*args)
        edge_counts.append(edges.count())
        return edges

    monkeypatch.setattr(text_dedup, "_confirm", confirm_spy)
    groups = queries.near_duplicate_documents(spark, larger_sample_dir)
    assert edge_counts[0] < edge_counts[1]
    assert_matches_sql(groups, larger_sample_dir, queries_sql.DOCUMENT_GROUPS_SQL)
