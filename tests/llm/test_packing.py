import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from tests.llm.support import (
    TEXT_SCHEMA,
    as_bytes,
    checksum,
    encode_text,
    random_text,
    load_reference_tokenizer,
    read_rows,
)
from tests.support import assert_rows, create_df
from trailsift.llm import packing, queries, recipe


def reference_chunks(rows, capacity, digest_fn):
    tokenizer = load_reference_tokenizer("byte_bpe_50k.json")
    for doc_id, text in rows:
        ids = encode_text(tokenizer, text, 0)
        for piece_index, end in enumerate(range(len(ids), 0, -capacity)[::-1]):
            start = max(0, end - capacity)
            yield doc_id, piece_index, start, end - start, digest_fn(ids[start:end])


def get_bin_fills(packed_rows, capacity):
    bin_fills = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == bin_fills[row.sequence_id]
        bin_fills[row.sequence_id] += row.length
    assert max(bin_fills.values()) <= capacity
    return bin_fills


def test_best_fit_combination_matches_brute_force_subset_sum():
    rng = random.Random(0)
    for _ in range(200):
        items, capacity = rng.choices(range(3, 25), k=7), rng.randrange(60)
        best_fit = packing.find_best_fit_combination(
            Counter(items), sorted(set(items)), capacity
        )
        sums = {
            sum(subset) for size in range(8) for subset in combinations(items, size)
        }
        assert Counter(best_fit) <= Counter(items) and sum(best_fit) == max(
            total for total in sums if total <= capacity
        )


def test_plan_fills_sequences_where_greedy_packing_leaves_gaps():
    assert list(packing.plan_sequences({3: 2 * 10**9, 2: 4 * 10**9}, 7)) == [
        ({3: 1, 2: 2}, 2 * 10**9)
    ]


def test_plan_for_billions_of_pieces_is_compact_with_little_padding():
    histogram = {
        length: int(1e9 * math.exp(-length / 700)) + length for length in range(1, 2049)
    }
    plan = list(packing.plan_sequences(histogram, 2048))
    assert sum(len(combination) for combination, _ in plan) < 10 * 2048
    assert sum(n for _, n in plan) * 2048 < 1.001 * sum(
        length * n for length, n in histogram.items()
    )


def test_split_pack_and_assemble_are_lossless_on_edge_cases(spark, no_broadcasts):
    rows = [
        (None, "no id"),
        (1, None),
        (2, ""),
        (3, " a" * 15),
        (4, " a" * 16),
        (5, random_text(0, 5000)),
    ]
    rows += [(6, "many times over")] * 40 + [
        (n, random_text(n, n % 5)) for n in range(10, 40)
    ]
    documents = create_df(
        spark, f"{TEXT_SCHEMA}, length string", *((*row, "clash") for row in rows)
    )
    pieces = packing.split_into_pieces(
        documents, recipe.load_packing_tokenizer(spark), 16
    )
    packed_df = packing.pack_pieces(
        pieces.selectExpr("*", "'kept' as part", "'replaced' as offset"), 16
    )
    packed_rows = packed_df.collect()
    assert_rows(
        [row[:6] for row in packed_rows],
        [(*piece, "kept") for piece in reference_chunks(rows, 16, as_bytes)],
    )

    expected_sequences = dict.fromkeys(get_bin_fills(packed_rows, 16), b"")
    for row in sorted(packed_rows, key=lambda row: row.offset):
        expected_sequences[row.sequence_id] += row.ids
    assert_rows(
        packing.assemble_sequences(packed_df).select("sequence_id", "ids"),
        expected_sequences.items(),
    )


def test_pack_pieces_accepts_empty_input_and_rejects_oversized_piece(spark):
    assert_rows(
        packing.pack_pieces(
            packing.split_into_pieces(
                create_df(spark, TEXT_SCHEMA), recipe.load_packing_tokenizer(spark)
            )
        ),
        [],
    )
    with pytest.raises(ValueError, match="from 1 to 16"):
        packing.pack_pieces(create_df(spark, "length int", (17,)), 16)


def test_packed_pieces_use_near_optimal_sequence_count(spark, sample_dir):
    packed_rows = queries.packed_pieces(spark, sample_dir).collect()
    documents = read_rows(sample_dir, "documents", "doc_id", "text")
    assert_rows(
        [row[:5] for row in packed_rows], reference_chunks(documents, 2048, checksum)
    )
    bin_fills = get_bin_fills(packed_rows, 2048)
    assert len(bin_fills) <= math.ceil(sum(bin_fills.values()) / 2048) + 1
