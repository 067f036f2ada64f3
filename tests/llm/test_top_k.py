import math

import numpy as np
import pytest
from pyspark.errors import PySparkException

from tests.support import assert_matches_sql, assert_rows, executed_plan, create_df
from trailsift.llm import bit_slices, queries, queries_sql, top_k
from trailsift.llm.tables import SCHEMAS

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>, score string"


def brute_force_top_k(vectors: dict, query_ids, k):
    quantised = {
        i: [math.floor(256 * x) for x in vector] for i, vector in vectors.items()
    }
    for query_id in query_ids:
        scored = sorted(
            (-sum(map(int.__mul__, quantised[query_id], quantised[i])), i)
            for i in quantised
            if i != query_id
        )
        yield from (
            (query_id, rank, i, -score) for rank, (score, i) in enumerate(scored[:k], 1)
        )


@pytest.mark.parametrize(
    ("n_items", "spread"), [(1, 5), (64, 2), (150, 300), (70, 2**25)]
)
def test_bit_sliced_sums_and_top_k_match_numpy(n_items, spread):
    rng = np.random.default_rng(n_items)
    values = rng.integers(spread, size=(n_items, 7))
    weights = rng.integers(-spread, spread, size=(9, 7))
    weights[0] = 0
    sums, offsets = bit_slices.weighted_sums(bit_slices.to_bit_slices(values), weights)
    rows, items = bit_slices.select_top_k(
        sums, bit_slices.to_bitmaps(np.ones((9, n_items), bool)), k=4
    )
    expected = weights @ values.T
    assert (
        items.tolist()
        == np.sort(np.argsort(-expected, kind="stable")[:, :4]).ravel().tolist()
    )
    assert (
        bit_slices.read_values(sums, rows, items) - offsets[rows]
    ).tolist() == expected[rows, items].tolist()


def test_multi_block_search_handles_ties_duplicates_and_invalid_vectors(spark):
    rng = np.random.default_rng(0)
    valid = {i: (rng.integers(-2, 3, 4) / 200).tolist() for i in range(-5, 150)}
    valid |= {
        200: [0.0] * 4,
        201: [],
        202: [0.5],
        203: [1.0, -1.0, 0.25, 0.5, 900.0],
        204: [-1e6, 1e6],
    }
    valid |= {205: [0.01, 0.0, 0.0, 0.0, 0.0, -1e20]}
    invalid = [
        (300, None),
        (301, [1.0, None]),
        (302, [math.nan]),
        (303, [-math.inf]),
        (None, [9.0]),
    ]
    rows = [*valid.items(), *invalid, (7, valid[7]), (202, [0.75])]
    vectors = top_k.quantise(
        create_df(spark, VECTOR_SCHEMA, *((*row, "clash") for row in rows))
    )
    result = top_k.search_index(
        top_k.build_index(vectors, block_rows=50), vectors, k=5, block_queries=40
    )
    assert_rows(result, brute_force_top_k(valid, valid, 5))
    assert not {"Cartesian", "NestedLoop", "BroadcastExchange"} & set(
        executed_plan(result).split()
    )


@pytest.mark.parametrize("vectors", [{}, {1: [0.5]}, {1: [0.5], 2: [-0.5], 3: [0.0]}])
def test_returns_all_other_vectors_when_fewer_than_k(spark, vectors):
    df = create_df(
        spark, VECTOR_SCHEMA, *((i, vector, None) for i, vector in vectors.items())
    )
    assert_rows(
        top_k.top_inner_products(df, df, k=5), brute_force_top_k(vectors, vectors, 5)
    )


def test_search_includes_large_finite_vectors(spark, tmp_path):
    vectors = {0: [1.0, 0.0], 1: [2e7, 0.0], 2: [0.5, 0.5], 50: [0.0, 2e7]}
    rows = ((i, vector, None) for i, vector in vectors.items())
    create_df(spark, SCHEMAS["embeddings"], *rows).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    assert_rows(
        queries.best_matching_vectors(spark, str(tmp_path)),
        brute_force_top_k(vectors, [0, 50], 5),
    )


def test_bigint_overflow_raises_only_for_top_k_scores(spark):
    df = create_df(
        spark, VECTOR_SCHEMA, (0, [1e9], None), (1, [1.0], None), (2, [-1e9], None)
    )
    assert_rows(
        top_k.top_inner_products(df, df.limit(1), k=1), [(0, 1, 1, 256 * 256 * 10**9)]
    )
    with pytest.raises(PySparkException, match="score of 2 under 0 does not fit"):
        top_k.top_inner_products(df, df.limit(1), k=2).collect()


def test_best_matching_vectors(spark, sample_dir):
    assert_matches_sql(
        queries.best_matching_vectors(spark, sample_dir),
        sample_dir,
        queries_sql.BEST_MATCHES_SQL,
    )
