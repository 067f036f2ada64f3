import math
from itertools import combinations

import numpy as np
import pytest

from tests import brute_force
from tests.support import assert_matches_sql, assert_rows, create_df
from trailsift.llm import queries, queries_sql
from trailsift.llm.cross_polytope import CrossPolytopeLSH, hadamard_transform
from trailsift.llm.embedding_dedup import group_similar_vectors

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>, label string, kept string"


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def test_fast_transform_matches_hadamard_matrix():
    assert hadamard_transform(np.eye(16)).tolist() == [
        [(-1) ** (i & j).bit_count() for j in range(16)] for i in range(16)
    ]


def test_lsh_collides_for_pairs_at_threshold_but_not_unrelated_pairs():
    anchors, unrelated = l2_normalize(
        np.random.default_rng(0).normal(size=(2, 3000, 64))
    )
    orthogonal = l2_normalize(
        unrelated - anchors * np.sum(anchors * unrelated, axis=1, keepdims=True)
    )

    def compute_collision_rate(candidates):
        a, b = (
            CrossPolytopeLSH().buckets(vectors, np.zeros(3000, np.uint64))
            for vectors in (anchors, candidates)
        )
        return np.mean(((a == b[:, :, :1]) | (b == a[:, :, :1])).any(axis=(1, 2)))

    assert (
        compute_collision_rate(0.98 * anchors + math.sqrt(1 - 0.98**2) * orthogonal)
        > 0.999
    )
    assert compute_collision_rate(unrelated) == 0


def test_edges_and_components_match_brute_force(spark, small_tiles):
    rng = np.random.default_rng(1)
    centres = l2_normalize(rng.normal(size=(4, 64)))
    cluster = [
        (centres[0] + rng.normal(size=64) * rng.uniform(0.005, 0.022), "a")
        for _ in range(90)
    ]
    chain = [
        (math.cos(n / 6) * centres[1] + math.sin(n / 6) * centres[2], "a")
        for n in range(12)
    ]
    low_dim = [
        (np.array(values), "a")
        for values in ([1.0, 2.0, 3.0], [2.0, 4.0, 6.1], [-1.0, -2.0, -3.0], [1.0, 2.0])
    ]
    valid = dict(
        enumerate(
            [
                *cluster,
                *chain,
                *low_dim,
                *[cluster[3]] * 40,
                (centres[0], "b"),
                (centres[3], "a"),
            ]
        )
    )
    edges = [
        (i, j)
        for (i, (a, label_a)), (j, (b, label_b)) in combinations(valid.items(), 2)
        if label_a == label_b
        and len(a) == len(b)
        and l2_normalize(a) @ l2_normalize(b) >= 0.98
    ]
    component_ids = brute_force.components(edges)
    expected = [
        (
            i,
            sum(i in edge for edge in edges),
            component_ids.get(i, i),
            component_ids.get(i, i) == i,
        )
        for i in valid
    ]

    invalid = [
        (None, "a"),
        ([], "a"),
        ([0.0], "a"),
        ([1.0, None], "a"),
        ([math.nan], "a"),
        ([math.inf], "a"),
    ]
    singletons = [
        (500 + n, *row) for n, row in enumerate([*invalid, ([1.0], None)] * 2)
    ] + [(None, [1.0, 2.0], "a")]
    rows = [(i, vector.tolist(), label) for i, (vector, label) in valid.items()]
    vectors = create_df(
        spark,
        VECTOR_SCHEMA,
        *((*row, "clash") for row in [*rows, *rows[:5], *singletons]),
    )
    assert_rows(
        group_similar_vectors(vectors, group="label"),
        [*expected, *((i, 0, i, True) for i, *_ in singletons)],
    )


@pytest.mark.parametrize(
    ("cell_type", "size"), [("float", 2.0**100), ("double", 2.0**-600)]
)
def test_similarity_threshold_is_exact_and_inclusive(spark, cell_type, size):
    # The L2 norm of (49, 7, 7, 1) is 50. At these scales, squaring overflows or underflows the element type.
    axis = [3, 0, 0, 0]
    at_threshold = [49, 7, 7, 1]
    below_threshold = [49, 7, 7, 1 + 2**-20]
    rows = [
        (1, axis, "a"),
        (2, at_threshold, "a"),
        (3, axis, "b"),
        (4, below_threshold, "b"),
    ]
    schema = f"vec_id bigint, embedding array<{cell_type}>, label string"
    vectors = create_df(
        spark,
        schema,
        *((i, [size * x for x in values], label) for i, values, label in rows),
    )
    expected = [(1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True), (4, 0, 4, True)]
    assert_rows(group_similar_vectors(vectors, group="label"), expected)


def test_empty_input_returns_no_groups(spark):
    assert_rows(group_similar_vectors(create_df(spark, VECTOR_SCHEMA)), [])


def test_near_duplicate_vectors(spark, sample_dir):
    assert_matches_sql(
        queries.near_duplicate_vectors(spark, sample_dir),
        sample_dir,
        queries_sql.VECTOR_GROUPS_SQL,
    )
