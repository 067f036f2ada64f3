import math

import numpy as np
import pytest
from pyspark.errors import PySparkException

from tests.llm.support import read_rows
from tests.support import assert_rows, executed_plan, create_df
from trailsift.llm import cover_tree, queries
from trailsift.llm.cover_tree import CoverTree, TopKSearch, Vectors, ScoreWindows
from trailsift.llm.hard_negatives import MiningConfig, mine_hard_negatives
from trailsift.llm.tables import load_corpus_table

VECTOR_SCHEMA = "vec_id bigint, label int, embedding array<double>"
CLUSTERED = (3000, 8, 9, 40)


def brute_force_hard_negatives(rows, anchor_ids, config=MiningConfig()):
    quantized = {
        i: (label, [math.floor(256 * x) for x in vector]) for i, label, vector in rows
    }
    for anchor_id in anchor_ids:
        anchor_label, anchor_vector = quantized[anchor_id]
        scored = sorted(
            (-sum(map(int.__mul__, anchor_vector, v)), i, label)
            for i, (label, v) in quantized.items()
            if i != anchor_id
        )
        for positive_id, positive_score in [
            (i, -s) for s, i, label in scored if label == anchor_label
        ][: config.n_positives]:
            low, high = (
                config.min_percent * positive_score,
                config.max_percent * positive_score,
            )
            negatives = [
                (i, -s)
                for s, i, label in scored
                if label != anchor_label and low <= -100 * s <= high
            ]
            for rank, (negative_id, negative_score) in enumerate(
                negatives[: config.n_negatives], 1
            ):
                yield anchor_id, positive_id, rank, negative_id, positive_score, negative_score


def random_vectors(n_rows, width, spread, n_clusters=0):
    rng = np.random.default_rng(n_rows)
    values = rng.integers(-spread, spread + 1, (n_rows, width))
    if n_clusters:
        values += rng.integers(-300, 300, (n_clusters, width))[
            rng.integers(n_clusters, size=n_rows)
        ]
    return Vectors(
        rng.permutation(n_rows), rng.integers(3, size=n_rows), values.astype(float)
    )


def test_cover_tree_satisfies_covering_nesting_and_separation_invariants():
    tree = CoverTree.build(random_vectors(1500, 4, 40, n_clusters=9))
    norms = np.linalg.norm(tree.cells, axis=1)
    points = (
        np.column_stack([tree.cells, np.sqrt(norms.max() ** 2 - norms**2)])
        / norms.max()
    )

    def validate_subtree(node):
        children = range(*tree.child_bounds[node : node + 2])
        rows = [
            *tree.leaves[slice(*tree.leaf_bounds[node : node + 2])],
            *(r for c in children for r in validate_subtree(c)),
        ]
        assert tree.centres[node] in rows
        assert (
            np.linalg.norm(points[rows] - points[tree.centres[node]], axis=1).max()
            <= tree.radii[node] + 1e-7
        )
        if children:
            level_radius = cover_tree.BASE ** (
                math.ceil(math.log(tree.radii[node], cover_tree.BASE)) - 1
            )
            centres = points[tree.centres[children]]
            distances = np.linalg.norm(centres[:, None] - centres, axis=2) + 2 * np.eye(
                len(centres)
            )
            assert tree.radii[children].max() <= level_radius < distances.min()
        return rows

    assert sorted(validate_subtree(0)) == list(range(1500))


@pytest.mark.parametrize("same_label", [True, False])
@pytest.mark.parametrize(
    "shape",
    [(1, 3, 5), (700, 2, 1), (600, 3, 0), (500, 64, 60), (300, 3, 2**29), CLUSTERED],
)
def test_top_k_search_matches_full_scan_and_prunes_clusters_outside_window(
    shape, same_label
):
    vectors = random_vectors(*shape)
    anchors = Vectors(vectors.ids[:30], vectors.labels[:30], vectors.cells[:30])
    scores = anchors.cells.astype(np.int64) @ vectors.cells.astype(np.int64).T
    anchor_indices = np.repeat(np.arange(len(scores)), 2)
    low, high = np.sort(
        scores[
            anchor_indices,
            np.random.default_rng(0).integers(shape[0], size=(2, len(anchor_indices))),
        ],
        axis=0,
    )
    tree = CoverTree.from_bytes(CoverTree.build(vectors).to_bytes())
    search = TopKSearch(
        tree, anchors, ScoreWindows(anchor_indices, low, high), 4, same_label
    )
    expected = []
    for window, anchor in enumerate(anchor_indices):
        mask = ((vectors.labels == anchors.labels[anchor]) == same_label) & (
            vectors.ids != anchors.ids[anchor]
        )
        mask &= (low[window] <= scores[anchor]) & (scores[anchor] <= high[window])
        expected += [
            (window, i, -s)
            for s, i in sorted(zip(-scores[anchor, mask], vectors.ids[mask]))[:4]
        ]
    assert list(zip(*search.run())) == expected
    assert (
        search.n_verified
        <= (0.2 if shape == CLUSTERED else 1) * len(anchor_indices) * shape[0]
    )


@pytest.mark.parametrize("mining", [MiningConfig(), MiningConfig(2, 3, -37, 143)])
def test_multi_block_mining_handles_label_skew_ties_and_edge_cases(
    spark, many_partitions, as_if_huge, mining
):
    rng = np.random.default_rng(0)
    valid = [
        (i, max(0, i % 9 - 3), (rng.integers(-2, 3, 4) / 200).tolist())
        for i in range(-5, 150)
    ]
    valid += [
        (200, 1, [0.0] * 4),
        (201, 2, []),
        (202, 1, [0.5]),
        (203, 77, [1.0, -1.0, 0.25, 0.5, 900.0]),
    ]
    valid += [
        (204, 0, [2e7, 0.0]),
        (205, 1, [0.0, 2e7]),
        (206, 3, [0.01, 0, 0, 0, 0, 1e30]),
    ]
    valid += [(207, -8, [1.0]), (208, -8, [-1.0])]
    invalid = [
        (300, 0, None),
        (301, 0, [1.0, None]),
        (302, 0, [math.nan]),
        (303, 0, [-math.inf]),
        (304, None, [1.0]),
    ]
    rows = [
        *valid,
        *invalid,
        (None, 0, [9.0]),
        valid[7],
        (202, 1, [0.75]),
        (202, 2, [0.25]),
    ]
    df = create_df(
        spark,
        f"{VECTOR_SCHEMA}, score string, group int, windows int",
        *((*row, "s", 1, 2) for row in rows),
    )
    result = mine_hard_negatives(df, df, mining, block_rows=16)
    assert_rows(
        result, brute_force_hard_negatives(valid, [row[0] for row in valid], mining)
    )
    assert not {
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "BroadcastExchange",
    } & set(executed_plan(result).split())


def test_score_window_bounds_are_inclusive(spark):
    quantized = {
        0: (0, 1),
        1: (0, 100),
        2: (1, 101),
        3: (1, 100),
        4: (1, 80),
        5: (1, 79),
    }
    df = create_df(
        spark,
        VECTOR_SCHEMA,
        *((i, label, [value / 256]) for i, (label, value) in quantized.items()),
    )
    assert_rows(
        queries.mine_sampled_hard_negatives(df),
        [(0, 1, 1, 3, 100, 100), (0, 1, 2, 4, 100, 80)],
    )


def test_bigint_score_overflow_raises(spark):
    with pytest.raises(PySparkException, match="does not fit a bigint"):
        queries.mine_sampled_hard_negatives(
            create_df(spark, VECTOR_SCHEMA, (0, 1, [1e9]), (1, 1, [1e9]))
        ).collect()


@pytest.mark.parametrize("rows", [[], [(0, 1, [1.0]), (1, 1, [1.0])]])
def test_empty_or_single_label_input_returns_no_negatives(spark, rows):
    assert (
        queries.mine_sampled_hard_negatives(
            create_df(spark, VECTOR_SCHEMA, *rows)
        ).collect()
        == []
    )


def test_mining_matches_brute_force_on_sample_embeddings(spark, larger_sample_dir):
    rows = read_rows(larger_sample_dir, "embeddings", "vec_id", "label", "embedding")
    result = queries.mine_sampled_hard_negatives(
        load_corpus_table(spark, larger_sample_dir, "embeddings")
    )
    assert_rows(
        result,
        brute_force_hard_negatives(rows, [row[0] for row in rows if row[0] % 100 == 0]),
    )
