"""All conversations in this file are synthetic test data."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from tests.llm.support import read_rows, split_words
from tests.support import assert_rows, create_df
from trailsift.llm import depth_bands, prefix_trie, queries
from trailsift.llm.tables import load_corpus_table
from trailsift.scaling import materialize

MESSAGE_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def reference_trie(messages, empty_conv_ids=()):
    """Yield the expected ``describe_prefixes`` rows using a dictionary keyed by full prefix."""
    turns = defaultdict(list, {conv_id: [] for conv_id in empty_conv_ids})
    for conv_id, turn, role, text in messages:
        if conv_id is not None:
            turns[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    ids_by_prefix = defaultdict(list)
    for conv_id, rows in sorted(turns.items()):
        path = tuple(row[2:] for row in sorted(rows))
        for depth in range(len(path) + 1):
            ids_by_prefix[path[:depth]].append(conv_id)
    n_children = Counter(prefix[:-1] for prefix in ids_by_prefix if prefix)
    n_leaves = Counter()
    words_saved = Counter()
    for prefix, ids in ids_by_prefix.items():
        for depth in range(len(prefix) + 1):
            n_leaves[prefix[:depth]] += not n_children[prefix]
            words_saved[prefix[:depth]] += (len(ids) - 1) * len(
                split_words(prefix[-1][1] if prefix else "")
            )
    for prefix, ids in ids_by_prefix.items():
        terminal_ids = ",".join(
            str(conv_id) for conv_id in ids if len(turns[conv_id]) == len(prefix)
        )
        parent = ids_by_prefix[prefix[:-1]][0] if prefix else None
        digest = hashlib.sha256(terminal_ids.encode()).hexdigest()
        yield ids[0], len(prefix), parent, len(ids), n_children[prefix], n_leaves[
            prefix
        ], words_saved[prefix], digest


def generate_branching_messages(n_conversations, max_depth):
    """Generate conversations that each share a prefix with an earlier one, then diverge or end."""
    rng = random.Random(1)
    paths = [["a b"] * max_depth]
    for _ in range(n_conversations - 1):
        prefix = rng.choice(paths)[: rng.randint(1, max_depth)]
        paths.append(
            (prefix + rng.choices(["a b", "c", "d e f"], k=rng.randint(0, 12)))[
                :max_depth
            ]
        )
    ids = rng.sample(range(-50, 500), n_conversations)
    return [
        (i, 3 * turn, "user", text)
        for i, path in zip(ids, paths)
        for turn, text in enumerate(path)
    ]


def test_small_trie_matches_hand_computed_result(spark):
    turns = {
        3: ["hi there", "yes"],
        10: ["hi there", "no thanks"],
        9: ["hi there", "no thanks"],
        4: ["hi there"],
    }
    rows = [
        (conv_id, turn, "user", text)
        for conv_id, texts in turns.items()
        for turn, text in enumerate(texts)
    ]
    trie = prefix_trie.build_prefix_trie(create_df(spark, MESSAGE_SCHEMA, *rows))
    expected = [
        (3, 0, None, 4, 1, 2, 8),
        (3, 1, 3, 4, 2, 2, 8),
        (3, 2, 3, 1, 0, 1, 0),
        (9, 2, 3, 2, 0, 1, 2),
    ]
    assert_rows(trie.nodes.drop("node"), expected)
    terminal_nodes = (
        trie.ends.toDF("member", "node")
        .join(trie.nodes, "node")
        .select("member", "conv_id", "depth")
    )
    assert_rows(terminal_nodes, [(3, 3, 2), (4, 3, 1), (9, 9, 2), (10, 9, 2)])


def test_handles_nulls_ties_duplicates_long_texts_and_column_name_collisions(spark):
    long_text = "word\t" * 200_000
    rows = [
        *[
            (1, 5, "user", "b"),
            (1, None, None, None),
            (1, 5, "bot", "z"),
            (1, 5, "user", "a"),
        ],
        *[
            (2, -1, "", ""),
            (2, 0, "bot", "z"),
            (2, 1, "user", "a"),
            (2, 2, "user", "b"),
        ],
        *[
            (3, 0, "ab", "c"),
            (3, 0, "ab", "c"),
            (4, 0, "a", "bc"),
            (5, 0, "ab", "c"),
            (None, 0, "user", "lost"),
        ],
        *[
            (6, 0, "user", long_text + "x"),
            (7, 0, "user", long_text + "y"),
            (8, 0, "user", long_text + "y"),
        ],
        *[
            (11, 0, "u", "one"),
            (11, 1, "u", "two"),
            (12, 0, "u", "two"),
            (12, 1, "u", "one"),
        ],
    ]
    messages = create_df(
        spark,
        f"{MESSAGE_SCHEMA}, depth int, node string, path int",
        *((*row, 7, "x", 0) for row in rows),
    )
    conversations = create_df(
        spark, "conv_id int, node int", (0, 1), (0, 1), (1, 1), (100, 1), (None, 1)
    )
    assert_rows(
        queries.describe_prefixes(messages, conversations),
        reference_trie(rows, [0, 100]),
    )


@pytest.mark.parametrize(("height", "max_depth"), [(3, 27), (16, 40)])
def test_trie_matches_reference_across_depth_bands_and_hash_blocks(
    spark, monkeypatch, height, max_depth
):
    monkeypatch.setattr(prefix_trie, "BLOCK_TURNS", 5)
    rows = generate_branching_messages(60, max_depth)
    nodes = prefix_trie.build_prefix_trie(
        create_df(spark, MESSAGE_SCHEMA, *rows), band_height=height
    ).nodes
    assert_rows(nodes.drop("node"), (row[:-1] for row in reference_trie(rows)))


def test_subtree_term_count_is_linear_in_chain_length(spark):
    length, height = 3000, 16
    chain = spark.range(length + 1).selectExpr(
        "0 AS path", "id AS depth", "id AS node", "id - 1 AS parent"
    )
    steps = materialize(
        depth_bands.with_band_ancestors(chain.filter("depth > 0"), height)
    )
    nodes = steps.unionByName(
        chain.filter("depth = 0").selectExpr("*", "array() AS above")
    ).selectExpr("*", "1L AS n")
    terms = materialize(depth_bands.subtree_terms(nodes, steps, ["n"], length, height))
    assert terms.count() <= length * height
    assert_rows(
        terms.groupBy("node").sum("n"),
        ((depth, length + 1 - depth) for depth in range(length + 1)),
    )


def test_hot_node_digest_spans_range_partitions(
    spark, many_partitions, as_if_huge, small_batches
):
    rows = [
        (7 * i - 300, 0, "user", "hello there" if i % 3 else f"text {i % 40}")
        for i in range(400)
    ]
    assert_rows(
        queries.describe_prefixes(create_df(spark, MESSAGE_SCHEMA, *rows)),
        reference_trie(rows),
    )


@pytest.mark.parametrize("turnless", [[], [4, 2]])
def test_trie_without_messages_has_at_most_a_root_node(spark, turnless):
    conversations = create_df(spark, "conv_id bigint", *zip(turnless))
    assert_rows(
        queries.describe_prefixes(create_df(spark, MESSAGE_SCHEMA), conversations),
        reference_trie([], turnless),
    )


def test_sample_conversations_match_reference(spark, sample_dir):
    rows = read_rows(sample_dir, "conversations", "conv_id", "turn", "role", "text")
    assert_rows(
        queries.describe_prefixes(
            load_corpus_table(spark, sample_dir, "conversations")
        ),
        reference_trie(rows),
    )
