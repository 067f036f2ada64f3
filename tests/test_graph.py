import random
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.support import assert_rows, create_df, create_links_df, crash_on_nth_call
from trailsift.operators import components, graph
from trailsift.operators.cooccurrence import shared_link_pairs

EDGE_SCHEMA = "src string, dst string"
KINDS = ("entity", "link")
LINKS = "A:l1 A:l1 B:l1 A:l2 B:l2 B:l3 C:l3 D:l4"


@pytest.fixture(scope="module")
def cooccurrence(spark):
    return graph.build_graph(
        shared_link_pairs(create_links_df(spark, LINKS)).drop("link_id")
    )


def test_duplicate_rows_become_edge_weights(spark):
    link_graph = graph.build_graph(create_links_df(spark, LINKS), kinds=KINDS)
    assert_rows(graph.graph_size(link_graph), [(8, 7)])
    assert_rows(link_graph.edges.filter("weight > 1"), [("A", "l1", 1, 5, 2)])


def test_vertices_are_deduplicated_by_name_and_kind(spark):
    self_loop = create_links_df(spark, [("x", "x"), (None, "x")])
    assert_rows(graph.build_graph(self_loop).vertices, [(1, "x", "vertex")])
    assert_rows(
        graph.build_graph(self_loop, kinds=KINDS).vertices,
        [(1, "x", "entity"), (2, "x", "link")],
    )


def test_hashed_ids_are_stable_across_graphs_and_collisions_raise(spark):
    left, right = (
        graph.build_graph(create_links_df(spark, text), "hash", KINDS).vertices
        for text in ("x:x", "x:x y:z")
    )
    assert set(left.collect()) < set(right.collect())
    graph.require_distinct_ids(left, right)
    with pytest.raises(graph.IdCollisionError):
        graph.require_distinct_ids(left, left.withColumn("name", F.lit("another")))


def test_degrees_ignore_weight_and_default_to_zero(cooccurrence):
    degree_tables = {
        direction: graph.degrees(cooccurrence, direction)
        for direction in ("in", "out", "both")
    }
    vertex_degrees = graph.with_degrees(cooccurrence.vertices, **degree_tables)
    assert_rows(
        vertex_degrees.drop("id", "kind"),
        [("A", 0, 1, 1), ("B", 1, 1, 2), ("C", 1, 0, 1)],
    )


def test_triplets_include_src_and_dst_attributes(cooccurrence):
    vertices = graph.with_degrees(
        cooccurrence.vertices.drop("kind"), degree=graph.degrees(cooccurrence)
    )
    triplets = graph.triplets(graph.Graph(vertices, cooccurrence.edges))
    assert triplets.columns == [
        "src",
        "dst",
        "weight",
        "src_name",
        "src_degree",
        "dst_name",
        "dst_degree",
    ]
    assert_rows(triplets, [(1, 2, 2, "A", 0, "B", 1), (2, 3, 1, "B", 1, "C", 1)])


def test_component_id_is_smallest_vertex_id(cooccurrence):
    assert_rows(
        graph.vertex_components(cooccurrence).select("name", "component"),
        [("A", 1), ("B", 1), ("C", 1)],
    )


def test_hub_subgraph_keeps_degrees_above_ten_and_renumbers_for_plotting(spark):
    hub_edges = [
        (f"f{n}", hub)
        for hub, size in (("h1", 11), ("h2", 11), ("h3", 10), ("near", 10))
        for n in range(size)
    ]
    full_graph = graph.build_graph(
        create_df(spark, EDGE_SCHEMA, *hub_edges, ("h1", "h3"))
    )
    nodes, links = graph.node_link_tables(graph.degree_subgraph(full_graph))
    assert_rows(
        nodes.select("node_id", "name", "component"),
        [(0, "h1", 0), (1, "h2", 1), (2, "h3", 0)],
    )
    assert_rows(links, [(0, 2, 1)])
    assert_rows(
        graph.graph_size(graph.degree_subgraph(full_graph, keep="at_most")), [(12, 10)]
    )


@pytest.mark.parametrize("batch_edges", [components.BATCH_EDGES, 40])
def test_components_match_reference_for_path_star_and_random_edges(spark, batch_edges):
    rng = random.Random(1)
    path = [f"p{n}" for n in rng.sample(range(1000), 1000)]
    edges = [
        *pairwise(path),
        *(("star", f"s{n}") for n in range(300)),
        ("loop", "loop"),
        ("\U0001f600", "～"),
    ]
    edges += [(f"r{rng.randrange(200)}", f"r{rng.randrange(200)}") for _ in range(120)]
    labels = components.connected_components(
        create_df(spark, EDGE_SCHEMA, *edges), batch_edges=batch_edges
    )
    assert_rows(labels, brute_force.components(edges).items())


def test_contraction_converges_with_single_edge_batches(spark, as_if_huge):
    edges = [(3, 1), (1, 3), (2, 3), (3, 4), (7, 7), (9, 8)]
    labels = components.connected_components(
        create_df(spark, "src bigint, dst bigint", *edges), batch_edges=1
    )
    assert_rows(labels, brute_force.components(edges).items())


@pytest.mark.parametrize("batch_edges", [components.BATCH_EDGES, 1])
def test_skips_contraction_when_labels_match_across_batches(
    spark, monkeypatch, batch_edges
):
    stars = [(n - n % 10, n) for n in range(50)]
    crash_on_nth_call(monkeypatch, components, "_contract", 1)
    labels = components.connected_components(
        create_df(spark, "src int, dst int", *stars), batch_edges=batch_edges
    )
    assert_rows(labels, brute_force.components(stars).items())


def test_connected_components_raises_when_not_converged(spark):
    chain = create_df(spark, EDGE_SCHEMA, *pairwise(map(str, range(100))))
    with pytest.raises(components.NotConvergedError):
        components.connected_components(chain, max_passes=1, batch_edges=10)


def test_empty_graph_has_no_components(spark):
    assert_rows(components.connected_components(create_df(spark, EDGE_SCHEMA)), [])
