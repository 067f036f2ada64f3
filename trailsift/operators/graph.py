"""Weighted directed graphs represented as a vertex table and an edge table."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailsift.operators.components import connected_components
from trailsift.scaling import lookup, materialize, number_rows

# A vertex whose in-degree exceeds this threshold is a hub.
HUB_DEGREE = 10

# Vertex kinds in a graph built from a link table.
ENTITY_AND_LINK = ("entity", "link")

_ENDPOINTS_BY_DIRECTION = {"in": ["dst"], "out": ["src"], "both": ["src", "dst"]}


class IdCollisionError(RuntimeError):
    """Raised when two different vertices hash to the same id."""


@dataclass(frozen=True)
class Graph:
    """A graph of ``vertices`` (``id``, ``name``, ``kind``) and ``edges`` (``src`` id, ``dst`` id, ``weight``)."""

    vertices: DataFrame
    edges: DataFrame


def weighted_edges(pairs: DataFrame, weight: str | None = None) -> DataFrame:
    """Aggregate the first two columns into distinct ``(src_name, dst_name)`` edges.

    Each edge is weighted by the sum of the ``weight`` column if given, or by its row count otherwise.
    """
    src_col, dst_col = pairs.columns[:2]
    edge_key = F.col(src_col).cast("string").alias("src_name"), F.col(dst_col).cast(
        "string"
    ).alias("dst_name")
    total_weight = F.sum(weight) if weight else F.count("*")
    return (
        pairs.dropna(subset=[src_col, dst_col])
        .groupBy(*edge_key)
        .agg(total_weight.alias("weight"))
    )


def endpoints(edges: DataFrame, kinds: tuple[str, str]) -> DataFrame:
    """Return the distinct ``(name, kind)`` vertices referenced by ``src_name`` and ``dst_name``."""
    endpoint_structs = [
        F.struct(F.col(column).alias("name"), F.lit(kind).alias("kind"))
        for column, kind in zip(("src_name", "dst_name"), kinds, strict=True)
    ]
    return edges.select(F.inline(F.array(*endpoint_structs))).distinct()


def assign_dense_ids(vertices: DataFrame, start: int = 1) -> DataFrame:
    """Assign consecutive ``id`` values to distinct vertices, ordered by ``name`` and then ``kind``."""
    return number_rows(vertices, ["name", "kind"], "id", start).select(
        "id", *vertices.columns
    )


def build_graph(
    pairs: DataFrame,
    ids: str = "dense",
    kinds: tuple[str, str] = ("vertex", "vertex"),
    weight: str | None = None,
) -> Graph:
    """Build a graph with edges from the first column of ``pairs`` to the second. Edges retain both vertex names.

    ``kinds`` gives the vertex kind of each column. ``dense`` ids are consecutive from 1. ``hash`` ids depend only on
    name and kind, so they are stable across separately built graphs; use ``require_distinct_ids`` to detect collisions.
    """
    if ids not in ("dense", "hash"):
        raise ValueError(f"ids are dense or hash, not {ids}")
    named_edges = materialize(weighted_edges(pairs, weight))
    vertices = endpoints(named_edges, kinds)
    edges = named_edges
    if ids == "hash":
        vertices = vertices.select(
            F.xxhash64("kind", "name").alias("id"), "name", "kind"
        )
        for endpoint, kind in zip(("src", "dst"), kinds, strict=True):
            edges = edges.withColumn(
                endpoint, F.xxhash64(F.lit(kind), f"{endpoint}_name")
            )
    else:
        vertices = assign_dense_ids(vertices)
        for endpoint, kind in zip(("src", "dst"), kinds, strict=True):
            vertex_ids = (
                vertices_of_kind(vertices, kind)
                .select("name", "id")
                .toDF(f"{endpoint}_name", endpoint)
            )
            edges = lookup(edges, vertex_ids, f"{endpoint}_name", like=named_edges)
        edges = materialize(edges)
    return Graph(vertices, edges.select("src_name", "dst_name", "src", "dst", "weight"))


def require_distinct_ids(*vertex_tables: DataFrame) -> None:
    """Raise ``IdCollisionError`` if different vertices share an id, within or across tables."""
    vertices = reduce(DataFrame.unionByName, vertex_tables).select("id", "name", "kind")
    collisions = (
        vertices.repartition("id")
        .distinct()
        .groupBy("id")
        .count()
        .filter(F.col("count") > 1)
        .take(1)
    )
    if collisions:
        raise IdCollisionError(f"several vertices have the id {collisions[0].id}")


def vertices_of_kind(vertices: DataFrame, kind: str) -> DataFrame:
    """Filter vertices by ``kind``."""
    return vertices.filter(F.col("kind") == kind)


def degrees(graph: Graph, direction: str = "in") -> DataFrame:
    """Return each vertex's ``id`` and unweighted ``degree`` for direction ``in``, ``out`` or ``both``.

    Vertices with no edges in that direction are omitted.
    """
    if direction not in _ENDPOINTS_BY_DIRECTION:
        raise ValueError(f"direction is in, out or both, not {direction}")
    endpoint_ids = graph.edges.select(
        F.explode(F.array(*_ENDPOINTS_BY_DIRECTION[direction])).alias("id")
    )
    return endpoint_ids.groupBy("id").agg(F.count("*").alias("degree"))


def with_degrees(vertices: DataFrame, **degree_tables: DataFrame) -> DataFrame:
    """Add a degree column per table, named after its keyword argument and defaulting to 0 for missing vertices."""
    for name, table in degree_tables.items():
        vertices = vertices.join(
            table.withColumnRenamed("degree", name), "id", "left"
        ).fillna(0, name)
    return vertices


def triplets(graph: Graph) -> DataFrame:
    """Join each edge to the attributes of its endpoints, prefixed with ``src_`` and ``dst_``."""
    attributes = [name for name in graph.vertices.columns if name != "id"]
    edges = joined = graph.edges.select("src", "dst", "weight")
    columns = edges.columns
    for endpoint in ("src", "dst"):
        aliases = [f"{endpoint}_{name}" for name in attributes]
        joined = lookup(
            joined,
            graph.vertices.select("id", *attributes).toDF(endpoint, *aliases),
            endpoint,
            like=edges,
        )
        columns = columns + aliases
    return joined.select(*columns)


def graph_size(graph: Graph) -> DataFrame:
    """Return a single row with ``n_vertices`` and ``n_edges``."""
    elements = graph.vertices.select(F.lit(False).alias("is_edge")).union(
        graph.edges.select(F.lit(True))
    )
    return elements.agg(
        F.count_if(~F.col("is_edge")).alias("n_vertices"),
        F.count_if("is_edge").alias("n_edges"),
    )


def degree_subgraph(
    graph: Graph,
    threshold: int = HUB_DEGREE,
    keep: str = "above",
    direction: str = "in",
) -> Graph:
    """Return the subgraph induced by vertices whose ``degree`` is ``above`` or ``at_most`` the threshold.

    Degrees are computed on the full graph and are not recomputed after filtering.
    """
    if keep not in ("above", "at_most"):
        raise ValueError(f"keep is above or at_most, not {keep}")
    is_hub = F.col("degree") > threshold
    vertex_degrees = with_degrees(
        graph.vertices.drop("degree"), degree=degrees(graph, direction)
    )
    vertices = materialize(
        vertex_degrees.filter(is_hub if keep == "above" else ~is_hub)
    )
    edges = graph.edges
    for endpoint in ("src", "dst"):
        edges = lookup(
            edges,
            vertices.select(F.col("id").alias(endpoint)),
            endpoint,
            "left_semi",
            like=graph.edges,
        )
    return Graph(vertices, edges.select(*graph.edges.columns))


def vertex_components(graph: Graph) -> DataFrame:
    """Label each vertex with ``component``, the smallest id in its weakly connected component."""
    labels = connected_components(graph.edges).withColumnRenamed("vertex", "id")
    return graph.vertices.join(labels, "id", "left").withColumn(
        "component", F.coalesce("component", "id")
    )


def node_link_tables(graph: Graph) -> tuple[DataFrame, DataFrame]:
    """Return the node and link tables for a force-directed plot.

    Nodes are indexed from 0 in name order and labelled with their ``component``.
    """
    nodes = number_rows(
        graph.vertices.withColumnRenamed("id", "vertex_id"),
        ["name", "kind"],
        "id",
        start=0,
    )
    edges = graph.edges
    for endpoint, index_col in (("src", "source"), ("dst", "target")):
        edges = lookup(
            edges,
            nodes.select("vertex_id", "id").toDF(endpoint, index_col),
            endpoint,
            like=graph.edges,
        )
    links = materialize(edges.select("source", "target", "weight"))
    labelled_nodes = vertex_components(
        Graph(nodes.drop("vertex_id"), links.toDF("src", "dst", "weight"))
    )
    return labelled_nodes.withColumnRenamed("id", "node_id"), links
