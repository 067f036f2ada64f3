"""Build and aggregate link tables, which map entities to links (identifiers that entities can share).

A link table has the columns ``entity_id`` and ``link_id``. A typed link table adds ``link_kind`` to the link key, so
the same value under two kinds is two distinct links. Entity ids and link ids are separate namespaces.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailsift.frames import create_local_df
from trailsift.functions.fields import is_present
from trailsift.scaling import lookup, materialize

ORG = "Org"

# Maps each link kind in an access log to its source column.
ACCESS_LINKS = {"browserId": "browser_id", "IP": "ip"}

# Vertex name prefixes that distinguish entities from links in the same graph. Entities sort first.
ENTITY_MARK, LINK_MARK = "e", "l"


def link_key(links: DataFrame) -> list[str]:
    """Return the key columns that identify a link in ``links``."""
    return [name for name in ("link_kind", "link_id") if name in links.columns]


def _drop_incomplete_links(links: DataFrame, keep_empty: bool) -> DataFrame:
    if keep_empty:
        return links.dropna(subset=["entity_id", "link_id"])
    return links.filter(is_present("entity_id") & is_present("link_id"))


def entity_links(
    log: DataFrame,
    entity: str = "entity_id",
    link: str = "link_id",
    keep: Sequence[str] = (),
    keep_empty: bool = False,
) -> DataFrame:
    """Build a link table from a log, retaining duplicates and the ``keep`` columns.

    Rows with a null entity or link are dropped. So are rows with an empty one, unless ``keep_empty`` is set, because
    a blank value would connect all entities that have it.
    """
    id_cols = F.col(entity).cast("string").alias("entity_id"), F.col(link).cast(
        "string"
    ).alias("link_id")
    return _drop_incomplete_links(log.select(*id_cols, *keep), keep_empty)


def typed_links(
    log: DataFrame,
    entity: str = "org_id",
    links: Mapping[str, str] = ACCESS_LINKS,
    keep: Sequence[str] = (),
    keep_empty: bool = False,
) -> DataFrame:
    """Unpivot a log's link columns into a typed link table. ``links`` maps each kind to its column."""
    link_structs = [
        F.struct(
            F.lit(kind).alias("link_kind"),
            F.col(column).cast("string").alias("link_id"),
        )
        for kind, column in links.items()
    ]
    unpivoted = log.select(
        F.col(entity).cast("string").alias("entity_id"),
        F.inline(F.array(*link_structs)),
        *keep,
    )
    return _drop_incomplete_links(unpivoted, keep_empty)


def distinct_links(links: DataFrame) -> DataFrame:
    """Return distinct entity-link pairs."""
    return links.select("entity_id", *link_key(links)).distinct()


def weighted_links(links: DataFrame) -> DataFrame:
    """Return distinct entity-link pairs with their row count as ``weight``."""
    return links.groupBy("entity_id", *link_key(links)).agg(
        F.count("*").alias("weight")
    )


def combine_periods(baseline: DataFrame, detection: DataFrame) -> DataFrame:
    """Union the two periods, adding an ``in_baseline`` flag."""
    flagged_baseline = baseline.withColumn("in_baseline", F.lit(True))
    return flagged_baseline.unionByName(
        detection.withColumn("in_baseline", F.lit(False))
    )


def link_degrees(pairs: DataFrame) -> DataFrame:
    """Count entities per link as ``link_degree``. ``pairs`` must be deduplicated."""
    return pairs.groupBy(*link_key(pairs)).agg(F.count("*").alias("link_degree"))


def entity_degrees(pairs: DataFrame) -> DataFrame:
    """Count links per entity as ``entity_degree``. ``pairs`` must be deduplicated."""
    return pairs.groupBy("entity_id").agg(F.count("*").alias("entity_degree"))


def link_set_digest() -> Column:
    """Return an aggregate expression that hashes a set of distinct links to a fixed-size, 128-bit digest."""
    return F.concat_ws(
        ":", *(F.hex(F.bit_xor(F.xxhash64(F.lit(salt), "link_id"))) for salt in (1, 2))
    )


def shared_memberships(pairs: DataFrame) -> DataFrame:
    """Materialize the pairs whose link has multiple entities, with their ``link_degree``.

    ``pairs`` must be deduplicated and materialized. Most links have a single entity, so the result is a much smaller
    input for computing relationships between entities.
    """
    key_cols = link_key(pairs)
    shared_links = link_degrees(pairs).filter(F.col("link_degree") > 1)
    return materialize(
        lookup(pairs.select("entity_id", *key_cols), shared_links, key_cols)
    )


def bipartite_edges(pairs: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Convert pairs to edges from a prefixed entity ``src`` to a prefixed link ``dst``, with the ``keep`` columns."""
    entity = F.concat(F.lit(ENTITY_MARK), "entity_id")
    link = F.concat(F.lit(LINK_MARK), "link_id")
    return pairs.select(entity.alias("src"), link.alias("dst"), *keep)


def untag_vertices(df: DataFrame, prefix: str) -> DataFrame:
    """Keep rows whose ``vertex`` starts with ``prefix``, and strip the prefix."""
    return df.filter(F.col("vertex").startswith(prefix)).withColumn(
        "vertex", F.substr("vertex", F.lit(len(prefix) + 1))
    )


def link_triplets(links: DataFrame) -> DataFrame:
    """Return each entity-link pair with its ``weight`` and the degrees of both endpoints."""
    edges = materialize(weighted_links(links))
    key_cols = link_key(links)
    with_entity_degree = lookup(edges, entity_degrees(edges), "entity_id")
    with_both_degrees = lookup(
        with_entity_degree, link_degrees(edges), key_cols, like=edges
    )
    return with_both_degrees.select(*edges.columns, "entity_degree", "link_degree")


def link_graph_size(pairs: DataFrame) -> DataFrame:
    """Return a single row with the link graph's ``n_vertices`` and ``n_edges``. ``pairs`` must be deduplicated."""
    n_vertices = F.count_distinct("entity_id") + F.count_distinct(*link_key(pairs))
    return pairs.agg(n_vertices.alias("n_vertices"), F.count("*").alias("n_edges"))


def period_graph_sizes(baseline: DataFrame, detection: DataFrame) -> DataFrame:
    """Return size statistics for the ``baseline``, ``detection`` and ``combined`` link graphs, one row per graph.

    ``n_shared_pairs`` is the row count of ``shared_link_pairs``, computed without generating the pairs.
    """
    row_counts = {
        "baseline": F.count_if("in_baseline"),
        "detection": F.count_if(~F.col("in_baseline")),
        "combined": F.count("*"),
    }
    pairs = combine_periods(baseline, detection).groupBy("entity_id", "link_id")
    edges = (
        materialize(
            pairs.agg(*(count.alias(name) for name, count in row_counts.items()))
        )
        .unpivot(["entity_id", "link_id"], list(row_counts), "graph_name", "weight")
        .filter(F.col("weight") > 0)
    )
    links = edges.groupBy("graph_name", "link_id").agg(
        F.count("*").alias("degree"), F.sum("weight").alias("rows")
    )
    entities = edges.select("graph_name", "entity_id").distinct()
    placeholder_rows = create_local_df(
        baseline.sparkSession, [(name,) for name in row_counts], "graph_name string"
    )
    return (
        links.unionByName(entities, allowMissingColumns=True)
        .unionByName(placeholder_rows, allowMissingColumns=True)
        .groupBy("graph_name")
        .agg(
            F.sum("rows").alias("n_rows"),
            F.count("entity_id").alias("n_entities"),
            F.count("link_id").alias("n_links"),
            (F.count("entity_id") + F.count("link_id")).alias("n_vertices"),
            F.sum("degree").alias("n_edges"),
            F.max("degree").alias("max_link_degree"),
            F.sum(F.expr("degree * (degree - 1) div 2")).alias("n_shared_pairs"),
        )
        .fillna(0)
    )
