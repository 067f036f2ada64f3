"""DuckDB SQL reference queries that define the expected results of ``plans.links``."""


def link_tables(log: str) -> str:
    """Build the ``used``, ``base``, ``edges``, ``hubs`` and ``hub_free_edges`` CTEs for a link log."""
    return f"""
used AS (SELECT *, log_day < DATE '2025-03-10' AS in_baseline FROM {log} WHERE entity_id <> '' AND link_id <> ''),
base AS (SELECT DISTINCT entity_id, link_id FROM used WHERE in_baseline),
edges AS MATERIALIZED (
    SELECT a.entity_id AS entity_a, b.entity_id AS entity_b, count(*) AS shared_links
    FROM base a JOIN base b USING (link_id) WHERE a.entity_id < b.entity_id GROUP BY ALL),
hubs AS (SELECT entity_b AS entity_id, count(*) AS in_degree FROM edges GROUP BY ALL HAVING count(*) > 10),
hub_free_edges AS (
    FROM edges WHERE entity_a NOT IN (SELECT entity_id FROM hubs) AND entity_b NOT IN (SELECT entity_id FROM hubs))"""


def connected_components_cte(edges: str) -> str:
    """Build the recursive CTEs for ``resolved``, the connected components of ``edges(entity_a, entity_b)``."""
    return f"""
arcs AS MATERIALIZED (SELECT entity_a AS a, entity_b AS b FROM {edges} UNION SELECT entity_b, entity_a FROM {edges}),
reach(entity_id, origin) AS (
    SELECT a, a FROM arcs GROUP BY a HAVING a <= min(b)
    UNION SELECT b, origin FROM reach JOIN arcs ON a = entity_id WHERE origin < b),
resolved AS (
    SELECT *, count(*) OVER (PARTITION BY canonical_id) AS group_size
    FROM (SELECT entity_id, min(origin) AS canonical_id FROM reach GROUP BY entity_id))"""


RESOLVED_DEGREES = """
degrees AS (
    SELECT link_id, count(DISTINCT coalesce(canonical_id, entity_id)) FILTER (in_baseline) AS baseline_degree,
           count(DISTINCT coalesce(canonical_id, entity_id)) FILTER (NOT in_baseline) AS detection_degree,
           count(DISTINCT coalesce(canonical_id, entity_id)) AS union_degree,
           count(DISTINCT entity_id) - count(DISTINCT entity_id) FILTER (in_baseline) AS raw_growth
    FROM used LEFT JOIN resolved USING (entity_id) GROUP BY link_id)"""

SAVED_MAP = """
saved AS (
    SELECT f[1] AS entity_id, arg_max(f[2], line_id) AS canonical_id, count(DISTINCT f[2]) AS n_targets
    FROM (SELECT line_id, string_split(raw_line[2:-2], ',') AS f FROM entity_map_lines)
    WHERE f[1] <> '' AND f[2] <> '' GROUP BY f[1])"""

GROWN_LINKS = """
SELECT link_id, count(DISTINCT entity_id) FILTER (in_baseline) AS baseline_degree,
       count(DISTINCT entity_id) AS union_degree
FROM used GROUP BY link_id HAVING union_degree - baseline_degree >= 3
"""

LINK_TABLES = link_tables("link_log")

# Pair each entity with the minimum entity ID on each of its links, across all days.
STAR_EDGES = "SELECT entity_id AS entity_a, min(entity_id) OVER (PARTITION BY link_id) AS entity_b FROM used"

SHARED_LINK_PAIRS = f"""
WITH {LINK_TABLES}
SELECT link_id, a.entity_id AS entity_a, b.entity_id AS entity_b
FROM base a JOIN base b USING (link_id) WHERE a.entity_id < b.entity_id
"""

ENTITY_SIMILARITY = f"""
WITH {LINK_TABLES}, own AS (SELECT entity_id, count(*) AS n FROM base GROUP BY entity_id)
SELECT entity_a, entity_b, shared_links, a.n AS links_a, b.n AS links_b
FROM edges JOIN own a ON a.entity_id = entity_a JOIN own b ON b.entity_id = entity_b
"""

COOCCURRENCE_DEGREES = f"""
WITH {LINK_TABLES}
SELECT *, in_degree + out_degree AS degree, in_degree > 10 AS is_hub
FROM (
    SELECT entity_id, (SELECT count(*) FROM edges WHERE entity_b = entity_id) AS in_degree,
           (SELECT count(*) FROM edges WHERE entity_a = entity_id) AS out_degree
    FROM (SELECT DISTINCT entity_id FROM base))
"""

LINK_TRIPLETS = f"""
WITH {LINK_TABLES}
SELECT entity_id, link_id, count(*) AS weight, count(*) OVER (PARTITION BY entity_id) AS entity_degree,
       count(*) OVER (PARTITION BY link_id) AS link_degree
FROM used WHERE in_baseline GROUP BY entity_id, link_id
"""

GRAPH_CORE = f"""
WITH RECURSIVE {LINK_TABLES},
nodes AS (
    SELECT row_number() OVER (ORDER BY name, kind) - 1 AS node_id, name, kind, count(*) AS degree
    FROM (SELECT entity_id AS name, 'entity' AS kind FROM base UNION ALL SELECT link_id, 'link' FROM base)
    GROUP BY name, kind HAVING degree > 10),
kept AS (
    SELECT e.node_id AS entity_a, l.node_id AS entity_b
    FROM base JOIN nodes e ON e.name = entity_id AND e.kind = 'entity'
    JOIN nodes l ON l.name = link_id AND l.kind = 'link'),
{connected_components_cte("kept")}
SELECT nodes.*, coalesce(canonical_id, node_id) AS component FROM nodes LEFT JOIN resolved ON entity_id = node_id
"""

GRAPH_SIZES = f"""
WITH {LINK_TABLES},
tagged AS (SELECT *, unnest([if(in_baseline, 'baseline', 'detection'), 'combined']) AS graph_name FROM used),
fanouts AS (SELECT graph_name, count(DISTINCT entity_id) AS f FROM tagged GROUP BY graph_name, link_id),
by_link AS (
    SELECT graph_name, sum(f) AS n_edges, max(f) AS largest, sum(f * (f - 1) // 2) AS n_pairs
    FROM fanouts GROUP BY graph_name)
SELECT graph_name, count(link_id) AS n_rows, count(DISTINCT entity_id) AS n_entities,
       count(DISTINCT link_id) AS n_links, n_entities + n_links AS n_vertices,
       CAST(coalesce(max(n_edges), 0) AS BIGINT) AS n_edges, coalesce(max(largest), 0) AS max_link_degree,
       CAST(coalesce(max(n_pairs), 0) AS BIGINT) AS n_shared_pairs
FROM (SELECT unnest(['baseline', 'detection', 'combined']) AS graph_name)
LEFT JOIN tagged USING (graph_name) LEFT JOIN by_link USING (graph_name) GROUP BY graph_name
"""

PERIOD_EDGES = f"""
WITH {LINK_TABLES}
SELECT if(in_baseline, 'baseline', 'detection') AS period_name, entity_id, link_id, count(*) AS weight
FROM used GROUP BY ALL
"""

CANONICAL_LOG = f"""
WITH {LINK_TABLES}, {SAVED_MAP}
SELECT link_id, entity_id, coalesce(saved.canonical_id, entity_id) AS canonical_id,
       saved.canonical_id IS NOT NULL AS is_mapped, log_day
FROM used LEFT JOIN saved USING (entity_id)
"""

CLUSTER_PROFILES = f"""
WITH RECURSIVE {LINK_TABLES}, {connected_components_cte(f"({STAR_EDGES})")},
fanouts AS (SELECT link_id, count(DISTINCT entity_id) AS f FROM used GROUP BY link_id)
SELECT canonical_id, count(DISTINCT entity_id) AS n_entities, count(DISTINCT link_id) AS n_links,
       count(DISTINCT (entity_id, link_id)) AS n_edges, count(*) AS n_rows,
       first(link_id ORDER BY f DESC, link_id) AS top_link, max(f) AS top_link_degree
FROM used JOIN resolved USING (entity_id) JOIN fanouts USING (link_id) GROUP BY canonical_id
"""

HUB_FREE_GROUPS = f"""
WITH RECURSIVE {LINK_TABLES}, {connected_components_cte("hub_free_edges")}
SELECT entity_id, entity_id IN (SELECT entity_id FROM hubs) AS is_hub,
       coalesce(canonical_id, entity_id) AS canonical_id, coalesce(group_size, 1) AS group_size
FROM (SELECT DISTINCT entity_id FROM base) LEFT JOIN resolved USING (entity_id)
"""

DOUBLY_LINKED_GROUPS = f"""
WITH RECURSIVE {LINK_TABLES}, {connected_components_cte("(FROM edges WHERE shared_links >= 2)")}
SELECT entity_id, canonical_id, group_size FROM resolved
"""

UPDATED_ENTITY_MAP = f"""
WITH RECURSIVE {LINK_TABLES}, {SAVED_MAP},
{connected_components_cte(f"({STAR_EDGES} UNION SELECT entity_id, canonical_id FROM saved)")}
SELECT entity_id, resolved.canonical_id,
       CASE WHEN saved.canonical_id IS NULL THEN 'inserted'
            WHEN saved.canonical_id = resolved.canonical_id THEN 'unchanged' ELSE 'updated' END AS change_kind
FROM resolved LEFT JOIN saved USING (entity_id)
"""

GROWTH_EVIDENCE = f"""
WITH {LINK_TABLES}
SELECT link_id, entity_id, count(*) OVER (PARTITION BY link_id) AS new_entities, count(*) AS n_rows,
       min(logged_at) AS first_seen, entity_id IN (SELECT entity_id FROM base) AS is_known
FROM used ANTI JOIN base USING (entity_id, link_id) GROUP BY link_id, entity_id QUALIFY new_entities >= 3
"""

DAILY_GROWTH = f"""
WITH {LINK_TABLES},
arrivals AS (SELECT link_id, min(log_day) AS log_day FROM used GROUP BY link_id, entity_id)
SELECT log_day, link_id,
       CAST(sum(count(*)) OVER (PARTITION BY link_id ORDER BY log_day) - count(*) AS BIGINT) AS prior_degree,
       count(*) AS new_entities
FROM arrivals GROUP BY log_day, link_id QUALIFY new_entities >= 3 AND log_day > (SELECT min(log_day) FROM used)
"""

HUB_FREE_GROWTH = f"""
WITH RECURSIVE {LINK_TABLES}, {connected_components_cte("hub_free_edges")}, {RESOLVED_DEGREES}
SELECT link_id, baseline_degree, union_degree FROM degrees WHERE union_degree - baseline_degree >= 3
"""

ALERTS_BY_THRESHOLD = f"""
WITH RECURSIVE {LINK_TABLES}, {connected_components_cte("edges")}, {RESOLVED_DEGREES}
SELECT CAST(t AS INTEGER) AS threshold, (SELECT count(*) FROM degrees WHERE raw_growth >= t) AS raw_alerts,
       (SELECT count(*) FROM degrees WHERE union_degree - baseline_degree >= t) AS resolved_alerts
FROM range(1, 11) thresholds(t)
"""

EXACT_FANOUT = f"""
WITH {LINK_TABLES}
SELECT link_id, count(DISTINCT log_day) AS n_days, count(DISTINCT entity_id) FILTER (in_baseline) AS baseline_degree,
       count(DISTINCT entity_id) AS union_degree, count(DISTINCT entity_id) FILTER (NOT in_baseline) AS detection_degree
FROM used GROUP BY link_id
"""

SIMILAR_ENTITIES = f"""
WITH {LINK_TABLES},
sized AS (SELECT *, count(*) OVER (PARTITION BY entity_id) AS n FROM (SELECT DISTINCT entity_id, link_id FROM used))
SELECT a.entity_id AS entity_a, b.entity_id AS entity_b, count(*) AS shared_links,
       count(*) / (a.n + b.n - count(*)) AS similarity
FROM sized a JOIN sized b USING (link_id) WHERE a.entity_id < b.entity_id
GROUP BY a.entity_id, b.entity_id, a.n, b.n HAVING similarity >= 0.5
"""

RANKED_SIGHTINGS = f"""
WITH {LINK_TABLES}
SELECT entity_id, link_id, count(*) AS weight FROM used WHERE in_baseline
GROUP BY ALL ORDER BY weight DESC, entity_id, link_id
"""
