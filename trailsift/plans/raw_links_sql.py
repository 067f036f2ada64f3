"""DuckDB SQL reference queries that define the expected results of ``plans.raw_links``."""

from trailsift.plans.links_sql import (
    GROWN_LINKS,
    RESOLVED_DEGREES,
    SAVED_MAP,
    connected_components_cte,
    link_tables,
)

_FIELDS = (
    """(SELECT *, string_split(replace(raw_line, '"', ''), ',') AS f FROM link_lines)"""
)
_LINK_TABLES = link_tables(
    f"(SELECT log_day, f[1] AS link_id, f[4] AS entity_id FROM {_FIELDS})"
)
_CSV_FIELD = '"(?:[^"]|"")*"|[^",]*'

GROWTH_ALERTS = f"WITH {_LINK_TABLES} {GROWN_LINKS}"

ENTITY_GROUPS = f"""
WITH RECURSIVE {_LINK_TABLES}, {connected_components_cte("edges")}
SELECT entity_id, canonical_id, group_size FROM resolved
"""

RESOLVED_GROWTH_ALERTS = f"""
WITH RECURSIVE {_LINK_TABLES}, {connected_components_cte("edges")}, {RESOLVED_DEGREES}
SELECT link_id, baseline_degree, union_degree, raw_growth FROM degrees WHERE union_degree - baseline_degree >= 3
"""

SAVED_MAP_ALERTS = f"""
WITH {_LINK_TABLES}, {SAVED_MAP}, resolved AS (FROM saved), {RESOLVED_DEGREES}
SELECT link_id, baseline_degree, detection_degree FROM degrees WHERE detection_degree - baseline_degree >= 3
"""

HUB_GRAPH = f"""
WITH RECURSIVE {_LINK_TABLES},
nodes AS (SELECT *, row_number() OVER (ORDER BY entity_id) - 1 AS node_id FROM hubs),
kept AS (
    SELECT a.node_id AS entity_a, b.node_id AS entity_b
    FROM edges JOIN nodes a ON a.entity_id = edges.entity_a JOIN nodes b ON b.entity_id = edges.entity_b),
{connected_components_cte("kept")}
SELECT nodes.entity_id, node_id, in_degree, coalesce(canonical_id, node_id) AS component,
       coalesce((SELECT list(entity_b ORDER BY entity_b) FROM kept WHERE entity_a = node_id), []) AS targets
FROM nodes LEFT JOIN resolved ON resolved.entity_id = node_id
"""

NUMBERED_EDGES = f"""
WITH {_LINK_TABLES},
vertices AS (
    SELECT *, row_number() OVER (ORDER BY name, is_link) AS id
    FROM (SELECT entity_id AS name, false AS is_link FROM base UNION SELECT link_id, true FROM base))
SELECT entity_id, link_id, e.id AS src, l.id AS dst, count(*) AS weight
FROM used JOIN vertices e ON e.name = entity_id AND NOT e.is_link JOIN vertices l ON l.name = link_id AND l.is_link
WHERE in_baseline GROUP BY ALL
"""

LINES_BY_POSITION = f"""
SELECT log_day, raw_line, if(len(f) >= 4, f[1], NULL) AS link_id, f[4] AS entity_id,
       CAST(len(f) AS INTEGER) AS n_fields,
       CASE WHEN len(f) < 4 THEN 'short' WHEN '' IN (f[1], f[4]) THEN 'empty_id' ELSE 'ok' END AS status
FROM {_FIELDS}
"""

LINES_BY_HEADER = f"""
WITH positions AS (
    SELECT layout, list_position(h, 'linkId') AS l, list_position(h, 'entityId') AS e, list_position(h, 'action') AS a
    FROM (SELECT layout, string_split(header_line, ',') AS h FROM link_headers)),
checked AS (
    SELECT *, CASE WHEN l + e + a IS NULL THEN 'no_header' WHEN len(f) < greatest(l, e, a) THEN 'short'
                   ELSE 'ok' END AS status
    FROM {_FIELDS} LEFT JOIN positions USING (layout))
SELECT layout, raw_line, if(status = 'ok', f[l], NULL) AS link_id, if(status = 'ok', f[e], NULL) AS entity_id,
       if(status = 'ok', f[a], NULL) AS activity, status
FROM checked
"""

QUOTED_LINES = f"""
WITH unquoted AS (
    SELECT *, list_transform(regexp_extract_all(raw_line || ',', '({_CSV_FIELD}),', 1),
                             lambda x: if(x LIKE '"%', replace(x[2:-2], '""', '"'), x)) AS q
    FROM {_FIELDS}),
checked AS (
    SELECT *, CASE WHEN NOT regexp_full_match(raw_line || ',', '(?:(?:{_CSV_FIELD}),)+') THEN 'bad_quotes'
                   WHEN len(q) < 4 THEN 'short' ELSE 'ok' END AS status
    FROM unquoted)
SELECT line_id, if(status = 'ok', q[1], NULL) AS link_id, if(status = 'ok', q[4], NULL) AS entity_id,
       if(status = 'ok', q[1] <> f[1] OR q[4] <> f[4], NULL) AS differs, status
FROM checked
"""

SAVED_MAP_ENTRIES = f"""
WITH {SAVED_MAP}
SELECT *, canonical_id IN (SELECT entity_id FROM saved WHERE entity_id <> canonical_id) AS is_chained FROM saved
"""

FIELD_SUMMARIES = f"""
WITH named AS (
    SELECT layout, unnest(list_distinct(h)) AS field_name, h
    FROM (SELECT layout, string_split(header_line, ',') AS h FROM link_headers)),
sightings AS (
    SELECT field_name, f[list_position(h, field_name)] AS link, f[list_position(h, 'entityId')] AS entity, log_day
    FROM {_FIELDS} JOIN named USING (layout)),
degrees AS (
    SELECT field_name, count(*) AS n_lines, count(DISTINCT entity) AS degree,
           count(DISTINCT entity) FILTER (log_day < DATE '2025-03-10') AS baseline_degree
    FROM sightings WHERE field_name NOT IN ('', 'entityId') AND link <> '' AND entity <> '' GROUP BY field_name, link)
SELECT field_name, CAST(sum(n_lines) AS BIGINT) AS n_lines, count(*) AS n_links,
       count(*) FILTER (degree > 1) AS n_shared_links, max(degree) AS max_degree,
       count(*) FILTER (degree - baseline_degree >= 3) AS n_alerts
FROM degrees GROUP BY field_name
"""
