"""DuckDB SQL reference queries that define the expected results of ``plans.access``."""

from trailsift.plans.links_sql import connected_components_cte
from trailsift.plans.sequences_sql import SCORING

_LABEL_PROPAGATION_CTES = ",".join(
    f"""
labels_{n} AS MATERIALIZED (
    SELECT dst AS id, label FROM ballots JOIN labels_{n - 1} voter ON voter.id = src GROUP BY dst, label
    QUALIFY row_number() OVER (PARTITION BY dst ORDER BY sum(votes) DESC, label) = 1)"""
    for n in range(1, 6)
)


def _access_tables(log_table: str, training_filter: str) -> str:
    return f"""
files AS (
    SELECT file_name, row_number() OVER (ORDER BY file_name) AS file_no
    FROM (SELECT DISTINCT file_name FROM {log_table} WHERE file_name <> 'baseline.df') UNION ALL SELECT 'baseline.df', 0),
sign_ins AS (SELECT *, file_no <= (FROM duration) AS in_baseline FROM {log_table} JOIN files USING (file_name)),
typed AS (
    SELECT * FROM (
        SELECT org_id, in_baseline, 'IP' AS link_kind, ip AS link_id FROM sign_ins
        UNION ALL SELECT org_id, in_baseline, 'browserId', browser_id FROM sign_ins)
    WHERE org_id <> '' AND link_id <> ''),
base AS MATERIALIZED (
    SELECT org_id, link_kind, link_id, count(*) AS weight FROM typed WHERE {training_filter} GROUP BY ALL),
browsers AS (
    SELECT DISTINCT org_id, link_id AS browser_id FROM typed WHERE NOT in_baseline AND link_kind = 'browserId'),
multigraph AS MATERIALIZED (
    SELECT org_id AS src_name, link_id AS dst_name, link_kind AS dst_kind, weight, CAST(1 AS BIGINT) AS votes FROM base
    UNION ALL
    SELECT a.org_id, b.org_id, 'Org', count(*), count(*)
    FROM base a JOIN base b USING (link_kind, link_id) WHERE a.org_id < b.org_id GROUP BY a.org_id, b.org_id),
vertices AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY name, kind) AS id
    FROM (SELECT org_id AS name, 'Org' AS kind FROM base UNION SELECT link_id, link_kind FROM base)),
ballots AS MATERIALIZED (
    SELECT unnest([a.id, b.id]) AS src, unnest([b.id, a.id]) AS dst, votes
    FROM multigraph JOIN vertices a ON a.name = src_name AND a.kind = 'Org'
    JOIN vertices b ON b.name = dst_name AND b.kind = dst_kind),
labels_0 AS (SELECT id, id AS label FROM vertices),{_LABEL_PROPAGATION_CTES},
communities AS (
    SELECT org.name AS org_id, named.name AS label_name, named.kind AS label_kind, label
    FROM labels_5 JOIN vertices org USING (id) JOIN vertices named ON named.id = label WHERE org.kind = 'Org'),
compared AS (
    SELECT browser_id, count(*) AS n_orgs, count(DISTINCT label) AS n_communities
    FROM browsers JOIN communities USING (org_id) GROUP BY browser_id)"""


def _with_baseline(
    duration: int, log_table: str = "access_log", training_filter: str = "in_baseline"
) -> str:
    return (
        f"duration AS (SELECT {duration}), {_access_tables(log_table, training_filter)}"
    )


ACCESS_TABLES = _with_baseline(5)

PARSED_LINES = """
SELECT line_id, file_name, raw_line, g[1] AS org_id, g[2] AS user_id, g[3] AS ip, g[4] AS browser_id, g[5] AS chad,
       CAST(len(f) AS INTEGER) AS n_fields, if(len(f) >= 5, 'ok', 'short') AS status
FROM (SELECT *, string_split(raw_line, '`') AS f, if(len(f) >= 5, f, NULL) AS g FROM access_lines)
"""

LOADED_LINES = f"SELECT * EXCLUDE (line_id) FROM ({PARSED_LINES})"

COMMUNITY_ALERTS = f"WITH {_with_baseline(5, f'({PARSED_LINES})')} SELECT * FROM compared WHERE n_orgs >= 2"

COMMUNITY_OVERLAP = f"""
WITH earlier AS (WITH {_with_baseline(5, f"({PARSED_LINES})")} SELECT org_id, label AS was FROM communities),
later AS (WITH {_with_baseline(5, f"({PARSED_LINES})", "NOT in_baseline")} SELECT org_id, label FROM communities)
SELECT org_id, count(was) OVER (PARTITION BY was) AS baseline_size,
       count(label) OVER (PARTITION BY label) AS detection_size,
       count(was + label) OVER (PARTITION BY was, label) AS n_kept
FROM earlier FULL JOIN later USING (org_id)
"""

FILE_PERIODS = f"""
WITH {ACCESS_TABLES}
SELECT file_name, file_no, if(in_baseline, 'baseline', 'detection') AS period_name, count(*) AS n_rows,
       count(DISTINCT nullif(org_id, '')) AS n_orgs,
       count(DISTINCT nullif(org_id, '')) FILTER (file_no = first_no) AS n_new_orgs
FROM (SELECT *, min(file_no) OVER (PARTITION BY org_id) AS first_no FROM sign_ins)
GROUP BY file_name, file_no, in_baseline
"""

TYPED_GROWTH = f"""
WITH {ACCESS_TABLES}
SELECT link_kind, link_id, count(DISTINCT org_id) FILTER (in_baseline) AS baseline_degree,
       count(DISTINCT org_id) AS union_degree
FROM typed GROUP BY link_kind, link_id HAVING union_degree - baseline_degree >= 3
"""

ORG_RISKS = f"""
WITH {SCORING},
sessions AS (SELECT owner_id AS org_id, count(*) AS n, min(score) AS min_score FROM scores GROUP BY owner_id),
shared AS (
    SELECT org_id, count(*) AS n
    FROM (
        SELECT org_id FROM access_log WHERE org_id <> '' AND browser_id <> ''
        GROUP BY org_id, browser_id QUALIFY count(*) OVER (PARTITION BY browser_id) >= 2)
    GROUP BY org_id)
SELECT org_id, coalesce(sessions.n, 0) AS n_sessions, min_score, coalesce(shared.n, 0) AS n_shared_browsers
FROM sessions FULL JOIN shared USING (org_id)
"""

MULTIGRAPH_EDGES = f"WITH {ACCESS_TABLES} SELECT * FROM multigraph"

ORG_LABELS = f"""
WITH {ACCESS_TABLES}
SELECT org_id, label_name, label_kind, count(*) OVER (PARTITION BY label) AS community_size FROM communities
"""

_LABEL_HISTORY = " UNION ALL ".join(
    f"SELECT {n} AS round_no, * FROM labels_{n}" for n in range(6)
)

LABEL_CHANGES = f"""
WITH {ACCESS_TABLES},
history AS (
    SELECT *, lag(label) OVER w AS one_ago, lag(label, 2) OVER w AS two_ago
    FROM ({_LABEL_HISTORY}) WINDOW w AS (PARTITION BY id ORDER BY round_no))
SELECT round_no, kind, count(*) AS n_vertices, count(DISTINCT label) AS n_labels,
       count(*) FILTER (label <> one_ago) AS n_changed,
       count(*) FILTER (label <> one_ago AND label = two_ago) AS n_returned
FROM history JOIN vertices USING (id) WHERE round_no > 0 GROUP BY round_no, kind
"""

LARGEST_COMMUNITIES = f"""
WITH {ACCESS_TABLES}
SELECT label_name, label_kind, count(*) AS n_orgs,
       row_number() OVER (ORDER BY count(*) DESC, label_name, label_kind) AS size_rank
FROM communities GROUP BY label_name, label_kind QUALIFY size_rank <= 50
"""

LABELLED_SIGN_INS = f"""
WITH {ACCESS_TABLES}
SELECT DISTINCT org_id, user_id, ip, browser_id, chad, coalesce(communities.label_name, org_id) AS label_name,
       coalesce(communities.label_kind, 'Org') AS label_kind, label IS NOT NULL AS is_known
FROM sign_ins LEFT JOIN communities USING (org_id) WHERE NOT in_baseline AND org_id <> ''
"""

ORG_FANOUT = f"""
WITH {ACCESS_TABLES}
SELECT browser_id, count(*) AS n_orgs, string_agg(org_id, ';' ORDER BY org_id) AS org_list,
       row_number() OVER (ORDER BY count(*) DESC, browser_id) AS fanout_rank
FROM browsers SEMI JOIN base USING (org_id) GROUP BY browser_id
"""

COMMUNITY_FANOUT = f"""
WITH {ACCESS_TABLES}
SELECT browser_id, count(*) AS n_communities, string_agg(written, ';' ORDER BY written) AS label_list,
       row_number() OVER (ORDER BY count(*) DESC, browser_id) AS fanout_rank
FROM (
    SELECT DISTINCT browser_id, label_kind || ':' || label_name AS written
    FROM browsers JOIN communities USING (org_id))
GROUP BY browser_id
"""

ALERT_COUNTS_BY_DURATION = " UNION ALL ".join(f"""(
WITH {_with_baseline(duration)}
SELECT {duration} AS duration, count(*) FILTER (n_orgs > 1) AS old_alerts,
       count(*) FILTER (n_communities > 1) AS new_alerts, count(*) FILTER (n_orgs > n_communities) AS improved
FROM compared)""" for duration in (1, 3, 5, 7, 9))

COMPONENT_ALERTS = f"""
WITH RECURSIVE {ACCESS_TABLES},
{connected_components_cte("(SELECT src_name AS entity_a, dst_name AS entity_b FROM multigraph WHERE dst_kind = 'Org')")}
SELECT browser_id, count(*) AS n_orgs, count(DISTINCT coalesce(canonical_id, org_id)) AS n_groups
FROM browsers SEMI JOIN base USING (org_id) LEFT JOIN resolved ON entity_id = org_id
GROUP BY browser_id HAVING n_orgs >= 2
"""
