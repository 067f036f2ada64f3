"""DuckDB reference SQL for the final tables of the queries in ``plans.streams``."""

from trailsift.plans.access_sql import ACCESS_TABLES, PARSED_LINES
from trailsift.plans.links_sql import (
    STAR_EDGES,
    GROWN_LINKS,
    LINK_TABLES,
    connected_components_cte,
)
from trailsift.plans.pages_sql import PAGE_TRANSITIONS
from trailsift.plans.vectors_sql import RECONSTRUCTION

DISTINCT_SIGN_INS = f"""
SELECT min(line_id) AS first_line_id, file_name, org_id, user_id, ip, browser_id, chad, count(*) AS n_lines
FROM ({PARSED_LINES}) WHERE status = 'ok' GROUP BY ALL
"""

TRANSITION_LAPSES = f"SELECT * EXCLUDE (event_time) FROM ({PAGE_TRANSITIONS})"

GROWTH_ALERTS = f"WITH {LINK_TABLES} {GROWN_LINKS}"

SHARED_HOURS = f"""
WITH {LINK_TABLES}
SELECT date_trunc('hour', logged_at) AS hour_start, link_id, count(DISTINCT entity_id) AS n_entities, count(*) AS n_rows
FROM used WHERE logged_at IS NOT NULL GROUP BY ALL HAVING n_entities >= 2
"""

COMPLETE_ENTITY_MAP = f"""
WITH RECURSIVE {LINK_TABLES}, {connected_components_cte(f"({STAR_EDGES})")}
SELECT entity_id, canonical_id FROM resolved
"""

CROSS_COMMUNITY_BROWSERS = (
    f"WITH {ACCESS_TABLES} SELECT * FROM compared WHERE n_communities >= 2"
)

VECTOR_VERDICTS = f"""
WITH {RECONSTRUCTION}
SELECT vector_id, rmse,
       CASE WHEN rmse IS NULL THEN 'unusable' WHEN rmse > 0.2 THEN 'outlier' ELSE 'normal' END AS verdict
FROM session_vectors LEFT JOIN errors USING (vector_id)
"""
