"""DuckDB SQL reference queries that define the expected results of ``plans.pages``."""

_TRANSITIONS = """
views AS (
    SELECT *, if(min(event_time) OVER (PARTITION BY session_key) < TIMESTAMP '2025-03-08', 'train', 'test') AS split
    FROM (
        SELECT DISTINCT * FROM page_events
        WHERE session_key IS NOT NULL AND page IS NOT NULL AND event_time IS NOT NULL)),
transitions AS (
    SELECT event_id, lead(event_id) OVER w AS next_event_id, session_key, event_time, page AS from_page,
           lead(page) OVER w AS to_page, split,
           (epoch_us(lead(event_time) OVER w) - epoch_us(event_time)) / 1e6 AS lapse_seconds
    FROM views WINDOW w AS (PARTITION BY session_key ORDER BY event_time, event_id) QUALIFY next_event_id IS NOT NULL),
profiles AS (
    SELECT session_key, split, from_page, to_page, count(*) AS n_transitions, avg(lapse_seconds) AS mean_lapse
    FROM transitions GROUP BY ALL),
vocabulary AS (
    SELECT from_page, to_page, row_number() OVER (ORDER BY from_page, to_page) - 1 AS cell,
           max(mean_lapse) AS max_lapse, max(n_transitions) AS max_count,
           sum(n_transitions) / sum(sum(n_transitions)) OVER (PARTITION BY from_page) AS cp
    FROM profiles WHERE split = 'train' GROUP BY from_page, to_page)"""

PAGE_TRANSITIONS = f"WITH {_TRANSITIONS} SELECT * EXCLUDE (split) FROM transitions"

DAILY_SEQUENCES = f"""
WITH {_TRANSITIONS}
SELECT session_key, CAST(event_time AS DATE) AS batch_day, list(page ORDER BY event_time, event_id) AS token,
       count(*) AS n_tokens
FROM views GROUP BY ALL
"""

LAPSE_CELLS = f"""
WITH {_TRANSITIONS}
SELECT session_key, cell, split, from_page, to_page,
       if(max_lapse = 0, 0, least(mean_lapse / max_lapse, 1)) AS cell_value
FROM profiles JOIN vocabulary USING (from_page, to_page)
"""

COUNT_CELLS = f"""
WITH {_TRANSITIONS}
SELECT session_key, cell, split, n_transitions, least(n_transitions / max_count, 1) AS cell_value
FROM profiles JOIN vocabulary USING (from_page, to_page)
"""

LEAST_LIKELY_SESSIONS = f"""
WITH {_TRANSITIONS}
SELECT *, row_number() OVER (ORDER BY round(score, 9), session_key) AS score_rank
FROM (
    SELECT session_key, exp(avg(ln(coalesce(cp, 1e-6)))) AS score, count(*) AS n_pairs
    FROM transitions LEFT JOIN vocabulary USING (from_page, to_page) WHERE split = 'test' GROUP BY session_key)
QUALIFY score_rank <= 20
"""

# RMSE between each test session's vector and the mean training vector.
MEAN_BASELINE_SESSION_ERRORS = f"""
WITH {_TRANSITIONS}, cells AS ({LAPSE_CELLS}),
means AS (
    SELECT cell, sum(cell_value) / (SELECT count(DISTINCT session_key) FROM profiles WHERE split = 'train') AS mean
    FROM cells WHERE split = 'train' GROUP BY cell),
filled AS (
    SELECT session_key, sum((cell_value - mean) ** 2 - mean ** 2) AS excess
    FROM cells JOIN means USING (cell) GROUP BY session_key)
SELECT session_key, count(*) AS n_transitions,
       sqrt((coalesce(excess, 0) + (SELECT sum(mean ** 2) FROM means)) / (SELECT count(*) FROM means)) AS plain_rmse
FROM transitions LEFT JOIN filled USING (session_key) WHERE split = 'test' GROUP BY session_key, excess
"""
