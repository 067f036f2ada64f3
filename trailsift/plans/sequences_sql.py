"""DuckDB reference SQL for the queries in ``plans.sequences``."""


def _bigrams_sql(table: str) -> str:
    return f"""
    SELECT * FROM (
        SELECT session_key, split_part(session_key, '-', 1) AS owner_id, batch_day,
               CAST(i - 1 AS INTEGER) AS pos, token[i] AS unigram, token[i + 1] AS next_token
        FROM (SELECT *, unnest(range(1, len(token))) AS i FROM {table})
    ) WHERE unigram IS NOT NULL AND next_token IS NOT NULL"""


def _scoring_ctes(train_table: str, test_table: str) -> str:
    return f"""
training_pairs AS ({_bigrams_sql(train_table)}),
testing_pairs AS ({_bigrams_sql(test_table)}),
model AS (
    SELECT unigram, next_token, count(*) AS n_pairs, count(*) / sum(count(*)) OVER (PARTITION BY unigram) AS cp,
           min(batch_day) AS first_day, max(batch_day) AS last_day
    FROM training_pairs GROUP BY unigram, next_token),
scored AS (
    SELECT testing_pairs.*, coalesce(cp, 1e-6) AS cp, model.cp IS NOT NULL AS is_seen
    FROM testing_pairs LEFT JOIN model USING (unigram, next_token)),
scores AS (
    SELECT session_key, owner_id, count(*) AS n_pairs, count(*) FILTER (NOT is_seen) AS n_unseen,
           exp(avg(ln(cp))) AS score
    FROM scored GROUP BY session_key, owner_id)"""


_COLLAPSED = "list_filter(token, lambda t, i: i = 1 OR t IS DISTINCT FROM token[i - 1])"
_COLLAPSED_TRAINING = f"(SELECT * REPLACE ({_COLLAPSED} AS token) FROM training_seqs)"
_COLLAPSED_TESTING = f"(SELECT * REPLACE ({_COLLAPSED} AS token) FROM testing_seqs)"
_TOKENS = "SELECT DISTINCT t FROM (SELECT unnest(token) AS t FROM training_seqs) WHERE t IS NOT NULL"

SCORING = _scoring_ctes("training_seqs", "testing_seqs")

TRANSITION_MODEL = f"""
WITH {SCORING}
SELECT unigram, next_token, unigram || ' ' || next_token AS bigram, cp FROM model
"""

SESSION_SCORES = f"WITH {SCORING} SELECT session_key, n_pairs, score FROM scores"

RANKED_SCORES = f"""
WITH {SCORING}
SELECT session_key, score, row_number() OVER (ORDER BY round(score, 9), session_key) AS score_rank FROM scores
"""

PAIR_PROBABILITIES = f"WITH {SCORING} SELECT session_key, pos, unigram, next_token, cp, is_seen FROM scored"

COMPRESSED_SEQUENCES = f"""
SELECT session_key, batch_day, kept AS token, CAST(coalesce(len(token) - len(kept), 0) AS INTEGER) AS n_removed
FROM (SELECT *, {_COLLAPSED} AS kept FROM training_seqs)
"""

PERPLEXITIES = f"WITH {SCORING} SELECT session_key, n_pairs, n_unseen, 1 / score AS perplexity FROM scores"

SCORE_EVIDENCE = f"""
WITH {SCORING},
numbered AS MATERIALIZED (SELECT row_number() OVER () AS row_id, * FROM testing_seqs),
trails AS (
    SELECT row_id, list(token[i] || ' ' || token[i + 1] ORDER BY i) AS bigrams,
           list(coalesce(cp, 1e-6) ORDER BY i) AS cps
    FROM (SELECT *, unnest(range(1, len(token))) AS i FROM numbered)
    LEFT JOIN model ON unigram = token[i] AND next_token = token[i + 1]
    WHERE token[i] IS NOT NULL AND token[i + 1] IS NOT NULL GROUP BY row_id)
SELECT session_key, score, token, coalesce(bigrams, []) AS bigrams, coalesce(cps, []) AS cps
FROM numbered JOIN scores USING (session_key) LEFT JOIN trails USING (row_id)
"""

OWNER_EVIDENCE = f"""
WITH {SCORING}
SELECT owner_id, session_key, unigram, next_token, count(*) AS n_pairs, cp, score
FROM scored JOIN scores USING (session_key, owner_id) GROUP BY ALL
"""

COMPRESSED_SCORES = f"""
SELECT session_key, plain.score, compressed.score AS compressed_score
FROM (WITH {SCORING} FROM scores) plain
LEFT JOIN (WITH {_scoring_ctes(_COLLAPSED_TRAINING, _COLLAPSED_TESTING)} FROM scores) compressed USING (session_key)
"""

ADD_ONE_SCORES = f"""
WITH {SCORING},
contexts AS (SELECT unigram, count(*) AS n_context FROM training_pairs GROUP BY unigram)
SELECT session_key, count(*) AS n_pairs,
       exp(avg(ln((coalesce(model.n_pairs, 0) + 1)
                  / (coalesce(n_context, 0) + (SELECT count(*) + 1 FROM ({_TOKENS})))))) AS score
FROM testing_pairs LEFT JOIN model USING (unigram, next_token) LEFT JOIN contexts USING (unigram)
GROUP BY session_key
"""

OWNER_SCORES = f"""
WITH {SCORING},
owner_models AS (
    SELECT owner_id, unigram, next_token, count(*) / sum(count(*)) OVER (PARTITION BY owner_id, unigram) AS cp
    FROM training_pairs GROUP BY owner_id, unigram, next_token),
history AS (SELECT owner_id, count(*) AS n FROM training_pairs GROUP BY owner_id),
own AS (
    SELECT session_key, exp(avg(ln(coalesce(cp, 1e-6)))) AS own_score
    FROM testing_pairs LEFT JOIN owner_models USING (owner_id, unigram, next_token) GROUP BY session_key)
SELECT session_key, owner_id, score, coalesce(n, 0) AS owner_pairs, if(n > 0, own_score, NULL) AS owner_score
FROM scores JOIN own USING (session_key) LEFT JOIN history USING (owner_id)
"""

UNSEEN_PAIRS = f"""
WITH {SCORING}, tokens AS ({_TOKENS})
SELECT *, unigram IN (FROM tokens) AND next_token IN (FROM tokens) AS tokens_known
FROM (
    SELECT unigram, next_token, count(*) AS n_pairs, count(DISTINCT session_key) AS n_sessions,
           min(batch_day) AS first_day
    FROM scored WHERE NOT is_seen GROUP BY unigram, next_token)
"""

DATED_MODEL = f"WITH {SCORING} SELECT unigram, next_token, n_pairs, cp, first_day, last_day FROM model"

BACKTEST = f"""
WITH {SCORING},
past AS (
    SELECT days.batch_day, unigram, next_token,
           count(*) / sum(count(*)) OVER (PARTITION BY days.batch_day, unigram) AS cp
    FROM (SELECT DISTINCT batch_day FROM training_pairs) days
    JOIN training_pairs earlier ON earlier.batch_day < days.batch_day
    GROUP BY days.batch_day, unigram, next_token),
tested AS (
    SELECT batch_day, count(*) AS n_pairs, count(*) - count(cp) AS n_unseen,
           exp(-avg(ln(coalesce(cp, 1e-6)))) AS perplexity
    FROM training_pairs LEFT JOIN past USING (batch_day, unigram, next_token) GROUP BY batch_day)
SELECT batch_day, (SELECT count(*) FROM training_pairs p WHERE p.batch_day < tested.batch_day) AS history_pairs,
       n_pairs, n_unseen, perplexity
FROM tested
"""
