import pytest

from tests.support import (
    assert_matches_sql,
    assert_approx_quantile,
    query_name,
    run_sql,
)
from trailsift.plans import sequences, sequences_sql

EXACT_MATCH_CASES = [
    (sequences.train_transition_model, sequences_sql.TRANSITION_MODEL),
    (sequences.score_and_rank_sessions, sequences_sql.RANKED_SCORES),
    (sequences.session_bigram_probabilities, sequences_sql.PAIR_PROBABILITIES),
    (sequences.compress_repeated_tokens, sequences_sql.COMPRESSED_SEQUENCES),
    (sequences.session_perplexity, sequences_sql.PERPLEXITIES),
    (sequences.session_score_evidence, sequences_sql.SCORE_EVIDENCE),
    (sequences.owner_bigram_evidence, sequences_sql.OWNER_EVIDENCE),
    (sequences.compressed_session_scores, sequences_sql.COMPRESSED_SCORES),
    (sequences.add_one_smoothed_scores, sequences_sql.ADD_ONE_SCORES),
    (sequences.owner_model_scores, sequences_sql.OWNER_SCORES),
    (sequences.unseen_transitions, sequences_sql.UNSEEN_PAIRS),
    (sequences.transition_model_daily_merge, sequences_sql.DATED_MODEL),
    (sequences.transition_model_backtest, sequences_sql.BACKTEST),
]


@pytest.mark.parametrize(("query", "sql"), EXACT_MATCH_CASES, ids=query_name)
def test_query_matches_sql(finished, data_dir, query, sql):
    assert_matches_sql(finished[query, data_dir].result(), data_dir, sql)


def test_score_cutoffs_approximate_target_quantiles(spark, larger_sample_dir):
    scores = [
        score
        for _, _, score in run_sql(larger_sample_dir, sequences_sql.SESSION_SCORES)
    ]
    rows = sequences.approx_score_cutoffs(spark, larger_sample_dir).collect()
    assert [(row.per_mille, row.n_sessions) for row in rows] == [
        (n, len(scores)) for n in (1, 10, 50, 500)
    ]
    for row in rows:
        assert_approx_quantile(scores, row.cutoff, row.per_mille / 1000, slack=0.0005)
