"""Tests for the physical plan properties that jobs need to scale to large inputs."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.support import executed_plan, sum_plan_metric
from trailsift.operators import growth, links, periods, sequences, sessions
from trailsift.plans.sequences import train_transition_model
from trailsift.scaling import materialize, skew
from trailsift.sources.link_logs import parse_link_lines
from trailsift.sources.tables import load_table


@pytest.fixture(autouse=True)
def unabridged_plans(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    yield
    spark.conf.unset("spark.sql.maxMetadataStringLength")


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"\bExchange ", plan))


def test_degree_growth_pushes_down_filters_prunes_columns_and_avoids_joins(
    spark, sample_dir
):
    period_dfs = periods.split_at_day(
        load_table(spark, sample_dir, "link_log"), date(2025, 3, 10)
    )
    plan = executed_plan(growth.degree_growth(*map(links.entity_links, period_dfs)))
    assert "LessThan(log_day,2025-03-10)" in plan
    assert (
        plan.count("ReadSchema: struct<link_id:string,entity_id:string,log_day:date>")
        == 2
    )
    assert "Join" not in plan
    assert count_shuffles(plan) == 2


def test_baseline_file_filter_is_pushed_down(spark, sample_dir):
    baseline_df, _ = periods.split_periods(load_table(spark, sample_dir, "access_log"))
    assert "Or(EqualTo(file_name,baseline.df),In(file_name" in executed_plan(
        baseline_df
    )


def test_scoring_shuffles_only_partial_session_sums(spark, sample_dir):
    test_df = load_table(spark, sample_dir, "testing_seqs")
    model = train_transition_model(spark, sample_dir)
    plan = executed_plan(sequences.score_sequences(test_df, model))
    assert count_shuffles(plan) == 1
    assert "partial_sum" in plan
    assert "Python" not in plan


def create_owner_sessions_df(spark):
    """Create 400 sessions across 100 owners, with 20 distinct bigrams per session."""
    token_expr = "transform(sequence(0, 20), n -> string(id % 7 + n)) token"
    return materialize(
        spark.range(400).selectExpr("concat(id % 100, '-', id) session_key", token_expr)
    )


def test_fitting_unskewed_owners_shuffles_sessions_once(spark, as_if_huge):
    owner_models = sequences.fit_owner_transitions(create_owner_sessions_df(spark))
    assert sum_plan_metric(owner_models, "Exchange", "shuffleRecordsWritten") == 400


def test_scoring_unskewed_owners_has_bounded_shuffle_volume(
    spark, as_if_huge, monkeypatch, many_partitions
):
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 1000)
    sessions_df = create_owner_sessions_df(spark)
    model = materialize(sequences.fit_transitions(sessions_df))
    owner_models = materialize(sequences.fit_owner_transitions(sessions_df))
    scores_df = sequences.score_against_owners(sessions_df, model, owner_models)
    n_bigram_and_model_rows = 2 * 8000 + model.count() + owner_models.count()
    assert (
        sum_plan_metric(scores_df, "Exchange", "shuffleRecordsWritten")
        <= n_bigram_and_model_rows + 3 * 400
    )


def test_only_oversized_owners_are_flagged(spark):
    sizes_df = spark.range(1500).select(
        F.greatest("id", F.lit(500)).alias("owner"), F.lit(5).alias("size")
    )
    assert sizes_df.filter(
        skew.oversized_key_test(sizes_df, "owner", "size")
    ).distinct().collect() == [(500, 5)]


def test_unskewed_sessions_are_deduplicated_and_ordered_in_one_shuffle(
    spark, sample_dir
):
    plan = executed_plan(
        sessions.session_transitions(load_table(spark, sample_dir, "page_events"))
    )
    assert count_shuffles(plan) == 1
    assert "agent" not in plan


def test_filters_do_not_duplicate_split_expression(spark, sample_dir):
    parsed_df = parse_link_lines(load_table(spark, sample_dir, "link_lines"))
    assert (
        executed_plan(links.entity_links(parsed_df.filter("status = 'ok'"))).count(
            "split("
        )
        == 1
    )
