from statistics import fmean, stdev

import pytest

from tests.support import (
    assert_matches_sql,
    assert_approx_quantile,
    assert_rows,
    query_name,
    run_sql,
)
from trailsift.jobs.training import train_and_evaluate
from trailsift.operators.shards import ShardingConfig
from trailsift.plans import vectors, vectors_sql
from trailsift.sources.tables import table_path

EXACT_MATCH_CASES = [
    (vectors.validate_session_vectors, vectors_sql.VECTOR_STATUSES),
    (vectors.encode_vectors, vectors_sql.ENCODINGS),
    (vectors.reconstruct_vectors, vectors_sql.RECONSTRUCTIONS),
    (vectors.held_out_errors, vectors_sql.TEST_ERRORS),
    (vectors.compare_split_errors, vectors_sql.ERRORS_BY_SPLIT),
    (vectors.flag_outlier_vectors, vectors_sql.OUTLIERS),
    (vectors.planted_anomaly_detection, vectors_sql.DETECTION_CURVE),
]


@pytest.mark.parametrize(("query", "sql"), EXACT_MATCH_CASES, ids=query_name)
def test_query_matches_sql(finished, data_dir, query, sql):
    assert_matches_sql(finished[query, data_dir].result(), data_dir, sql)


def test_in_bag_sample_matches_test_split_size_and_is_representative(
    spark, larger_sample_dir
):
    errors = dict(run_sql(larger_sample_dir, vectors_sql.TRAINING_ERRORS))
    sample = vectors.in_bag_sample_errors(spark, larger_sample_dir).collect()
    assert (
        len(dict(sample))
        == len(sample)
        == len(run_sql(larger_sample_dir, vectors_sql.MEAN_BASELINE_ERRORS))
    )
    assert_rows(sample, [(row.vector_id, errors[row.vector_id]) for row in sample])
    standard_error = stdev(errors.values()) / len(sample) ** 0.5
    assert (
        abs(fmean(row.rmse for row in sample) - fmean(errors.values()))
        < 5 * standard_error
    )


def test_calibrated_cutoff_approximates_p99_training_error(spark, data_dir):
    flagged_df = vectors.calibrated_vector_outliers(spark, data_dir)
    assert_matches_sql(
        flagged_df.select("vector_id", "rmse"), data_dir, vectors_sql.TEST_ERRORS
    )
    rows = flagged_df.collect()
    (cutoff,) = {row.cutoff for row in rows}
    assert_approx_quantile(
        [rmse for _, rmse in run_sql(data_dir, vectors_sql.TRAINING_ERRORS)],
        cutoff,
        0.99,
        0.001,
    )
    assert all(row.is_outlier == (row.rmse > cutoff) for row in rows)


@pytest.mark.parametrize(
    "scale", ["sf0.01", "sf0.1"], ids=["over 2,000 vectors", "over 20,000 vectors"]
)
def test_trained_autoencoder_beats_mean_baseline_on_held_out_vectors(
    spark, samples, scale
):
    errors = vectors.train_and_evaluate_autoencoder(spark, str(samples / scale))
    assert_matches_sql(
        errors.drop("rmse"), str(samples / scale), vectors_sql.MEAN_BASELINE_ERRORS
    )
    rows = errors.collect()
    assert fmean(row.rmse for row in rows) < 0.9 * fmean(row.plain_rmse for row in rows)


def test_training_with_64_shards_beats_mean_baseline(spark, samples, tmp_path):
    path = table_path(str(samples / "sf0.1"), "session_vectors")
    output = f"{tmp_path}/out"
    # Duplicate the vectors under new IDs so that more than 60 shards each get a chunk of three mini-batches.
    df = spark.read.parquet(path)
    df.union(df.withColumn("vector_id", -1 - df.vector_id)).write.parquet(
        f"{tmp_path}/train"
    )
    errors = train_and_evaluate(
        spark, f"{tmp_path}/train", path, output, sharding=ShardingConfig(64, 3)
    ).collect()
    (run,) = spark.read.parquet(f"{output}/runs").collect()
    assert run.n_rounds == 1 and run.n_train > 61 * 3 * 256
    assert fmean(row.rmse for row in errors) < 0.9 * fmean(
        row.plain_rmse for row in errors
    )


def test_loss_decreases_and_each_epoch_uses_every_vector(spark, data_dir):
    n_train = len(run_sql(data_dir, vectors_sql.TRAINING_ERRORS))
    rows = sorted(vectors.autoencoder_loss_history(spark, data_dir).collect())
    assert [row[:3] for row in rows] == [
        (epoch, "0.01-20-256", n_train) for epoch in range(1, 21)
    ]
    assert 0 <= rows[-1].loss < rows[0].loss


def test_hyperparameter_sweep_reduces_loss_in_all_three_runs(spark, sample_dir):
    counts = tuple(
        len(run_sql(sample_dir, sql))
        for sql in (vectors_sql.TRAINING_ERRORS, vectors_sql.TEST_ERRORS)
    )
    rows = vectors.autoencoder_settings_sweep(spark, sample_dir).collect()
    assert sorted(row.run_tag for row in rows) == [
        "0.001-20-256",
        "0.01-10-128",
        "0.01-20-256",
    ]
    for row in rows:
        assert (row.n_train, row.n_test) == counts
        assert row.last_loss < row.first_loss
        assert row.in_bag_rmse == pytest.approx(row.test_rmse, rel=0.25)


def test_refinement_starts_from_stored_network_loss(spark, data_dir):
    (train_stats,) = (
        row
        for row in run_sql(data_dir, vectors_sql.ERRORS_BY_SPLIT)
        if row[0] == "train"
    )
    rows = vectors.refine_stored_autoencoder(spark, data_dir).collect()
    assert [row[:2] for row in rows] == [(step, train_stats[1]) for step in range(11)]
    assert rows[0].loss == pytest.approx(train_stats[-1], rel=1e-12)
