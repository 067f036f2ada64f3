import math
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import SimulatedCrash, assert_rows, create_df, crash_on_nth_call
from trailsift.functions.vectors import to_dense_vector, sparse_vector
from trailsift.jobs import pages
from trailsift.jobs import training as jobs
from trailsift.operators import reconstruction, sessions, shards, training, vectorize
from trailsift.operators.network import Network, count_parameters
from trailsift.operators.shards import ShardingConfig
from trailsift.operators.training import TrainingConfig
from trailsift.sources.sinks import ChangedInputError
from trailsift.sources.tables import SESSION_VECTORS_SCHEMA, SchemaError, table_path
from trailsift.sources.vectors import load_network, network_table, read_vectors

VECTOR_SCHEMA = "vector_id bigint, features array<float>"
WIDTH = 12
FAST_SETTINGS = TrainingConfig(0.01, 3, 16)
TEST_START = date(2025, 3, 8)


def generate_clustered_vectors(n_vectors: int, seed: int = 0) -> np.ndarray:
    """Generate vectors that are each non-zero in one of three disjoint sets of dimensions."""
    rng = np.random.default_rng(seed)
    mask = np.arange(WIDTH) % 3 == rng.integers(3, size=(n_vectors, 1))
    return (mask * rng.uniform(0.7, 0.9, (n_vectors, WIDTH))).astype(np.float32)


def tiny_network() -> Network:
    return Network.random(WIDTH, hidden=(3, 2), seed=5)


def fit(
    vectors, settings, sharding=shards.DEFAULT_SHARDING, **network_kwargs
) -> training.TrainingState:
    with shards.sharded(
        vectors, WIDTH, settings.batch_size, sharding
    ) as sharded_vectors:
        return training.fit_shards(sharded_vectors, settings, **network_kwargs)


def reference_loss(widths, parameters, inputs) -> float:
    outputs = inputs
    for weights, biases in Network(widths, parameters).layers():
        outputs = 1 / (1 + np.exp(-(outputs @ weights + biases)))
    return ((outputs - inputs) ** 2).mean()


def numeric_gradient(widths, parameters, inputs) -> np.ndarray:
    """Compute the gradient by complex-step differentiation, which is accurate to machine precision."""
    steps = 1e-30j * np.eye(len(parameters))
    return np.array(
        [
            reference_loss(widths, parameters + step, inputs).imag / 1e-30
            for step in steps
        ]
    )


@pytest.fixture
def vector_files(spark, tmp_path):
    rows = [
        (n, "test" if n % 5 == 0 else "train", vector)
        for n, vector in enumerate(generate_clustered_vectors(100))
    ]
    rows += [(-1, "train", None), (-2, "test", [math.nan] * WIDTH)]
    create_df(spark, SESSION_VECTORS_SCHEMA, *rows).write.parquet(f"{tmp_path}/in")
    return f"{tmp_path}/in"


def test_zero_weight_network_outputs_one_half(spark):
    widths = (4, 3, 2, 3, 4)
    zero_network = Network(widths, np.zeros(count_parameters(widths)))
    vectors = create_df(
        spark,
        VECTOR_SCHEMA,
        (1, [0, 1, 0, 1]),
        (2, [0.5] * 4),
        (3, [0.5, 1, 0.5, 0.5]),
        (4, [0.5]),
    )
    valid_vectors = reconstruction.filter_valid_vectors(vectors, 4)
    assert_rows(
        reconstruction.reconstruction_error(valid_vectors, zero_network),
        [(1, 0.5), (2, 0.0), (3, 0.25)],
    )
    assert_rows(
        reconstruction.flag_outliers(valid_vectors, zero_network, 0.25),
        [(1, [0, 1, 0, 1], 0.5, 0)],
    )


def test_rejects_network_too_large_to_broadcast():
    with pytest.raises(ValueError, match="allowed"):
        Network.random(1_000_000)


def test_sparse_and_dense_vectors_have_same_reconstruction_error(spark):
    cells = [[], [(0, 0.5)], [(11, 1.0), (3, 0.25), (4, 0.75)]]
    schema = "vector_id bigint, cells array<struct<cell: bigint, cell_value: double>>"
    df = create_df(spark, schema, *enumerate(cells * 400))
    sparse = df.coalesce(1).select(
        "vector_id", sparse_vector(WIDTH, F.col("cells")).alias("features")
    )
    dense = sparse.withColumn("features", to_dense_vector(F.col("features")))
    assert_rows(
        dense.limit(3),
        enumerate([dict(row).get(cell, 0.0) for cell in range(WIDTH)] for row in cells),
    )
    dense_errors = reconstruction.reconstruction_error(dense, tiny_network()).collect()
    assert_rows(
        reconstruction.reconstruction_error(sparse, tiny_network()), dense_errors
    )


def test_fine_tuning_across_partitions_matches_numeric_gradient(spark, monkeypatch):
    monkeypatch.setattr(training, "CHUNK_ROWS", 2)
    inputs = generate_clustered_vectors(50)
    network = tiny_network()
    parameters = network.parameters
    mean_square = 0
    losses = []
    for _ in range(4):
        losses.append(reference_loss(network.widths, parameters, inputs))
        gradient = numeric_gradient(network.widths, parameters, inputs)
        mean_square = 0.9 * mean_square + 0.1 * gradient**2
        expected_parameters = parameters
        parameters = parameters - 0.01 * gradient / np.sqrt(mean_square + 1e-10)

    state, n_vectors = training.fine_tune(
        create_df(spark, VECTOR_SCHEMA, *enumerate(inputs)).repartition(20),
        network,
        3,
        0.01,
    )
    assert n_vectors == 50
    assert state.losses == pytest.approx(losses, rel=1e-12)
    assert state.network.parameters == pytest.approx(expected_parameters, rel=1e-9)


@pytest.mark.parametrize("largest", [0, 1, 50, 1e20, 3e38])
def test_mini_batch_gradient_is_accurate_at_any_input_magnitude(largest):
    inputs = generate_clustered_vectors(16)
    network = tiny_network()
    inputs[3] *= largest
    exact_loss, exact_gradient = network.loss_and_gradient(inputs.astype(np.float64))
    loss, gradient = network.loss_and_gradient(inputs.astype(training.BATCH_PRECISION))
    assert loss == pytest.approx(exact_loss, rel=1e-6)
    assert gradient == pytest.approx(
        exact_gradient, abs=1e-5 * np.abs(exact_gradient).max()
    )
    if largest <= 50:
        assert exact_gradient == pytest.approx(
            numeric_gradient(network.widths, network.parameters, inputs), rel=1e-9
        )


def test_training_is_independent_of_row_order_and_detects_injected_anomalies(spark):
    rows = list(enumerate(generate_clustered_vectors(600)))
    settings = TrainingConfig(0.01, 6, 16)
    state, reordered_state = (
        fit(vectors, settings, ShardingConfig(2, 7), hidden=(16, 8))
        for vectors in (
            create_df(spark, VECTOR_SCHEMA, *rows),
            create_df(spark, VECTOR_SCHEMA, *rows[::-1]).repartition(5),
        )
    )
    assert np.array_equal(state.network.parameters, reordered_state.network.parameters)
    assert_rows(
        training.loss_history(spark, state), enumerate(reordered_state.losses, 1)
    )

    anomalies = np.random.default_rng(1).uniform(size=(10, WIDTH)).astype(np.float32)
    held_out = create_df(
        spark,
        VECTOR_SCHEMA,
        *enumerate([*anomalies, *generate_clustered_vectors(50, seed=2)]),
    )
    top_errors = (
        reconstruction.reconstruction_error(held_out, state.network)
        .orderBy(F.desc("rmse"))
        .limit(10)
    )
    assert_rows(top_errors.select("vector_id"), zip(range(10)))


def test_training_stays_finite_near_float32_limits(spark):
    vectors = create_df(
        spark,
        VECTOR_SCHEMA,
        *enumerate(generate_clustered_vectors(40)),
        (-1, [3e38, -3e38] * (WIDTH // 2)),
    )
    state = fit(vectors, FAST_SETTINGS)
    assert np.isfinite(state.losses).all()
    assert np.isfinite(state.network.parameters).all()


def test_training_raises_on_float32_overflow(spark):
    with pytest.raises(OverflowError, match="range of a float"):
        fit(
            create_df(
                spark, "vector_id bigint, features array<double>", (1, [1e200] * WIDTH)
            ),
            FAST_SETTINGS,
        )


def test_epoch_uses_each_vector_once_and_respects_batch_size(spark, monkeypatch):
    batches = []
    loss_and_gradient = Network.loss_and_gradient

    def compute_mean_locally(tasks, _n_values, func, shared):
        _, weights, totals = zip(*func(tasks.toArrow().to_batches(), shared))
        return sum(weights), sum(totals) / sum(weights)

    initial_state = training.TrainingState.starting_from(tiny_network())
    inputs = generate_clustered_vectors(1000)
    with shards.sharded(
        create_df(spark, VECTOR_SCHEMA, *enumerate(inputs)),
        WIDTH,
        16,
        ShardingConfig(10, 3),
    ) as sharded_vectors:
        distributed = training.train_epoch(
            sharded_vectors, initial_state, FAST_SETTINGS
        )
        monkeypatch.setattr(shards, "mean_of_results", compute_mean_locally)
        monkeypatch.setattr(
            Network,
            "loss_and_gradient",
            lambda *args: batches.append(args[1]) or loss_and_gradient(*args),
        )
        local = training.train_epoch(sharded_vectors, initial_state, FAST_SETTINGS)
    assert (len(sharded_vectors.rounds), sharded_vectors.n_busy) == (3, 7)
    assert local.network.parameters == pytest.approx(distributed.network.parameters)
    assert sorted(np.concatenate(batches).tolist()) == sorted(inputs.tolist())
    assert (
        max(map(len, batches)) == 16 and sum(len(batch) < 16 for batch in batches) <= 21
    )


def test_momentum_between_rounds_lowers_loss(spark, monkeypatch):
    vectors = create_df(
        spark, VECTOR_SCHEMA, *enumerate(generate_clustered_vectors(2000))
    )
    settings = TrainingConfig(0.001, 5, 16)
    with_momentum = fit(vectors, settings, ShardingConfig(4, 16), hidden=(16, 8))
    monkeypatch.setattr(training, "MOMENTUM", 0)
    assert (
        with_momentum.losses[-1]
        < 0.95
        * fit(vectors, settings, ShardingConfig(4, 16), hidden=(16, 8)).losses[-1]
    )


def test_sampling_is_exact_deterministic_and_capped_at_row_count(spark):
    vectors = spark.range(200).toDF("vector_id")
    sampled = reconstruction.sample_vectors(vectors, 50).collect()
    assert len(sampled) == 50
    assert_rows(reconstruction.sample_vectors(vectors.repartition(3), 50), sampled)
    assert [
        reconstruction.sample_vectors(vectors, n).count() for n in (0, 200, 500)
    ] == [0, 200, 200]


def test_sampling_takes_lowest_hashes_from_partial_bucket(spark, monkeypatch):
    monkeypatch.setattr(reconstruction, "BUCKET_BITS", 2)
    vectors = spark.range(200).toDF("vector_id")
    sorted_by_hash = vectors.orderBy(
        F.xxhash64(F.lit(0), F.lit("draw"), "vector_id")
    ).collect()
    for n in (1, 77, 199):
        assert_rows(reconstruction.sample_vectors(vectors, n), sorted_by_hash[:n])


def test_saved_network_round_trips_and_is_validated_on_load(spark, tmp_path):
    network = tiny_network()
    network_df = network_table(spark, network)
    network_df.write.parquet(f"{tmp_path}/whole")
    loaded = load_network(spark, f"{tmp_path}/whole", WIDTH)
    assert loaded.widths == network.widths
    assert np.array_equal(loaded.parameters, network.parameters)

    with pytest.raises(SchemaError, match="encoder_1"):
        load_network(spark, f"{tmp_path}/whole", WIDTH + 1)
    network_df.filter("layer_name != 'decoder_1'").write.parquet(f"{tmp_path}/partial")
    with pytest.raises(SchemaError, match="as many encoder as decoder"):
        load_network(spark, f"{tmp_path}/partial", WIDTH)
    with pytest.raises(SchemaError, match="features"):
        read_vectors(spark, f"{tmp_path}/whole")


def test_run_writes_losses_errors_and_summary_by_run_tag(spark, vector_files, tmp_path):
    output = f"{tmp_path}/out"
    errors = jobs.train_and_evaluate(
        spark,
        vector_files,
        vector_files,
        output,
        TrainingConfig.parse("0.01,3,16"),
        WIDTH,
    )
    row_counts = {"losses": 3, "test_errors": 20, "in_bag_errors": 20, "networks": 4}
    assert {
        table: spark.read.parquet(f"{output}/{table}/run_tag=0.01-3-16").count()
        for table in row_counts
    } == row_counts
    quarantine = spark.read.parquet(f"{output}/quarantine")
    assert_rows(
        quarantine.select("vector_id", "status"), [(-1, "missing"), (-2, "bad_cell")]
    )
    summary = spark.read.parquet(f"{output}/runs").select(
        "width", "n_shards", "n_train", "n_test", "test_rmse"
    )
    assert_rows(
        summary,
        [
            (
                WIDTH,
                shards.DEFAULT_SHARDING.n_shards,
                80,
                20,
                errors.agg(F.avg("rmse")).first()[0],
            )
        ],
    )
    with pytest.raises(ValueError, match="no usable training vector"):
        jobs.train_and_evaluate(
            spark,
            vector_files,
            vector_files,
            f"{tmp_path}/other",
            FAST_SETTINGS,
            WIDTH + 1,
        )


def test_interrupted_training_resumes_from_last_epoch_with_same_result(
    spark, vector_files, tmp_path, monkeypatch
):
    def train(output, sharding=ShardingConfig(2, 2)):
        return jobs.train_resumably(
            spark,
            vector_files,
            f"{tmp_path}/{output}",
            FAST_SETTINGS,
            WIDTH,
            sharding=sharding,
        )

    monkeypatch.setattr(training, "WARM_UP_STEPS", 4)
    uninterrupted = train("unbroken").collect()
    crash_on_nth_call(monkeypatch, training, "train_round", 6)
    with pytest.raises(SimulatedCrash):
        train("stopped")
    crash_on_nth_call(monkeypatch, training, "train_epoch", 2)
    assert train("stopped").collect() == uninterrupted
    assert load_network(
        spark, f"{tmp_path}/stopped/networks/run_tag={FAST_SETTINGS.tag}", WIDTH
    ).widths[1:4] == (256, 128, 256)
    with pytest.raises(ChangedInputError, match="n_shards was 2 and is 3"):
        train("stopped", ShardingConfig.parse("3,2"))


def test_sweep_skips_completed_runs_and_repeats_only_requested_runs(
    spark, vector_files, tmp_path
):
    output = tmp_path / "out"
    low_lr_settings = TrainingConfig(0.001, 2, 16)

    def sweep(*runs, repeat=False):
        return jobs.sweep_settings(
            spark, vector_files, vector_files, str(output), runs, repeat, WIDTH
        ).collect()

    def list_run_files(settings):
        return set(output.glob(f"*/run_tag={settings.tag}/part-*"))

    first_result = sweep(FAST_SETTINGS)
    first_files = list_run_files(FAST_SETTINGS)
    assert len(sweep(FAST_SETTINGS, low_lr_settings)) == 2
    assert list_run_files(FAST_SETTINGS) == first_files
    low_lr_files = list_run_files(low_lr_settings)
    assert_rows(sweep(FAST_SETTINGS, repeat=True), first_result)
    assert list_run_files(FAST_SETTINGS).isdisjoint(first_files)
    assert list_run_files(low_lr_settings) == low_lr_files
    create_df(spark, SESSION_VECTORS_SCHEMA, (500, "train", [0.5] * WIDTH)).write.mode(
        "append"
    ).parquet(vector_files)
    with pytest.raises(ChangedInputError, match="train was"):
        sweep(FAST_SETTINGS)


def test_builds_vocabulary_sized_vector_for_each_session_with_transitions(
    spark, awkward_dir, tmp_path
):
    events = spark.read.parquet(table_path(awkward_dir, "page_events"))
    transitions = pages.extract_transitions(
        spark, table_path(awkward_dir, "page_events"), f"{tmp_path}/first"
    )
    valid_events = events.dropna(subset=["session_key", "page", "event_time"])
    assert (
        spark.read.parquet(f"{tmp_path}/first/quarantine").count()
        == events.count() - valid_events.count()
    )

    cells = pages.build_vectors(
        spark,
        f"{tmp_path}/first/transitions",
        TEST_START,
        f"{tmp_path}/out",
        dense=True,
    )
    width = spark.read.parquet(f"{tmp_path}/out/vocabulary").count()
    expected = {row.session_key: [0.0] * width for row in transitions.collect()}
    for row in cells.collect():
        expected[row.session_key][row.cell] = float(np.float32(row.cell_value))
    assert not any(expected["all-new"])
    assert_rows(
        spark.read.parquet(f"{tmp_path}/out/vectors").select("session_key", "features"),
        expected.items(),
    )


def test_page_detector_resumes_from_last_completed_stage(
    spark, awkward_dir, tmp_path, monkeypatch
):
    def detect(test_start=TEST_START, output="out"):
        events_path = table_path(awkward_dir, "page_events")
        return pages.detect_odd_sessions(
            spark, events_path, test_start, f"{tmp_path}/{output}", FAST_SETTINGS
        )

    with pytest.raises(ValueError, match="vocabulary is empty"):
        detect(date(2020, 1, 1), "too-early")
    crash_on_nth_call(monkeypatch, sessions, "session_transitions", 2)
    crash_on_nth_call(monkeypatch, vectorize, "assemble_vectors", 1)
    crash_on_nth_call(monkeypatch, training, "train_epoch", 1)
    for completed_stage in ("transitions", "vectors"):
        with pytest.raises(SimulatedCrash):
            detect()
        assert (tmp_path / "out" / completed_stage).exists()
    crash_on_nth_call(monkeypatch, vectorize, "assemble_vectors", 1)
    errors = detect().collect()
    crash_on_nth_call(monkeypatch, training, "train_epoch", 1)
    assert errors
    assert_rows(detect(), errors)
    with pytest.raises(ChangedInputError, match="test_start"):
        detect(date(2025, 3, 9))


def test_page_detector_finds_anomalous_combinations_missed_by_mean_baseline(
    spark, tmp_path
):
    # Synthetic sessions follow four navigation patterns that share a hub page. Anomalies switch pattern after the hub.
    n_train, n_sessions = 8000, 8400
    visits = spark.range(n_sessions).select(
        "id", F.explode(F.sequence(F.lit(0), F.lit(4))).alias("step")
    )
    is_anomaly = F.col("id") >= n_sessions - 40
    step = F.col("step")
    pattern = (F.col("id") + (is_anomaly & (step > 2)).cast("int")) % 4
    day = F.when(F.col("id") < n_train, 1).otherwise(9)
    event_time = F.format_string("2025-03-%02d 12:00:%02d", day, step).cast(
        "timestamp_ntz"
    )
    visits.select(
        (F.col("id") * 5 + step).alias("event_id"),
        F.concat(F.when(is_anomaly, "planted-").otherwise("usual-"), "id").alias(
            "session_key"
        ),
        F.when(step == 2, "hub")
        .otherwise(F.concat_ws("/", pattern, step))
        .alias("page"),
        event_time.alias("event_time"),
        event_time.alias("received_at"),
        F.lit("agent").alias("agent"),
    ).write.parquet(f"{tmp_path}/events")

    rows = pages.detect_odd_sessions(
        spark, f"{tmp_path}/events", TEST_START, f"{tmp_path}/out"
    ).collect()
    anomalous, normal = (
        [row for row in rows if row.session_key.startswith(prefix)]
        for prefix in ("planted", "usual")
    )
    assert min(row.rmse for row in anomalous) > 2 * max(row.rmse for row in normal)
    assert max(row.plain_rmse for row in anomalous) == pytest.approx(
        min(row.plain_rmse for row in normal)
    )
