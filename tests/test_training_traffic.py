import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from trailsift.functions.vectors import sparse_vector
from trailsift.jobs import training as jobs
from trailsift.operators import shards
from trailsift.operators.network import Network
from trailsift.operators.shards import ShardingConfig
from trailsift.operators.training import TrainingConfig
from trailsift.sources.state import JobState
from trailsift.sources.vectors import network_table
from trailsift.streaming.runner import drain
from trailsift.streaming.vectors import load_learner_state, learn_from_arrivals

WIDTH, N_VECTORS, BATCH_SIZE = 12, 1600, 20

# With one mini-batch per shard per round, these vectors would take five rounds.
SHARDING = ShardingConfig(16, 1)

# Size of one training state: the parameters, their mean squared gradients, the step count and the loss.
STATE_BYTES = 2 * Network.random(WIDTH).parameters.nbytes + 16


@pytest.fixture(scope="module")
def vector_files(spark, tmp_path_factory):
    path = f"{tmp_path_factory.mktemp('vectors')}/in"
    features = F.array(
        *((F.col("id") % 3 == index % 3).cast("float") for index in range(WIDTH))
    )
    vectors = spark.range(N_VECTORS).select("id", F.lit("train"), features)
    vectors.toDF("vector_id", "split", "features").write.parquet(path)
    return path


@pytest.fixture
def collected_bytes(spark, monkeypatch):
    """Return a callable listing the bytes of training state collected to the driver by each averaging step."""
    sizes, dataframe_cls = [], type(spark.range(0))
    to_arrow = dataframe_cls.toArrow

    def spy_to_arrow(df):
        table = to_arrow(df)
        if "total" in table.column_names:
            sizes.append(sum(map(len, table["total"].to_pylist())))
        return table

    monkeypatch.setattr(dataframe_cls, "toArrow", spy_to_arrow)
    return lambda: [size for size in sizes if size >= STATE_BYTES]


def test_chunk_size_grows_with_input_up_to_task_limit():
    def count_chunks(n_vectors, values_per_vector=64):
        return ShardingConfig().count_stints(
            n_vectors, n_vectors * values_per_vector, 256
        )

    assert [count_chunks(n) for n in (1, 24_000, 240_000, 2_400_000, 24_000_000)] == [
        1,
        8,
        79,
        192,
        192,
    ]
    assert 10**9 / count_chunks(10**9, values_per_vector=4) <= shards.MAX_CHUNK_ROWS
    assert (
        10**7 * 1024 / count_chunks(10**7, values_per_vector=1024)
        <= shards.MAX_CHUNK_CELLS
    )


def test_enlarged_chunks_include_each_vector_exactly_once(spark):
    n_vectors = 500
    vectors = spark.range(n_vectors).select(
        F.col("id"), F.array(F.col("id").cast("float")).alias("features")
    )

    def compute_frequencies(_shard, features, _shared):
        return np.bincount(
            features.flatten().to_numpy().astype(int), minlength=n_vectors
        ) / len(features)

    with shards.sharded(
        vectors, 1, 4, ShardingConfig(2, 1), key="id"
    ) as sharded_vectors:
        assert (len(sharded_vectors.rounds), sharded_vectors.n_busy) == (3, 2)
        means = [
            sharded_vectors.average(round_no, compute_frequencies, np.zeros(n_vectors))
            for round_no in range(3)
        ]
    assert sum(weight * mean for weight, mean in means) == pytest.approx(
        np.ones(n_vectors)
    )


def test_each_sweep_run_collects_three_states_per_epoch(
    spark, vector_files, collected_bytes, tmp_path
):
    configs = [TrainingConfig(rate, 1, BATCH_SIZE) for rate in (0.01, 0.001)]
    results = jobs.sweep_settings(
        spark,
        vector_files,
        vector_files,
        str(tmp_path),
        configs,
        width=WIDTH,
        sharding=SHARDING,
    )
    assert [run.n_train for run in results.collect()] == [N_VECTORS] * 2
    assert collected_bytes() == [STATE_BYTES] * 6


def test_resumable_training_collects_three_states_per_epoch(
    spark, vector_files, collected_bytes, tmp_path
):
    config = TrainingConfig(0.01, 2, BATCH_SIZE)
    losses = jobs.train_resumably(
        spark, vector_files, str(tmp_path), config, WIDTH, sharding=SHARDING
    )
    first, last = sorted(losses.collect())
    assert first.n_vectors == last.n_vectors == N_VECTORS
    assert collected_bytes() == [STATE_BYTES] * 6


def test_train_and_evaluate_collects_three_states_per_epoch(
    spark, vector_files, collected_bytes, tmp_path
):
    config = TrainingConfig(0.01, 1, BATCH_SIZE)
    held_out_path = f"{tmp_path}/held_out"
    output = f"{tmp_path}/out"
    spark.read.parquet(vector_files).filter("vector_id < 9").drop(
        "split"
    ).write.parquet(held_out_path)
    errors = jobs.train_and_evaluate(
        spark, vector_files, held_out_path, output, config, WIDTH, sharding=SHARDING
    )
    assert errors.count() == 9
    assert collected_bytes() == [STATE_BYTES] * 3


def test_each_large_chunk_runs_in_its_own_task(spark, vector_files, monkeypatch):
    def encode_partition_id(shard, _features, shared):
        return (np.arange(len(shared)) == shard) * np.array(
            [[1.0], [TaskContext.get().partitionId()]]
        )

    monkeypatch.setattr(shards, "LONG_STINT_ROWS", 50)
    with shards.sharded(
        spark.read.parquet(vector_files), WIDTH, BATCH_SIZE, ShardingConfig(20, 4)
    ) as sharded_vectors:
        _, mean = sharded_vectors.average(
            0, lambda *args: encode_partition_id(*args).ravel(), np.zeros(20)
        )
    weights, weighted_partition_ids = mean.reshape(2, -1)
    assert len(set(np.rint(weighted_partition_ids / weights))) == 20


@pytest.mark.parametrize(("width", "n_rounds"), [(WIDTH, 3), (8000, 1)])
def test_wide_network_is_averaged_once_per_epoch(spark, width, n_rounds):
    entry = F.struct((F.col("id") % width).alias("cell"), F.lit(1).alias("cell_value"))
    vectors = spark.range(N_VECTORS).withColumn(
        "features", sparse_vector(width, F.array(entry))
    )
    with shards.sharded(
        vectors, width, BATCH_SIZE, ShardingConfig(4, 1), key="id"
    ) as sharded_vectors:
        assert (
            len(sharded_vectors.rounds),
            sharded_vectors.n_busy,
            sharded_vectors.n_vectors,
        ) == (n_rounds, 4, N_VECTORS)


def test_online_training_collects_three_states_for_large_micro_batch(
    spark, vector_files, collected_bytes, tmp_path
):
    network_path = f"{tmp_path}/network"
    output = f"{tmp_path}/out"
    network_table(spark, Network.random(WIDTH)).write.parquet(network_path)
    drain(
        learn_from_arrivals(
            spark,
            network_path,
            vector_files,
            output,
            0.001,
            BATCH_SIZE,
            WIDTH,
            SHARDING,
        )
    )
    assert load_learner_state(JobState(spark, output))[1] == N_VECTORS
    assert collected_bytes() == [STATE_BYTES] * 3
