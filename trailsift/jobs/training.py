"""Train autoencoders and store each run's results under its tag, ``rate-epochs-batch``.

The tables ``losses``, ``networks``, ``test_errors``, ``in_bag_errors`` and ``runs`` are partitioned by ``run_tag``,
so many runs can share an output directory and a rerun overwrites only its own partitions. All runs in a directory
must use the same input vectors and ``sharding``; mismatched runs are rejected.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import asdict, astuple
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailsift import storage
from trailsift.frames import create_local_df
from trailsift.operators import reconstruction, training
from trailsift.operators.network import count_parameters, autoencoder_widths
from trailsift.operators.reconstruction import (
    filter_invalid_vectors,
    filter_valid_vectors,
)
from trailsift.operators.shards import (
    DEFAULT_SHARDING,
    ShardingConfig,
    ShardedDataset,
    sharded,
)
from trailsift.operators.training import (
    DEFAULT_TRAINING_CONFIG,
    TrainingConfig,
    TrainingState,
)
from trailsift.scaling import meanwhile, run_together, spread
from trailsift.sources.sinks import (
    ensure_job_manifest,
    replace_partitions,
    require_path_absent,
    write_once,
)
from trailsift.sources.vectors import (
    VECTOR_WIDTH,
    load_network,
    load_training_state,
    network_table,
    read_vectors,
    save_training_state,
)
from trailsift.storage import Paths

log = logging.getLogger(__name__)

SWEEP = (
    TrainingConfig(0.01, 20, 256),
    TrainingConfig(0.001, 20, 256),
    TrainingConfig(0.01, 10, 128),
)

RUN_SCHEMA = (
    "width int, n_shards int, local_steps int, n_rounds int, n_train bigint, n_test bigint, "
    "first_loss double, last_loss double, test_rmse double, in_bag_rmse double, run_tag string"
)


def write_run_metrics(
    rows: DataFrame, output: str, table: str, settings: TrainingConfig
) -> DataFrame:
    """Overwrite the run's partition of ``table`` with ``rows`` and read it back."""
    spark = rows.sparkSession
    partition_path = f"{output}/{table}/run_tag={settings.tag}"
    replace_partitions(
        rows.withColumn("run_tag", F.lit(settings.tag)),
        f"{output}/{table}",
        "run_tag",
        [settings.tag],
    )
    storage.make_folder(spark, partition_path)
    return spark.read.schema(rows.schema).parquet(partition_path)


def is_finished(spark: SparkSession, output: str, settings: TrainingConfig) -> bool:
    """Return whether the run has completed, based on its row in ``runs``, which is written last."""
    return bool(storage.list_names(spark, f"{output}/runs/run_tag={settings.tag}"))


def run_and_evaluate(
    train: DataFrame,
    test: DataFrame,
    width: int,
    output: str,
    runs: Sequence[TrainingConfig],
    key: str,
    sharding: ShardingConfig,
) -> list[DataFrame]:
    """Train a new network on valid vectors for each config in ``runs``, and return each run's test errors.

    The runs execute concurrently and share the mean vector and the in-bag sample.
    """
    spark = train.sparkSession
    log.info(
        "the network has %d parameters", count_parameters(autoencoder_widths(width))
    )

    def compute_baselines() -> tuple[np.ndarray | None, int, DataFrame]:
        n_test = test.count()
        return (
            training.mean_vector(train, width),
            n_test,
            reconstruction.sample_vectors(train, n_test, key),
        )

    def execute_run(settings: TrainingConfig) -> DataFrame:
        with sharded(train, width, settings.batch_size, sharding, key) as shards:
            log.info(
                "an epoch of %s takes %d rounds on %d shards",
                settings.tag,
                len(shards.rounds),
                shards.n_busy,
            )
            state = training.fit_shards(shards, settings)
        mean, n_test, in_bag_df = baselines_future.result()
        log.info(
            "%d training and %d test vectors of %d cells",
            shards.n_vectors,
            n_test,
            width,
        )
        results = {
            "test_errors": reconstruction.reconstruction_error(
                test, state.network, mean
            ),
            "in_bag_errors": reconstruction.reconstruction_error(
                in_bag_df, state.network
            ),
            "losses": _build_loss_history(spark, state, shards),
            "networks": network_table(spark, state.network),
        }
        write_tasks = [
            partial(write_run_metrics, df, output, table, settings)
            for table, df in results.items()
        ]
        test_errors_df, in_bag_errors_df, *_ = run_together(spark, *write_tasks)
        mean_errors = [
            df.agg(F.avg("rmse")).first()[0]
            for df in (test_errors_df, in_bag_errors_df)
        ]
        log.info(
            "run %s has a mean test error of %s and a mean in-bag error of %s",
            settings.tag,
            *mean_errors,
        )
        sizes = width, *astuple(sharding), len(shards.rounds), shards.n_vectors, n_test
        summary_row = (
            *sizes,
            state.losses[0],
            state.losses[-1],
            *mean_errors,
            settings.tag,
        )
        write_run_metrics(
            create_local_df(spark, [summary_row], RUN_SCHEMA), output, "runs", settings
        )
        return test_errors_df

    with meanwhile(spark, compute_baselines) as baselines_future:
        return run_together(
            spark, *(partial(execute_run, settings) for settings in runs)
        )


def _build_loss_history(
    spark: SparkSession, state: TrainingState, shards: ShardedDataset
) -> DataFrame:
    n_vectors = F.lit(shards.n_vectors).cast("bigint").alias("n_vectors")
    return (
        training.loss_history(spark, state)
        .select("epoch", n_vectors, "loss")
        .coalesce(1)
    )


def _read_splits(
    spark: SparkSession, train: Paths, test: Paths, output: str, width: int, key: str
) -> list[DataFrame]:
    """Return the valid training and test vectors, writing invalid ones to ``quarantine``."""
    splits = [
        read_vectors(spark, train, "train", key),
        read_vectors(spark, test, "test", key),
    ]
    write_once(
        spark,
        f"{output}/quarantine",
        filter_invalid_vectors(splits[0].union(splits[1]), width).write.parquet,
    )
    return [filter_valid_vectors(df, width).drop("split") for df in splits]


def train_and_evaluate(
    spark: SparkSession,
    train: Paths,
    test: Paths,
    output: str,
    settings: TrainingConfig = DEFAULT_TRAINING_CONFIG,
    width: int = VECTOR_WIDTH,
    key: str = "vector_id",
    sharding: ShardingConfig = DEFAULT_SHARDING,
) -> DataFrame:
    """Train an autoencoder, score the held-out vectors, and write the run's losses and reconstruction errors."""
    ensure_job_manifest(
        spark,
        output,
        {"train": train, "test": test},
        width=width,
        key=key,
        **asdict(sharding),
    )
    splits = _read_splits(spark, train, test, output, width, key)
    return run_and_evaluate(*splits, width, output, [settings], key, sharding)[0]


def sweep_settings(
    spark: SparkSession,
    train: Paths,
    test: Paths,
    output: str,
    runs: Sequence[TrainingConfig] = SWEEP,
    repeat: bool = False,
    width: int = VECTOR_WIDTH,
    key: str = "vector_id",
    sharding: ShardingConfig = DEFAULT_SHARDING,
) -> DataFrame:
    """Run a hyperparameter sweep and summarise each run. Completed runs are not retrained unless ``repeat`` is set."""
    ensure_job_manifest(
        spark,
        output,
        {"train": train, "test": test},
        width=width,
        key=key,
        **asdict(sharding),
    )
    pending = [
        settings
        for settings in dict.fromkeys(runs)
        if repeat or not is_finished(spark, output, settings)
    ]
    if pending:
        run_and_evaluate(
            *_read_splits(spark, train, test, output, width, key),
            width,
            output,
            pending,
            key,
            sharding,
        )
    summary_df = (
        spark.read.schema(RUN_SCHEMA)
        .parquet(f"{output}/runs")
        .drop("width", "n_rounds", *asdict(sharding))
    )
    requested_df = summary_df.filter(
        F.col("run_tag").isin([settings.tag for settings in runs])
    )
    return requested_df.select("run_tag", *summary_df.columns[:-1])


def train_resumably(
    spark: SparkSession,
    train: Paths,
    output: str,
    settings: TrainingConfig = DEFAULT_TRAINING_CONFIG,
    width: int = VECTOR_WIDTH,
    key: str = "vector_id",
    sharding: ShardingConfig = DEFAULT_SHARDING,
) -> DataFrame:
    """Train with a checkpoint after each epoch, resuming from the latest checkpoint after an interruption."""
    checkpoint_dir = f"{output}/states/{settings.tag}"
    ensure_job_manifest(
        spark,
        checkpoint_dir,
        {"train": train},
        width=width,
        key=key,
        **asdict(sharding),
    )
    valid_df = filter_valid_vectors(read_vectors(spark, train, "train", key), width)
    with sharded(valid_df, width, settings.batch_size, sharding, key) as shards:
        state = load_training_state(
            spark, checkpoint_dir
        ) or training.init_training_state(shards)
        while len(state.losses) < settings.epochs:
            state = training.train_epoch(shards, state, settings)
            save_training_state(spark, checkpoint_dir, state)
            log.info(
                "epoch %d of %s has loss %.6f",
                len(state.losses),
                settings.tag,
                state.losses[-1],
            )
    write_run_metrics(network_table(spark, state.network), output, "networks", settings)
    losses_df = write_run_metrics(
        _build_loss_history(spark, state, shards), output, "losses", settings
    )
    return losses_df.select(
        "epoch", F.lit(settings.tag).alias("run_tag"), "n_vectors", "loss"
    )


def refine_network(
    spark: SparkSession,
    network: str,
    train: Paths,
    output: str,
    steps: int = 10,
    rate: float = 0.01,
    width: int = VECTOR_WIDTH,
    key: str = "vector_id",
) -> DataFrame:
    """Fine-tune a saved network on the training vectors with a few exact updates, and save it as a new network.

    Returns the loss by number of updates. If there are no valid vectors, the network is saved unchanged.
    """
    require_path_absent(spark, output)
    valid_df = spread(
        filter_valid_vectors(read_vectors(spark, train, "train", key), width)
    )
    state, n_vectors = training.fine_tune(
        valid_df, load_network(spark, network, width), steps, rate
    )
    network_table(spark, state.network).write.parquet(output)
    rows = [(step, n_vectors, loss) for step, loss in enumerate(state.losses)]
    return create_local_df(spark, rows, "step_no int, n_vectors bigint, loss double")
