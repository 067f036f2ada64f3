"""Queries over ``session_vectors``, using the network in ``autoencoder_weights`` or a newly trained one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trailsift.jobs import training, vectors
from trailsift.operators import reconstruction
from trailsift.operators.network import Network
from trailsift.scaling import scratch_path
from trailsift.sources.tables import table_path
from trailsift.sources.vectors import VECTOR_WIDTH, load_network, read_vectors

# A vector is an outlier if its reconstruction RMSE under the stored network exceeds this threshold.
OUTLIER_RMSE = 0.2


def _input_paths(data_dir: str) -> tuple[str, str]:
    return table_path(data_dir, "autoencoder_weights"), table_path(
        data_dir, "session_vectors"
    )


def _load_stored_network(spark: SparkSession, data_dir: str) -> Network:
    return load_network(spark, table_path(data_dir, "autoencoder_weights"))


def _load_usable_vectors(
    spark: SparkSession, data_dir: str, split: str | None = None
) -> DataFrame:
    vectors_df = read_vectors(spark, table_path(data_dir, "session_vectors"), split)
    return reconstruction.filter_valid_vectors(
        vectors_df.drop("split") if split else vectors_df, VECTOR_WIDTH
    )


def validate_session_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report vector counts and widths per split, including the number of invalid or out-of-range vectors."""
    return vectors.validate_vectors(
        spark, table_path(data_dir, "session_vectors"), scratch_path(spark, "checked")
    )


def encode_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each valid vector with the stored autoencoder."""
    return vectors.encode_vectors(
        spark, *_input_paths(data_dir), scratch_path(spark, "codes")
    )


def reconstruct_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each test vector so that expected and actual behaviour can be compared per feature."""
    return reconstruction.reconstruct(
        _load_usable_vectors(spark, data_dir, "test"),
        _load_stored_network(spark, data_dir),
    )


def held_out_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each test vector's reconstruction error under the stored autoencoder."""
    return vectors.score_held_out(
        spark, *_input_paths(data_dir), scratch_path(spark, "errors")
    )


def in_bag_sample_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the errors of a training sample the size of the test set, as a baseline for the test errors."""
    n_test = _load_usable_vectors(spark, data_dir, "test").count()
    return reconstruction.in_sample_error(
        _load_usable_vectors(spark, data_dir, "train"),
        _load_stored_network(spark, data_dir),
        n_test,
    )


def compare_split_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the stored autoencoder's errors by split to detect drift in new sessions."""
    errors = reconstruction.reconstruction_error(
        _load_usable_vectors(spark, data_dir).drop("vector_id"),
        _load_stored_network(spark, data_dir),
    )
    return reconstruction.compare_errors(errors)


def flag_outlier_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vectors whose error exceeds ``OUTLIER_RMSE``, each with the index of its highest-error feature."""
    outliers = vectors.flag_outliers(
        spark, *_input_paths(data_dir), OUTLIER_RMSE, scratch_path(spark, "outliers")
    )
    return outliers.drop("features")


def calibrated_vector_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each test vector's error to a threshold set at the approximate 99th percentile of training errors."""
    network = _load_stored_network(spark, data_dir)
    train_errors = reconstruction.reconstruction_error(
        _load_usable_vectors(spark, data_dir, "train"), network
    )
    test_errors = reconstruction.reconstruction_error(
        _load_usable_vectors(spark, data_dir, "test"), network
    )
    return reconstruction.calibrate_outliers(train_errors, test_errors)


def planted_anomaly_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored network's true and false positives per threshold, with spliced test vectors as anomalies."""
    return vectors.measure_detection(
        spark, *_input_paths(data_dir), scratch_path(spark, "errors")
    )


def train_and_evaluate_autoencoder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a new autoencoder and return each test vector's error and its distance from the training mean."""
    path = table_path(data_dir, "session_vectors")
    return training.train_and_evaluate(
        spark, path, path, scratch_path(spark, "training")
    )


def autoencoder_loss_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-epoch loss of a resumable training run."""
    return training.train_resumably(
        spark, table_path(data_dir, "session_vectors"), scratch_path(spark, "training")
    )


def autoencoder_settings_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return losses and errors for three combinations of learning rate, epoch count and batch size."""
    path = table_path(data_dir, "session_vectors")
    return training.sweep_settings(spark, path, path, scratch_path(spark, "sweep"))


def refine_stored_autoencoder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fine-tune the stored autoencoder on the training vectors for ten full-batch steps and return the losses."""
    return training.refine_network(
        spark, *_input_paths(data_dir), scratch_path(spark, "refined")
    )
