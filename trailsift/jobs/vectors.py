"""Validate session vectors and apply a saved autoencoder to them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailsift.operators import planting, reconstruction
from trailsift.operators.reconstruction import (
    filter_invalid_vectors,
    filter_valid_vectors,
)
from trailsift.scaling import run_together
from trailsift.sources.sinks import require_path_absent, write_table
from trailsift.sources.vectors import VECTOR_WIDTH, load_network, read_vectors
from trailsift.storage import Paths


def _write_with_quarantine(
    result_df: DataFrame, table: str, vectors: DataFrame, width: int, output: str
) -> DataFrame:
    written_df, _ = run_together(
        result_df.sparkSession,
        lambda: write_table(result_df, f"{output}/{table}"),
        lambda: filter_invalid_vectors(vectors, width).write.parquet(
            f"{output}/quarantine"
        ),
    )
    return written_df


def validate_vectors(
    spark: SparkSession,
    vectors: Paths,
    output: str,
    width: int = VECTOR_WIDTH,
    key: str = "vector_id",
) -> DataFrame:
    """Write vector counts by split and status to ``summary``, and invalid vectors to ``quarantine``."""
    require_path_absent(spark, output)
    vectors_df = read_vectors(spark, vectors, key=key)
    return _write_with_quarantine(
        reconstruction.describe_vectors(vectors_df, width),
        "summary",
        vectors_df,
        width,
        output,
    )


def encode_vectors(
    spark: SparkSession,
    network: str,
    vectors: Paths,
    output: str,
    width: int = VECTOR_WIDTH,
    key: str = "vector_id",
) -> DataFrame:
    """Encode each valid vector with a saved autoencoder and write the latent codes."""
    require_path_absent(spark, output)
    valid_df = filter_valid_vectors(read_vectors(spark, vectors, key=key), width)
    return write_table(
        reconstruction.encode(valid_df, load_network(spark, network, width)), output
    )


def score_held_out(
    spark: SparkSession,
    network: str,
    test: Paths,
    output: str,
    width: int = VECTOR_WIDTH,
    key: str = "vector_id",
) -> DataFrame:
    """Write each test vector's reconstruction error to ``errors``, and invalid vectors to ``quarantine``."""
    require_path_absent(spark, output)
    test_df = read_vectors(spark, test, "test", key).drop("split")
    errors_df = reconstruction.reconstruction_error(
        filter_valid_vectors(test_df, width), load_network(spark, network, width)
    )
    return _write_with_quarantine(errors_df, "errors", test_df, width, output)


def flag_outliers(
    spark: SparkSession,
    network: str,
    vectors: Paths,
    threshold: float,
    output: str,
    width: int = VECTOR_WIDTH,
    key: str = "vector_id",
) -> DataFrame:
    """Write the vectors whose reconstruction error exceeds ``threshold``, each with its top contributing feature."""
    require_path_absent(spark, output)
    valid_df = filter_valid_vectors(read_vectors(spark, vectors, key=key), width)
    return write_table(
        reconstruction.flag_outliers(
            valid_df, load_network(spark, network, width), threshold
        ),
        output,
    )


def measure_detection(
    spark: SparkSession,
    network: str,
    test: Paths,
    output: str,
    width: int = VECTOR_WIDTH,
    key: str = "vector_id",
) -> DataFrame:
    """Count the synthetic anomalies a saved autoencoder detects at each threshold, and its false positives.

    Each synthetic anomaly combines halves of two dense test vectors. All reconstruction errors are written
    to ``output``.
    """
    require_path_absent(spark, output)
    model = load_network(spark, network, width)
    eval_df = planting.with_synthetic_anomalies(
        filter_valid_vectors(read_vectors(spark, test, "test", key), width), width, key
    )
    rounded_rmse = F.round("rmse", planting.ERROR_DECIMALS)
    errors_df = write_table(
        reconstruction.reconstruction_error(eval_df, model).withColumn(
            "rmse", rounded_rmse
        ),
        output,
    )
    return planting.detection_curve(errors_df)
