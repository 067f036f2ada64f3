"""Readers and writers for session sequences, transition models and ranked scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailsift.sources.tables import read_validated_parquet
from trailsift.storage import Paths

# Maximum number of output files for a model and for ranked scores.
MODEL_FILES = 200
SCORE_FILES = 10


def read_sequences(
    spark: SparkSession, paths: Paths, key_col: str = "session_key"
) -> DataFrame:
    """Read ``key_col`` and ``token`` from Parquet session files, renaming the key to ``session_key``."""
    sequences = read_validated_parquet(
        spark, paths, f"`{key_col}` string, token array<string>"
    )
    return sequences.withColumnRenamed(key_col, "session_key")


def save_transitions(model: DataFrame, path: str, max_files: int = MODEL_FILES) -> None:
    """Save a transition model as a new Parquet table with at most ``max_files`` files."""
    count_cols = ["n_pairs"] if "n_pairs" in model.columns else []
    model.select("unigram", "next_token", "bigram", "cp", *count_cols).coalesce(
        max_files
    ).write.parquet(path)


def load_transitions(spark: SparkSession, path: str) -> DataFrame:
    """Load a transition model. ``next_token`` is derived from other columns, so models saved without it also load."""
    model = read_validated_parquet(
        spark, path, "unigram string, bigram string, cp double"
    )
    next_token = F.substr("bigram", F.length("unigram") + 2).alias("next_token")
    return model.select("unigram", next_token, *model.columns[1:])


def write_ranked_scores(
    ranked: DataFrame, path: str, max_files: int = SCORE_FILES
) -> None:
    """Write ``[key,score]`` lines to at most ``max_files`` text files, sorted by rank within and across files."""
    (
        ranked.repartitionByRange(max_files, "score_rank")
        .sortWithinPartitions("score_rank")
        .select(
            F.concat(
                F.lit("["),
                "session_key",
                F.lit(","),
                F.col("score").cast("string"),
                F.lit("]"),
            )
        )
        .write.text(path)
    )
