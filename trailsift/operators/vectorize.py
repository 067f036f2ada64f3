"""Build fixed-width session vectors, with one cell for each page transition seen in training.

A cell holds a column of ``sessions.transition_profiles``, ``mean_lapse`` or ``n_transitions``, scaled to [0, 1]
by its maximum over the training sessions. This matches the range of an autoencoder with sigmoid outputs.

A site with 250 pages can have more transitions than a network can take as inputs. Feature hashing can then map them to
a fixed number of cells instead, as in ``folding``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailsift.functions.vectors import hashed_feature_index, sparse_vector
from trailsift.operators.folding import count_pairs_per_bucket
from trailsift.scaling import lookup, number_rows

TRANSITION = ("from_page", "to_page")
MEASURES = ("mean_lapse", "n_transitions")


def _training_maxima(profiles: DataFrame, measure: str, *by: str) -> DataFrame:
    if measure not in MEASURES:
        raise ValueError(f"a cell holds {' or '.join(MEASURES)}, not {measure}")
    train = profiles.filter(F.col("split") == "train")
    return train.groupBy(*by).agg(F.max(measure).cast("double").alias("train_max"))


def _scale_by_train_max(measure: str) -> Column:
    scaled = F.least(F.col(measure) / F.col("train_max"), F.lit(1.0))
    return F.when(F.col("train_max") > 0, scaled).when(F.col("train_max") == 0, 0.0)


def fit_vocabulary(profiles: DataFrame, measure: str) -> DataFrame:
    """Return each training transition with its ``cell`` index (0-based, in page order) and its ``train_max``."""
    return number_rows(
        _training_maxima(profiles, measure, *TRANSITION), TRANSITION, "cell", start=0
    )


def scale_cells(profiles: DataFrame, vocabulary: DataFrame, measure: str) -> DataFrame:
    """Add ``cell`` and ``cell_value``. Both are null for out-of-vocabulary transitions."""
    joined = lookup(profiles, vocabulary, TRANSITION, "left")
    return joined.select(
        *profiles.columns, "cell", _scale_by_train_max(measure).alias("cell_value")
    )


def hash_profile_features(profiles: DataFrame, width: int) -> DataFrame:
    """Hash transitions into cells, and aggregate ``n_transitions`` and ``mean_lapse`` per session and ``cell``."""
    n_transitions = F.sum("n_transitions")
    total_lapse = F.sum(F.col("n_transitions") * F.col("mean_lapse"))
    by_cell = profiles.groupBy(
        "session_key", "split", hashed_feature_index(*TRANSITION, width).alias("cell")
    )
    return by_cell.agg(
        n_transitions.alias("n_transitions"),
        (total_lapse / n_transitions).alias("mean_lapse"),
    )


def fit_folded_vocabulary(profiles: DataFrame, measure: str, width: int) -> DataFrame:
    """Return each hashed ``cell`` with its count of distinct training transitions (``n_pairs``) and ``train_max``."""
    transitions = (
        profiles.filter(F.col("split") == "train").select(*TRANSITION).distinct()
    )
    counts = count_pairs_per_bucket(
        transitions.withColumn("cell", hashed_feature_index(*TRANSITION, width)), width
    )
    return counts.join(
        _training_maxima(hash_profile_features(profiles, width), measure, "cell"),
        "cell",
        "left",
    )


def scale_folded_cells(
    profiles: DataFrame, vocabulary: DataFrame, measure: str, width: int
) -> DataFrame:
    """Apply ``hash_profile_features`` and add ``cell_value``. Cells unseen in training get 1, so none are dropped."""
    joined = lookup(
        hash_profile_features(profiles, width),
        vocabulary.select("cell", "train_max"),
        "cell",
    )
    return joined.withColumn(
        "cell_value", _scale_by_train_max(measure).otherwise(1.0)
    ).drop("train_max")


def assemble_vectors(cells: DataFrame, width: int) -> DataFrame:
    """Aggregate ``scale_cells`` rows into each session's ``split``, total ``n_transitions`` and sparse ``features``."""
    nonzero_cells = F.collect_list(
        F.when(F.col("cell_value") > 0, F.struct("cell", "cell_value"))
    )
    return cells.groupBy("session_key", "split").agg(
        F.sum("n_transitions").alias("n_transitions"),
        sparse_vector(width, nonzero_cells).alias("features"),
    )
