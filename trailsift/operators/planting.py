"""Evaluate a reconstruction-based detector without labels, using synthetic anomalies spliced from real vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailsift.frames import create_local_df
from trailsift.scaling import number_rows

# Compare errors at this precision so that floating-point summation order cannot affect the counts.
ERROR_DECIMALS = 9

THRESHOLD_PERCENTS = range(101)


def with_synthetic_anomalies(
    vectors: DataFrame, width: int, key: str = "vector_id"
) -> DataFrame:
    """Return the dense vectors plus one synthetic anomaly per vector, flagged with ``is_planted``.

    Each anomaly concatenates a vector's first half with the second half of the next vector in ``key`` order,
    wrapping around from the last vector to the first.
    """
    ordered = number_rows(vectors.select(key, "features"), [key], "place", start=0)
    half = width // 2
    previous_index = F.pmod(F.col("place") - 1, F.lit(max(1, ordered.count())))
    tails = ordered.select(
        previous_index.alias("place"),
        F.slice("features", half + 1, width - half).alias("tail"),
    )
    anomalies = ordered.join(tails, "place").select(
        key, F.concat(F.slice("features", 1, half), "tail"), F.lit(True)
    )
    return ordered.select(key, "features", F.lit(False).alias("is_planted")).union(
        anomalies
    )


def compute_roc_auc(errors: DataFrame) -> float | None:
    """Compute ROC AUC: the fraction of (synthetic, real) pairs in which the synthetic vector has the higher ``rmse``.

    Ties count as half. Uses the mean rank of the synthetic errors (Mann-Whitney U) to avoid generating the pairs.
    """
    ranked = number_rows(errors, ["rmse", *errors.drop("rmse").columns], "rank")
    tie_groups = ranked.groupBy("rmse").agg(
        F.avg("rank").alias("rank"),
        F.count_if("is_planted").alias("n_planted"),
        F.count("*").alias("n_vectors"),
    )
    n_synthetic = F.sum("n_planted")
    mean_rank = F.try_divide(F.sum(F.col("rank") * F.col("n_planted")), n_synthetic)
    return tie_groups.agg(
        F.try_divide(
            mean_rank - (n_synthetic + 1) / 2, F.sum("n_vectors") - n_synthetic
        )
    ).first()[0]


def detection_curve(errors: DataFrame) -> DataFrame:
    """Return true and false positive counts at each threshold, along with the overall ``auc``.

    ``errors`` must be materialized and have the columns ``rmse`` and ``is_planted``.
    """
    n_exceeded = F.size(
        F.filter(
            F.lit([pct / 100 for pct in THRESHOLD_PERCENTS]),
            lambda t: F.col("rmse") > t,
        )
    )
    histogram = errors.groupBy("is_planted", n_exceeded).count().collect()

    def count_above(threshold_index: int, synthetic: bool) -> int:
        return sum(
            count
            for label, exceeded, count in histogram
            if label == synthetic and exceeded > threshold_index
        )

    n_real = count_above(-1, False)
    auc = compute_roc_auc(errors)
    rows = [
        (pct, n_real, count_above(i, True), count_above(i, False), auc)
        for i, pct in enumerate(THRESHOLD_PERCENTS)
    ]
    schema = (
        "threshold_pct int, n_real bigint, n_caught bigint, n_false bigint, auc double"
    )
    return create_local_df(errors.sparkSession, rows if n_real else [], schema)
