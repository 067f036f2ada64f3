import numpy as np
import pytest

from trailsift.operators import averaging

LENGTH = 1000


def mixed_magnitude_values(ids: np.ndarray, shared: np.ndarray) -> np.ndarray:
    """Generate values whose magnitudes vary enough that their floating-point sum depends on summation order."""
    return (np.sin(ids[:, None] * shared) * 10.0 ** (ids[:, None] % 9)).mean(axis=0)


def compute_mean(df):
    def compute_chunk_mean(chunk, shared):
        return mixed_magnitude_values(chunk["id"].to_numpy(), shared)

    return averaging.mean_over_rows(
        df, 4, compute_chunk_mean, LENGTH, np.arange(LENGTH)
    )


def test_large_results_reduce_on_executors_to_single_bit_identical_total(
    spark, monkeypatch, many_partitions
):
    df = spark.range(90, numPartitions=12)
    collected = []
    to_arrow = type(df).toArrow
    monkeypatch.setattr(
        type(df),
        "toArrow",
        lambda self: collected.append(to_arrow(self)) or collected[-1],
    )
    monkeypatch.setattr(averaging, "SLICE_VALUES", 64)
    n_rows, driver_mean = compute_mean(df)
    monkeypatch.setattr(averaging, "MAX_COLLECTED_BYTES", 8 * LENGTH)
    n_shuffled, shuffled_mean = compute_mean(df)

    assert n_rows == n_shuffled == 90
    assert np.array_equal(driver_mean, shuffled_mean)
    assert shuffled_mean == pytest.approx(
        mixed_magnitude_values(np.arange(90), np.arange(LENGTH)), abs=1e-6
    )
    assert [sum(map(len, table["total"].to_pylist())) for table in collected] == [
        12 * 8 * LENGTH,
        8 * LENGTH,
    ]


@pytest.mark.parametrize("max_collected", [0, averaging.MAX_COLLECTED_BYTES])
def test_mean_of_empty_input_is_none(spark, monkeypatch, max_collected):
    monkeypatch.setattr(averaging, "MAX_COLLECTED_BYTES", max_collected)
    assert compute_mean(spark.range(5).filter("id < 0")) == (0, None)
