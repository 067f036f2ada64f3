import pytest

from trailsift.llm import joins, tiles


@pytest.fixture
def small_tiles(monkeypatch):
    """Split all but the smallest buckets into multiple tiles and compare pairs in small batches."""
    monkeypatch.setattr(tiles, "STRIPE_ROWS", 7)
    monkeypatch.setattr(tiles, "PAIRS_AT_ONCE", 500)


@pytest.fixture
def no_broadcasts(as_if_huge, monkeypatch):
    """Force every join to be a salted shuffle join, as it would be for arbitrarily large tables."""
    monkeypatch.setattr(joins, "BROADCAST_CELLS", -1)


@pytest.fixture
def small_batches(spark):
    """Reduce the Arrow batch size so that each task processes many batches."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
