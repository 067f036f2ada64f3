import pyarrow as pa
from pyspark.sql import functions as F

from trailsift.llm.words import (
    TRANSFER_BYTES,
    TRANSFER_SETTING,
    prepare_for_python_workers,
)


def test_arrow_batch_size_is_capped_unless_set_in_session_config(spark):
    def get_max_batch_bytes():
        texts = prepare_for_python_workers(
            spark.range(100, numPartitions=1).select(F.repeat(F.lit("x"), 100_000))
        )
        sizes = texts.mapInArrow(
            lambda batches: (pa.record_batch({"n": [b.nbytes]}) for b in batches),
            "n bigint",
        )
        return sizes.agg(F.max("n")).first()[0]

    spark.conf.set(TRANSFER_SETTING, "64m")
    try:
        assert get_max_batch_bytes() > 4 * TRANSFER_BYTES
    finally:
        spark.conf.unset(TRANSFER_SETTING)
    assert get_max_batch_bytes() < 1.1 * TRANSFER_BYTES
