"""Writers for job output. None of them deletes existing data."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailsift import storage
from trailsift.storage import Paths

log = logging.getLogger(__name__)


def require_path_absent(spark: SparkSession, path: str) -> None:
    """Fail fast if ``path`` already exists."""
    if storage.exists(spark, path):
        raise FileExistsError(f"{path} exists and will not be overwritten")


class ChangedInputError(ValueError):
    """Raised when a job tries to resume from results produced with different inputs or parameters."""


def _fingerprint_files(spark: SparkSession, paths: Paths) -> str:
    """Return the file count, total size and a hash of paths, sizes and modification times. Contents are not read."""
    if not paths:
        return "no files"
    files = spark.read.load(
        storage.as_list(paths), "binaryFile", recursiveFileLookup=True
    )
    listing_hash = F.hex(F.bit_xor(F.xxhash64("path", "length", "modificationTime")))
    return "{} files of {} bytes, listing {}".format(
        *files.agg(F.count("*"), F.sum("length"), listing_hash).first()
    )


def ensure_job_manifest(
    spark: SparkSession, folder: str, inputs: Mapping[str, Paths], **parameters: object
) -> None:
    """Record a resumable job's inputs and parameters. Raise if ``folder`` was built from different or unknown ones."""
    current = {name: _fingerprint_files(spark, paths) for name, paths in inputs.items()}
    current |= {name: str(value) for name, value in parameters.items()}
    manifest_path = f"{folder}/_made_from.json"
    if not storage.exists(spark, manifest_path):
        if storage.list_names(spark, folder):
            raise ChangedInputError(f"{folder} holds results of unknown origin")
        storage.write_bytes(spark, manifest_path, json.dumps(current).encode())
    recorded = json.loads(storage.read_bytes(spark, manifest_path))
    if changed := sorted(
        name for name in recorded | current if recorded.get(name) != current.get(name)
    ):
        details = "; ".join(
            f"{name} was {recorded.get(name)} and is {current.get(name)}"
            for name in changed
        )
        raise ChangedInputError(f"{folder} was begun with other inputs: {details}")


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a new Parquet table and return a DataFrame that reads it back."""
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def write_once(
    spark: SparkSession, path: str, write_fn: Callable[[str], object]
) -> None:
    """Call ``write_fn`` to produce the folder ``path``, unless a previous run completed it.

    ``write_fn`` receives a staging path, which is renamed to ``path`` on success. The final folder is therefore
    always complete, and a job built from these steps can resume after an interruption.
    """
    if storage.exists(spark, path):
        log.info("keeping the finished %s", path)
        return
    staging_path = storage.staging_path(path, hidden=False)
    write_fn(staging_path)
    storage.rename(spark, staging_path, path)


def load_or_compute(
    spark: SparkSession, path: str, compute_fn: Callable[[], DataFrame]
) -> DataFrame:
    """Load the Parquet table at ``path``, computing and writing it first unless a previous run completed it."""
    write_once(
        spark, path, lambda staging_path: compute_fn().write.parquet(staging_path)
    )
    return spark.read.parquet(path)


def replace_partitions(
    df: DataFrame, path: str, column: str, values: Iterable[object] = ()
) -> None:
    """Overwrite the ``column=value`` partitions present in ``df``, leaving other partitions unchanged.

    Partitions listed in ``values`` are replaced even if they receive no rows; these values are dates or run tags, used
    unescaped in folder names. Previous data is moved under ``_replaced``, which readers of the table ignore.
    """
    spark = df.sparkSession
    with storage.TemporaryFolder(spark, path, prefix="_draft") as staging:
        df.write.partitionBy(column).parquet(f"{staging.path}/rows")
        staged_partitions = storage.list_names(spark, f"{staging.path}/rows")
        backup_path = f"{path}/_replaced/{datetime.now(timezone.utc):%Y%m%dT%H%M%S.%f}"
        for partition in sorted(
            {*staged_partitions, *(f"{column}={value}" for value in values)}
        ):
            if storage.exists(spark, f"{path}/{partition}"):
                storage.rename(
                    spark, f"{path}/{partition}", f"{backup_path}/{partition}"
                )
            if partition in staged_partitions:
                storage.rename(
                    spark, f"{staging.path}/rows/{partition}", f"{path}/{partition}"
                )


def write_report(spark: SparkSession, path: str, metrics: Mapping[str, object]) -> None:
    """Log a job's metrics and write them to a JSON file."""
    report_json = json.dumps(dict(metrics), ensure_ascii=False)
    log.info("%s: %s", path, report_json)
    storage.write_bytes(spark, path, f"{report_json}\n".encode())
