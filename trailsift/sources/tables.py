"""Input table schemas and a Parquet reader that validates files against them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from trailsift.storage import Paths, as_list

PAGE_EVENTS_SCHEMA = (
    "event_id bigint, session_key string, page string, event_time timestamp_ntz, "
    "received_at timestamp_ntz, agent string"
)
PAGE_TRANSITIONS_SCHEMA = (
    "event_id bigint, next_event_id bigint, session_key string, event_time timestamp_ntz, "
    "from_page string, to_page string, lapse_seconds double"
)
DAILY_SEQUENCES_SCHEMA = "session_key string, token array<string>, batch_day date"
LINK_LOG_SCHEMA = "link_id string, logged_at timestamp_ntz, activity string, entity_id string, log_day date"
LINK_LINES_SCHEMA = "line_id bigint, log_day date, layout string, raw_line string"
LINK_HEADERS_SCHEMA = "layout string, header_line string"
ENTITY_MAP_LINES_SCHEMA = "line_id bigint, raw_line string"
ACCESS_LOG_SCHEMA = "org_id string, user_id string, ip string, browser_id string, chad string, file_name string"
ACCESS_LINES_SCHEMA = "line_id bigint, file_name string, raw_line string"
SESSION_VECTORS_SCHEMA = "vector_id bigint, split string, features array<float>"
NETWORK_LAYERS_SCHEMA = "layer_name string, weights array<double>, biases array<double>"

# Schemas by table name. Each table is stored in the data directory as <name>.parquet.
SCHEMAS = {
    "page_events": PAGE_EVENTS_SCHEMA,
    "training_seqs": DAILY_SEQUENCES_SCHEMA,
    "testing_seqs": DAILY_SEQUENCES_SCHEMA,
    "link_log": LINK_LOG_SCHEMA,
    "link_lines": LINK_LINES_SCHEMA,
    "link_headers": LINK_HEADERS_SCHEMA,
    "entity_map_lines": ENTITY_MAP_LINES_SCHEMA,
    "access_log": ACCESS_LOG_SCHEMA,
    "access_lines": ACCESS_LINES_SCHEMA,
    "session_vectors": SESSION_VECTORS_SCHEMA,
    "autoencoder_weights": NETWORK_LAYERS_SCHEMA,
}


class SchemaError(ValueError):
    """Raised when a required column is missing from stored data or has the wrong type or shape."""


def read_validated_parquet(spark: SparkSession, paths: Paths, schema: str) -> DataFrame:
    """Read Parquet files, folders or globs and validate them against ``schema``. Extra columns are dropped."""
    df = spark.read.parquet(*as_list(paths))
    actual_types = dict(df.dtypes)
    expected_types = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(schema)
    }
    mismatches = [
        f"{name} should be {dtype} but is {actual_types.get(name, 'missing')}"
        for name, dtype in expected_types.items()
        if actual_types.get(name) != dtype
    ]
    if mismatches:
        raise SchemaError(f"{paths}: {'; '.join(mismatches)}")
    return df.select(*expected_types)


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table ``name`` under ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load table ``name`` from ``data_dir`` and validate it against its entry in ``SCHEMAS``."""
    return read_validated_parquet(spark, table_path(data_dir, name), SCHEMAS[name])
