"""Schemas and loader for the corpus tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trailsift.sources.tables import read_validated_parquet, table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def load_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load the table ``name`` from ``data_dir`` and validate it against its schema in ``SCHEMAS``."""
    return read_validated_parquet(spark, table_path(data_dir, name), SCHEMAS[name])
