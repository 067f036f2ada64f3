"""From raw documents to packed training sequences, in five stages.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory. Its output is written to
Parquet and read back as the next stage's ``docs``. Every stage except the last preserves the document columns.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_DIR OUTPUT

The command saves each stage's output under ``OUTPUT``, so an interrupted run resumes from the last completed stage.
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailsift.llm import packing, personal_data, recipe, text_dedup, toxicity
from trailsift.llm.tables import load_corpus_table
from trailsift.scaling import materialize_alone, release, scratch_scope
from trailsift.session import build_session
from trailsift.sources.sinks import ensure_job_manifest, load_or_compute
from trailsift.sources.tables import table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a toxicity classifier chain fitted on the data directory's labels.

    Texts are classified without truncation, and null texts are treated as empty. Duplicate rows are kept or dropped
    together, extra columns pass through regardless of name, and empty input produces empty output. If there are no
    toxic labels, nothing is dropped.
    """
    return toxicity.drop_toxic(docs, recipe.fit_toxicity_chain(spark, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first row of each near-duplicate group, ordered by ID and then text.

    Texts are compared without truncation. All rows with a null ID are kept, as is one row per ID with no words.
    Extra columns pass through regardless of name, and empty input produces empty output.
    """
    return text_dedup.drop_near_duplicates(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholder tags and recompute ``n_chars``.

    Texts are scanned without truncation; a null text stays null and gets a null count. All rows, including duplicates,
    and any extra columns are preserved. Empty input produces empty output.
    """
    return personal_data.redact_personal_data(docs).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row zero, one or two times so that every source, including null, reaches its target weight.

    Rows are weighted by the word count of their full text, which is zero for null or empty text. An upsampled row
    yields two identical rows. Extra columns pass through regardless of name, and empty input produces empty output.
    """
    return recipe.plan_source_mix(docs).take(docs, recipe.MIX_BUDGET)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, split the token IDs into pieces, and assign each piece a sequence and offset.

    Null or empty text yields only the end-of-text token, and long texts are split without truncation. Duplicate rows
    are packed separately: their pieces share ``doc_id`` and ``piece`` but have different positions. Other columns are
    ignored, and empty input produces no rows.
    """
    pieces = packing.split_into_pieces(docs, recipe.load_packing_tokenizer(spark))
    return packing.pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_dedup", drop_near_duplicates),
    ("pii", redact_personal_data),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply ``STAGES`` to the documents in ``sf_dir``. Each stage's files are deleted once the next stage completes."""
    docs = load_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_docs = docs
        docs = materialize_alone(spark, partial(stage, spark, docs, sf_dir))
        release(previous_docs)
    return docs


def build_sequences(spark: SparkSession, data_dir: str, output: str) -> dict[str, int]:
    """Write each stage's result to ``output/<stage>``, then one row per sequence to ``output/sequences``.

    Returns the row count of each. Completed outputs are reused on a rerun, and an ``output`` directory that was
    initialized with different documents or labels is rejected.
    """
    ensure_job_manifest(
        spark,
        output,
        {name: table_path(data_dir, name) for name in ("documents", "labels")},
    )
    docs = load_corpus_table(spark, data_dir, "documents")
    row_counts = {}
    for name, stage in STAGES:
        with scratch_scope(spark):
            docs = load_or_compute(
                spark, f"{output}/{name}", partial(stage, spark, docs, data_dir)
            )
        row_counts[name] = docs.count()
    sequences = load_or_compute(
        spark, f"{output}/sequences", partial(packing.assemble_sequences, docs)
    )
    return row_counts | {"sequences": sequences.count()}


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output", help="the folder for the stages' results and the sequences"
    )
    args = parser.parse_args()
    spark = build_session("corpus-pipeline")
    for name, n_rows in build_sequences(spark, args.data_dir, args.output).items():
        print(f"{name}: {n_rows:,} rows")


if __name__ == "__main__":
    main()
