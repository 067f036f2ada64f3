"""Parquet-to-Parquet corpus jobs. Models and indexes are persisted so that later batches are processed consistently."""

from __future__ import annotations

import json
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailsift import storage
from trailsift.llm import (
    hard_negatives,
    language_model,
    line_dedup,
    prefix_trie,
    recipe,
    toxicity,
)
from trailsift.llm.depth_bands import BAND_HEIGHT
from trailsift.llm.hard_negatives import DEFAULT_MINING_CONFIG, MiningConfig
from trailsift.llm.tables import SCHEMAS
from trailsift.scaling import scratch_scope
from trailsift.sources.sinks import (
    ensure_job_manifest,
    require_path_absent,
    load_or_compute,
    write_report,
    write_table,
)
from trailsift.sources.tables import read_validated_parquet
from trailsift.storage import Paths

TEXT_SCHEMA = "doc_id bigint, text string"


def _read_documents(spark: SparkSession, documents: Paths) -> DataFrame:
    """Validate the input against ``TEXT_SCHEMA`` and read it, including any extra columns."""
    read_validated_parquet(spark, documents, TEXT_SCHEMA)
    return spark.read.parquet(*storage.as_list(documents))


def remove_repeated_lines(
    spark: SparkSession,
    documents: Paths,
    output: str,
    min_length: int = line_dedup.MIN_KEY_LENGTH,
) -> DataFrame:
    """Remove lines that also occur in an earlier document, and write the result with a summary report.

    Writes the keep ``bitmaps``, the cleaned ``documents`` and ``report.json`` under ``output``. An interrupted run
    resumes from the bitmaps without re-sorting any lines, and fails if the input has changed.
    """
    ensure_job_manifest(spark, output, {"documents": documents}, min_length=min_length)
    documents_df = _read_documents(spark, documents)
    with scratch_scope(spark):
        bitmaps = load_or_compute(
            spark,
            f"{output}/bitmaps",
            lambda: line_dedup.find_keep_bitmaps(documents_df, min_length),
        )
        cleaned = load_or_compute(
            spark,
            f"{output}/documents",
            lambda: line_dedup.apply_keep_bitmaps(documents_df, bitmaps),
        )
    if not storage.exists(spark, report_path := f"{output}/report.json"):
        totals = cleaned.agg(
            F.count("*").alias("n_documents"),
            F.count_if(F.col("n_dropped") > 0).alias("n_changed"),
            F.count_if(F.col("n_dropped") == F.col("n_lines")).alias("n_emptied"),
            *(
                F.zeroifnull(F.sum(name)).alias(name)
                for name in ("n_lines", "n_dropped")
            ),
        )
        write_report(spark, report_path, totals.first().asDict())
    return cleaned


def export_prefix_trie(
    spark: SparkSession, messages: Paths, output: str, band_height: int = BAND_HEIGHT
) -> DataFrame:
    """Write the conversation prefix trie and report how many words prefix sharing would save.

    Writes ``nodes``, ``ends`` (each conversation's terminal node) and ``report.json`` under ``output``. Conversations
    with the same terminal node are duplicates, and those whose terminal node has children are prefixes of others.
    """
    require_path_absent(spark, output)
    with scratch_scope(spark):
        trie = prefix_trie.build_prefix_trie(
            read_validated_parquet(spark, messages, SCHEMAS["conversations"]),
            None,
            band_height,
        )
        nodes = write_table(trie.nodes, f"{output}/nodes")
        trie.ends.write.parquet(f"{output}/ends")
    root_metrics = (
        F.zeroifnull(F.max(name)).alias(name)
        for name in ("n_convs", "n_leaves", "saved_tokens")
    )
    totals = nodes.agg(
        F.count("*").alias("n_nodes"),
        F.count_if(F.col("n_children") > 1).alias("n_forks"),
        *root_metrics,
    )
    write_report(spark, f"{output}/report.json", totals.first().asDict())
    return nodes


def index_candidates(
    spark: SparkSession,
    vectors: Paths,
    index: str,
    scale: int = hard_negatives.SCALE,
    block_rows: int = hard_negatives.BLOCK_ROWS,
) -> DataFrame:
    """Build and save a cover tree index over labelled vectors, for mining hard negatives for any anchors."""
    require_path_absent(spark, index)
    valid_vectors = hard_negatives.select_valid_vectors(
        read_validated_parquet(spark, vectors, SCHEMAS["embeddings"])
    )
    trees = write_table(
        hard_negatives.build_index(valid_vectors, scale, block_rows), f"{index}/trees"
    )
    write_report(
        spark, f"{index}/summary.json", {"scale": scale, "block_rows": block_rows}
    )
    return trees.drop("tree")


def mine_negatives(
    spark: SparkSession,
    index: str,
    anchors: Paths,
    output: str,
    n_positives: int = DEFAULT_MINING_CONFIG.n_positives,
    n_negatives: int = DEFAULT_MINING_CONFIG.n_negatives,
    min_percent: int = DEFAULT_MINING_CONFIG.min_percent,
    max_percent: int = DEFAULT_MINING_CONFIG.max_percent,
) -> DataFrame:
    """Search a saved index and write each anchor's ``positives`` and the hard ``negatives`` for each positive.

    Anchors are quantised with the index's scale and need not be in the index. An interrupted run resumes from the
    positives, and fails if the index, the anchors or the options have changed.
    """
    config = MiningConfig(n_positives, n_negatives, min_percent, max_percent)
    scale = json.loads(storage.read_bytes(spark, f"{index}/summary.json"))["scale"]
    ensure_job_manifest(
        spark, output, {"index": f"{index}/trees", "anchors": anchors}, **asdict(config)
    )
    trees = read_validated_parquet(spark, f"{index}/trees", hard_negatives.INDEX_SCHEMA)
    valid_anchors = hard_negatives.select_valid_vectors(
        read_validated_parquet(spark, anchors, SCHEMAS["embeddings"])
    )
    with scratch_scope(spark):
        grouped_anchors = hard_negatives.group_anchors(valid_anchors)
        positives = load_or_compute(
            spark,
            f"{output}/positives",
            lambda: hard_negatives.find_positives(
                trees, grouped_anchors, n_positives, scale
            ),
        )
        return load_or_compute(
            spark,
            f"{output}/negatives",
            lambda: hard_negatives.find_negatives(
                trees, grouped_anchors, positives, config, scale
            ),
        )


def train_toxicity_chain(spark: SparkSession, data_dir: str, chain: str) -> DataFrame:
    """Fit the toxicity classifier chain on the ``documents`` and ``labels`` in ``data_dir`` and save it."""
    require_path_absent(spark, chain)
    toxicity.save_chain(spark, recipe.fit_toxicity_chain(spark, data_dir), chain)
    return spark.read.parquet(chain)


def screen_toxicity(
    spark: SparkSession,
    chain: str,
    documents: Paths,
    output: str,
    threshold: float = toxicity.THRESHOLD,
) -> DataFrame:
    """Score ``toxicity`` with a saved classifier chain and write all documents, partitioned by ``rejected``.

    Rejected documents are kept for review. Existing columns with these two names are overwritten; others are preserved.
    """
    require_path_absent(spark, output)
    toxicity_chain = toxicity.load_chain(spark, chain)
    scored = toxicity.score_toxicity(_read_documents(spark, documents), toxicity_chain)
    is_rejected = F.col("toxicity")[toxicity_chain.categories[-1]] >= threshold
    return write_table(scored.withColumn("rejected", is_rejected), output, ["rejected"])


def train_language_model(
    spark: SparkSession, documents: Paths, model: str
) -> DataFrame:
    """Fit an n-gram language model on all documents and save it."""
    require_path_absent(spark, model)
    with scratch_scope(spark):
        language_model.save_ngram_model(
            language_model.fit_ngram_model(
                read_validated_parquet(spark, documents, TEXT_SCHEMA)
            ),
            model,
        )
    return spark.read.json(f"{model}/summary.json")


def score_documents(
    spark: SparkSession, model: str, documents: Paths, output: str
) -> DataFrame:
    """Write each document's log10 probability and per-token ``perplexity`` under a saved language model."""
    require_path_absent(spark, output)
    ngram_model = language_model.load_ngram_model(spark, model)
    with scratch_scope(spark):
        scores = language_model.score_texts(
            read_validated_parquet(spark, documents, TEXT_SCHEMA), ngram_model
        )
        return write_table(
            scores.withColumn(
                "perplexity", F.pow(10.0, -F.col("score") / F.col("n_tokens"))
            ),
            output,
        )


JOBS = (
    remove_repeated_lines,
    export_prefix_trie,
    index_candidates,
    mine_negatives,
    train_toxicity_chain,
    screen_toxicity,
    train_language_model,
    score_documents,
)
