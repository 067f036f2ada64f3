"""Predefined queries over a data directory containing the tables in ``trailsift.llm.tables.SCHEMAS``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trailsift.llm import (
    embedding_dedup,
    hard_negatives,
    language_model,
    line_dedup,
    packing,
    personal_data,
    prefix_trie,
    text_dedup,
    threads,
    token_files,
    top_k,
    toxicity,
)
from trailsift.llm.recipe import (
    MIX_BUDGET,
    load_packing_tokenizer,
    plan_source_mix,
    load_storage_tokenizer,
    fit_toxicity_chain,
)
from trailsift.llm.tables import load_corpus_table
from trailsift.scaling import scratch_path


def best_matching_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five other vectors by quantised inner product for each vector whose id is divisible by 50."""
    vectors = load_corpus_table(spark, data_dir, "embeddings")
    return top_k.top_inner_products(
        vectors, vectors.filter(F.col("vec_id") % 50 == 0), k=5
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a hash of unobfuscated PII spans, plus all spans as ``kind:start:end``."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    def count_plain_spans(kind: str) -> Column:
        return (
            F.size(F.filter(plain_spans, lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    plain_spans = F.filter("spans", lambda span: ~span["disguised"])
    return personal_data.find_personal_data(
        load_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        *map(count_plain_spans, personal_data.KINDS),
        F.sha2(format_spans(plain_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability per toxicity category and a ``toxic`` flag marking it for rejection."""
    chain = fit_toxicity_chain(spark, data_dir)
    scored = toxicity.score_toxicity(
        load_corpus_table(spark, data_dir, "documents"), chain
    )
    probabilities = (
        F.col("toxicity")[name].alias(f"p_{name}") for name in chain.categories
    )
    return scored.select(
        "doc_id",
        (F.col("toxicity.toxic") >= toxicity.THRESHOLD).alias("toxic"),
        *probabilities,
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained on 90% of the corpus; the rest is ``held_out``."""
    documents = load_corpus_table(spark, data_dir, "documents")
    held_out = (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10).eqNullSafe(
        0
    )
    model = language_model.fit_ngram_model(documents.filter(~held_out))
    train_tokens = F.lit(model.n_tokens).cast("bigint").alias("train_tokens")
    scores = language_model.score_with_baseline(documents, model).withColumn(
        "held_out", held_out
    )
    return scores.select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's link count (cosine similarity >= 0.98 within its label), duplicate group and keep flag."""
    return embedding_dedup.group_similar_vectors(
        load_corpus_table(spark, data_dir, "embeddings"), group="label"
    )


def conversation_training_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as training text, in reply order and with quotes removed."""
    return threads.format_conversations(
        threads.link_replies(load_corpus_table(spark, data_dir, "conversations"))
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as range-coded token ids, and read back each document's location, length and checksum."""
    path = scratch_path(spark, "tokens")
    token_files.write_token_files(
        load_corpus_table(spark, data_dir, "documents"),
        path,
        load_storage_tokenizer(spark),
    )
    return (
        token_files.read_token_files(spark, path)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and token id checksum."""
    pieces = packing.split_into_pieces(
        load_corpus_table(spark, data_dir, "documents"), load_packing_tokenizer(spark)
    )
    return packing.pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group (Jaccard similarity >= 0.75 on 5-word shingles) and keep flag."""
    return text_dedup.group_similar_texts(
        load_corpus_table(spark, data_dir, "documents")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and its source's target for a mix 1.5 times the corpus size."""
    return plan_source_mix(load_corpus_table(spark, data_dir, "documents")).report(
        MIX_BUDGET
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines seen in earlier documents; return per-document total and dropped counts and a hash of the rest."""
    cleaned = line_dedup.drop_repeated_lines(
        load_corpus_table(spark, data_dir, "documents")
    )
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def describe_prefixes(
    messages: DataFrame, conversations: DataFrame | None = None
) -> DataFrame:
    """Return the prefix trie nodes for ``messages``, each with a hash of the conversation ids that end there."""
    trie = prefix_trie.build_prefix_trie(messages, conversations)
    nodes = trie.nodes.join(
        prefix_trie.hash_terminal_ids(trie.ends), "node", "left"
    ).drop("node")
    return nodes.withColumn(
        "ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256))
    )


def mine_sampled_hard_negatives(vectors: DataFrame) -> DataFrame:
    """Mine hard negatives from all rows for the anchors whose id is divisible by 100."""
    return hard_negatives.mine_hard_negatives(
        vectors, vectors.filter(F.col("vec_id") % 100 == 0)
    )
