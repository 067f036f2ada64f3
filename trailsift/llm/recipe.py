"""Production settings shared by the built-in queries and the corpus pipeline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trailsift.llm import mixing, toxicity
from trailsift.llm.tables import load_corpus_table
from trailsift.llm.tokenizing import SharedTokenizer, vocabulary_path
from trailsift.scaling import scratch_scope

# Weights are assigned to sources round-robin. The total budget is a multiple of the corpus word count.
MIX_WEIGHTS = (3, 1, 2)
MIX_BUDGET = 1.5


def load_storage_tokenizer(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> SharedTokenizer:
    """Load the tokenizer used for token files."""
    return SharedTokenizer(
        spark, vocabulary_path("word_bpe_49k.json", tokenizer_dir), end_id=2
    )


def load_packing_tokenizer(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> SharedTokenizer:
    """Load the tokenizer used for sequence packing."""
    return SharedTokenizer(
        spark, vocabulary_path("byte_bpe_50k.json", tokenizer_dir), end_id=0
    )


def fit_toxicity_chain(spark: SparkSession, data_dir: str) -> toxicity.ClassifierChain:
    """Fit the classifier chain (insult, contempt, other, toxic) on the labelled documents in ``data_dir``."""
    documents, labels = (
        load_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    with scratch_scope(spark):
        examples = toxicity.split_label(
            toxicity.sample_labelled_documents(documents, labels, ["toxic"]), "toxic"
        )
        return toxicity.fit_chain(examples, examples.columns[1:])


def plan_source_mix(documents: DataFrame) -> mixing.Mix:
    """Plan the source mix using ``MIX_WEIGHTS`` and ``MIX_BUDGET``."""
    return mixing.plan_mix(
        documents, mixing.assign_cyclic_weights(documents, MIX_WEIGHTS), [MIX_BUDGET]
    )
