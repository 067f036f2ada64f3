"""Mix sources to target weights using hash-based sampling, without sorting any documents.

Every document has a deterministic sampling hash (``draw``). A source is repeated for as many full epochs as its target
allows, plus a partial epoch of the documents whose hash is below a threshold. The threshold comes from a histogram of
sizes by source and hash prefix; only the bucket that contains the target is refined further. A larger budget can only
raise a threshold, so the mixes for different budgets are nested: each contains the smaller ones.

A document's size is its word count, split on ASCII whitespace. Documents are never truncated.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailsift.llm.joins import get_columns
from trailsift.scaling import lookup, materialize, number_rows, release, spread

MAX_EPOCHS = 2
SAMPLING_HASH_BITS = 60
BUCKET_BITS = 12


def _source_key() -> Column:
    """Build a non-null join key from ``source`` that preserves its sort order, with nulls last."""
    return F.coalesce(
        F.concat(F.lit("+"), F.col("source").cast("string")), F.lit("-")
    ).alias("source_key")


def _sampling_hash(seed: int) -> Column:
    doc_hash = F.xxhash64(
        F.lit(seed), "doc_id", F.when(F.col("doc_id").isNull(), F.col("text"))
    )
    return F.shiftrightunsigned(doc_hash, 64 - SAMPLING_HASH_BITS).alias("draw")


def assign_cyclic_weights(documents: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Return ``(source, weight)``, assigning ``weights`` round-robin to sources in code point order, nulls last."""
    sources = number_rows(
        documents.select("source", _source_key()).distinct(),
        ["source_key"],
        "place",
        start=0,
    )
    weight = F.get(
        F.lit([float(weight) for weight in weights]),
        (F.col("place") % len(weights)).cast("int"),
    )
    return sources.select("source", weight.alias("weight"))


def _allocate_budget(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Allocate ``budget`` times the total word count by weight, redistributing the excess from capped sources."""
    capacity = F.col("source_size") * float(max_epochs)
    weight = F.col("weight")
    words_per_weight = 0.0
    while True:
        is_capped = capacity <= weight * words_per_weight
        remaining_budget = F.sum("source_size") * budget - F.sum(
            F.when(is_capped, capacity).otherwise(0)
        )
        next_words_per_weight = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_words_per_weight is None or next_words_per_weight <= words_per_weight:
            return sources.withColumns(
                {
                    "budget": F.lit(budget),
                    "target": F.least(capacity, weight * words_per_weight),
                }
            )
        words_per_weight = next_words_per_weight


def _compute_sampling_thresholds(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """For each ``(source_key, budget)``, find the hash threshold whose total sampled size is closest to ``n_wanted``."""
    sizes = sizes.filter(F.col("size") > 0)
    boundaries = targets.withColumn("bucket", F.lit(0).cast("bigint"))
    join_keys = ["source_key", "bucket"]
    hash_window = Window.partitionBy("source_key", "budget").orderBy("part")
    for shift in range(SAMPLING_HASH_BITS, 0, -BUCKET_BITS):
        boundary_docs = lookup(
            sizes.withColumn("bucket", F.shiftright("draw", shift)),
            boundaries,
            join_keys,
            "left_semi",
        )
        histogram = boundary_docs.groupBy(
            *join_keys, F.shiftright("draw", shift - BUCKET_BITS).alias("part")
        ).agg(
            F.sum("size").alias("size"),
            F.min("draw").alias("lowest"),
            F.max("draw").alias("highest"),
        )
        n_remaining = F.col("n_wanted") - (
            F.sum("size").over(hash_window) - F.col("size")
        )
        sub_buckets = histogram.join(
            boundaries.select(*join_keys, "budget", "n_wanted"), join_keys
        )
        sub_buckets = sub_buckets.withColumns(
            {"n_wanted": n_remaining, "bucket": F.col("part")}
        )
        previous_boundaries = boundaries
        boundaries = materialize(
            sub_buckets.filter("0 <= n_wanted and n_wanted < size").drop("part")
        )
        release(previous_boundaries)
        if boundaries.filter(F.col("lowest") < F.col("highest")).isEmpty():
            break
    threshold = F.col("lowest") + (2 * F.col("n_wanted") > F.col("size")).cast("bigint")
    return boundaries.select("source_key", "budget", threshold.alias("threshold"))


@dataclass(frozen=True)
class Mix:
    """A sampling plan from ``plan_mix``: materialized document ``sizes``, and ``quotas`` by source and budget."""

    sizes: DataFrame
    quotas: DataFrame
    budgets: tuple[float, ...]
    seed: int

    def _with_copies(self, df: DataFrame, budget: float) -> DataFrame:
        if budget not in self.budgets:
            raise ValueError(
                f"the mix was planned for the budgets {self.budgets}, not for {budget}"
            )
        joined = lookup(
            df,
            self.quotas.filter(F.col("budget") == budget),
            "source_key",
            like=self.sizes,
        )
        return joined.withColumn(
            "copies",
            (F.col("epochs") + (F.col("draw") < F.col("threshold")).cast("int")),
        )

    def report(self, budget: float) -> DataFrame:
        """Return each row's ``size``, source size and ``target``, sampled words (``taken``) and number of ``copies``."""
        sampled_words = (F.col("size") * F.col("copies")).alias("taken")
        columns = (
            "doc_id",
            "size",
            "source_size",
            "target",
            sampled_words,
            "source",
            "copies",
        )
        return self._with_copies(self.sizes, budget).select(*columns)

    def take(self, documents: DataFrame, budget: float) -> DataFrame:
        """Sample the ``documents`` the mix was planned for, returning each row unchanged, once per planned copy."""
        keyed_rows = documents.select(
            F.struct(*get_columns(documents)).alias("row"),
            _source_key(),
            _sampling_hash(self.seed),
        )
        repeats = F.explode(F.array_repeat(F.lit(0), F.col("copies")))
        return (
            self._with_copies(keyed_rows, budget).select("row", repeats).select("row.*")
        )


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    budgets: Sequence[float],
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
) -> Mix:
    """Plan a mix by ``source`` for each of ``budgets``, given as multiples of the total word count of ``documents``.

    ``weights`` has the columns ``source`` and ``weight``. No document is sampled more than ``max_epochs`` times. Each
    source comes within half a document of its target, and the boundary document is excluded on a tie.

    A null source is treated as a regular source. Sources without a positive weight are not sampled, and a source with
    multiple weights uses the largest. A null or empty text has size 0. Duplicate rows are all counted; rows with the
    same id, or with a null id and the same text, are included or excluded together. Other columns are ignored, and
    empty input yields an empty mix. The result depends on ``seed`` but not on row order or partitioning.
    """
    budgets = tuple(sorted({float(budget) for budget in budgets}))
    if not budgets or budgets[0] < 0 or max_epochs < 1:
        raise ValueError(
            "a mix needs budgets that are not negative, and at least one epoch"
        )
    word_count = (
        F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0))
        .cast("bigint")
        .alias("size")
    )
    texts = spread(documents.select("doc_id", "source", "text"))
    sizes = materialize(
        texts.select(
            "doc_id", "source", _source_key(), _sampling_hash(seed), word_count
        )
    )

    weights = weights.groupBy(_source_key()).agg(
        F.max(F.col("weight").cast("double")).alias("weight")
    )
    sources = (
        sizes.groupBy("source_key")
        .agg(F.sum("size").alias("source_size"))
        .join(weights, "source_key", "left")
    )
    sources = materialize(
        sources.withColumn(
            "weight", F.greatest(F.nanvl("weight", F.lit(0.0)), F.lit(0.0))
        )
    )
    targets = reduce(
        DataFrame.union,
        (_allocate_budget(sources, budget, max_epochs) for budget in budgets),
    )
    target_size = F.round("target").cast("bigint")
    epoch_size = F.greatest("source_size", F.lit(1))
    targets = targets.withColumns(
        {
            "epochs": ((target_size - target_size % epoch_size) / epoch_size).cast(
                "int"
            ),
            "n_wanted": target_size % epoch_size,
        }
    )

    thresholds = _compute_sampling_thresholds(
        sizes, targets.filter("n_wanted > 0").select("source_key", "budget", "n_wanted")
    )
    quotas = targets.join(thresholds, ["source_key", "budget"], "left").fillna(
        {"threshold": 0}
    )
    quotas = quotas.select(
        "source_key", "budget", "source_size", "target", "epochs", "threshold"
    )
    return Mix(sizes, materialize(quotas), budgets, seed)
