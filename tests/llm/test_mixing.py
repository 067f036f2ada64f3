import random
from collections import Counter, defaultdict

import pytest

from tests.llm.support import read_rows, split_words
from tests.support import assert_rows, executed_plan, create_df
from trailsift.llm import mixing, queries

DOCUMENT_SCHEMA = "doc_id bigint, text string, source string, copies string"
WEIGHT_SCHEMA = "source string, weight double"


def shares(sizes, weights, total):
    capped = {}
    while True:
        uncapped_weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        per_weight = (total - sum(capped.values())) / sum(uncapped_weights.values())
        targets = {
            source: weight * per_weight for source, weight in uncapped_weights.items()
        }
        if not (
            newly_capped := {
                source: 2.0 * sizes[source]
                for source in targets
                if targets[source] > 2 * sizes[source]
            }
        ):
            return capped | targets
        capped |= newly_capped


def assert_near_targets(report, sizes, targets):
    by_source = defaultdict(list)
    for row in report:
        by_source[row.source].append(row)
    for source, rows in by_source.items():
        assert_rows(
            {(row.source_size, row.target) for row in rows},
            [(sizes[source], targets.get(source, 0.0))],
        )
        assert (
            abs(sum(row.taken for row in rows) - rows[0].target)
            <= max(row.size for row in rows) / 2 + 0.5
        )
        assert all(
            row.taken == row.size * row.copies and row.copies in (0, 1, 2)
            for row in rows
        )


def test_cyclic_weights_are_assigned_in_code_point_order(spark):
    sources = create_df(
        spark, "source string", ("b",), (None,), ("😀",), ("～",), ("B",), ("",), ("b",)
    )
    expected = [
        ("", 3.0),
        ("B", 1.0),
        ("b", 2.0),
        ("～", 3.0),
        ("😀", 1.0),
        (None, 2.0),
    ]
    assert_rows(mixing.assign_cyclic_weights(sources, (3, 1, 2)), expected)


def test_mixes_are_near_targets_and_nested_on_edge_cases(
    spark, monkeypatch, as_if_huge
):
    monkeypatch.setattr(mixing, "BUCKET_BITS", 5)
    rng = random.Random(0)
    rows = [
        (
            n,
            "w " * rng.randrange(40),
            rng.choice(["big"] * 8 + ["small", None, "unweighted"]),
        )
        for n in range(900)
    ]
    rows += [
        (None, "no id", "big"),
        (901, None, "big"),
        (902, "", "wordless"),
        *[(903, "twice\tso", "big")] * 2,
    ]
    rows += [(904, "x" * 500_000, "big")]
    documents = create_df(spark, DOCUMENT_SCHEMA, *((*row, "clash") for row in rows))
    weights = {"big": 2.0, "small": 3.0, None: 0.2, "wordless": 1.0}
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))

    weights_df = create_df(
        spark, WEIGHT_SCHEMA, *weights.items(), ("big", None), ("absent", 9.0)
    )
    mix = mixing.plan_mix(documents, weights_df, [0.2, 1.3])
    reports = [mix.report(budget).collect() for budget in mix.budgets]
    for budget, report in zip(mix.budgets, reports):
        assert_near_targets(
            report, sizes, shares(sizes, weights, budget * sizes.total())
        )
    smaller_mix, larger_mix = (
        {row.doc_id: row.copies for row in report} for report in reports
    )
    assert all(smaller_mix[doc_id] <= larger_mix[doc_id] for doc_id in larger_mix)
    sampled = mix.take(documents.repartition(3), 1.3)
    assert_rows(
        sampled, [(*row, "clash") for row in rows for _ in range(larger_mix[row[0]])]
    )
    with pytest.raises(ValueError, match="planned"):
        mix.report(0.5)


def test_empty_input_returns_empty_mix(spark):
    documents = create_df(spark, DOCUMENT_SCHEMA)
    assert_rows(
        mixing.plan_mix(
            documents, mixing.assign_cyclic_weights(documents, [1]), [1]
        ).take(documents, 1),
        [],
    )


def test_source_mix(spark, larger_sample_dir):
    sizes = Counter()
    for text, source in read_rows(larger_sample_dir, "documents", "text", "source"):
        sizes[source] += len(split_words(text))
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted(sizes))}
    report = queries.source_mix(spark, larger_sample_dir)
    assert_near_targets(
        report.collect(), sizes, shares(sizes, weights, 1.5 * sizes.total())
    )
    assert "Sort" not in executed_plan(report)
