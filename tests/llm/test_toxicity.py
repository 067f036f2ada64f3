# The texts and their "toxic" words are synthetic test data.
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.support import TEXT_SCHEMA, random_text, read_rows
from tests.support import assert_rows, create_df
from trailsift.llm import queries, toxicity
from trailsift.llm.tables import load_corpus_table

EXAMPLE_SCHEMA = "text string, rude int, menacing int, toxic int, draw string"
CATEGORIES = ["rude", "menacing", "toxic"]


def example(seed):
    rng = random.Random(seed)
    rude = rng.random() < 0.2
    menacing = rng.random() < 0.15
    toxic_suffix = (
        rude * f" Zwarf{rng.choice(['s', 'ish', 'ed', ''])}!" + menacing * " vexx"
    )
    return (
        random_text(seed, 30) + toxic_suffix,
        int(rude),
        int(menacing),
        int(rude or menacing),
        "clash",
    )


@pytest.fixture(scope="module")
def chain(spark):
    edge_cases = [
        (None, 0, 0, 0, None),
        ("", None, None, None, None),
        ("vexx now", None, 1, 1, None),
        example(1),
    ]
    return toxicity.fit_chain(
        create_df(spark, EXAMPLE_SCHEMA, *map(example, range(400)), *edge_cases),
        CATEGORIES,
    )


def test_predicts_all_categories_correctly_on_unseen_texts(chain):
    texts, *labels, _ = zip(*map(example, range(1000, 1300)))
    assert (chain.predict(pa.array(texts)) > 0.5).tolist() == np.array(
        labels, bool
    ).tolist()


def test_later_models_use_earlier_categories_only(chain):
    assert not np.triu(chain.category_weights).any()
    assert (chain.category_weights[2, :2] > 0).any()


def reference_chain_probabilities(texts, labels, folds=4):
    """Return predicted probabilities from a classifier chain fitted by proximal gradient descent on all features (dense)."""
    words = [re.findall("[a-z]+", text.lower()) for text in texts]
    text_features = [
        {
            *row,
            *(f"{word[:n]}-" for word in row for n in range(4, min(len(word), 8) + 1)),
        }
        for row in words
    ]
    features = sorted(set().union(*text_features))
    train_matrix = score_matrix = np.array(
        [[1, *(feature in row for feature in features)] for row in text_features], float
    )

    def fit(inputs, targets):
        step_size, weights = 4 / np.linalg.norm(inputs, 2) ** 2, np.zeros(
            inputs.shape[1]
        )
        lookahead = weights
        l1_threshold = step_size * (np.arange(len(weights)) > 0)
        for step in range(3000):
            updated = lookahead + step_size * inputs.T @ (
                targets - 1 / (1 + np.exp(-inputs @ lookahead))
            )
            prev_weights, weights = weights, np.sign(updated) * np.maximum(
                np.abs(updated) - l1_threshold, 0
            )
            lookahead = weights + step / (step + 3) * (weights - prev_weights)
        return lambda rows: 1 / (1 + np.exp(-rows @ weights))

    for targets in np.array(labels, float):
        out_of_fold = np.zeros(len(texts))
        for held_out in (
            np.arange(len(texts)) % folds == fold for fold in range(folds)
        ):
            out_of_fold[held_out] = fit(train_matrix[~held_out], targets[~held_out])(
                train_matrix[held_out]
            )
        score_matrix = np.column_stack(
            [score_matrix, fit(train_matrix, targets)(score_matrix)]
        )
        train_matrix = np.column_stack([train_matrix, out_of_fold])
    return score_matrix[:, -len(labels) :].T


def test_uncapped_chain_matches_dense_reference_and_learns_negative_weights(
    spark, monkeypatch
):
    rng = random.Random(0)
    rows = []
    words = [*random_text(0, 30).split(), "zap", "vex", "fun"]
    for _ in range(300):
        sampled = rng.sample(words, 9)
        rude = "zap" in sampled and "fun" not in sampled
        menacing = "vex" in sampled
        rows.append(
            (" ".join(sampled), int(rude), int(menacing), int(rude or menacing), "")
        )
    examples = create_df(spark, EXAMPLE_SCHEMA, *rows)
    monkeypatch.setattr(toxicity, "MAX_FEATURES", 4)
    chain = toxicity.fit_chain(examples, CATEGORIES, max_features=None)
    texts, *labels, _ = zip(
        *examples.orderBy(F.xxhash64("text", *CATEGORIES)).collect()
    )
    assert chain.predict(pa.array(texts)) == pytest.approx(
        reference_chain_probabilities(texts, labels), abs=0.02
    )


def test_save_and_load_preserve_predictions(spark, chain, tmp_path):
    texts = pa.array([None, *(example(seed)[0] for seed in range(1000, 1050))])
    for name, fitted in {
        "full": chain,
        "empty": toxicity.fit_chain(create_df(spark, EXAMPLE_SCHEMA), CATEGORIES),
    }.items():
        toxicity.save_chain(spark, fitted, f"{tmp_path}/{name}")
        loaded = toxicity.load_chain(spark, f"{tmp_path}/{name}")
        assert loaded.categories == fitted.categories
        assert np.array_equal(loaded.predict(texts), fitted.predict(texts))
    with pytest.raises(FileExistsError):
        toxicity.save_chain(spark, chain, f"{tmp_path}/full")


def test_overfitted_model_gets_no_positive_weight_downstream(spark):
    noise = [
        (random_text(seed // 2, 3) + "." * (seed % 2), *[int(seed % 8 < 2)] * 3, "")
        for seed in range(200)
    ]
    chain = toxicity.fit_chain(
        create_df(spark, EXAMPLE_SCHEMA, *noise), CATEGORIES[:2], folds=1, penalty=0.1
    )
    assert chain.feature_weights[0].any()
    assert chain.category_weights[1, 0] <= 0


def test_scores_full_text_and_preserves_clean_edge_case_rows(spark, chain):
    long_text = random_text(5, 30) * 20_000
    clean_rows = [
        (None, None, "x"),
        (1, "", "x"),
        (2, "fine", None),
        (2, "fine", None),
        (3, long_text, "x"),
    ]
    documents = create_df(
        spark,
        f"{TEXT_SCHEMA}, toxicity string",
        *clean_rows,
        (4, f"{long_text} VEXX", "x"),
    )
    assert_rows(toxicity.drop_toxic(documents, chain), clean_rows)
    scored = toxicity.score_toxicity(documents, chain)
    assert_rows(
        scored.filter("toxicity.menacing > 0.5 and toxicity.rude < 0.5").select(
            "doc_id"
        ),
        [(4,)],
    )
    assert toxicity.drop_toxic(create_df(spark, TEXT_SCHEMA), chain).collect() == []


@pytest.mark.parametrize("rows", [[], [("calm", 0, 0, None, "")]])
def test_predicts_non_toxic_without_positive_examples(spark, rows):
    chain = toxicity.fit_chain(create_df(spark, EXAMPLE_SCHEMA, *rows), CATEGORIES)
    assert chain.predict(pa.array(["vexx", None])).max() < 1e-100


def test_caps_sample_size_and_splits_label_by_keyword(spark):
    documents = create_df(
        spark,
        TEXT_SCHEMA,
        *enumerate(["You IDIOT", "vile fool", "vexx", "trash day", None, ""], 1),
    )
    labels = create_df(
        spark,
        "doc_id bigint, toxic int",
        (1, 1),
        (1, 0),
        (2, 1),
        (3, 1),
        (4, 0),
        (5, 1),
        (6, None),
        (7, 1),
    )
    split = toxicity.split_label(
        toxicity.sample_labelled_documents(documents, labels, ["toxic"]), "toxic"
    )
    expected = [
        ("You IDIOT", 1, 0, 0, 1),
        ("vile fool", 1, 1, 0, 1),
        ("vexx", 0, 0, 1, 1),
        ("trash day", 0, 0, 0, 0),
    ]
    assert_rows(split, [*expected, (None, 0, 0, 1, 1)])
    assert (
        toxicity.sample_labelled_documents(
            documents, labels, ["toxic"], max_examples=2
        ).count()
        == 2
    )


@pytest.mark.parametrize(
    ("scale", "recall"),
    [("sf0.01", 0.8), ("sf0.1", 0.95)],
    ids=["400 labels", "4,000 labels"],
)
def test_toxicity_scores(spark, samples, scale, recall):
    # Any text containing an insult counts as toxic, even if unlabelled. Exclude "vile" because it is also a
    # non-toxic word in the sample's synthetic languages.
    insults = {word for words in toxicity.CATEGORY_WORDS.values() for word in words} - {
        "vile"
    }
    data_dir = str(samples / scale)
    flagged = dict(
        queries.toxicity_scores(spark, data_dir).select("doc_id", "toxic").collect()
    )
    texts = dict(read_rows(data_dir, "documents", "doc_id", "text"))
    insult_flags = [
        flagged[i]
        for i, text in texts.items()
        if not insults.isdisjoint(re.findall(r"\w+", text.lower()))
    ]
    clean_flags = [
        flagged[i]
        for i, toxic in read_rows(data_dir, "labels", "doc_id", "toxic")
        if not toxic
    ]
    assert (
        flagged.keys() == texts.keys()
        and np.mean(insult_flags) > recall
        and np.mean(clean_flags) < 0.01
    )


@pytest.mark.parametrize("max_features", [toxicity.MAX_FEATURES, None])
def test_held_out_accuracy_on_sample_corpus(spark, samples, max_features):
    documents, labels = (
        load_corpus_table(spark, str(samples / "sf0.1"), name)
        for name in ("documents", "labels")
    )
    held_out = F.col("doc_id") % 4 == 0
    examples = toxicity.split_label(
        toxicity.sample_labelled_documents(
            documents, labels.filter(~held_out), ["toxic"]
        ),
        "toxic",
    )
    chain = toxicity.fit_chain(
        examples, examples.columns[1:], max_features=max_features
    )
    scored = toxicity.score_toxicity(
        documents.join(labels.filter(held_out), "doc_id"), chain
    )
    flag_rates = dict(
        scored.groupBy("toxic")
        .agg(F.avg((F.col("toxicity.toxic") >= 0.5).cast("int")))
        .collect()
    )
    assert flag_rates[1] > 0.9 and flag_rates[0] < 0.01, flag_rates
