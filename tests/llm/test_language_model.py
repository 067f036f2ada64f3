import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import TEXT_SCHEMA, random_text, read_rows, split_words
from tests.support import assert_rows, executed_plan, create_df, sum_plan_metric
from trailsift.llm import bloom, language_model, queries, sharded
from trailsift.llm.arrays import counts_to_offsets, deterministic_randoms
from trailsift.llm.words import Words
from trailsift.scaling import scratch_scope, skew

END_TOKEN = " "


def tokenize(text):
    return [*split_words(text), END_TOKEN]


def reference_base_scores(train_texts, rows):
    counts = Counter(token for text in train_texts for token in tokenize(text))
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    for doc_id, text, *_ in rows:
        freqs = [counts[token] for token in tokenize(text)]
        yield doc_id, len(freqs), sum(map(bool, freqs)), math.fsum(
            math.log10((n + 0.1) / smoothed_total) for n in freqs
        )


def reference_ngram_score(train_texts, text, order):
    def ngrams(tokens):
        padded = [END_TOKEN, *tokens]
        ends = range(2, len(tokens) + 2)
        return [
            [tuple(padded[end - n : end]) for n in range(1, min(order, end) + 1)]
            for end in ends
        ]

    counts = Counter(
        ngram
        for doc in train_texts
        for suffixes in ngrams(tokenize(doc))
        for ngram in suffixes
    )
    unigram_counts = [n for ngram, n in counts.items() if len(ngram) == 1]
    total = 0.0
    for unigram, *higher_order in ngrams(tokenize(text)):
        probability = (bloom.LEVEL_COUNTS[counts[unigram].bit_length()] + 0.1) / (
            sum(unigram_counts) + 0.1 * (len(unigram_counts) + 1)
        )
        for ngram in higher_order:
            n, context_count = (
                bloom.LEVEL_COUNTS[counts[key].bit_length()]
                for key in (ngram, ngram[:-1])
            )
            weight = (
                language_model.CONTEXT_WEIGHT
                * context_count
                / (context_count + language_model.CONTEXT_PRIOR)
            )
            probability = (1 - weight) * probability + weight * n / max(
                context_count, 1
            )
        total += math.log10(probability)
    return total


def test_word_hashes_match_iff_words_are_equal():
    texts = [
        None,
        "A a\tÉ\x0bé\xa0x",
        "",
        "a",
        "a\x00 abcdefgh abcdefghi ABCDEFGHI abcdefghj",
        "\n",
    ]
    texts += ["12345678aaaaaaaabbbbbbbb 12345678bbbbbbbbaaaaaaaa \x1c"]
    words = Words.between_spaces(pa.array(["skipped", *texts])[1:])
    expected = [split_words(text) for text in texts]
    assert np.diff(words.bounds).tolist() == list(map(len, expected))
    word_hash_pairs = set(zip(sum(expected, []), words.hashes().tolist(), strict=True))
    assert (
        len(word_hash_pairs)
        == len(dict(word_hash_pairs))
        == len(set(dict(word_hash_pairs).values()))
    )


def test_bloom_filter_never_undercounts_and_rarely_overcounts():
    keys = deterministic_randoms(40_000, seed=1)
    counts = np.random.default_rng(0).zipf(1.8, 20_000)
    expected = np.array([int(n).bit_length() for n in counts] + [0] * 20_000)
    actual = bloom.probe_levels(bloom.build_filter(keys[:20_000], counts), keys)
    assert (actual >= expected).all() and np.mean(actual > expected) < 0.015


@pytest.mark.parametrize("order", [2, 3])
def test_scores_match_reference_without_false_positives(spark, monkeypatch, order):
    monkeypatch.setattr(bloom, "BITS_PER_INSERTION", 2000)
    train_texts = [
        "the cat sat",
        "The cat ran far",
        "a cat sat",
        "the cat sat",
        "",
        None,
    ]
    model = language_model.fit_ngram_model(
        create_df(spark, TEXT_SCHEMA, *enumerate(train_texts)), order
    )
    rows = list(enumerate(["the cat sat", "sat cat the", "the dog", None, "cat"]))
    scores = language_model.score_texts(
        create_df(spark, TEXT_SCHEMA, *rows).coalesce(1), model
    ).select("doc_id", "score")
    assert_rows(
        scores,
        [
            (doc_id, reference_ngram_score(train_texts, text, order))
            for doc_id, text in rows
        ],
    )


def test_broadcast_and_shuffle_scores_match_on_edge_cases(spark, monkeypatch):
    monkeypatch.setattr(sharded, "BATCH_BYTES", 300)
    monkeypatch.setattr(sharded, "QUESTION_BYTES", 100)
    texts = [
        (None, "no id"),
        (1, None),
        (2, ""),
        (3, "Twice"),
        (3, "Twice"),
        (4, random_text(0, 200_000)),
    ]
    rows = [
        (*row, "clash")
        for row in [*texts, *((n, random_text(n % 9, n)) for n in range(10, 50))]
    ]
    documents = create_df(spark, f"{TEXT_SCHEMA}, score string", *rows)
    model = language_model.fit_ngram_model(documents.filter("doc_id < 30"))
    broadcast, shuffled = (
        language_model.score_texts(documents, model, limit) for limit in (1 << 30, 0)
    )
    assert "hashpartitioning(shard" in executed_plan(
        shuffled
    ) and "hashpartitioning" not in executed_plan(broadcast)
    broadcast, shuffled = (
        language_model.score_with_baseline(documents, model, limit)
        for limit in (1 << 30, 0)
    )
    assert_rows(shuffled, broadcast.collect())
    assert_rows(
        broadcast.drop("score"),
        reference_base_scores([text for i, text, _ in rows[1:] if i < 30], rows),
    )


def test_only_hot_shards_are_replicated_regardless_of_batch_count(
    spark, as_if_huge, monkeypatch
):
    monkeypatch.setattr(sharded, "BATCH_BYTES", 1)
    texts = create_df(
        spark, TEXT_SCHEMA, *((n, f"the {random_text(n, 2)}") for n in range(3000))
    )
    model = language_model.fit_ngram_model(texts)
    shuffled = language_model.score_texts(texts, model, broadcast_bytes=0)
    n_shards = model.levels.shards.count()
    assert (
        n_shards
        < sum_plan_metric(shuffled, "Generate", "numOutputRows")
        <= n_shards + 8 * skew.SALTS_PER_PARTITION
    )
    assert_rows(shuffled, language_model.score_texts(texts, model).collect())


def test_saved_model_gives_same_scores_after_scratch_cleanup(spark, tmp_path):
    texts = create_df(
        spark,
        TEXT_SCHEMA,
        *((n, random_text(n % 7, 30)) for n in range(10)),
        (10, None),
    )
    with scratch_scope(spark):
        model = language_model.fit_ngram_model(texts.filter("doc_id < 5"), order=3)
        expected = language_model.score_with_baseline(texts, model).collect()
        language_model.save_ngram_model(model, f"{tmp_path}/model")
    loaded = language_model.load_ngram_model(spark, f"{tmp_path}/model")
    assert_rows(language_model.score_with_baseline(texts, loaded), expected)


def test_empty_model_treats_all_tokens_as_unknown(spark):
    model = language_model.fit_ngram_model(create_df(spark, TEXT_SCHEMA))
    assert_rows(
        language_model.score_with_baseline(
            create_df(spark, TEXT_SCHEMA, (1, "a b")), model
        ),
        [(1, 3, 0, 0.0, 0.0)],
    )
    assert_rows(
        language_model.score_with_baseline(create_df(spark, TEXT_SCHEMA), model), []
    )


def test_language_model_scores_beat_baseline_on_held_out_texts(
    spark, larger_sample_dir
):
    rows = read_rows(larger_sample_dir, "documents", "doc_id", "text")
    train_docs = {
        doc_id: text for doc_id, text in rows if zlib.crc32(str(doc_id).encode()) % 10
    }
    scores = queries.language_model_scores(spark, larger_sample_dir).collect()
    assert_rows(
        [(s.doc_id, s.n_tokens, s.n_known, s.base_score) for s in scores],
        reference_base_scores(train_docs.values(), rows),
    )
    assert {s.doc_id for s in scores if not s.held_out} == set(train_docs)
    assert {s.train_tokens for s in scores} == {
        sum(len(tokenize(text)) for text in train_docs.values())
    }
    assert sum(s.score - s.base_score for s in scores if s.held_out) > 0


def test_concatenated_bloom_filters_match_individual_filters():
    keys = deterministic_randoms(4000, seed=5)
    shards = sharded.assign_shards(keys, 4)
    counts = np.arange(1, 4001)
    filters = [
        bloom.build_filter(keys[shards == shard], counts[shards == shard])
        for shard in range(3)
    ]
    buffer = sharded.ShardBuffer(
        np.concatenate(filters), counts_to_offsets([*map(len, filters), 0])
    )
    levels = bloom.probe_levels(buffer.words, keys, buffer.extents(keys))
    for shard, shard_filter in enumerate(filters):
        assert np.array_equal(
            levels[shards == shard],
            bloom.probe_levels(shard_filter, keys[shards == shard]),
        )
    assert not levels[shards == 3].any()
