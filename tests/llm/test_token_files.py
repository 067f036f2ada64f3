from itertools import accumulate

import numpy as np
import pytest

from tests.llm.support import (
    TEXT_SCHEMA,
    as_bytes,
    checksum,
    encode_text,
    random_text,
    load_reference_tokenizer,
    read_rows,
)
from tests.support import assert_rows, create_df
from trailsift.llm import queries, recipe, token_files
from trailsift.llm.range_coder import (
    MAX_ID,
    CorruptBlockError,
    decode_block,
    encode_block,
)

RNG = np.random.default_rng(0)
BLOCKS = {
    "one id": [7],
    "one value": [MAX_ID] * 3000,
    "ragged lanes": RNG.integers(3, size=1025),
    "skewed": RNG.zipf(1.3, 200_000) % 50_000,
    "all different": RNG.permutation(70_000),
}


@pytest.mark.parametrize("name", BLOCKS)
def test_block_round_trip(name):
    assert decode_block(encode_block(BLOCKS[name])).tolist() == list(BLOCKS[name])


def test_each_context_order_improves_compression():
    rng = np.random.default_rng(1)
    transitions = rng.integers(64, size=(64, 64))
    order_1 = [0]
    order_2 = [0, 0]
    for noise in rng.integers(640, size=200_000).tolist():
        order_1.append(noise if noise < 64 else (order_1[-1] * 5 + 1) % 64)
        order_2.append(noise if noise < 64 else transitions[order_2[-2], order_2[-1]])
    order_0 = rng.geometric(0.5, 200_000)
    assert [
        8 * len(encode_block(ids)) / len(ids) < 2.9
        for ids in (order_0, order_1, order_2)
    ] == [True] * 3
    assert 8 * len(encode_block(rng.integers(64, size=200_000))) / 200_000 < 6.3


@pytest.mark.parametrize("place", [0, 5, 30, 400, -1])
def test_detects_block_corruption(place):
    # Corrupt the block deliberately by flipping one bit.
    block = bytearray(encode_block(np.arange(600) % 300))
    block[place] ^= 1
    with pytest.raises(CorruptBlockError):
        decode_block(bytes(block))


def test_edge_case_rows_round_trip_in_doc_id_order(spark, tmp_path, many_partitions):
    rows = [
        (None, "no id"),
        (-1, None),
        (0, ""),
        (1, "Twice"),
        (1, "Twice"),
        (2, random_text(0, 500) * 200),
    ]
    rows += [(n, random_text(n, 40)) for n in range(10, 70)]
    documents = create_df(
        spark,
        f"{TEXT_SCHEMA}, draw string",
        *((*row, "clash") for row in reversed(rows)),
    )
    path = str(tmp_path / "tokens")
    token_files.write_token_files(
        documents, path, recipe.load_storage_tokenizer(spark), block_ids=500
    )

    tokenizer = load_reference_tokenizer("word_bpe_49k.json")
    ids = [encode_text(tokenizer, text, 2) for _, text in rows]
    expected = zip(
        (row[0] for row in rows),
        accumulate(map(len, ids), initial=0),
        map(len, ids),
        map(as_bytes, ids),
    )
    assert_rows(token_files.read_token_files(spark, path), expected)
    assert (
        spark.read.parquet(f"{path}/blocks").count()
        > spark.read.parquet(f"{path}/parts").count()
        > 1
    )
    with pytest.raises(FileExistsError):
        token_files.write_token_files(
            documents, path, recipe.load_storage_tokenizer(spark)
        )


def test_empty_corpus_round_trip(spark, tmp_path):
    token_files.write_token_files(
        create_df(spark, TEXT_SCHEMA),
        str(tmp_path / "tokens"),
        recipe.load_storage_tokenizer(spark),
    )
    assert_rows(token_files.read_token_files(spark, str(tmp_path / "tokens")), [])


def test_stored_token_ids(spark, sample_dir):
    doc_ids, texts = zip(*sorted(read_rows(sample_dir, "documents", "doc_id", "text")))
    tokenizer = load_reference_tokenizer("word_bpe_49k.json")
    ids = [encode_text(tokenizer, text, 2) for text in texts]
    expected = zip(
        doc_ids, accumulate(map(len, ids), initial=0), map(len, ids), map(checksum, ids)
    )
    assert_rows(queries.stored_token_ids(spark, sample_dir), expected)
