from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import pre_tokenizers

from tests.llm.support import encode_text, random_text, load_reference_tokenizer
from trailsift.llm import tokenizing

TEXT_FRAGMENTS = [
    *" \n\t.,'!$-|<aZé1Σ語😀İ\xa0\u2003\u3000\u0301\x85\x1c×",
    " the",
    "  ",
    "'s",
    "ing",
    "<|endoftext|>",
    "\r\n",
]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def both(request):
    tokenizer = load_reference_tokenizer(request.param)
    return tokenizer, tokenizing.CachingEncoder(tokenizer.to_str())


def assert_same_ids(tokenizer, encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    assert [ids[start:stop].tolist() for start, stop in pairwise(offsets)] == [
        encode_text(tokenizer, text) for text in texts
    ]


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.none()
        | st.text()
        | st.lists(st.sampled_from(TEXT_FRAGMENTS), min_size=8).map("".join),
        min_size=1,
    )
)
def test_token_ids_match_reference_tokenizer(both, texts):
    assert both[1].by_word
    assert_same_ids(*both, texts)


def test_token_ids_are_correct_after_cache_eviction(both):
    encoder = tokenizing.CachingEncoder(both[0].to_str(), cache_bytes=2000)
    for seed in (1, 2, 1, 3):
        assert_same_ids(both[0], encoder, [random_text(seed, 50)])


def test_add_prefix_space_disables_per_word_encoding():
    tokenizer = load_reference_tokenizer("byte_bpe_50k.json")
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    encoder = tokenizing.CachingEncoder(tokenizer.to_str())
    assert not encoder.by_word
    assert_same_ids(tokenizer, encoder, ["Hello, you there.", "word", ""])
