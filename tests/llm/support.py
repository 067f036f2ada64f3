"""Reference implementations of the corpus operators, and synthetic text generators for testing them."""

from __future__ import annotations

import os
import random
import re
import string
import struct
import zlib
from itertools import combinations
from pathlib import Path

import pyarrow.parquet as pq
from tokenizers import Tokenizer

from tests import brute_force

TEXT_SCHEMA = "doc_id bigint, text string"

_LOWER_ASCII = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def random_words(seed: int, n_words: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices("bdegiklmnoprstu", k=rng.randint(2, 11)))
        for _ in range(n_words)
    ]


def random_text(seed: int, n_words: int) -> str:
    return " ".join(random_words(seed, n_words))


def read_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(Path(data_dir, f"{table}.parquet"), columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER_ASCII))


def extract_shingles(text: str | None) -> set[tuple[str, ...]]:
    words = split_words(text)
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def reference_text_groups(rows: list[tuple]) -> list[tuple]:
    """Compute the expected ``(doc_id, n_shingles, component_id, kept)`` rows from all-pairs Jaccard similarity."""
    shingle_sets = [(doc_id, extract_shingles(text)) for doc_id, text, *_ in rows]
    candidates = [
        (doc_id, shingles)
        for doc_id, shingles in shingle_sets
        if doc_id is not None and shingles
    ]
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(candidates, 2)
        if 4 * (n := len(a & b)) >= 3 * (len(a) + len(b) - n)
    ]
    component_ids = brute_force.components(edges)
    return [
        (i, len(shingles), component_ids.get(i, i), component_ids.get(i, i) == i)
        for i, shingles in shingle_sets
    ]


def load_reference_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], name)))


def encode_text(tokenizer: Tokenizer, text: str | None, *suffix_ids: int) -> list[int]:
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, *suffix_ids]


def as_bytes(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def checksum(ids: list[int]) -> int:
    return zlib.crc32(as_bytes(ids))
