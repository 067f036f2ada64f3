"""Text shingling, and compact MinHash sketches that replace the shingle sets until a candidate pair is verified."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from trailsift.llm.arrays import (
    GOLDEN_GAMMA,
    distinct,
    deterministic_randoms,
    mix64,
    pack_rows,
    unpack_rows,
)
from trailsift.llm.words import Words, text_batches

# A signature keeps the low 16 bits of each minimum (Li and König, "b-bit minwise hashing", WWW 2010).
SYMBOL_DTYPE = np.uint16

PARITY_BITS = 1024
SHINGLE_BATCH_SIZE = 2048

SKETCH_SCHEMA = (
    "doc_id bigint, n_shingles bigint, digest binary, signature binary, parities binary"
)


def hash_shingles(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct shingles.

    A non-empty text with fewer than ``shingle_words`` words yields a single shingle.
    """
    words = Words.between_spaces(texts)
    padded = np.insert(words.hashes(), np.repeat(words.bounds[1:], shingle_words), 0)
    shingles = np.zeros(len(padded) - shingle_words + 1, np.uint64)
    for shift in range(shingle_words):
        shingles *= GOLDEN_GAMMA
        shingles += padded[shift : shift + len(shingles)]
    shingles, n_words = mix64(shingles), np.diff(words.bounds)
    starts = words.bounds[:-1] + shingle_words * np.arange(len(texts))
    stops = starts + np.maximum(n_words - shingle_words + 1, n_words > 0)
    return [
        distinct(shingles[start:stop])
        for start, stop in zip(starts.tolist(), stops.tolist())
    ]


def sketch_texts(
    documents: DataFrame, shingle_words: int, signature_length: int
) -> DataFrame:
    """Compute the size, 128-bit digest, MinHash signature and parity bitmap of each row's shingle set.

    Parity bit ``i`` is set if an odd number of shingles hash to ``i``. The Hamming distance between two bitmaps is a
    lower bound on the size of the sets' symmetric difference (Sandes, Teodoro and Melo, "Bitmap filter", 2017).
    """
    multipliers = (
        deterministic_randoms(signature_length, seed=0).astype(np.uint32)[:, None] | 1
    )

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches):
            shingle_sets = hash_shingles(batch["text"], shingle_words)
            min_hashes = np.full(
                (len(shingle_sets), signature_length), 2**32 - 1, np.uint32
            )
            parities = np.empty((len(shingle_sets), PARITY_BITS // 8), np.uint8)
            for row, shingles in enumerate(shingle_sets):
                for start in range(0, len(shingles), SHINGLE_BATCH_SIZE):
                    odd_hashes = (
                        shingles[start : start + SHINGLE_BATCH_SIZE].astype(np.uint32)
                        | 1
                    )
                    np.minimum(
                        min_hashes[row],
                        (multipliers * odd_hashes).min(axis=1),
                        out=min_hashes[row],
                    )
                bit_indices = (shingles >> 32).view(np.int64) & PARITY_BITS - 1
                parities[row] = np.packbits(
                    np.bincount(bit_indices, minlength=PARITY_BITS).astype(np.uint8) & 1
                )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": [len(shingles) for shingles in shingle_sets],
                    "digest": [
                        hashlib.blake2b(shingles, digest_size=16).digest()
                        for shingles in shingle_sets
                    ],
                    "signature": pack_rows((min_hashes >> 1).astype(SYMBOL_DTYPE)),
                    "parities": pack_rows(parities),
                }
            )

    return documents.mapInArrow(sketch_batches, SKETCH_SCHEMA)


class OverlapBounds:
    """Upper bounds on pairwise Jaccard similarity in a batch of sketches, from set sizes and parity bitmaps."""

    def __init__(self, sketches: pa.RecordBatch) -> None:
        self._sizes = sketches["n_shingles"].to_numpy()
        self._parities = unpack_rows(sketches["parities"], np.uint64)

    def may_reach(
        self, percent: int, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Return a mask that is False only for pairs whose Jaccard similarity is guaranteed to be below ``percent``."""
        left_sizes = self._sizes[left]
        right_sizes = self._sizes[right]
        is_candidate = 100 * np.minimum(
            left_sizes, right_sizes
        ) >= percent * np.maximum(left_sizes, right_sizes)
        candidates = np.flatnonzero(is_candidate)
        parity_diff = self._parities.take(
            left[candidates], axis=0
        ) ^ self._parities.take(right[candidates], axis=0)
        hamming_distances = np.bitwise_count(parity_diff).sum(axis=1, dtype=np.int64)
        is_candidate[candidates] = (100 + percent) * hamming_distances <= (
            100 - percent
        ) * (left_sizes + right_sizes)[candidates]
        return is_candidate
