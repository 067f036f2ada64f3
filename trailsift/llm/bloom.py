"""A log-frequency Bloom filter (Talbot and Osborne, "Smoothed Bloom filter language models", EMNLP 2007).

A count is quantised to its bit length, called its *level*, and the key is inserted once for each level up to that.
A lookup probes the levels in order until one is absent, so a level is never underestimated and is overestimated by
one about 1% of the time. Each insertion sets a precomputed bit pattern in one 64-bit word, so a probe is a single
access to the filter (Putze, Sanders and Singler, "Cache-, hash- and space-efficient Bloom filters", WEA 2007).
"""

from __future__ import annotations

import numpy as np

from trailsift.llm.arrays import GOLDEN_GAMMA, deterministic_randoms, mix64

BITS_PER_INSERTION = 12
BITS_PER_PROBE = 5
N_PATTERNS = 1 << 14
MAX_LEVEL = 63

# Midpoint of the count range for each level: 0, 1, 2-3, 4-7 and so on.
LEVEL_COUNTS = np.array(
    [0.0, *((3 * 2.0 ** (level - 1) - 1) / 2 for level in range(1, MAX_LEVEL + 1))]
)

_PATTERNS = np.bitwise_or.reduce(
    1
    << (deterministic_randoms(BITS_PER_PROBE * N_PATTERNS, seed=2) & 63).reshape(
        -1, N_PATTERNS
    )
)


def _probe_locations(
    keys: np.ndarray, level: int, n_words: int | np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    hashes = mix64(keys + level * GOLDEN_GAMMA % 2**64)
    return ((hashes >> 32) * n_words >> 32).view(np.int64), _PATTERNS[
        hashes.view(np.int64) & N_PATTERNS - 1
    ]


def build_filter(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Build a filter from distinct 64-bit ``keys`` with positive ``counts``, sized by the number of insertions."""
    levels = np.frexp(counts)[1]
    words = np.zeros(int(levels.sum()) * BITS_PER_INSERTION // 64 + 1, np.uint64)
    for level in range(1, int(levels.max(initial=0)) + 1):
        np.bitwise_or.at(words, *_probe_locations(keys, level, len(words)))
        keys = keys[levels > level]
        levels = levels[levels > level]
    return words


def probe_levels(
    words: np.ndarray,
    keys: np.ndarray,
    extents: tuple[np.ndarray, np.ndarray] | None = None,
) -> np.ndarray:
    """Return the level of each key, or 0 if it is absent.

    ``words`` may hold several concatenated filters. ``extents`` then gives the offset and size of each key's filter.
    """
    starts, sizes = extents or (
        np.zeros(len(keys), np.int64),
        np.full(len(keys), len(words), np.int64),
    )
    levels = np.zeros(len(keys), np.uint8)
    active_idx = np.flatnonzero(sizes)
    for level in range(1, MAX_LEVEL + 1):
        word_idx, masks = _probe_locations(
            keys[active_idx], level, sizes[active_idx].view(np.uint64)
        )
        active_idx = active_idx.compress(
            words[starts[active_idx] + word_idx] & masks == masks
        )
        if not len(active_idx):
            break
        levels[active_idx] = level
    return levels
