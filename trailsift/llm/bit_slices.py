"""Arithmetic on bit-sliced numbers (Rinfret, O'Neil and O'Neil, "Bit-sliced index arithmetic", SIGMOD 2001).

A bit-sliced number is a list of bitmaps, least significant first: bitmap ``i`` has bit ``i`` of every row's value,
64 rows to a word along the last axis. One bitwise operation thus works on 64 rows.
"""

from __future__ import annotations

from itertools import zip_longest

import numpy as np

Sliced = list[np.ndarray]


def to_bitmaps(flags: np.ndarray) -> np.ndarray:
    """Pack the last axis of ``flags`` into 64-bit words."""
    padding = [(0, 0)] * (flags.ndim - 1) + [(0, -flags.shape[-1] % 64)]
    return np.ascontiguousarray(
        np.packbits(np.pad(flags, padding), axis=-1, bitorder="little")
    ).view("<u8")


def to_flags(bitmaps: np.ndarray) -> np.ndarray:
    """One flag per row again, padding included."""
    return np.unpackbits(bitmaps.view(np.uint8), axis=-1, bitorder="little").view(bool)


def slice_values(values: np.ndarray) -> np.ndarray:
    """A matrix of non-negative integers, a row per item, as bitmaps by slice and attribute."""
    n_slices = max(1, int(values.max(initial=0)).bit_length())
    return np.stack(
        [to_bitmaps((values.T >> bit & 1).astype(bool)) for bit in range(n_slices)]
    )


def add(left: Sliced, right: Sliced) -> Sliced:
    """The sum, by a ripple-carry adder."""
    total, carry = [], 0
    for one, other in zip_longest(left, right, fillvalue=0):
        odd = one ^ other
        total.append(odd ^ carry)
        carry = (one & other) | (odd & carry)
    return [*total, carry]


def add_up(terms: Sliced) -> Sliced:
    """The sum over the first axis of each bitmap, by adding one half to the other until one term is left."""
    while (n_terms := len(terms[0])) > 1:
        if n_terms % 2:
            terms = [
                np.concatenate([bitmaps, np.zeros_like(bitmaps[:1])])
                for bitmaps in terms
            ]
        half = (n_terms + 1) // 2
        terms = add(
            [bitmaps[:half] for bitmaps in terms], [bitmaps[half:] for bitmaps in terms]
        )
    return [bitmaps[0] for bitmaps in terms]


def weighted_sums(slices: np.ndarray, weights: np.ndarray) -> tuple[Sliced, np.ndarray]:
    """For each row of ``weights``, every item's weighted sum of attributes, and by how much these are all too high.

    Each bit of a weight adds the attribute's slices, shifted. A negative weight takes their complement, which keeps
    all numbers unsigned and raises all sums alike.
    """
    n_slices, n_attributes, n_words = slices.shape
    operands = np.concatenate([slices, ~slices, np.zeros_like(slices[:, :1])], axis=1)
    operand_of = np.arange(n_attributes) + n_attributes * (weights < 0)
    zero = 2 * n_attributes
    magnitudes = np.abs(weights)
    n_bits = int(magnitudes.max()).bit_length()
    total = [np.zeros((len(weights), n_words), np.uint64)] * n_bits
    for bit in range(n_bits):
        used = (magnitudes >> bit & 1).astype(bool)
        if n_terms := used.sum(axis=1).max():
            picks = np.sort(np.where(used, operand_of, zero))[:, :n_terms].T
            total[bit:] = add(
                total[bit:],
                add_up([bitmaps.take(picks, axis=0) for bitmaps in operands]),
            )
    return total, (2**n_slices - 1) * np.where(weights < 0, magnitudes, 0).sum(
        axis=1
    ).astype(object)


def select_top(
    numbers: Sliced, eligible: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """The positions ``(sum, item)`` of the ``k`` highest ``eligible`` items of each sum, the first among equals.

    From the most significant slice down, items are found to be above the boundary, below it or still tied on it.
    Those tied after the last slice have exactly the same value, and the first of them fill the places left.
    """
    above, tied = np.zeros_like(eligible), eligible
    for bitmaps in reversed(numbers):
        leading = above | (tied & bitmaps)
        too_many = np.bitwise_count(leading).sum(axis=1, keepdims=True) > k
        above = np.where(too_many, above, leading)
        tied = tied & np.where(too_many, bitmaps, ~bitmaps)
    above, tied = to_flags(above), to_flags(tied)
    return np.nonzero(
        above | (tied & (tied.cumsum(axis=1) <= k - above.sum(axis=1, keepdims=True)))
    )


def read_values(numbers: Sliced, sums: np.ndarray, items: np.ndarray) -> np.ndarray:
    """The values at the positions ``(sums, items)``, as Python integers of any size."""
    words = items // 64
    shifts = (items % 64).astype(np.uint64)
    values = np.zeros(len(items), object)
    for bit, bitmaps in enumerate(numbers):
        values += (bitmaps[sums, words] >> shifts & 1).astype(object) << bit
    return values
