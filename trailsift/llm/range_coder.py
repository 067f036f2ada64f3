"""Compress blocks of token ids with an adaptive context-mixing range coder.

Three predictions are mixed for each id: the likely successor of the previous two ids (order 2), the likely successor
of the previous id (order 1), and the running id frequencies (order 0). Mixing weights are learned per *state*, which
encodes the recent accuracy of the order-1 and order-2 predictions and whether they agree. The model is reset for each
block, so blocks decode independently.

A block is split into lanes that advance in lockstep, each with its own coder but sharing one model, so NumPy can
vectorise each step over thousands of lanes. Integer-only arithmetic makes decoding deterministic across platforms.

Layout, little-endian: ``HEADER``; the zlib-compressed table, holding the block's delta-encoded distinct ids and then
each lane's word count; the lanes' 32-bit words; the CRC-32 of all preceding bytes.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

from trailsift.llm.arrays import counts_to_offsets

MAGIC = b"TSR1"

# Magic, number of ids, number of lanes, table size in bytes, CRC-32 of the ids.
HEADER = "<4sIIII"

MAX_ID = (1 << 20) - 1
LANE_IDS = 500

_WEIGHT_BITS, _MAX_FREQUENCY_BITS = 10, 20
_ORDER_2_SLOTS = 1 << 16
_N_STATES = 32
_REFRESH_STEPS = 32
_LOW_HALF = (1 << 32) - 1

# Bounds on a coder's range. Below the minimum, the coder renormalises by shifting out a word.
_MIN_RANGE, _FULL_RANGE = 1 << 30, (1 << 62) - 1


class CorruptBlockError(ValueError):
    """Raised when a block of token ids fails a format or checksum check."""


def _counts_to_intervals(counts: np.ndarray, bits: int) -> np.ndarray:
    """Split ``2 ** bits`` into non-empty intervals proportional to ``counts`` along the last axis.

    Each interval is packed as ``start << 32 | size``.
    """
    sizes = 1 + counts * ((1 << bits) - counts.shape[-1]) // counts.sum(
        axis=-1, keepdims=True
    )
    return (np.cumsum(sizes, axis=-1) - sizes << 32 | sizes).ravel()


class _ContextModel:
    """Adaptive probability model maintained identically by the encoder and decoder.

    Each state has three subintervals in ``shares``: order 2, order 1 and order 0. Within the order-0 share, symbol
    ``s`` has the interval ``entries[s + 1]``. Entry 0 spans the whole share and is used when a prediction is correct.
    """

    def __init__(self, n_symbols: int, n_lanes: int) -> None:
        self.frequency_bits = min(
            _MAX_FREQUENCY_BITS, max(12, n_symbols.bit_length() + 4)
        )
        self._contexts = [np.zeros(n_lanes, np.int64)] * 2
        # Order-1 and order-2 tables: each context's slot holds a prediction, with its confidence in the low two bits.
        self._tables = [
            np.zeros(size, np.int32) for size in (n_symbols, _ORDER_2_SLOTS)
        ]
        self._entry_counts = np.ones(n_symbols + 1, np.int64)
        self._share_counts = np.ones(_N_STATES * 3, np.int64)
        self._n_steps = 0
        self._refresh()

    def _refresh(self) -> None:
        self.shares = _counts_to_intervals(
            self._share_counts.reshape(-1, 3), _WEIGHT_BITS
        )
        self.entries = np.append(
            1 << self.frequency_bits,
            _counts_to_intervals(self._entry_counts[1:], self.frequency_bits),
        )
        self._symbol_at = None

    def symbols_at(self, points: np.ndarray) -> np.ndarray:
        """Return the symbols whose order-0 intervals contain ``points``."""
        if self._symbol_at is None:
            sizes = np.diff(self.entries[1:] >> 32, append=1 << self.frequency_bits)
            self._symbol_at = np.repeat(
                np.arange(len(sizes), dtype=np.min_scalar_type(-len(sizes))), sizes
            )
        return self._symbol_at[points]

    def predict(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each lane's order-1 and order-2 predictions and its state's base index into ``shares``."""
        order1_slots, order2_slots = self._slots = [
            table[context] for table, context in zip(self._tables, self._contexts)
        ]
        order1_pred, order2_pred = self._guesses = order1_slots >> 2, order2_slots >> 2
        order1_conf, order2_conf = self._trusts = (
            order1_slots.astype(np.int8) & 3,
            order2_slots.astype(np.int8) & 3,
        )
        state = (
            8 * order2_conf
            + 2 * order1_conf
            + (order1_pred == order2_pred).view(np.int8)
        )
        return order1_pred, order2_pred, 3 * state

    def learn(
        self, symbols: np.ndarray, share_idx: np.ndarray, entry_idx: np.ndarray
    ) -> None:
        """Update the model. Confidence rises on a hit and falls on a miss; zero-confidence predictions are replaced."""
        for order, (slots, pred, confidence) in enumerate(
            zip(self._slots, self._guesses, self._trusts)
        ):
            is_hit = pred == symbols
            delta = (is_hit & (confidence < 3)).view(np.int8) - (
                ~is_hit & (confidence > 0)
            ).view(np.int8)
            self._tables[order][self._contexts[order]] = (
                slots + delta + (symbols - pred << 2) * (confidence == 0)
            )
        last_symbols = symbols.astype(np.int64)
        self._contexts = [
            last_symbols,
            (self._contexts[0] * 40_503 + last_symbols) & _ORDER_2_SLOTS - 1,
        ]
        np.add.at(self._entry_counts, entry_idx, 1)
        np.add.at(self._share_counts, share_idx, 1)
        self._n_steps += 1
        if self._n_steps % _REFRESH_STEPS == 0 or self._n_steps.bit_count() == 1:
            self._refresh()


def _encode_lanes(
    symbols_by_step: np.ndarray, n_symbols: int
) -> tuple[np.ndarray, np.ndarray]:
    """Encode all lanes and return their words, concatenated in lane order, and the word count per lane."""
    n_lanes = symbols_by_step.shape[1]
    model = _ContextModel(n_symbols, n_lanes)
    low = np.zeros(n_lanes, np.int64)
    width = np.full(n_lanes, _FULL_RANGE)
    lanes, words = [], []
    for symbols in symbols_by_step:
        order1_pred, order2_pred, share_idx = model.predict()
        order2_missed = symbols != order2_pred
        both_missed = order2_missed & (symbols != order1_pred)
        share_idx = (share_idx + order2_missed + both_missed).astype(np.int64)
        entry_idx = ((symbols + 1) * both_missed).astype(np.int64)
        for interval, bits in (
            (model.shares[share_idx], _WEIGHT_BITS),
            (model.entries[entry_idx], model.frequency_bits),
        ):
            width >>= bits
            low += width * (interval >> 32)
            width *= interval & _LOW_HALF

        renorm_lanes = np.flatnonzero(width < _MIN_RANGE)
        renorm_low = low[renorm_lanes]
        lanes.append(renorm_lanes)
        words.append(renorm_low >> 30)
        low[renorm_lanes] = (renorm_low & _MIN_RANGE - 1) << 32
        width[renorm_lanes] <<= 32
        model.learn(symbols, share_idx, entry_idx)

    lanes = np.concatenate([*lanes, np.arange(n_lanes), np.arange(n_lanes)]).astype(
        np.min_scalar_type(n_lanes)
    )
    words = np.concatenate([*words, low >> 30, (low & _MIN_RANGE - 1) << 2])[
        np.argsort(lanes, kind="stable")
    ]
    # Propagate carries into the preceding word. A lane's first word cannot overflow, as its code value is below 1.
    while len(overflow_idx := np.flatnonzero(words >> 32)):
        words[overflow_idx] -= 1 << 32
        words[overflow_idx - 1] += 1
    return words, np.bincount(lanes)


def _decode_lanes(
    words: np.ndarray, n_words: np.ndarray, n_steps: int, n_symbols: int
) -> np.ndarray:
    model = _ContextModel(n_symbols, len(n_words))
    width = np.full(len(n_words), _FULL_RANGE)
    cursor = counts_to_offsets(n_words)[:-1]
    code = words[cursor] << 30 | words[cursor + 1] >> 2
    refills = (words[1:-1] & 3) << 30 | words[2:] >> 2
    symbols_by_step = np.empty((n_steps, len(n_words)), np.int32)
    for symbols in symbols_by_step:
        order1_pred, order2_pred, share_idx = model.predict()
        width >>= _WEIGHT_BITS
        order1_interval = model.shares[(share_idx + 1).astype(np.int64)]
        order1_offset = code - width * (order1_interval >> 32)
        order2_missed = order1_offset >= 0
        both_missed = order1_offset >= width * (order1_interval & _LOW_HALF)
        share_idx = (share_idx + order2_missed + both_missed).astype(np.int64)
        interval = model.shares[share_idx]
        code -= width * (interval >> 32)
        width *= interval & _LOW_HALF

        width >>= model.frequency_bits
        symbols[:] = order2_pred + (order1_pred - order2_pred) * order2_missed
        symbols += (model.symbols_at(code // width) - order1_pred) * both_missed
        entry_idx = ((symbols + 1) * both_missed).astype(np.int64)
        interval = model.entries[entry_idx]
        code -= width * (interval >> 32)
        width *= interval & _LOW_HALF

        renorm_lanes = np.flatnonzero(width < _MIN_RANGE)
        code[renorm_lanes] = code[renorm_lanes] << 32 | refills[cursor[renorm_lanes]]
        cursor[renorm_lanes] += 1
        width[renorm_lanes] <<= 32
        model.learn(symbols, share_idx, entry_idx)
    return symbols_by_step


def encode_block(ids: np.ndarray) -> bytes:
    """Encode ``ids`` as a compressed block. There must be at least one id, and none may exceed ``MAX_ID``."""
    ids = np.ascontiguousarray(ids, "<u4")
    if not len(ids) or ids.max() > MAX_ID:
        raise ValueError(f"a block holds one or more ids of at most {MAX_ID}")
    present = np.zeros(int(ids.max()) + 1, bool)
    present[ids] = True
    alphabet = np.flatnonzero(present)
    id_to_symbol = np.cumsum(present, dtype=np.int32) - 1
    n_lanes = -(-len(ids) // LANE_IDS)
    lanes = np.pad(id_to_symbol[ids], (0, -len(ids) % n_lanes)).reshape(n_lanes, -1)
    words, n_words = _encode_lanes(lanes.T.copy(), len(alphabet))
    table = zlib.compress(
        np.concatenate([np.diff(alphabet, prepend=0), n_words]).astype("<u4")
    )
    header = struct.pack(HEADER, MAGIC, len(ids), n_lanes, len(table), zlib.crc32(ids))
    body = header + table + words.astype("<u4").tobytes()
    return body + zlib.crc32(body).to_bytes(4, "little")


def decode_block(block: bytes) -> np.ndarray:
    """Decode a block into token ids, verifying the block checksum before decoding and the id checksum after."""
    body = block[:-4]
    checksum = int.from_bytes(block[-4:], "little")
    if not body.startswith(MAGIC) or zlib.crc32(body) != checksum:
        raise CorruptBlockError("a block of token ids is damaged or of another format")
    _, n_ids, n_lanes, table_bytes, ids_checksum = struct.unpack_from(HEADER, body)
    payload = body[struct.calcsize(HEADER) :]
    table = np.frombuffer(zlib.decompress(payload[:table_bytes]), "<u4")
    alphabet = np.cumsum(table[:-n_lanes]).astype("<u4")
    n_words = table[-n_lanes:]
    words = np.frombuffer(payload, "<u4", offset=table_bytes).astype(np.int64)
    ids = alphabet[
        _decode_lanes(words, n_words, -(-n_ids // n_lanes), len(alphabet)).T.ravel()[
            :n_ids
        ]
    ]
    if zlib.crc32(ids) != ids_checksum:
        raise CorruptBlockError(
            "a block of token ids does not decode to what was written"
        )
    return ids
