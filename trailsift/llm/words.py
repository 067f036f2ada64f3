"""Vectorised tokenisation and word hashing over the UTF-8 bytes of a batch of texts."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from trailsift.llm.arrays import GOLDEN_GAMMA, mix64, ragged_range, unpack_binary_column
from trailsift.scaling import rebatch, spread

BATCH_BYTES = 1 << 20

# Keep Arrow batches small: the JVM and the Python worker each hold several copies of a batch during transfer.
TRANSFER_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
TRANSFER_BYTES = 2 << 20

_LOW_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python workers at about ``TRANSFER_BYTES``, unless the session already sets a limit."""
    if spark.conf.get(TRANSFER_SETTING, None) is None:
        spark.conf.set(TRANSFER_SETTING, TRANSFER_BYTES)


def prepare_for_python_workers(texts: DataFrame) -> DataFrame:
    """Apply ``limit_arrow_batch_size`` and distribute ``texts`` across all cores for expensive Python processing."""
    limit_arrow_batch_size(texts.sparkSession)
    return spread(texts)


def release_unused_memory() -> None:
    """Release unused memory from this worker's Arrow pools. A reused worker would otherwise retain its peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def text_batches(
    batches: Iterable[pa.RecordBatch], n_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows to about ``n_bytes`` of the ``text`` column per batch. Individual texts are never split."""
    release_unused_memory()
    return rebatch(
        batches,
        n_bytes,
        lambda batch: pc.binary_length(batch["text"]).fill_null(0).to_numpy() + 16,
    )


class Words:
    """The flattened words of a batch of texts. The words of text ``i`` have indices ``bounds[i] : bounds[i + 1]``."""

    def __init__(
        self, content: np.ndarray, text_offsets: np.ndarray, is_word_byte: np.ndarray
    ) -> None:
        continues_word = np.zeros(len(content) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[text_offsets] = False
        self._starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        self.lengths = (
            np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1 - self._starts
        )
        self.bounds = np.searchsorted(self._starts, text_offsets)
        # Sliding-window view that reads the eight bytes at each offset as one uint64.
        self._windows = np.ndarray(
            len(content), "<u8", np.pad(content, (0, 8)), strides=(1,)
        )

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> Words:
        """Lowercase A-Z and split on ASCII whitespace. Null texts have no words."""
        content, offsets = unpack_binary_column(pc.ascii_lower(texts))
        return cls(
            content,
            offsets,
            (content != ord(" ")) & ((content < ord("\t")) | (content > ord("\r"))),
        )

    @classmethod
    def between_punctuation(cls, texts: pa.Array) -> Words:
        """Lowercase and extract runs of ASCII letters, digits and non-ASCII characters. Null texts have no words."""
        content, offsets = unpack_binary_column(pc.utf8_lower(texts))
        is_letter = (content >= ord("a")) & (content <= ord("z"))
        is_digit = (content >= ord("0")) & (content <= ord("9"))
        return cls(content, offsets, is_letter | is_digit | (content > 127))

    def heads(self) -> np.ndarray:
        """Return the first eight bytes of each word as a little-endian integer."""
        return self._load(self._starts, self.lengths)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each whole word."""
        hashes = mix64(self.heads() + self.lengths.view(np.uint64) * GOLDEN_GAMMA)
        long_words = np.flatnonzero(self.lengths > 8)
        n_chunks = (self.lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, n_chunks)
        offsets = 8 + 8 * ragged_range(n_chunks)
        chunks = self._load(
            self._starts[word_idx] + offsets, self.lengths[word_idx] - offsets
        )
        np.add.at(
            hashes, word_idx, mix64(chunks - offsets.view(np.uint64) * GOLDEN_GAMMA)
        )
        return hashes

    def _load(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return self._windows[starts] & _LOW_BYTES[np.minimum(lengths, 8)]
