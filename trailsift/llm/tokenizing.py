"""Tokenize text with a ``tokenizers`` vocabulary file, encoding each distinct word once per worker.

The library spends most of its time on pre-tokenization and normalization, which it repeats for every occurrence of a
word. This module splits each batch where BPE tokenizers would split anyway and passes only uncached chunks to the
library. If splitting changes a tokenizer's ids for a probe text, it falls back to encoding whole texts.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from trailsift import storage
from trailsift.llm.arrays import unpack_binary_column
from trailsift.llm.words import release_unused_memory, text_batches

# Token ids are packed into binary columns using this dtype.
TOKEN_ID_DTYPE = "<u4"

BATCH_BYTES = 8 << 20

# The cache is scanned once per batch, so it is cleared when it exceeds the size of this many batches.
CACHE_BATCHES = 8

_LETTER = "[A-Za-zÀ-ÖØ-öø-ÿ]"
_PROBE_TEXT = "It's a Trial,  of\xa0  café  Über-große 12.5, 1,000 ΟΔΟΣ 語 e\u0301 words...\n\n end.\t (x), 'll y.z \n"


def vocabulary_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of ``name`` in ``tokenizer_dir``, which defaults to the local directory ``$TOKENIZER_DIR``."""
    if tokenizer_dir is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return f"{tokenizer_dir or 'file://' + os.path.abspath(os.environ['TOKENIZER_DIR'])}/{name}"


class CachingEncoder:
    """An encoder that caches chunks and produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``."""

    def __init__(
        self, definition: str, cache_bytes: int = CACHE_BATCHES * BATCH_BYTES
    ) -> None:
        self._cache_bytes = cache_bytes
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._id_type = np.min_scalar_type(max(self._tokenizer.get_vocab().values()))
        self._spelling = [
            self._as_modelled(chr(code_point)) for code_point in range(256)
        ]
        self._spelling[ord(" ")] = self._as_modelled(" a").removesuffix(
            self._as_modelled("a")
        )

        self.by_word = True
        self._forget()
        probe = " ".join(
            [
                _PROBE_TEXT,
                *(
                    token.content
                    for token in self._tokenizer.get_added_tokens_decoder().values()
                ),
            ]
        )
        self.by_word = self.encode(pa.array([probe]))[0].tolist() == self._whole(probe)
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offsets. A null text has no tokens."""
        data, text_offsets = unpack_binary_column(texts)
        chunk_offsets = self._cuts(data, text_offsets)
        chunks = pa.LargeStringArray.from_buffers(
            len(chunk_offsets) - 1, pa.py_buffer(chunk_offsets), pa.py_buffer(data)
        )
        dict_encoded = chunks.dictionary_encode()
        ids = self._recall(dict_encoded.dictionary.cast(pa.string())).take(
            dict_encoded.indices
        )
        return ids.values.to_numpy(), ids.offsets.to_numpy()[
            np.searchsorted(chunk_offsets, text_offsets)
        ].astype(np.int64)

    def _cuts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Find chunk boundaries: a space before a word, punctuation after a word, or a newline after punctuation."""
        is_boundary = np.zeros(len(data) + 1, bool)
        if self.by_word:
            is_letter = (data | 32) - ord("a") < 26
            is_punctuation = (data >= ord("!")) & (data <= ord("/"))
            # Special tokens start with "<", and non-ASCII whitespace starts with byte C2, E1, E2 or E3.
            is_printable = (data > ord(" ")) & (data <= ord("~")) & (data != ord("<"))
            can_start_word = is_printable | ((data > 0xC2) & (data - 0xE1 > 2))
            is_boundary[:-2] = (data[:-1] == ord(" ")) & can_start_word[1:]
            is_boundary[1:-1] |= is_letter[:-1] & is_punctuation[1:]
            is_boundary[2:-1] |= (
                is_punctuation[:-2] & (data[1:-1] == ord("\n")) & can_start_word[2:]
            )
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def _recall(self, chunks: pa.Array) -> pa.ListArray:
        if self._chunks.nbytes + self._ids.nbytes > self._cache_bytes:
            self._forget()
        input_indices = pc.index_in(self._chunks, chunks)
        cache_indices = np.full(len(chunks), -1)
        cache_indices[input_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            input_indices.is_valid()
        ).to_numpy()
        cache_misses = chunks.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._chunks) + np.arange(
            len(cache_misses)
        )
        ids = pa.concat_arrays([self._ids, self._encode_each(cache_misses)])
        self._chunks, self._ids = pa.concat_arrays([self._chunks, cache_misses]), ids
        return self._ids.take(cache_indices)

    def _encode_each(self, chunks: pa.Array) -> pa.ListArray:
        """Encode each chunk. Letter-only chunks need no pre-tokenization, so they go straight to the tokenizer's model."""
        tokenize = self._tokenizer.model.tokenize
        translation_table = self._spelling
        word_mask = (
            pc.match_substring_regex(chunks, f"^ ?{_LETTER}+$").to_numpy(
                zero_copy_only=False
            )
            & self.by_word
        )
        ids, offsets = array("I"), array("i", [0])
        for chunk, is_word in zip(
            chunks.to_numpy(zero_copy_only=False), word_mask.tolist()
        ):
            ids.fromlist(
                [token.id for token in tokenize(chunk.translate(translation_table))]
                if is_word
                else self._whole(chunk)
            )
            offsets.append(len(ids))
        return pa.ListArray.from_arrays(
            np.asarray(offsets), np.asarray(ids).astype(self._id_type)
        )

    def _whole(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _as_modelled(self, text: str) -> str:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = text if normalizer is None else normalizer.normalize_str(text)
        return (
            text
            if pre_tokenizer is None
            else "".join(piece for piece, _ in pre_tokenizer.pre_tokenize_str(text))
        )

    def _forget(self) -> None:
        self._chunks, self._ids = pa.array([], pa.string()), pa.array(
            [], pa.list_(pa.from_numpy_dtype(self._id_type))
        )


class SharedTokenizer:
    """A tokenizer that reads its vocabulary file once, broadcasts it, and appends ``end_id`` to every document."""

    def __init__(self, spark: SparkSession, path: str, end_id: int) -> None:
        self._end_id = end_id
        self._shared = spark.sparkContext.broadcast(
            {"definition": storage.read_bytes(spark, path).decode()}
        )

    def encode_batches(
        self, batches: Iterable[pa.RecordBatch], batch_bytes: int = BATCH_BYTES
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Yield record batches with their concatenated token ids and per-text offsets. Runs inside a Spark task."""
        # Workers reuse broadcast values across tasks, so storing the encoder there preserves its cache.
        worker_state = self._shared.value
        if "encoder" not in worker_state:
            worker_state["encoder"] = CachingEncoder(
                worker_state["definition"], CACHE_BATCHES * batch_bytes
            )
        for batch in text_batches(batches, batch_bytes):
            ids, offsets = worker_state["encoder"].encode(batch["text"])
            ids_with_eos = np.insert(
                ids.astype(TOKEN_ID_DTYPE), offsets[1:], self._end_id
            )
            release_unused_memory()
            yield batch, ids_with_eos, offsets + np.arange(len(offsets))
