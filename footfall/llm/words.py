"""Vectorized word tokenization and hashing for Arrow columns, and a cache for per-word computations."""

from __future__ import annotations

import gc
from collections.abc import Callable, Hashable
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from footfall.llm.arrays import (
    GOLDEN_RATIO_64,
    sizes_to_offsets,
    mix64,
    pack_binary,
    unpack_binary,
)

WHITESPACE = b" \t\n\x0b\x0c\r"
NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

SPACE = ord(" ")

_LONG_WORD_BYTES = 64
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

_worker_cache: dict[Hashable, Any] = {}


class WordBatch:
    """A text column tokenized on ASCII ``separators``, with A-Z lowercased if ``lower`` is set.

    Word ``i`` is ``data[starts[i]:ends[i]]``, and text ``t`` spans word indices ``bounds[t]:bounds[t + 1]``.
    """

    def __init__(
        self, texts: pa.Array, separators: bytes = WHITESPACE, lower: bool = True
    ):
        raw, offsets = unpack_binary(texts)
        translation_table = bytes.maketrans(separators, b" " * len(separators))
        # Surround each text with spaces, and pad the end so an 8-byte read from any word stays in bounds.
        padded = np.insert(raw, offsets, SPACE).tobytes() + b" " * 8
        self.data = padded.translate(
            translation_table.lower() if lower else translation_table
        )
        is_word_byte = np.frombuffer(self.data, np.uint8) != SPACE
        word_boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        self.starts = word_boundaries[0::2].copy()
        self.ends = word_boundaries[1::2].copy()
        self.bounds = np.searchsorted(self.starts, offsets + np.arange(len(offsets)))
        self.counts = np.diff(self.bounds)

    def column(self) -> pa.Array:
        """Return a binary array with one value per word."""
        byte_values = np.frombuffer(self.data, np.uint8)
        return pack_binary(
            byte_values[byte_values != SPACE], sizes_to_offsets(self.ends - self.starts)
        )

    def between(self, start: int, end: int) -> list[bytes]:
        """Return the words from index ``start`` (inclusive) to ``end`` (exclusive)."""
        return (
            self.data[self.starts[start] : self.ends[end - 1]].split()
            if end > start
            else []
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, covering all of its bytes."""
        return _hash_byte_ranges(self.data, self.starts, self.ends)


def _hash_byte_ranges(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash byte ranges of ``data`` in 8-byte chunks. Requires 8 bytes of padding after the last range."""
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=1)
    lengths = ends - starts
    hashes = mix64(
        (uint64_view[starts] & _LOW_BYTE_MASKS[lengths.clip(max=8)])
        + lengths.astype(np.uint64) * GOLDEN_RATIO_64
    )
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _LONG_WORD_BYTES, 8):
        chunk = (
            uint64_view[starts[pending] + offset]
            & _LOW_BYTE_MASKS[(lengths[pending] - offset).clip(max=8)]
        )
        hashes[pending] = mix64(hashes[pending] ^ chunk)
        pending = pending[lengths[pending] > offset + 8]
    for index in pending:
        hashes[index] = xxhash.xxh3_64_intdigest(data[starts[index] : ends[index]])
    return hashes


def hash_ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash the n-gram starting at each word position, zero-padding past the end."""
    ngram_hashes = hashes.copy()
    for offset in range(1, n):
        ngram_hashes *= GOLDEN_RATIO_64
        ngram_hashes[:-offset] += hashes[offset:]
    return mix64(ngram_hashes)


def get_worker_resource(key: Hashable, factory: Callable[[], Any]) -> Any:
    """Get or create the single large resource a worker process caches across tasks. A new key evicts the old one first."""
    if key not in _worker_cache:
        _worker_cache.clear()
        gc.collect()
        _worker_cache[key] = factory()
    return _worker_cache[key]


class WordCache:
    """Memoizes the binary results of an expensive per-word function. Words must be non-empty.

    The cache is direct-mapped: a word's hash selects a slot, which points to its latest entry. A hit requires a
    byte-for-byte match, so collisions never return wrong values. The cache is cleared once entries exceed ``max_bytes``.
    """

    def __init__(
        self,
        compute: Callable[[list[bytes]], pa.Array],
        slot_bits: int = 23,
        max_bytes: int = 80 << 20,
    ):
        self._compute = compute
        self._slot_bits = slot_bits
        self._max_bytes = max_bytes
        self._forget()

    def __call__(self, words: pa.Array) -> pa.Array:
        if self._words.nbytes + self._values.nbytes > self._max_bytes:
            self._forget()
        encoded = words.dictionary_encode()
        data, offsets = unpack_binary(encoded.dictionary)
        slots = _hash_byte_ranges(
            data.tobytes() + bytes(8), offsets[:-1], offsets[1:]
        ) >> np.uint64(64 - self._slot_bits)
        entries = self._entries[slots]
        misses = pc.indices_nonzero(
            pc.not_equal(self._words.take(entries), encoded.dictionary)
        ).to_numpy()
        if len(misses):
            new_words = encoded.dictionary.take(misses)
            self._values.extend(
                self._compute(new_words.to_numpy(zero_copy_only=False).tolist())
            )
            self._entries[slots[misses]] = entries[misses] = self._words.extend(
                new_words
            )
        return self._values.take(entries).take(encoded.indices)

    def _forget(self) -> None:
        self._entries = np.zeros(1 << self._slot_bits, np.int32)
        self._words, self._values = _AppendableBinaryColumn(), _AppendableBinaryColumn()


class _AppendableBinaryColumn:
    """An append-only binary column. Row 0 is an empty sentinel."""

    def __init__(self) -> None:
        self._data = bytearray()
        self._bounds = bytearray(16)

    @property
    def nbytes(self) -> int:
        return len(self._data) + len(self._bounds)

    def extend(self, rows: pa.Array) -> np.ndarray:
        """Append rows and return their indices."""
        data, offsets = unpack_binary(rows)
        start_index = len(self._bounds) // 8 - 1
        self._bounds += (offsets[1:] + len(self._data)).tobytes()
        self._data += data.tobytes()
        return np.arange(start_index, start_index + len(rows))

    def take(self, indices: np.ndarray) -> pa.Array:
        buffers = [None, pa.py_buffer(self._bounds), pa.py_buffer(self._data)]
        return pa.Array.from_buffers(
            pa.large_binary(), len(self._bounds) // 8 - 1, buffers
        ).take(indices)
