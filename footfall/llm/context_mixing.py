"""A byte-level logistic context-mixing model, vectorized across many texts.

A text is represented as its words, each followed by a space, plus a terminating line feed. Every byte is encoded as a
few binary decisions, using a Huffman code conditioned on the previous two bytes. This needs about a third as many
decisions as the raw eight bits, and lets the code itself model short contexts.

Each predictor uses one type of context and outputs log-odds estimated from corpus counts for that context and code
tree node (see ``footfall.llm.context_counts``). A mixer sums the predictors' log-odds with weights gated by the
position in the word, and an adaptive probability map then refines the sum. Both are reset for each text and trained
on it online: a block of decisions is first scored and then used for a gradient step. A text's code length is therefore
independent of the other texts in its batch.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from footfall.llm.arrays import (
    sizes_to_offsets,
    find_equal_runs,
    mix64,
    approx_factorize,
    pack_binary,
    chunk_slices,
    unpack_binary,
)
from footfall.llm.context_counts import LOGIT_UNIT, DecisionPaths
from footfall.llm.words import SPACE, WordBatch

# Wildcard byte; never occurs in valid UTF-8.
ANY_BYTE = 0xFF

GATE_OF_DEPTH = np.array([0, 1, 1, 1, 2], np.uint8)
LARGEST_LOGIT = 12
FIRST_BLOCK, LARGEST_BLOCK = 192, 12_288
FIRST_WEIGHT = 0.36
MIXER_RATE = 6.0
LARGEST_STEP = 0.15
MAP_RATE = 12.0
# Learning rates decay with the count of decisions seen, which starts at this value.
PRIOR_DECISIONS = 400

_ORDER = 4
_GATES = 3
_MAP_BINS = 2 * LARGEST_LOGIT + 1
_TREE_NODES = 255
# The most frequent byte pairs get a dedicated Huffman tree; the rest fall back to the tree for their last byte.
_TREES = 1024
_DECISIONS_AT_ONCE = 1 << 21


class ByteCode(NamedTuple):
    """Conditional Huffman codes.

    ``trees`` maps the previous two bytes to a tree. ``bits`` holds the codeword for each ``256 * tree + byte``, stored
    as one bit per byte.
    """

    trees: np.ndarray
    bits: pa.Array

    @staticmethod
    def frequent_pairs(pairs: np.ndarray, frequencies: np.ndarray) -> np.ndarray:
        """Return the byte pairs that get a dedicated tree. None ends in a space, so words are encoded independently."""
        first_bytes, last_bytes = np.divmod(np.arange(1 << 16), 256)
        pair_counts = np.bincount(pairs, frequencies, 1 << 16)
        pair_counts[(last_bytes == SPACE) | (first_bytes == ANY_BYTE)] = 0
        return np.argsort(-pair_counts, kind="stable")[
            : min(_TREES - 256, np.count_nonzero(pair_counts))
        ]

    @classmethod
    def huffman(cls, trigrams: np.ndarray, frequencies: np.ndarray) -> ByteCode:
        """Build Huffman codes covering all byte values from byte trigram frequencies.

        A trigram that does not start with one of the ``frequent_pairs`` may use ``ANY_BYTE`` as its first byte.
        """
        trees = np.arange(1 << 16) & 0xFF
        top_pairs = cls.frequent_pairs(trigrams >> 8, frequencies)
        trees[top_pairs] = 256 + np.arange(len(top_pairs))
        symbol_counts = np.bincount(
            trees[trigrams >> 8] << 8 | trigrams & 0xFF,
            frequencies,
            (256 + len(top_pairs)) << 8,
        )
        symbol_counts[: 1 << 16] = np.bincount(trigrams & 0xFFFF, frequencies, 1 << 16)

        parent_edges = np.full((256 + len(top_pairs), 256 + _TREE_NODES), -1, np.int16)
        for tree, counts in enumerate(symbol_counts.reshape(-1, 256).tolist()):
            heap = [(count + 1 / 256, byte) for byte, count in enumerate(counts)]
            heapq.heapify(heap)
            for node in reversed(range(_TREE_NODES)):
                (left_count, left), (right_count, right) = heapq.heappop(
                    heap
                ), heapq.heappop(heap)
                parent_edges[tree, left], parent_edges[tree, right] = (
                    2 * node,
                    2 * node + 1,
                )
                heapq.heappush(heap, (left_count + right_count, 256 + node))
        levels = [parent_edges[:, :256]]
        while (levels[-1] >= 0).any():
            levels.append(
                np.take_along_axis(
                    parent_edges, 256 + levels[-1].clip(min=0) // 2, axis=1
                )
            )
        paths = np.stack(levels[::-1], axis=2).reshape(len(symbol_counts), -1)
        return cls(
            trees,
            pack_binary(
                (paths[paths >= 0] & 1).astype(np.uint8),
                sizes_to_offsets((paths >= 0).sum(axis=1)),
            ),
        )

    def encode(self, trigrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Encode the last byte of each trigram, returning the concatenated bits and the codeword offsets."""
        symbols = np.empty(len(trigrams), np.int32)
        for chunk in chunk_slices(len(trigrams)):
            symbols[chunk] = (
                _take_unchecked(self.trees, trigrams[chunk] >> 8) << 8
                | trigrams[chunk] & 0xFF
            )
        _, offsets_buffer, bits_buffer = self.bits.take(symbols).buffers()
        offsets = np.frombuffer(offsets_buffer, np.int32, len(symbols) + 1)
        return np.frombuffer(bits_buffer, np.uint8, offsets[-1]), offsets


class TextBatch(NamedTuple):
    """Dictionary-encoded texts: ``tokens`` index the distinct ``words``, and text ``t`` starts at token ``bounds[t]``.

    Each word includes its trailing space. The last entry in ``words`` is the end-of-text marker.
    """

    words: pa.Array
    tokens: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_texts(cls, texts: pa.Array) -> TextBatch:
        word_batch = WordBatch(texts)
        encoded = word_batch.column().dictionary_encode()
        words = pa.concat_arrays(
            [
                pc.binary_join_element_wise(encoded.dictionary, b"", b" "),
                pa.array([b"\n"]),
            ]
        )
        tokens = np.insert(
            encoded.indices.to_numpy(), word_batch.bounds[1:], len(words) - 1
        )
        return cls(words, tokens, sizes_to_offsets(word_batch.counts + 1))

    def triples(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the packed trigram ending at each byte of ``words``, and the word offsets."""
        data, offsets = unpack_binary(self.words)
        return _byte_ngrams(data, 3), offsets


class EncodedBatch:
    """A text batch paired with a Huffman code. The decisions for its words are computed lazily and cached."""

    def __init__(self, batch: TextBatch, code: ByteCode):
        self.lot, self.code = batch, code

    @cached_property
    def spelling(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The encoded bits of all words, the bit offset of each byte, and the byte offset of each word."""
        trigrams, word_offsets = self.lot.triples()
        return *self.code.encode(trigrams), word_offsets

    @cached_property
    def paths(self) -> DecisionPaths:
        bits, byte_offsets, word_offsets = self.spelling
        return DecisionPaths.of_bits(bits, byte_offsets[word_offsets])


class PredictorEvents(NamedTuple):
    """One predictor's events for a batch.

    ``event_bounds`` splits ``events`` into sequences. ``uses`` holds the sequence index for each position in the texts,
    with text ``t`` starting at ``text_bounds[t]``.

    If ``used_in_turn`` is true, every sequence occurs once and in order, so the lookup can be skipped.
    """

    events: np.ndarray
    event_bounds: np.ndarray
    uses: np.ndarray
    text_bounds: np.ndarray
    used_in_turn: bool = False


def after_word_before(encoded: EncodedBatch) -> PredictorEvents:
    """Build events using the previous word and the current word's prefix as context."""
    batch, paths = encoded.lot, encoded.paths
    contexts = _take_unchecked(paths.hashes(), np.roll(batch.tokens, 1))
    events, event_offsets = paths.take(batch.tokens).events(contexts)
    return PredictorEvents(
        events,
        event_offsets,
        np.arange(len(batch.tokens)),
        batch.bounds,
        used_in_turn=True,
    )


def within_word(encoded: EncodedBatch) -> PredictorEvents:
    """Build events using the current word's prefix as context, so a word's last event occurs as often as the word."""
    batch = encoded.lot
    return PredictorEvents(
        *encoded.paths.events(np.zeros(len(batch.words), np.uint64)),
        batch.tokens,
        batch.bounds,
    )


def after_bytes(encoded: EncodedBatch) -> PredictorEvents:
    """Build events using the previous four bytes as context. Each text is left-padded with spaces."""
    ngrams, text_offsets = _bytes_in_context(encoded.lot)
    ngrams, ngram_indices = approx_factorize(ngrams)
    return PredictorEvents(
        *_byte_events(encoded.code, ngrams), ngram_indices, text_offsets
    )


PREDICTORS = (after_word_before, within_word, after_bytes)


def code_lengths(encoded: EncodedBatch, log_odds: Sequence[np.ndarray]) -> np.ndarray:
    """Return each text's code length in bits, given each predictor's log-odds for every observed decision."""
    batch, (bits, byte_offsets, word_offsets) = encoded.lot, encoded.spelling
    depths = find_equal_runs(GATE_OF_DEPTH)[0]
    gate_starts = _take_unchecked(
        byte_offsets, np.minimum(word_offsets[:-1] + depths[:, None], word_offsets[1:])
    ).T.ravel()
    gates = np.repeat(
        np.tile(GATE_OF_DEPTH[depths], len(batch.words)),
        np.diff(gate_starts, append=len(bits)),
    )
    gated_bits, token_offsets = unpack_binary(
        pack_binary(gates << 1 | bits, byte_offsets[word_offsets]).take(batch.tokens),
        np.int8,
    )
    text_offsets = token_offsets[batch.bounds]
    lengths = []
    for first_text, num_texts in zip(
        *find_equal_runs(text_offsets[:-1] // _DECISIONS_AT_ONCE)
    ):
        chunk_offsets = text_offsets[first_text : first_text + num_texts + 1]
        decisions = np.stack(
            [
                column[chunk_offsets[0] : chunk_offsets[-1]]
                for column in (gated_bits, *log_odds)
            ]
        )
        lengths.append(
            _mix_predictions(
                decisions, chunk_offsets[:-1] - chunk_offsets[0], np.diff(chunk_offsets)
            )
        )
    return np.concatenate(lengths)


def _mix_predictions(
    decisions: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Compute the texts' code lengths block by block. The first row of ``decisions`` holds ``2 * gate + bit``."""
    mixer = _OnlineMixer(len(sizes))
    block_offsets = [0]
    while block_offsets[-1] < sizes.max():
        block_offsets.append(
            block_offsets[-1] + min(max(block_offsets[-1], FIRST_BLOCK), LARGEST_BLOCK)
        )
    # The model is not updated within a block, so its decisions can be reordered by gate and then by text.
    gates = decisions[0].view(np.uint8) & 0xFE
    indices_by_gate = [np.flatnonzero(gates == 2 * gate) for gate in range(_GATES)]
    for block_start, block_end in pairwise(block_offsets):
        active_texts = np.flatnonzero(sizes > block_start)
        limits = starts[active_texts] + np.minimum(
            [[block_start], [block_end]], sizes[active_texts]
        )
        runs = [
            indices[start:end]
            for indices in indices_by_gate
            for start, end in indices.searchsorted(limits).T.tolist()
        ]
        lane_sizes = np.fromiter(map(len, runs), np.int64)
        lanes = np.add.outer(np.arange(_GATES), active_texts * _GATES).ravel()
        ordered = decisions.take(np.concatenate(runs), axis=1, mode="wrap")
        signs = (ordered[0] & 1) * 2 - 1
        inputs = (ordered[1:] * signs).astype(np.float32)
        non_empty = lane_sizes > 0
        mixer.code_and_learn(
            inputs,
            signs.astype(np.float32),
            lanes[non_empty],
            sizes_to_offsets(lane_sizes)[:-1][non_empty],
        )
    return mixer.nats / np.log(2)


class _OnlineMixer:
    """Online learning state: mixer weights per lane, which is a (text, gate) pair, and a per-text correction for each
    integer bin of the mixed log-odds."""

    def __init__(self, num_texts: int):
        self.nats = np.zeros(num_texts)
        self._weights = np.full(
            (len(PREDICTORS), num_texts * _GATES), FIRST_WEIGHT, np.float32
        )
        self._corrections = np.zeros((num_texts, _MAP_BINS), np.float32)
        self._seen = np.full(num_texts * _GATES, PRIOR_DECISIONS)

    def code_and_learn(
        self,
        inputs: np.ndarray,
        signs: np.ndarray,
        lanes: np.ndarray,
        starts: np.ndarray,
    ) -> None:
        """Accumulate a block's log loss per text, then update the model. Each lane's decisions must be contiguous."""
        sizes = np.diff(starts, append=len(signs))
        text_indices = lanes // _GATES
        logits = np.einsum(
            "pd,pd->d",
            np.repeat(self._weights[:, lanes] / LOGIT_UNIT, sizes, axis=1),
            inputs,
        )
        logits.clip(-LARGEST_LOGIT, LARGEST_LOGIT, out=logits)
        bins = np.repeat(text_indices * _MAP_BINS, sizes)
        bins += (logits + np.float32(LARGEST_LOGIT + 0.5)).astype(np.int32)
        logits += _take_unchecked(self._corrections, bins)

        # Reuse one buffer for the log-odds against the observed bit, then its inverse probability, then the error.
        logits *= -signs
        inverse_probs = np.exp(logits, out=logits)
        inverse_probs += 1
        np.add.at(
            self.nats,
            text_indices,
            np.add.reduceat(np.log(inverse_probs), starts).astype(float),
        )
        errors = np.subtract(
            signs, np.divide(signs, inverse_probs, out=inverse_probs), out=inverse_probs
        )

        self._seen[lanes] = np.minimum(
            self._seen[lanes] + sizes, 4 * (sizes + PRIOR_DECISIONS)
        )
        gradients = (
            np.add.reduceat(np.multiply(inputs, errors, out=inputs), starts, axis=1)
            / LOGIT_UNIT
        )
        self._weights[:, lanes] += (MIXER_RATE * gradients / self._seen[lanes]).clip(
            -LARGEST_STEP, LARGEST_STEP
        )
        bin_errors = np.bincount(bins, errors, self._corrections.size).reshape(
            -1, _MAP_BINS
        )
        self._corrections += (
            MAP_RATE
            * bin_errors
            / self._seen.reshape(-1, _GATES).sum(axis=1, keepdims=True)
        )


def _bytes_in_context(batch: TextBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the packed 5-gram ending at each byte of the texts, and the text offsets."""
    data, token_offsets = unpack_binary(batch.words.take(batch.tokens))
    ngrams = _byte_ngrams(data, _ORDER + 1)
    text_offsets = token_offsets[batch.bounds]
    for depth in range(_ORDER):
        positions = text_offsets[:-1][np.diff(text_offsets) > depth] + depth
        in_text_mask = (256 << 8 * depth) - 1
        ngrams[positions] = (
            ngrams[positions] & in_text_mask
            | int.from_bytes(b" " * (_ORDER + 1)) & ~in_text_mask
        )
    return ngrams, text_offsets


def _byte_events(code: ByteCode, ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return DecisionPaths.of_bits(*code.encode(ngrams & 0xFFFFFF)).events(
        mix64(ngrams >> 8)
    )


def _byte_ngrams(data: np.ndarray, length: int) -> np.ndarray:
    """Pack the ``length``-byte n-gram ending at each byte into an integer, left-padding the data with spaces."""
    padded = np.concatenate([np.full(7, SPACE, np.uint8), data])
    return np.ndarray(len(data), ">i8", padded, strides=1) & (1 << 8 * length) - 1


def _take_unchecked(values: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Return ``values[places]`` without the cost of bounds checking. The indices must be in range."""
    return values.take(places, mode="wrap")
