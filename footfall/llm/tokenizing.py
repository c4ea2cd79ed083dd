"""Run pretrained tokenizers on executors: ``.json`` files with tokenizers, ``.model`` files with sentencepiece.

Encodings match those of the libraries, with no added special tokens, truncation or padding. If a tokenizer
provably encodes words independently, each distinct word is encoded once and cached.
"""

from __future__ import annotations

import json
import os
from collections.abc import Sequence
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from footfall.llm.arrays import (
    sizes_to_offsets,
    find_equal_runs,
    pack_binary,
    unpack_binary,
)
from footfall.llm.words import SPACE, WordCache, WordBatch, get_worker_resource

# The character SentencePiece uses to represent a space.
_SPACE_MARKER = "▁"


class EncodedBatch(NamedTuple):
    """Flattened token ids for a batch of texts. The ids of text ``t`` are ``ids[bounds[t]:bounds[t + 1]]``."""

    ids: np.ndarray
    bounds: np.ndarray


class SpliceUnits(NamedTuple):
    """Candidate splice spans. Encodings of two overlapping texts can be spliced at any span they share.

    ``starts`` and ``ends`` are byte offsets, and ``tokens`` is the cumulative token count at the end of each span.
    """

    starts: np.ndarray
    ends: np.ndarray
    tokens: np.ndarray


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class BroadcastTokenizer:
    """A tokenizer file that is read once and broadcast, so executors do not need a local copy."""

    def __init__(self, spark: SparkSession, path: str):
        self._suffix = Path(path).suffix
        if self._suffix not in (".json", ".model"):
            raise ValueError(f"expected a .json or a .model file, not {path}")
        self._content = spark.sparkContext.broadcast(Path(path).read_bytes())

    def load(self) -> HuggingFaceEncoder | SentencePieceEncoder:
        """Return the per-process encoder, whose word cache is reused across tasks."""
        content = self._content.value
        return get_worker_resource(
            content,
            lambda: (
                HuggingFaceEncoder(content)
                if self._suffix == ".json"
                else SentencePieceEncoder(content)
            ),
        )


class SentencePieceEncoder:
    """Encoder backed by a SentencePiece model.

    Splice units are tokens. In byte-pair encoding, a token sequence is the encoding of its text if and only if the same
    holds for every adjacent pair, because the first merge across a boundary would also occur in that pair alone.
    So if two encodings share a token, the first up to that token followed by the second after it is the encoding
    of the full text. Other model types, and models that normalize text, are not ``spliceable``.
    """

    margin = 1

    def __init__(self, content: bytes):
        model = self._model = SentencePieceProcessor(model_proto=content)
        piece_ids = range(model.get_piece_size())
        pieces = [
            model.id_to_piece(piece_id).replace(_SPACE_MARKER, " ")
            for piece_id in piece_ids
        ]
        is_byte = [model.is_byte(piece_id) for piece_id in piece_ids]
        self._widths = np.where(is_byte, 1, [len(piece.encode()) for piece in pieces])

        probe = " A  ﬁé\t\n "
        is_lossless = any(is_byte) and model.normalize(probe) == f" {probe}".replace(
            " ", _SPACE_MARKER
        )
        is_bpe = all(
            float(model.get_score(piece_id)).is_integer() for piece_id in piece_ids
        )
        self.spliceable = is_lossless and is_bpe
        # If no piece has a space after a non-space character, no token can cross a word boundary.
        can_cache_words = is_lossless and not any(
            " " in piece.lstrip(" ") for piece in pieces
        )
        self._memo = WordCache(self._encode_words) if can_cache_words else None

    def encode(self, texts: pa.Array) -> EncodedBatch:
        if self._memo is None:
            return _batch_from_id_lists(
                self._model.encode(texts.to_pylist(), num_threads=1)
            )
        raw, offsets = unpack_binary(pc.replace_substring(texts, _SPACE_MARKER, " "))
        is_nonempty = np.diff(offsets) > 0
        data = np.insert(raw, offsets[:-1][is_nonempty], SPACE)
        offsets = offsets + sizes_to_offsets(is_nonempty)
        is_word_start = np.zeros(len(data) + 1, bool)
        is_word_start[1:-1] = (data[1:] == SPACE) & (data[:-1] != SPACE)
        is_word_start[offsets] = True
        word_starts = np.flatnonzero(is_word_start)
        return _batch_from_words(
            self._memo,
            pack_binary(data, word_starts),
            np.searchsorted(word_starts, offsets),
        )

    def units(self, text: str) -> SpliceUnits:
        # The first token includes the space that the model prepends to the text.
        offsets = sizes_to_offsets(self._widths[self.encode(pa.array([text])).ids]) - 1
        # A literal space marker in the input is encoded as a space, but is two bytes longer.
        marker_ends = np.cumsum(
            [len(part.encode()) + 1 for part in text.split(_SPACE_MARKER)[:-1]]
        )
        offsets += 2 * np.searchsorted(marker_ends, offsets, side="right")
        return SpliceUnits(offsets[:-1], offsets[1:], np.arange(1, len(offsets)))

    def _encode_words(self, words: list[bytes]) -> pa.Array:
        """Encode each word without its leading space, since the model prepends one to any non-empty text."""
        space_ids = [self._model.piece_to_id(_SPACE_MARKER)]
        encoded = self._model.encode(
            [word[1:].decode() for word in words], num_threads=1
        )
        return pack_binary(*_batch_from_id_lists([ids or space_ids for ids in encoded]))


class HuggingFaceEncoder:
    """Encoder backed by a Hugging Face tokenizers file.

    Splice units are pre-tokens, which the model encodes independently. The pre-tokenizer scans left to right, so two
    scans that find the same pre-token agree from that point on. Only pre-tokens within ``margin`` bytes of a chunk
    boundary can be fragments of an added token.
    """

    def __init__(self, content: bytes):
        self._tokenizer = Tokenizer.from_buffer(content)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(content)
        added_tokens = [token["content"] for token in config["added_tokens"]]
        self.margin = 16 + max(
            (len(token.encode()) for token in added_tokens), default=0
        )
        self.spliceable = config["pre_tokenizer"] is not None
        can_cache_words = self._drops_white_space() and all(
            len(token.split()) == 1 for token in added_tokens
        )
        self._memo = WordCache(self._encode_words) if can_cache_words else None

    def encode(self, texts: pa.Array) -> EncodedBatch:
        if self._memo is None:
            return _batch_from_id_lists([self._ids(text) for text in texts.to_pylist()])
        words = WordBatch(texts, lower=False)
        return _batch_from_words(self._memo, words.column(), words.bounds)

    def units(self, text: str) -> SpliceUnits:
        encoding = self._tokenizer.encode(text, add_special_tokens=False)
        data = np.frombuffer(text.encode() + b" ", np.uint8)
        offsets = np.flatnonzero(data & 0xC0 != 0x80)[
            np.array(encoding.offsets, np.int64).reshape(-1, 2)
        ]
        run_starts, run_lengths = find_equal_runs(np.array(encoding.word_ids))
        return SpliceUnits(
            offsets[run_starts, 0],
            offsets[run_starts + run_lengths - 1, 1],
            run_starts + run_lengths,
        )

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _drops_white_space(self) -> bool:
        """Check whether ASCII whitespace acts as a delimiter and produces no tokens."""
        words = ["The", "in", "g", "1", "2", ".", ".", "'s", "́"]
        expected_ids = [token_id for word in words for token_id in self._ids(word)]
        return all(
            self._ids(sep + sep.join(words) + sep * 2) == expected_ids
            for sep in " \t\n\x0b\x0c\r"
        )

    def _encode_words(self, words: list[bytes]) -> pa.Array:
        encoded = []
        for start in range(0, len(words), 256):
            batch = [word.decode() for word in words[start : start + 256]]
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            bounds = np.searchsorted(
                np.array(encoding.word_ids, np.int64), np.arange(len(batch) + 1)
            )
            encoded.append(pack_binary(np.array(encoding.ids, np.uint32), bounds))
        return pa.concat_arrays(encoded)


def _batch_from_id_lists(id_lists: Sequence[Sequence[int]]) -> EncodedBatch:
    return EncodedBatch(
        np.fromiter(chain.from_iterable(id_lists), np.uint32),
        sizes_to_offsets(np.fromiter(map(len, id_lists), int)),
    )


def _batch_from_words(
    cache: WordCache, words: pa.Array, bounds: np.ndarray
) -> EncodedBatch:
    ids, word_bounds = unpack_binary(cache(words), np.uint32)
    return EncodedBatch(ids, word_bounds[bounds])
