"""Split texts into sentences, normalized to undo common word obfuscations.

Letters are lower-cased, and words are separated by single spaces. Other characters inside a word are removed, and
consecutive single letters are merged. A sentence ends at a line break, or at a word ending in ``.``, ``!`` or ``?``.
"""

from __future__ import annotations

import sys
from functools import cache

import numpy as np
import pyarrow as pa

from footfall.llm.arrays import find_equal_runs, sizes_to_run_ids, concat_ranges
from footfall.llm.string_kernel import SUBSEQUENCE_LENGTH, MAX_DISTANCE, StringSlices

# Longer sentences are split into passages of PASSAGE characters. Consecutive passages overlap enough that any
# subsequence contained in neither has a weight below rounding error.
PASSAGE = 128
OVERLAP = MAX_DISTANCE + SUBSEQUENCE_LENGTH

_OTHER, _LETTER, _STOP, _WORD_BREAK, _LINE_BREAK = range(5)


def split_sentences(texts: pa.Array) -> tuple[StringSlices, np.ndarray]:
    """Return the sentences of all texts in order, padded with a space at both ends, and each one's text index."""
    lowered = StringSlices.of([f"{text.lower()}\n" for text in texts.to_pylist()])
    classes = _code_point_classes().take(lowered.characters)
    is_break = classes >= _WORD_BREAK
    is_sentence_end = classes == _LINE_BREAK
    is_sentence_end[1:] |= is_break[1:] & (classes[:-1] == _STOP)

    letter_positions = np.flatnonzero(classes == _LETTER)
    word_starts, word_lengths = find_equal_runs(
        np.cumsum(is_break, dtype=np.int32)[letter_positions]
    )
    text_ids = (
        np.searchsorted(lowered.starts, letter_positions[word_starts], side="right") - 1
    )
    is_new_word = np.ones(len(word_starts), bool)
    is_new_word[1:] = (
        (word_lengths[1:] > 1)
        | (word_lengths[:-1] > 1)
        | (text_ids[1:] != text_ids[:-1])
    )
    word_starts = word_starts[is_new_word]
    text_ids = text_ids[is_new_word]
    characters = np.insert(
        lowered.characters[letter_positions],
        np.append(word_starts, len(letter_positions)),
        ord(" "),
    )

    first_words, _ = find_equal_runs(
        np.searchsorted(np.flatnonzero(is_sentence_end), letter_positions[word_starts])
    )
    starts = word_starts[first_words] + first_words
    sizes = np.diff(starts, append=len(characters) - 1) + 1
    passage_counts = (-((OVERLAP - sizes) // (PASSAGE - OVERLAP))).clip(min=1)
    sentence_ids = sizes_to_run_ids(passage_counts)
    offsets = concat_ranges(0, passage_counts) * (PASSAGE - OVERLAP)
    passages = StringSlices(
        characters,
        starts[sentence_ids] + offsets,
        (sizes[sentence_ids] - offsets).clip(max=PASSAGE),
    )
    return passages, text_ids[first_words][sentence_ids]


@cache
def _code_point_classes() -> np.ndarray:
    """Build a lookup table from code point to character class."""
    characters = np.arange(sys.maxunicode + 1, dtype="<u4").view("<U1")
    classes = np.select(
        [np.char.isalnum(characters), np.char.isspace(characters)],
        [_LETTER, _WORD_BREAK],
        _OTHER,
    )
    for char_class, members in (
        (_STOP, ".!?"),
        (_WORD_BREAK, ",;:/()[]{}<>="),
        (_LINE_BREAK, "\n"),
    ):
        classes[list(map(ord, members))] = char_class
    return classes.astype(np.uint8)
