"""The gap-weighted subsequence kernel of Lodhi et al. (JMLR 2, 2002) between sentences and a set of landmarks.

A string is represented as the bag of its subsequences of ``SUBSEQUENCE_LENGTH`` characters, spaces included, each
weighted by ``DECAY`` per skipped character. The kernel is the inner product of two such bags, so a gap or an inserted
character lowers a subsequence's weight without removing it. A second term adds ``WORD_WEIGHT`` squared for every pair
of equal space-delimited words, which distinguishes an insult from a harmless word with the same stem. Each term has its
own landmarks.

Only the landmarks' bags are materialized. Each of their subsequences is evaluated over many sentences at once, at the
positions of its middle character: the weight of the first half ending there times that of the second half starting
there. Halves are shared between subsequences, so the cost is sublinear in the number of landmarks.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import combinations
from typing import NamedTuple

import numpy as np

from footfall.llm.arrays import (
    sizes_to_offsets,
    find_equal_runs,
    find,
    mix64,
    sizes_to_run_ids,
    concat_ranges,
)

DECAY = 0.4
SUBSEQUENCE_LENGTH = 5
WORD_WEIGHT = 1.5

# At this distance a weight decays below single-precision rounding error.
MAX_DISTANCE = math.ceil(math.log(2.0**-24, DECAY)) + 1

# Decay factors, indexed by the distance between two consecutive characters of a subsequence.
_DECAY_WEIGHTS = np.concatenate(
    [[0], DECAY ** np.arange(MAX_DISTANCE - 1), [0]]
).astype(np.float32)
_CHARS_PER_CHUNK = 1 << 18
_MIDDLE = SUBSEQUENCE_LENGTH // 2


class StringSlices(NamedTuple):
    """Strings stored as possibly overlapping slices of one array of code points."""

    characters: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, strings: Sequence[str]) -> StringSlices:
        sizes = np.fromiter(map(len, strings), np.int64, len(strings))
        return cls(
            np.frombuffer("".join(strings).encode("utf-32-le"), "<u4"),
            sizes_to_offsets(sizes)[:-1],
            sizes,
        )

    def spelled(self, index: int) -> str:
        start = self.starts[index]
        return (
            self.characters[start : start + self.sizes[index]]
            .tobytes()
            .decode("utf-32-le")
        )

    def windows(self, size: int) -> tuple[StringSlices, np.ndarray]:
        """Return every sliding window of ``size`` characters, and the index of its source string."""
        counts = (self.sizes - size + 1).clip(min=0)
        return StringSlices(
            self.characters,
            concat_ranges(self.starts, counts),
            np.full(counts.sum(), size),
        ), sizes_to_run_ids(counts)

    def words(self) -> tuple[StringSlices, np.ndarray]:
        """Return every space-delimited word, including both spaces, and the index of its source string."""
        spaces = np.flatnonzero(self.characters == ord(" "))
        first_spaces = np.searchsorted(spaces, self.starts)
        counts = (
            np.searchsorted(spaces, self.starts + self.sizes) - first_spaces - 1
        ).clip(min=0)
        leading_spaces = concat_ranges(first_spaces, counts)
        return StringSlices(
            self.characters, spaces[leading_spaces], np.diff(spaces)[leading_spaces] + 1
        ), sizes_to_run_ids(counts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each string."""
        hashes = np.zeros(len(self.sizes), np.uint64)
        active = np.arange(len(self.sizes))
        for position in range(self.sizes.max(initial=0)):
            active = active[self.sizes[active] > position]
            hashes[active] = mix64(
                hashes[active] + self.characters[self.starts[active] + position]
            )
        return hashes.view(np.int64)


class Landmarks:
    """The kernel's reference strings: short text ``windows``, followed by distinct space-padded ``words``."""

    def __init__(self, windows: Sequence[str], words: Sequence[str] = ()):
        self._word_hashes, word_indices = np.unique(
            StringSlices.of(words).hashes(), return_index=True
        )
        self._word_columns = len(windows) + word_indices
        bags = defaultdict(lambda: np.zeros(len(windows) + len(words)))
        for column, window in enumerate(windows):
            for positions in combinations(range(len(window)), SUBSEQUENCE_LENGTH):
                n_skipped = positions[-1] - positions[0] + 1 - SUBSEQUENCE_LENGTH
                bags["".join(window[position] for position in positions)][column] += (
                    DECAY**n_skipped
                )
        self._subsequences = list(bags)
        self._bags = np.array(list(bags.values())).reshape(
            len(bags), len(windows) + len(words)
        )

    def kernel(self, strings: StringSlices) -> np.ndarray:
        """Compute the kernel matrix, with one row per string and one column per landmark."""
        values = np.zeros((len(strings.sizes), self._bags.shape[1]), np.float32)
        np.add.at(values, self._equal_words(strings), WORD_WEIGHT**2)
        for rows, index in self._indexed(strings):
            for subsequence_id, owners, weights in index.occurrences():
                columns = np.flatnonzero(self._bags[subsequence_id])
                totals = np.bincount(owners, weights, rows.stop - rows.start)
                values[rows, columns] += np.outer(
                    totals, self._bags[subsequence_id, columns]
                )
        return values

    def apply(self, strings: StringSlices, coefficients: np.ndarray) -> np.ndarray:
        """Compute ``kernel(strings) @ coefficients`` in bounded memory. No value depends on the other strings."""
        values = np.zeros(len(strings.sizes))
        factors = (self._bags * coefficients).sum(axis=1).tolist()
        owners, columns = self._equal_words(strings)
        np.add.at(values, owners, WORD_WEIGHT**2 * coefficients[columns])
        for rows, index in self._indexed(strings):
            by_middle = defaultdict(int)
            for subsequence_id, _, weights in index.occurrences():
                by_middle[self._subsequences[subsequence_id][_MIDDLE]] += (
                    factors[subsequence_id] * weights
                )
            for middle in sorted(by_middle):
                values[rows] += np.bincount(
                    index.letters[middle].owners,
                    by_middle[middle],
                    rows.stop - rows.start,
                )
        return values

    def projection(self) -> np.ndarray:
        """Return the Nystrom map: the inverse square root of the landmarks' Gram matrix, restricted to its range."""
        gram = self._bags.T @ self._bags
        gram[self._word_columns, self._word_columns] = WORD_WEIGHT**2
        eigenvalues, eigenvectors = np.linalg.eigh(gram)
        return (
            eigenvectors[:, eigenvalues > 1e-8]
            / np.sqrt(eigenvalues[eigenvalues > 1e-8])
        ).astype(np.float32)

    def _equal_words(self, strings: StringSlices) -> tuple[np.ndarray, np.ndarray]:
        """Return the string index and landmark column of every word that matches a landmark."""
        words, owners = strings.words()
        matches = find(self._word_hashes, words.hashes())
        return owners[matches >= 0], self._word_columns[matches[matches >= 0]]

    def _indexed(
        self, strings: StringSlices
    ) -> Iterator[tuple[slice, _SubsequenceIndex]]:
        for start, count in zip(
            *find_equal_runs(sizes_to_offsets(strings.sizes)[:-1] // _CHARS_PER_CHUNK)
        ):
            rows = slice(start, start + count)
            characters = strings.characters[
                concat_ranges(strings.starts[rows], strings.sizes[rows])
            ]
            yield rows, _SubsequenceIndex(
                characters, sizes_to_run_ids(strings.sizes[rows]), self._subsequences
            )


class _CharOccurrences:
    """The occurrences of one character.

    ``places`` holds their positions and ``owners`` their string indices. ``times`` holds the positions with a gap added
    between strings, so that no weight carries over from one string to the next.
    """

    def __init__(self, mask: np.ndarray, owners: np.ndarray):
        self.places = np.flatnonzero(mask)
        self.owners = owners[self.places]
        self.times = self.places + MAX_DISTANCE * self.owners
        self._fades, shift = [], 1
        while (
            decays := _DECAY_WEIGHTS.take(
                self.times[shift:] - self.times[:-shift], mode="clip"
            )
        ).any():
            self._fades.append((shift, DECAY * decays))
            shift *= 2

    def accumulate(self, weights: np.ndarray, forward: bool) -> np.ndarray:
        """Add to each weight, in place, the decayed weights of earlier occurrences (later ones if not ``forward``)."""
        for shift, decays in self._fades:
            target, source = (
                (weights[shift:], weights[:-shift])
                if forward
                else (weights[:-shift], weights[shift:])
            )
            target += source * decays
        return weights


class _SubsequenceIndex:
    """An index of where the given subsequences occur in a batch of strings.

    A *half* runs from one end of a subsequence to its middle character, and is matched either forward or backward.
    """

    def __init__(
        self, characters: np.ndarray, owners: np.ndarray, subsequences: Sequence[str]
    ):
        by_char = {
            char: _CharOccurrences(characters == ord(char), owners)
            for char in set("".join(subsequences))
        }
        self.letters = {
            char: occurrences
            for char, occurrences in by_char.items()
            if len(occurrences.places)
        }
        self._size = len(characters)
        self._halves = {
            subsequence_id: (subsequence[: _MIDDLE + 1], subsequence[_MIDDLE:][::-1])
            for subsequence_id, subsequence in enumerate(subsequences)
            if set(subsequence) <= self.letters.keys()
        }

    def occurrences(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each subsequence's id, with the string index and weight at each occurrence of its middle character."""
        links = self._links()
        prefix_weights = {}
        half_weights = {}

        def compute_end_weights(half: str, forward: bool) -> np.ndarray:
            if len(half) == 1:
                return np.ones(len(self.letters[half].places), np.float32)
            nearest, decays = links[half[-2:], forward]
            return (
                prefix_weights[half[:-1], forward].take(nearest, mode="clip") * decays
            )

        for subsequence_id, halves in self._halves.items():
            for half, forward in zip(halves, (True, False)):
                if (half, forward) in half_weights:
                    continue
                for prefix in (half[:size] for size in range(1, len(half))):
                    if (prefix, forward) not in prefix_weights:
                        last_char = self.letters[prefix[-1]]
                        prefix_weights[prefix, forward] = last_char.accumulate(
                            compute_end_weights(prefix, forward), forward
                        )
                half_weights[half, forward] = compute_end_weights(half, forward)
            yield subsequence_id, self.letters[halves[0][-1]].owners, half_weights[
                halves[0], True
            ] * half_weights[halves[1], False]

    def _links(self) -> dict[tuple[str, bool], tuple[np.ndarray, np.ndarray]]:
        """Link the occurrences of each pair of adjacent characters in a half.

        Each occurrence of the second character maps to the nearest occurrence of the first and their decay factor.
        """
        successors = defaultdict(set)
        for halves in self._halves.values():
            for half, forward in zip(halves, (True, False)):
                for first, second in zip(half, half[1:]):
                    successors[first].add((second, forward))
        links = {}
        for first, next_chars in successors.items():
            source = self.letters[first]
            preceding_counts = sizes_to_run_ids(
                np.diff(source.places, prepend=-1, append=self._size)
            )
            for second, forward in next_chars:
                target = self.letters[second]
                nearest = preceding_counts.take(target.places, mode="clip") + (
                    -1 if forward else first == second
                )
                source_times = source.times.take(nearest, mode="clip")
                distances = (
                    target.times - source_times
                    if forward
                    else source_times - target.times
                )
                links[first + second, forward] = nearest, _DECAY_WEIGHTS.take(
                    distances, mode="clip"
                )
        return links
