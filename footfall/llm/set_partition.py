"""Vectorized primitives for the partition-based set similarity join.

The method follows Deng, Li, Wen and Feng, "An Efficient Partition Based Method for Exact Set Similarity Joins"
(PVLDB 9, 2015). The token universe is hashed into segments. If two sets differ in at most ``d`` tokens and each
segment is allocated 0, 1 or 2 such that the total exceeds ``d``, then in some segment they differ by less than its
allocation. In that segment their subsets are either equal or one token deletion apart.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from footfall.llm.arrays import (
    sizes_to_offsets,
    find_equal_runs,
    find,
    mix64,
    sizes_to_run_ids,
    concat_ranges,
    sum_runs,
)
from footfall.llm.words import WordBatch, hash_ngrams

_MAX_SET_SIZE = 1 << 31
_MAX_MATRIX_CELLS = 1 << 21


class TokenSets(NamedTuple):
    """Sets of 64-bit tokens: set ``s`` is ``tokens[bounds[s]:bounds[s + 1]]``, in ascending unsigned order."""

    tokens: np.ndarray
    bounds: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def column(self) -> pa.Array:
        return pa.ListArray.from_arrays(self.bounds, self.tokens.view(np.int64))

    @classmethod
    def of_column(cls, column: pa.ListArray) -> TokenSets:
        return cls(
            column.flatten().to_numpy().view(np.uint64),
            sizes_to_offsets(column.value_lengths().to_numpy()),
        )

    @classmethod
    def of_texts(cls, texts: pa.Array, n: int) -> TokenSets:
        """Build each text's set of hashed ``n``-word shingles. The words of a shorter text form a single shingle."""
        words = WordBatch(texts)
        # Zero-pad between texts so that a short text's only shingle does not extend into the next text.
        ngrams = hash_ngrams(
            np.insert(words.hashes(), np.repeat(words.bounds[1:], n - 1), 0), n
        )
        counts = np.maximum(words.counts - n + 1, words.counts > 0)
        tokens = ngrams[
            concat_ranges(words.bounds[:-1] + (n - 1) * np.arange(len(counts)), counts)
        ]
        offsets = sizes_to_offsets(counts)
        for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            tokens[start:end].sort()
        is_first = np.ones(len(tokens) + 1, bool)
        is_first[1:-1] = tokens[1:] != tokens[:-1]
        is_first[offsets] = True
        unique_indices = np.flatnonzero(is_first)
        return cls(
            tokens[unique_indices[:-1]], np.searchsorted(unique_indices, offsets)
        )


class SetSegments(NamedTuple):
    """All segments of a batch of sets, including empty segments, grouped by set.

    Signatures are even numbers, so that the lowest bit is free for a tag.
    """

    rows: np.ndarray
    sizes: np.ndarray
    sums: np.ndarray
    tokens: np.ndarray

    def signatures(self) -> np.ndarray:
        """Return one signature per segment: a hash of the band, the segment and the set's tokens in it."""
        return mix64(self.sums).view(np.int64) & -2

    def deletions(self) -> np.ndarray:
        """Return one deletion signature per token: the signature of its segment with that token removed."""
        return mix64(np.repeat(self.sums, self.sizes) - self.tokens).view(np.int64) & -2


class PartitionScheme:
    """Size bands and their segment counts, for a Jaccard similarity of at least ``percent``%.

    A pair is found in the band of its larger set, so a set is indexed in its own band, and also in the next if it is
    large enough to match a set there. Bands have more segments than the pigeonhole principle requires, which lets the
    allocation choose among them.
    """

    def __init__(self, percent: int):
        if not 0 < percent <= 100:
            raise ValueError("percent must be between 1 and 100")
        self.percent = percent
        upper_bounds = [1]
        while upper_bounds[-1] < _MAX_SET_SIZE * 100 // percent:
            upper_bounds.append(
                max(upper_bounds[-1] * 3 // 2, upper_bounds[-1] * 100 // percent) + 1
            )
        self._tops = np.array(upper_bounds)
        self.segments = self.distance_to_smaller(self._tops) * 13 // 10 + 5

    def band(self, sizes: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._tops, sizes)

    def distance_to_smaller(self, sizes: np.ndarray) -> np.ndarray:
        """Return the maximum Hamming distance from each set to a similar set of equal or smaller size."""
        return 2 * sizes * (100 - self.percent) // (100 + self.percent)

    def distance_in_band(self, sizes: np.ndarray, bands: np.ndarray) -> np.ndarray:
        """Return the maximum Hamming distance from each set to any similar set in the given band."""
        return np.minimum(
            sizes * (100 - self.percent) // self.percent,
            self.distance_to_smaller(self._tops[bands]),
        )

    def placements(self, sizes: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return ``(rows, bands)`` for all non-empty sets in their own band, then for those indexed in the next too."""
        own_bands = self.band(sizes)
        max_bands = self.band(sizes * 100 // self.percent)
        non_empty_rows = np.flatnonzero(sizes)
        next_band_rows = np.flatnonzero(max_bands > own_bands)
        return [
            (non_empty_rows, own_bands[non_empty_rows]),
            (next_band_rows, max_bands[next_band_rows]),
        ]

    def split(
        self, sets: TokenSets, rows: np.ndarray, bands: np.ndarray
    ) -> SetSegments:
        """Split the sets in ``rows`` into the segments of their ``bands``, which are equal-width token ranges."""
        sizes = sets.sizes[rows]
        n_segments = self.segments[bands]
        tokens = sets.tokens[concat_ranges(sets.bounds[rows], sizes)]
        offsets = sizes_to_offsets(n_segments)
        scaled = (tokens >> np.uint64(40)).view(np.int64) * np.repeat(n_segments, sizes)
        counts = np.bincount(
            np.repeat(offsets[:-1], sizes) + (scaled >> 24), minlength=offsets[-1]
        )
        sums = sum_runs(tokens, sizes_to_offsets(counts)) + mix64(
            concat_ranges(bands << 48, n_segments)
        )
        return SetSegments(np.repeat(rows, n_segments), counts, sums, tokens)

    def allocate(
        self, sets: TokenSets, index_keys: np.ndarray, posting_lengths: np.ndarray
    ) -> np.ndarray:
        """Choose the cheapest allocation for each set, and return the signatures of the posting lists to probe.

        ``index_keys`` are the sorted signatures of the non-empty posting lists (odd for deletions), and
        ``posting_lengths`` are their lengths. Allocating 1 probes the subsets equal to a segment. Allocating 2 also
        probes the deletions equal to it and the subsets equal to its own deletions.
        """
        subsets = self.split(sets, *self.placements(sets.sizes)[0])
        signatures = subsets.signatures()
        deletions = subsets.deletions()
        equal = find(index_keys, signatures)
        larger = find(index_keys, signatures | 1)
        smaller = find(index_keys, deletions)
        cost = np.append(posting_lengths, 0)
        second_cost = cost[larger] + sum_runs(
            cost[smaller], sizes_to_offsets(subsets.sizes)
        )
        # A segment's second allocation step must never sort before its first.
        steps = np.lexsort(
            (
                np.append(cost[equal], np.maximum(cost[equal], second_cost)),
                np.tile(subsets.rows, 2),
            )
        )
        starts, n_segments = find_equal_runs(subsets.rows)
        is_selected = np.zeros(len(steps), bool)
        is_selected[
            steps[
                concat_ranges(
                    2 * starts,
                    self.distance_to_smaller(sets.sizes[subsets.rows[starts]]) + 1,
                )
            ]
        ] = True
        has_first, has_second = is_selected.reshape(2, n_segments.sum())
        probes = np.unique(
            np.concatenate(
                [
                    equal[has_first],
                    larger[has_second],
                    smaller[np.repeat(has_second, subsets.sizes)],
                ]
            )
        )
        return index_keys[probes[probes >= 0]]


def intersection_sizes(left: TokenSets, right: TokenSets) -> np.ndarray:
    """Compute the intersection size of each left set with each right set by multiplying incidence matrices."""
    common_tokens = np.intersect1d(
        _sorted_unique(left.tokens), _sorted_unique(right.tokens), assume_unique=True
    )
    overlaps = np.zeros((len(left.sizes), len(right.sizes)), np.int64)
    if left is right:
        # A token that occurs in just one set contributes only to the diagonal.
        sorted_tokens = np.sort(left.tokens)
        common_tokens = _sorted_unique(
            sorted_tokens[1:][sorted_tokens[1:] == sorted_tokens[:-1]]
        )
    coordinates = [
        (sizes_to_run_ids(sets.sizes), find(common_tokens, sets.tokens))
        for sets in (left, right)
    ]
    width = max(1, _MAX_MATRIX_CELLS // max(overlaps.shape))
    for start in range(0, len(common_tokens), width):
        matrices = [
            np.zeros((n_sets, min(width, len(common_tokens) - start)), np.float32)
            for n_sets in overlaps.shape
        ]
        for matrix, (rows, columns) in zip(matrices, coordinates):
            in_block = (columns >= start) & (columns < start + width)
            matrix[rows[in_block], columns[in_block] - start] = 1
        overlaps += (matrices[0] @ matrices[1].T).astype(np.int64)
    if left is right:
        np.fill_diagonal(overlaps, left.sizes)
    return overlaps


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[find_equal_runs(sorted_values)[0]]
