"""Count binary decisions per hashed context across a corpus, and send each partition the log-odds it needs.

An *event* packs up to 15 consecutive decisions into 64 bits: a 48-bit context hash, the decisions, and a terminating 1
bit. Sorting events therefore lays out each context's binary trie, where a node's count is the sum over a contiguous run.
Every context has its own counts, and none is pruned.

Each *source* sends its distinct events and their counts to the *owners*, one reducer per hash range. An owner sums the
counts and responds with one byte of log-odds per decision, omitting the prefix an event shares with the previous one.
If the number of sources exceeds the fan-in, groups of sources first merge their events in a tree aggregation, and the
responses propagate back down the tree. This bounds each task's fan-in and fan-out, keeps the row count linear in the
corpus size, and avoids skew from hot contexts that every source requests.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from footfall.llm.arrays import (
    WINDOW_BYTES,
    sizes_to_offsets,
    find_equal_runs,
    gather_prefixes,
    mix64,
    pack_binary,
    concat_ranges,
    chunk_slices,
    unpack_binary,
    sliding_byte_windows,
)
from footfall.runtime import compute_num_partitions

# Log-odds are quantized to one byte, in units of 1 / LOGIT_UNIT.
LOGIT_UNIT = 16
REQUEST_SCHEMA = "source long, hashes long, first long, steps binary, lows binary, tails binary, counts binary"

_RESPONSE_SCHEMA = "source long, hashes long, odds binary, counts binary"
_HASH_BITS, _SPAN = 48, 15
# Sized so that a chunk of events and its intermediate arrays fit in the CPU cache.
_EVENTS_PER_CHUNK = 1 << 15
# Each task processes several nodes sequentially, to amortize the cost of its Python worker handoff and its file.
_NODES_PER_TASK = 4
_TAIL_MASK = np.uint64((2 << _SPAN) - 1)
_TAIL_LENGTHS = _SPAN - np.bitwise_count(
    ~np.arange(2 << _SPAN) & (np.arange(2 << _SPAN) - 1)
)
_LEADING_ZEROS = (_SPAN + 1 - np.frexp(np.arange(2 << _SPAN))[1]).astype(np.uint8)
_ZSTD = pa.Codec("zstd")


class DecisionPaths(NamedTuple):
    """Decision sequences, split into event ``tails``. The tails of path ``r`` start at ``bounds[r]``, and ``earlier``
    holds, for each tail, a hash of the preceding tails in its path."""

    tails: np.ndarray
    earlier: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_bits(cls, bits: np.ndarray, offsets: np.ndarray) -> DecisionPaths:
        tail_counts = -(-np.diff(offsets) // _SPAN)
        positions = concat_ranges(0, tail_counts)
        starts = np.repeat(offsets[:-1], tail_counts) + _SPAN * positions
        padding = (starts + _SPAN - np.repeat(offsets[1:], tail_counts)).clip(min=0)
        packed = np.append(np.packbits(bits), np.zeros(3, np.uint8))
        windows = np.ndarray(len(packed) - 3, ">u4", packed, strides=1)[starts >> 3]
        tails = ((windows >> 31 - _SPAN - (starts & 7) + padding | 1) << padding).view(
            np.uint64
        ) & _TAIL_MASK
        prefix_sums = np.append(
            np.uint64(0),
            mix64(
                tails + mix64(np.arange(tail_counts.max(initial=0)))[positions]
            ).cumsum(),
        )
        return cls(
            tails,
            prefix_sums[:-1] - prefix_sums[np.arange(len(tails)) - positions],
            sizes_to_offsets(tail_counts),
        )

    def hashes(self) -> np.ndarray:
        """Return a hash of each full path."""
        return mix64(
            self.earlier[self.bounds[1:] - 1] + self.tails[self.bounds[1:] - 1]
        )

    def take(self, path_indices: np.ndarray) -> DecisionPaths:
        tail_counts = np.diff(self.bounds)[path_indices]
        tail_indices = concat_ranges(self.bounds[path_indices], tail_counts)
        return DecisionPaths(
            self.tails[tail_indices],
            self.earlier[tail_indices],
            sizes_to_offsets(tail_counts),
        )

    def events(self, context_hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Encode each path as events under its context hash, and return the events and per-path offsets."""
        events = np.repeat(context_hashes, np.diff(self.bounds))
        for chunk in chunk_slices(len(events)):
            events[chunk] = (
                mix64(events[chunk] + self.earlier[chunk]) & ~_TAIL_MASK
                | self.tails[chunk]
            )
        return events, self.bounds


class EventCounts(NamedTuple):
    """Sorted distinct ``events`` and their ``counts``. ``places`` holds each input event's index into ``events``."""

    events: np.ndarray
    counts: np.ndarray
    places: np.ndarray

    @classmethod
    def of(cls, events: np.ndarray, counts: np.ndarray) -> EventCounts:
        distinct, codes = factorize_events(events)
        return cls(distinct, np.bincount(codes, counts).astype(np.int64), codes)

    def questions(self, source: int, owners: int) -> pa.Table:
        """Partition the events into ``owners`` equal hash ranges and build one request row per non-empty range.

        The low 32 bits of each context hash are incompressible and stored raw in ``lows``. The high bits are delta-encoded
        from ``first``: an event's entry in ``steps`` is 0 if it shares the previous event's context, or else the delta plus 1.
        """
        partition_ids = assign_partitions(self.events, owners)
        contexts = (self.events >> np.uint64(_SPAN + 1)).view(np.int64)
        starts = find_equal_runs(partition_ids)[0]
        is_new_context = np.diff(contexts, prepend=-1) != 0
        highs = contexts >> 32
        deltas = np.diff(highs, prepend=0) + is_new_context
        ctx_starts = np.flatnonzero(is_new_context)
        deltas[starts] = 1
        columns = {
            "source": np.full(len(starts), source),
            "hashes": partition_ids[starts],
            "first": highs[starts],
            "steps": compress_runs(deltas, starts),
            "lows": pack_binary(
                contexts[ctx_starts].astype("<u4"),
                np.append(np.searchsorted(ctx_starts, starts), len(ctx_starts)),
            ),
            "tails": pack_binary(
                self.events.astype("<u2"), np.append(starts, len(self.events))
            ),
            "counts": compress_runs(self.counts, starts),
        }
        return pa.table(columns)

    def odds(self) -> pa.Array:
        """Return the log-odds of each event's observed decisions. Requires all events of each context to be present."""
        lengths = _event_lengths(self.events)
        offsets = sizes_to_offsets(lengths)
        # These defaults are correct once an event diverges from all others, so only shared nodes need to be traversed.
        odds = np.repeat(log_odds(0, self.counts), lengths)
        ctx_starts = find_equal_runs(self.events >> np.uint64(_SPAN + 1))[0]
        split_points = ctx_starts[
            find_equal_runs(ctx_starts // _EVENTS_PER_CHUNK)[0][1:]
        ]
        for chunk in zip(
            *(
                np.split(arr, split_points)
                for arr in (self.events, self.counts, offsets[:-1])
            )
        ):
            _fill_shared_node_odds(odds, *chunk)
        return pack_binary(odds, offsets)


def factorize_events(events: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct events and each input event's index into them.

    ``sort`` is several times faster than ``argsort``, so each event's position is packed into its sort key, dropping
    low hash bits to make room. A merge sort then fixes the few events that are left out of order.
    """
    index_bits = len(events).bit_length()
    keys = events >> np.uint64(_SPAN + 1)
    keys -= keys.min(initial=1 << _HASH_BITS)
    keys >>= np.uint64(
        max(0, int(keys.max(initial=0)).bit_length() + index_bits - _HASH_BITS)
    )
    keys <<= np.uint64(_SPAN + 1)
    keys |= events & _TAIL_MASK
    keys <<= np.uint64(index_bits)
    keys |= np.arange(len(events), dtype=np.uint64)
    keys.sort()
    keys &= np.uint64((1 << index_bits) - 1)
    order = keys.view(np.int64)
    sorted_events = events.take(order)
    fixup_order = sorted_events.argsort(kind="stable")
    order = order.take(fixup_order)
    sorted_events = sorted_events.take(fixup_order)

    is_run_start = np.ones(len(events), bool)
    codes = np.empty(len(events), np.int64)
    is_run_start[1:] = sorted_events[1:] != sorted_events[:-1]
    codes[order] = sizes_to_offsets(is_run_start[1:].astype(np.int64))
    return sorted_events.compress(is_run_start), codes


def assign_partitions(events: np.ndarray, owners: int) -> np.ndarray:
    """Assign each event to one of ``owners`` equal hash ranges. Events with the same context share a partition."""
    return ((events >> np.uint64(32)) * np.uint64(owners) >> np.uint64(32)).view(
        np.int64
    )


def log_odds(
    negative_counts: np.ndarray | int, positive_counts: np.ndarray
) -> np.ndarray:
    """Compute smoothed, quantized log-odds from the counts of both outcomes. With no observations, the result is 0."""
    return (
        np.rint(np.log((positive_counts + 0.4) / (negative_counts + 0.4)) * LOGIT_UNIT)
        .clip(-127, 127)
        .astype(np.int8)
    )


def answer(
    build_requests: Callable[[int], DataFrame],
    sources: int,
    fan_in: int,
    with_counts: bool,
    owners: int = 1,
) -> DataFrame:
    """Return the response rows that ``read_responses`` decodes into corpus-wide log-odds for each ``source``'s events.

    Args:
        build_requests: Returns the requests (``EventCounts.questions``) of all sources for a given number of owners.
        sources: Number of sources, at least one.
        fan_in: Upper bound on the average number of sources that a task receives requests from.
        with_counts: Whether to also return each event's total count.
        owners: Number of hash ranges that the sources are already partitioned into.
    """
    num_groups = -(-sources // fan_in)
    num_splits = min(sources, fan_in)

    def group_by_node(
        df: DataFrame, group_expr: str, hash_range_expr: str
    ) -> GroupedData:
        keyed_df = df.selectExpr(
            "*", f"{group_expr} AS node_group", f"{hash_range_expr} AS node_hashes"
        )
        num_partitions = compute_num_partitions(
            df.sparkSession, num_groups * owners * num_splits, _NODES_PER_TASK
        )
        return keyed_df.repartition(
            num_partitions, "node_group", "node_hashes"
        ).groupBy("node_group", "node_hashes")

    def respond(requests: pa.Table, parent_responses: pa.Table | None) -> pa.Table:
        return build_responses(requests, parent_responses, with_counts)

    def build_parent_requests(parent_owners: int) -> DataFrame:
        def merge_requests(key: tuple, requests: pa.Table) -> pa.Table:
            return _merged(requests)[0].questions(key[0].as_py(), parent_owners)

        return grouped_requests.applyInArrow(merge_requests, REQUEST_SCHEMA)

    grouped_requests = group_by_node(
        build_requests(owners * num_splits),
        f"pmod(xxhash64(source), {num_groups})",
        "hashes",
    )
    if num_groups == 1:
        return grouped_requests.applyInArrow(
            lambda requests: respond(requests, None), _RESPONSE_SCHEMA
        )
    parent_responses_df = answer(
        build_parent_requests, num_groups, fan_in, with_counts, owners * num_splits
    )
    grouped_responses = group_by_node(
        parent_responses_df, "source", f"hashes div {min(num_groups, fan_in)}"
    )
    return grouped_requests.cogroup(grouped_responses).applyInArrow(
        respond, _RESPONSE_SCHEMA
    )


def build_responses(
    requests: pa.Table, parent_responses: pa.Table | None, with_counts: bool
) -> pa.Table:
    """Build one response per request, from ``parent_responses`` if given, or else from the merged request counts."""
    merged, offsets = _merged(requests)
    if parent_responses is None:
        odds, counts = merged.odds(), merged.counts
    else:
        odds, counts = read_responses(
            merged.events, parent_responses, np.arange(len(merged.events))
        )
    (data, odds_offsets), events = unpack_binary(odds), merged.events.take(
        merged.places
    )
    lengths = _event_lengths(events)
    prefix_lengths = _common_prefix_lengths(events, lengths)
    prefix_lengths[offsets[:-1]] = 0
    sizes = lengths - prefix_lengths
    starts = sizes_to_offsets(np.add.reduceat(sizes, offsets[:-1], dtype=np.int64))[:-1]
    suffixes = compress_runs(
        gather_prefixes(
            sliding_byte_windows(data),
            odds_offsets.take(merged.places) + prefix_lengths,
            sizes,
        ),
        starts,
    )
    totals = (
        compress_runs(counts.take(merged.places), offsets[:-1])
        if with_counts
        else pa.nulls(len(suffixes), pa.binary())
    )
    columns = [requests["source"], requests["hashes"], suffixes, totals]
    return pa.table(columns, ["source", "hashes", "odds", "counts"])


def read_responses(
    events: np.ndarray, responses: pa.Table, indices: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Decode the responses for a source's distinct events into the log-odds at ``indices`` and, if requested, all counts."""
    sorted_responses = responses.sort_by("hashes")
    suffixes = decompress_runs(*sorted_responses["odds"])
    counts = (
        np.zeros(0)
        if sorted_responses["counts"].null_count
        else decompress_runs(*sorted_responses["counts"])
    )
    lengths = _event_lengths(events)
    width = WINDOW_BYTES
    prefix_lengths = _common_prefix_lengths(events, lengths)
    # Give each event a fixed-width row, with space for its shared prefix followed by the suffix it received.
    odds = sliding_byte_windows(np.pad(suffixes, (width, 0)))[
        sizes_to_offsets(lengths - prefix_lengths)[:-1] + (width - prefix_lengths)
    ]
    pending = np.flatnonzero(prefix_lengths)
    pending_lengths = prefix_lengths[pending]
    for depth in range(prefix_lengths.max(initial=0)):
        starts, sizes = find_equal_runs(pending - np.arange(len(pending)))
        column = odds.view(np.uint8)[depth::width]
        remaining = np.flatnonzero(pending_lengths > depth + 1)
        column[pending] = np.repeat(column[pending[starts] - 1], sizes)
        pending = pending[remaining]
        pending_lengths = pending_lengths[remaining]
    sizes = lengths.take(indices)
    return pack_binary(
        gather_prefixes(odds, indices, sizes), sizes_to_offsets(sizes)
    ), counts.astype(np.int64)


def compress_runs(values: np.ndarray, starts: Sequence[int] = (0,)) -> list[bytes]:
    """Encode each run of non-negative integers as its size, width and compressed byte planes. Runs must be non-empty."""
    widths = [
        np.min_scalar_type(max_value).itemsize
        for max_value in np.maximum.reduceat(values, starts).tolist()
    ]
    planes = [
        memoryview((values >> 8 * plane).astype(np.uint8))
        for plane in range(max(widths))
    ]

    def encode_run(start: int, end: int, width: int) -> bytes:
        frames = (
            _ZSTD.compress(plane[start:end], asbytes=True) for plane in planes[:width]
        )
        return b"".join([(end - start).to_bytes(5, "little"), bytes([width]), *frames])

    offsets = np.append(starts, len(values)).tolist()
    return list(map(encode_run, offsets, offsets[1:], widths))


def decompress_runs(*compressed: pa.Scalar) -> np.ndarray:
    """Decode runs produced by ``compress_runs`` into a single array of unsigned integers."""
    runs = [scalar.as_py() for scalar in compressed]
    sizes = [int.from_bytes(run[:5], "little") for run in runs]
    widths = [run[5] for run in runs]
    planes = np.frombuffer(
        _ZSTD.decompress(b"".join(run[6:] for run in runs), np.dot(sizes, widths)),
        np.uint8,
    )
    if max(widths) == 1:
        return planes
    by_plane = np.zeros((max(widths), sum(sizes)), np.uint8)
    write_pos = 0
    read_pos = 0
    for size, width in zip(sizes, widths):
        by_plane[:width, write_pos : write_pos + size] = planes[
            read_pos : read_pos + size * width
        ].reshape(width, size)
        write_pos = write_pos + size
        read_pos = read_pos + size * width
    values = by_plane[-1].astype(f"u{len(by_plane)}")
    for plane in by_plane[-2::-1]:
        values <<= 8
        values |= plane
    return values


def _event_lengths(events: np.ndarray) -> np.ndarray:
    return _TAIL_LENGTHS.take((events & _TAIL_MASK).view(np.int64))


def _common_prefix_lengths(events: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Count the leading decisions each event shares with the previous one. Events must be sorted and distinct."""
    prefix_lengths = np.zeros(len(events), np.uint8)
    matching_bits = _LEADING_ZEROS.take(
        np.minimum(events[1:] ^ events[:-1], _TAIL_MASK).view(np.int64)
    )
    prefix_lengths[1:] = np.minimum(
        matching_bits, np.minimum(lengths[1:], lengths[:-1])
    )
    return prefix_lengths


def _fill_shared_node_odds(
    odds: np.ndarray, events: np.ndarray, counts: np.ndarray, offsets: np.ndarray
) -> None:
    """Update ``odds`` in place for decisions at trie nodes shared by multiple events. Requires complete contexts."""
    counts, lengths, parent_counts = counts.astype(float), _event_lengths(events), None
    for depth in range(_SPAN + 1):
        prefixes = events >> np.uint64(_SPAN + 1 - depth)
        is_boundary = np.ones(len(events) + 1, bool)
        is_boundary[1:-1] = prefixes[1:] != prefixes[:-1]
        node_ids = sizes_to_offsets(is_boundary[1:-1].astype(np.int64))
        node_counts = np.bincount(node_ids, counts)
        if depth:
            odds[depth - 1 :][offsets] = log_odds(
                parent_counts.compress(is_boundary[:-1]) - node_counts, node_counts
            ).take(node_ids)
        if not len(
            shared := np.flatnonzero(
                ~(is_boundary[:-1] & is_boundary[1:]) & (lengths > depth)
            )
        ):
            break
        events, counts, offsets, lengths, node_ids = (
            arr.take(shared) for arr in (events, counts, offsets, lengths, node_ids)
        )
        parent_counts = node_counts.take(node_ids)


def _merged(requests: pa.Table) -> tuple[EventCounts, np.ndarray]:
    """Decode requests and return their aggregated event counts and each request's offsets into the decoded events."""
    (tails, offsets), (lows, ctx_offsets) = unpack_binary(
        requests["tails"], "<u2"
    ), unpack_binary(requests["lows"], "<u4")
    deltas = decompress_runs(*requests["steps"])
    counts = decompress_runs(*requests["counts"])
    ctx_starts = np.flatnonzero(deltas > 0)
    highs = (deltas.take(ctx_starts) - 1).astype(np.int64).cumsum()
    highs += np.repeat(
        requests["first"].to_numpy() - highs[ctx_offsets[:-1]], np.diff(ctx_offsets)
    )
    contexts = (highs << 32 | lows).view(np.uint64) << np.uint64(_SPAN + 1)
    return (
        EventCounts.of(
            np.repeat(contexts, np.diff(ctx_starts, append=len(deltas))) | tails, counts
        ),
        offsets,
    )
