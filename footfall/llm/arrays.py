"""NumPy and Arrow helpers for the code that runs inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_A = np.uint64(0xBF58476D1CE4E5B9)
_MIX_B = np.uint64(0x94D049BB133111EB)

WINDOW_BYTES = 16

_ROW_BYTES = 32
_ELEMENTS_AT_ONCE = 1 << 14
_RUNS_AT_ONCE = 1 << 18


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers, one to one, so that every output bit depends on every input bit."""
    mixed = values.astype(np.uint64)
    mixed += GOLDEN_RATIO_64
    mixed ^= mixed >> np.uint64(30)
    mixed *= _MIX_A
    mixed ^= mixed >> np.uint64(27)
    mixed *= _MIX_B
    mixed ^= mixed >> np.uint64(31)
    return mixed


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where consecutive runs of these sizes start, followed by where the last one ends."""
    bounds = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=bounds[1:])
    return bounds


def sizes_to_run_ids(sizes: np.ndarray) -> np.ndarray:
    """For each element of consecutive runs of these sizes, the number of its run."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """``range(start, start + size)`` for each start and size, concatenated."""
    bounds = sizes_to_offsets(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def sum_runs(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of ``values`` between each two bounds, the last of which is their end. An empty run sums to 0."""
    sums = np.zeros(len(bounds) - 1, values.dtype)
    filled = bounds[1:] > bounds[:-1]
    sums[filled] = np.add.reduceat(values, bounds[:-1][filled])
    return sums


def find_equal_runs(ordered: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The start and the size of each run of equal values."""
    opens = np.ones(len(ordered), bool)
    opens[1:] = ordered[1:] != ordered[:-1]
    starts = np.flatnonzero(opens)
    return starts, np.diff(starts, append=len(ordered))


def find(ordered: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The place of each wanted value in a sorted array, or -1."""
    if not len(ordered):
        return np.full(len(wanted), -1)
    places = np.searchsorted(ordered, wanted).clip(max=len(ordered) - 1)
    return np.where(ordered[places] == wanted, places, -1)


def chunk_slices(size: int, at_once: int = _ELEMENTS_AT_ONCE) -> list[slice]:
    """Cut so many elements into one or more stretches. By default, their working arrays fit a core's cache."""
    return [slice(first, first + at_once) for first in range(0, max(1, size), at_once)]


def approx_factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Some 64-bit integers without most of their repeats, and the place among those of each one given.

    A value's hash picks a slot, which names the last entry made for it. If that holds another value, a new entry is
    made. So places are exact, and a few values are listed twice where a dictionary would search on.
    """
    slot_bits = max(1, len(values).bit_length() - 2)
    latest = np.zeros(1 << slot_bits, np.int32)
    places = np.empty(len(values), np.int32)
    entries, count = np.empty_like(values), 1
    entries[:1] = values[:1]
    for share in chunk_slices(len(values)):
        slots = (
            values[share].view(np.uint64) * GOLDEN_RATIO_64 >> np.uint64(64 - slot_bits)
        ).view(np.int64)
        found = latest.take(slots, mode="wrap", out=places[share])
        new = np.flatnonzero(entries.take(found, mode="wrap") != values[share])
        entries[count : count + len(new)] = values[share].take(new)
        latest[slots.take(new)] = found[new] = np.arange(
            count, count + len(new), dtype=np.int32
        )
        count += len(new)
    return entries[:count].copy(), places


def unpack_binary(
    column: pa.Array | pa.ChunkedArray, dtype: type | str = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text or binary column as one array of ``dtype``, and the bounds of its rows in that array."""
    column = column.cast(pa.large_binary())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    values = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].view(dtype)
    return values, (bounds - bounds[0]) // values.itemsize


def pack_binary(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """A binary column whose rows hold the ``values`` between each two bounds."""
    offsets = pa.py_buffer(np.asarray(bounds, np.int64) * values.itemsize)
    buffers = [None, offsets, pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def gather_runs(
    values: np.ndarray, bounds: np.ndarray, wanted: np.ndarray
) -> np.ndarray:
    """The ``wanted`` ones of the runs of ``values`` between each two bounds, concatenated."""
    runs, joined = pack_binary(values, bounds), []
    # Arrow keeps the memory that it frees, so it is given a share at a time.
    for share in chunk_slices(len(wanted), _RUNS_AT_ONCE):
        taken = runs.take(wanted[share])
        joined.append(
            np.frombuffer(
                taken.buffers()[2] or b"", np.uint8, taken.total_values_length
            ).copy()
        )
    return np.concatenate(joined).view(values.dtype)


def sliding_byte_windows(data: np.ndarray) -> np.ndarray:
    """For each byte of ``data`` and for its end, the ``WINDOW_BYTES`` from there on as one element. Zeros follow it."""
    return np.ndarray(
        len(data) + 1, f"V{WINDOW_BYTES}", np.pad(data, (0, WINDOW_BYTES)), strides=1
    )


def gather_prefixes(
    rows: np.ndarray, wanted: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """So many first bytes, but never all, of each ``wanted`` one of some ``rows`` of ``WINDOW_BYTES``, concatenated.

    Copying whole rows and filtering them by a bitmap is faster than copying each stretch at its own size.
    """
    joined = np.empty(sizes.sum(dtype=np.int64), np.uint8)
    done = 0
    for share in chunk_slices(len(wanted)):
        whole = rows[wanted[share]].view(np.uint8)
        bitmap = ((1 << sizes[share].astype(np.uint16)) - 1).astype("<u2")
        kept = pa.array(whole).filter(
            pa.Array.from_buffers(pa.bool_(), len(whole), [None, pa.py_buffer(bitmap)])
        )
        joined[done : done + len(kept)] = kept.to_numpy()
        done += len(kept)
    return joined


def slice_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = 1 << 20, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Cut batches between rows into slices of about ``max_bytes`` of one column, which bounds working memory."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).to_numpy().astype(np.int64) + _ROW_BYTES
        for start, rows in zip(
            *find_equal_runs(sizes_to_offsets(sizes)[:-1] // max_bytes)
        ):
            yield batch.slice(start, rows)
    pa.default_memory_pool().release_unused()
