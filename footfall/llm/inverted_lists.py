"""Find the posting lists in an inverted index that have more than one owner.

Nearly all posting lists in a signature index have a single entry and cannot produce a join match. To filter them out
cheaply, entries are shuffled as packed arrays, one per signature bucket, and only shared entries are expanded to rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from footfall.llm.arrays import find_equal_runs, mix64, pack_binary, unpack_binary

BUCKET_ENTRIES = 400_000

Entries = tuple[np.ndarray, np.ndarray]


def find_shared_entries(
    df: DataFrame,
    index_fn: Callable[[Iterator[pa.RecordBatch]], Iterable[Entries]],
    expected_entries: int,
) -> DataFrame:
    """Return ``signature, owner`` for entries whose signature, ignoring its lowest bit, is shared with another owner.

    ``index_fn`` converts a partition into batches of signatures and their owners, about ``expected_entries`` across
    all partitions. It must produce the same batches if a task is retried. An entry may be returned twice.

    If a signature is shared within a batch, only its smallest owner goes to the signature's bucket, and all its
    entries go to a bucket salted by the batch. This limits skew: even a hot signature's bucket receives only one
    owner per batch.
    """
    num_buckets = np.uint64(
        expected_entries // BUCKET_ENTRIES
        + df.sparkSession.sparkContext.defaultParallelism
    )

    def pack_into_buckets(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for signatures, owners in index_fn(batches):
            if not len(signatures):
                continue
            first_indices, shared_indices = _find_first_and_shared(signatures, owners)
            shuffle_keys = np.append(
                signatures[first_indices] >> 1,
                (signatures[shared_indices] >> 1) ^ signatures.sum(),
            )
            bucket_ids = (mix64(shuffle_keys) % num_buckets).view(np.int64)
            # Preserve input order within each bucket, so equal owners stay adjacent and compress well.
            sort_keys = np.sort(
                bucket_ids << 32 | np.append(first_indices, shared_indices)
            )
            entry_indices, (starts, _) = sort_keys & 0xFFFFFFFF, find_equal_runs(
                sort_keys >> 32
            )
            offsets = np.append(starts, len(entry_indices))
            packed = {
                "signatures": pack_binary(signatures[entry_indices], offsets),
                "owners": pack_binary(owners[entry_indices], offsets),
            }
            yield pa.record_batch({"bucket": sort_keys[starts] >> 32, **packed})

    def select_shared_entries(bucket: pa.Table) -> pa.Table:
        signatures, owners = (
            unpack_binary(bucket[name], np.int64)[0]
            for name in ("signatures", "owners")
        )
        _, shared_indices = _find_first_and_shared(signatures, owners)
        return pa.table(
            {"signature": signatures[shared_indices], "owner": owners[shared_indices]}
        )

    bucketed_entries = df.mapInArrow(
        pack_into_buckets, "bucket long, signatures binary, owners binary"
    )
    return bucketed_entries.groupBy("bucket").applyInArrow(
        select_shared_entries, "signature long, owner long"
    )


def _find_first_and_shared(
    signatures: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return indices of the distinct entries for each posting list's smallest owner, and for all multi-owner lists."""
    order = np.argsort(signatures)
    starts, sizes = find_equal_runs(signatures[order] >> 1)
    ordered_owners = owners[order]
    min_owners = np.minimum.reduceat(ordered_owners, starts)
    first_indices = order[ordered_owners == np.repeat(min_owners, sizes)]
    shared_indices = order[
        np.repeat(min_owners != np.maximum.reduceat(ordered_owners, starts), sizes)
    ]
    shared_indices = shared_indices[
        np.lexsort((owners[shared_indices], signatures[shared_indices]))
    ]
    is_distinct = np.ones(len(shared_indices), bool)
    is_distinct[1:] = (np.diff(signatures[shared_indices]) != 0) | (
        np.diff(owners[shared_indices]) != 0
    )
    return (
        first_indices[find_equal_runs(signatures[first_indices])[0]],
        shared_indices[is_distinct],
    )
