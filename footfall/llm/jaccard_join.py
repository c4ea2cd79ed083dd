"""Exact Jaccard self-join on word shingles, using universe partitioning (see ``footfall.llm.set_partition``).

1. Deduplicate identical sets, keeping one representative of each.
2. Index the segment subsets of all sets. By the pigeonhole principle, a set that shares too few of them with other
   sets cannot have a match. This prunes most sets.
3. Group the remaining sets into bounded-size blocks by *anchor*, a set with which they share the most segments.
4. Index the blocks by their sets' segment subsets and one-deletion neighbourhoods. Each set allocates its budget to
   the segments with the shortest posting lists and probes those, which yields candidate block pairs.
5. Verify each block pair exactly, within a single task.

Candidate document pairs are therefore never shuffled. When only groups are needed, sets are first verified against
their anchors, and sets that are already connected are not compared again. This keeps the cost linear for a very large
group of near-duplicates. Sets that are close to many others without matching them cost one task per block pair.

A shingle is identified by a 64-bit hash, and a set by its size and a 128-bit fingerprint.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from footfall.llm.arrays import (
    sizes_to_offsets,
    find_equal_runs,
    mix64,
    sum_runs,
    slice_batches,
)
from footfall.llm.corpus import (
    prepare_corpus_for_udfs,
    python_job,
    split_by_bloom_filter,
)
from footfall.llm.inverted_lists import Entries, find_shared_entries
from footfall.llm.set_partition import PartitionScheme, TokenSets, intersection_sizes
from footfall.operators.graphs import connected_components
from footfall.operators.skew import lookup_join
from footfall.runtime import materialize

BLOCK_SHINGLES = 1 << 16

# Minimum weight of a set, in shingles. This also bounds the number of sets in a block.
_MIN_WEIGHT = 64
_NUM_ANCHORS = 3
_BATCH_SHINGLES = 1 << 18


class SimilarPairs(NamedTuple):
    """``members`` has ``doc_id, n_shingles, representative`` (the smallest id with the same set). ``pairs`` has one
    row per similar pair of representatives: ``left_id < right_id`` and their ``similarity``.
    """

    members: DataFrame
    pairs: DataFrame


def find_near_duplicate_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    n: int = 5,
    percent: int = 80,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_shingles`` and ``component_id`` (its connected component's smallest id).

    A document's shingle set holds its distinct word ``n``-grams, split on ASCII whitespace with A-Z lower-cased. A
    document with fewer than ``n`` words has one shingle of all its words. Two documents are linked if their Jaccard
    similarity is at least ``percent / 100``. A null or blank text has an empty set and matches nothing; see
    ``footfall.llm.corpus`` for other edge cases.
    ``block_shingles`` bounds the work per comparison and does not affect the result.
    """
    join = _JaccardJoin(n, percent, block_shingles)
    with python_job(docs.sparkSession) as keep:
        members, sets = join.promising_sets(
            prepare_corpus_for_udfs(docs, id_col, text_col)
        )
        anchor_components = connected_components(join.anchor_links(sets))
        labelled_sets = sets.join(
            anchor_components.withColumnRenamed("node", "doc_id"), "doc_id", "left"
        )
        # Materialize the links so that two Python UDFs do not run in one task, which would double the worker count.
        links = materialize(join.links(labelled_sets, every_link=False))
        edges = links.selectExpr("left_id AS src", "right_id AS dst").union(
            anchor_components.select("node", "component")
        )
        labels = connected_components(edges)
        min_ids = labels.groupBy("component").agg(F.min("node").alias("component_id"))
        groups = lookup_join(labels, min_ids, "component").selectExpr(
            "node AS representative", "component_id"
        )
        grouped = lookup_join(members, groups, "representative", "left")
        return keep(
            grouped.selectExpr(
                "doc_id",
                "n_shingles",
                "nvl(component_id, representative) AS component_id",
            )
        )


def find_similar_pairs(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    n: int = 5,
    percent: int = 80,
    block_shingles: int = BLOCK_SHINGLES,
) -> SimilarPairs:
    """Return all similar pairs, as defined in ``find_near_duplicate_groups``. Identical sets are not paired."""
    join = _JaccardJoin(n, percent, block_shingles)
    with python_job(docs.sparkSession) as keep:
        members, sets = join.promising_sets(
            prepare_corpus_for_udfs(docs, id_col, text_col)
        )
        pairs = join.links(
            sets.withColumn("component", expr("bigint(NULL)")), every_link=True
        )
        return SimilarPairs(
            keep(members.select("doc_id", "n_shingles", "representative")), keep(pairs)
        )


class _JaccardJoin:
    """The stages of the Jaccard self-join. Methods that take record batches run on the executors."""

    def __init__(self, n: int, percent: int, block_shingles: int):
        self.n = n
        self.percent = percent
        self.block_shingles = block_shingles
        self.partition = PartitionScheme(percent)

    def promising_sets(self, texts: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return each document's ``representative``, and ``doc_id, anchors, shingles`` for the candidate sets."""
        schema = "doc_id long, n_shingles long, sum long, mixed_sum long, segments long, even long, odd long"
        profiles = materialize(texts.mapInArrow(self._profiles, schema))
        fingerprint_cols = ["n_shingles", "sum", "mixed_sum"]
        set_counts = (
            profiles.filter("n_shingles > 0")
            .groupBy(*fingerprint_cols)
            .agg(expr("min(doc_id) AS first"), expr("count(*) AS copies"))
        )
        members = materialize(
            lookup_join(
                profiles, set_counts.filter("copies > 1"), fingerprint_cols, "left"
            ).selectExpr(
                "doc_id",
                "n_shingles",
                "nvl(first, doc_id) AS representative",
                "even",
                "odd",
            )
        )

        n_segments = _sum_column(profiles, "segments")
        entries = materialize(
            find_shared_entries(
                texts.sortWithinPartitions("doc_id"), self._segment_entries, n_segments
            )
        )
        signature_anchors = entries.groupBy("signature").agg(
            F.min("owner").alias("anchor")
        )
        votes = (
            lookup_join(entries, signature_anchors, "signature")
            .groupBy(expr("owner AS doc_id"), "anchor")
            .agg(expr("count(*) AS votes"), expr("sum(signature & 1) AS odd_votes"))
        )
        vote_totals = votes.groupBy("doc_id").agg(
            expr("sum(votes - odd_votes) AS shared_even"),
            expr("sum(odd_votes) AS shared_odd"),
            expr(
                f"slice(sort_array(collect_list(struct(-votes, anchor))).anchor, 1, {_NUM_ANCHORS}) AS anchors"
            ),
        )
        candidates = materialize(
            members.filter("doc_id = representative")
            .join(vote_totals, "doc_id", "left")
            .filter("nvl(shared_even, 0) >= even OR nvl(shared_odd, 0) >= odd")
            .selectExpr("doc_id", "nvl(anchors, array(doc_id)) AS anchors")
        )
        candidate_texts = split_by_bloom_filter(texts, candidates)[0].join(
            candidates, "doc_id"
        )
        sets = candidate_texts.mapInArrow(
            self._sets, "doc_id long, anchors array<long>, shingles array<long>"
        )
        return members, materialize(sets)

    def anchor_links(self, sets: DataFrame) -> DataFrame:
        """Return ``src, dst`` edges from each set to those of its anchors that meet the similarity threshold."""
        set_anchors = sets.selectExpr(
            "doc_id", "shingles", "explode(array_remove(anchors, doc_id)) AS anchor"
        )
        pairs = lookup_join(
            set_anchors,
            sets.selectExpr("doc_id AS anchor", "shingles AS other"),
            "anchor",
        )
        overlap = "bigint(size(array_intersect(shingles, other)))"
        size_sum = "(bigint(size(shingles)) + size(other))"
        similar_pairs = pairs.filter(
            f"{100 + self.percent} * {overlap} >= {self.percent} * {size_sum}"
        )
        return similar_pairs.selectExpr("doc_id AS src", "anchor AS dst")

    def links(self, sets: DataFrame, every_link: bool) -> DataFrame:
        """Find links between sets that are not yet in the same ``component``.

        Return all of them if ``every_link`` is true, otherwise only enough to preserve connectivity.
        """
        blocks = self._blocks(sets)
        sides = blocks.select("block", "side")
        entries = find_shared_entries(
            blocks.select("block", "sets"),
            self._block_entries,
            3 * _sum_column(blocks, "weight"),
        )
        index = materialize(
            entries.withColumnRenamed("owner", "block").distinct().join(sides, "block")
        )

        probe_inputs = blocks.join(_posting_list_lengths(index), "block").select(
            "block", "side", "sets", "lists"
        )
        probes = probe_inputs.mapInArrow(
            self._probes, "prober long, own_side long, signature long"
        )
        matches = lookup_join(probes, index, "signature").filter("side != own_side")
        candidates = matches.selectExpr(
            "least(prober, block) AS left", "greatest(prober, block) AS right"
        ).distinct()
        self_pairs = blocks.filter("NOT linked AND members > 1").selectExpr(
            "block AS left", "block AS right"
        )

        pairs = materialize(candidates.union(self_pairs))
        for end in ("left", "right"):
            pairs = lookup_join(
                pairs, blocks.selectExpr(f"block AS {end}", f"sets AS {end}_sets"), end
            )
        schema = "left_id long, right_id long" + ", similarity double" * every_link
        return pairs.mapInArrow(
            lambda batches: self._verify(batches, every_link), schema
        )

    def _blocks(self, sets: DataFrame) -> DataFrame:
        """Hash-partition each component, and each anchor's unlinked sets, into as many blocks as their weight requires.

        Blocks with the same ``side`` belong to one component. Each unlinked block has a unique ``side``.
        """
        weighted_sets = sets.selectExpr(
            "doc_id",
            "shingles",
            "component IS NOT NULL AS linked",
            "nvl(component, anchors[0]) AS family",
            f"greatest(size(shingles), {_MIN_WEIGHT}) AS weight",
        )
        block_counts = weighted_sets.groupBy("linked", "family").agg(
            expr(f"ceil(sum(weight) / {self.block_shingles}) AS parts")
        )
        blocks = (
            lookup_join(weighted_sets, block_counts, ["linked", "family"])
            .withColumn("part", expr("pmod(xxhash64(doc_id), parts)"))
            .repartition("linked", "family", "part")
            .groupBy("linked", "family", "part")
            .agg(
                expr("min(doc_id) AS block"),
                expr("count(*) AS members"),
                expr("sum(weight) AS weight"),
                expr("collect_list(struct(doc_id, shingles)) AS sets"),
            )
        )
        return materialize(blocks.withColumn("side", expr("if(linked, family, block)")))

    def _profiles(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each set's fingerprint and how many non-empty segments it must share in its even or its odd band."""
        for batch in slice_batches(batches):
            sets = TokenSets.of_texts(batch["text"], self.n)
            n_segments = np.zeros(len(batch), np.int64)
            min_shared = np.full((2, len(batch)), np.iinfo(np.int64).max)
            for rows, bands in self.partition.placements(sets.sizes):
                subsets = self.partition.split(sets, rows, bands)
                n_nonempty = np.bincount(
                    subsets.rows[subsets.sizes > 0], minlength=len(batch)
                )
                min_shared[bands & 1, rows] = n_nonempty[
                    rows
                ] - self.partition.distance_in_band(sets.sizes[rows], bands)
                n_segments += n_nonempty
            sums = [
                sum_runs(tokens, sets.bounds).view(np.int64)
                for tokens in (sets.tokens, mix64(sets.tokens))
            ]
            names = [
                "doc_id",
                "n_shingles",
                "sum",
                "mixed_sum",
                "segments",
                "even",
                "odd",
            ]
            yield pa.record_batch(
                [batch["doc_id"], sets.sizes, *sums, n_segments, *min_shared], names
            )

    def _segment_entries(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Entries]:
        """Yield index entries for each text's non-empty segments, with the band parity in the low bit."""
        for batch in slice_batches(batches, 2 << 20):
            sets = TokenSets.of_texts(batch["text"], self.n)
            signatures, doc_ids = [], []
            for rows, bands in self.partition.placements(sets.sizes):
                subsets = self.partition.split(sets, rows, bands)
                nonempty = np.flatnonzero(subsets.sizes)
                signatures.append(
                    (
                        subsets.signatures()
                        | np.repeat(bands & 1, self.partition.segments[bands])
                    )[nonempty]
                )
                doc_ids.append(batch["doc_id"].to_numpy()[subsets.rows[nonempty]])
            yield np.concatenate(signatures), np.concatenate(doc_ids)

    def _sets(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            shingles = TokenSets.of_texts(batch["text"], self.n).column()
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "anchors": batch["anchors"],
                    "shingles": shingles,
                }
            )

    def _block_entries(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Entries]:
        """Yield index entries for each block's segment subsets and their one-deletion variants (low bit set)."""
        for batch in batches:
            all_sets = TokenSets.of_column(batch["sets"].flatten().field("shingles"))
            block_offsets = all_sets.bounds[
                sizes_to_offsets(batch["sets"].value_lengths().to_numpy())[:-1]
            ]
            for start, count in zip(*find_equal_runs(block_offsets // _BATCH_SHINGLES)):
                chunk = batch.slice(start, count)
                sets = TokenSets.of_column(chunk["sets"].flatten().field("shingles"))
                block_ids = np.repeat(
                    chunk["block"].to_numpy(), chunk["sets"].value_lengths().to_numpy()
                )
                signatures, rows = [], []
                for placement in self.partition.placements(sets.sizes):
                    subsets = self.partition.split(sets, *placement)
                    signatures += [subsets.signatures(), subsets.deletions() | 1]
                    rows += [subsets.rows, np.repeat(subsets.rows, subsets.sizes)]
                yield np.concatenate(signatures), block_ids[np.concatenate(rows)]

    def _probes(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            signatures = [
                self.partition.allocate(
                    _unpack_block(sets)[1],
                    *(column.to_numpy() for column in lists.values.flatten()),
                )
                for sets, lists in zip(batch["sets"], batch["lists"])
            ]
            rows = np.repeat(np.arange(len(batch)), list(map(len, signatures)))
            columns = [
                batch["block"].take(rows),
                batch["side"].take(rows),
                np.concatenate(signatures),
            ]
            yield pa.record_batch(columns, ["prober", "own_side", "signature"])

    def _verify(
        self, batches: Iterator[pa.RecordBatch], every_link: bool
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                left_ids, left = _unpack_block(batch["left_sets"][row])
                is_self_pair = batch["left"][row] == batch["right"][row]
                right_ids, right = (
                    (left_ids, left)
                    if is_self_pair
                    else _unpack_block(batch["right_sets"][row])
                )
                overlap = intersection_sizes(left, right)
                union = left.sizes[:, None] + right.sizes - overlap
                is_similar = 100 * overlap >= self.percent * union
                rows, columns = np.nonzero(
                    np.triu(is_similar, 1) if is_self_pair else is_similar
                )
                if not len(rows):
                    continue
                edges = np.sort([left_ids[rows], right_ids[columns]], axis=0)
                output = (
                    [*edges, overlap[rows, columns] / union[rows, columns]]
                    if every_link
                    else list(_to_star_edges(edges))
                )
                yield pa.record_batch(
                    output, ["left_id", "right_id", "similarity"][: len(output)]
                )


def _sum_column(df: DataFrame, column: str) -> int:
    return df.agg(F.sum(column)).first()[0] or 0


def _unpack_block(sets: pa.ListScalar) -> tuple[np.ndarray, TokenSets]:
    ids, shingles = sets.values.flatten()
    return ids.to_numpy(), TokenSets.of_column(shingles)


def _posting_list_lengths(index: DataFrame) -> DataFrame:
    """Return the sorted posting ``lists`` each ``block`` may probe, with lengths that exclude its own ``side``."""
    side_counts = index.groupBy("signature", "side").agg(expr("count(*) AS own"))
    total_counts = side_counts.groupBy("signature").agg(expr("sum(own) AS whole"))
    probe_keys = index.selectExpr(
        "block", "side", "explode(array(signature & -2, signature | 1)) AS signature"
    )
    counts = lookup_join(
        lookup_join(probe_keys, total_counts, "signature"),
        side_counts,
        ["signature", "side"],
        "left",
    )
    lengths = counts.selectExpr(
        "block", "signature", "whole - nvl(own, 0) AS length"
    ).filter("length > 0")
    return lengths.groupBy("block").agg(
        expr("sort_array(collect_set(struct(signature, length))) AS lists")
    )


def _to_star_edges(edges: np.ndarray) -> np.ndarray:
    """Reduce each connected component to a star, with one edge from its smallest id to each of the others."""
    ids, inverse = np.unique(edges, return_inverse=True)
    src, dst = inverse.reshape(2, -1)
    parent = np.arange(len(ids))
    while (parent[src] != parent[dst]).any():
        np.minimum.at(
            parent,
            np.maximum(parent[src], parent[dst]),
            np.minimum(parent[src], parent[dst]),
        )
        while (parent != parent[parent]).any():
            parent = parent[parent]
    return np.stack([ids[parent], ids])[:, ids[parent] != ids]
