"""Benchmark decontamination by winnowing.

In each sliding window of ``window`` words, the k-gram with the minimum hash is selected as a fingerprint, taking the
leftmost on a tie. The selection depends only on that window, so a window shared by a document and a benchmark item
gives both the same fingerprint. Fingerprints are joined, and each match is expanded in both directions to every
window containing it. Those windows are compared with the benchmark's distinct windows, which avoids a many-to-many
join on common passages. The result has no false positives or false negatives, even with hash collisions.

Fingerprints include their surrounding words, so full texts are never shuffled. A fixed-size bitset drops fingerprints
that cannot match any item before the join. A very large benchmark makes this filter less selective but does not
affect correctness.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, expr, greatest, lit, struct

from footfall.llm.arrays import find_equal_runs, concat_ranges, slice_batches
from footfall.llm.corpus import prepare_corpus_for_udfs, named, python_job
from footfall.llm.words import NON_ALPHANUMERIC, WordBatch, hash_ngrams
from footfall.operators.skew import lookup_join
from footfall.runtime import materialize

_FINGERPRINT_SCHEMA = "fingerprint long, span int, place long, context array<binary>"


class Overlaps(NamedTuple):
    """Overlaps between documents and a benchmark. Word positions are zero-based, and ends are exclusive.

    Attributes:
        sizes: Every ``doc_id`` with its ``n_words``.
        hits: One row per occurrence of a benchmark window in a document: ``doc_id, passage, first_word, end_word``.
        windows: Each ``passage`` paired with every ``item_id`` that contains it.
    """

    sizes: DataFrame
    hits: DataFrame
    windows: DataFrame

    @property
    def spans(self) -> DataFrame:
        """Hits merged into maximal spans per document and item: ``doc_id, item_id, first_word, end_word``."""
        return _merge_spans(
            lookup_join(self.hits, self.windows, "passage"), "doc_id", "item_id"
        )


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    window: int = 10,
    k: int = 7,
    filter_bits: int = 26,
) -> Overlaps:
    """Find every occurrence in ``docs`` of ``window`` consecutive words of an item, or of the whole item if shorter.

    Texts are split on ASCII control characters, spaces and punctuation, with A-Z lowercased. Null and empty texts
    have no words and match nothing. Item ids may be of any type, and rows with duplicate or null item ids are all
    used. For document edge cases see ``footfall.llm.corpus``. ``k`` and ``filter_bits`` never change the result.
    """
    if not 1 <= k <= window:
        raise ValueError("k must be between 1 and the window")
    spark = docs.sparkSession
    winnower = _Winnower(window, k)
    items = benchmark.select(
        named(item_id_col).alias("item_id"),
        named(item_text_col).cast("string").alias("text"),
    )
    item_schema = f"item_id {items.schema['item_id'].dataType.simpleString()}, {_FINGERPRINT_SCHEMA}"
    with python_job(spark) as persist_result:
        item_fingerprints = materialize(
            items.filter("text IS NOT NULL").mapInArrow(winnower.of_items, item_schema)
        )
        spans = [
            row.span for row in item_fingerprints.select("span").distinct().collect()
        ]
        bitset = spark.sparkContext.broadcast(
            _build_bitset(item_fingerprints, filter_bits)
        )
        scanned_docs = materialize(
            prepare_corpus_for_udfs(docs, id_col, text_col).mapInArrow(
                lambda batches: winnower.of_documents(batches, spans, bitset.value),
                f"doc_id long, n_words long, fingerprints array<struct<{_FINGERPRINT_SCHEMA}>>",
            )
        )
        doc_fingerprints = scanned_docs.selectExpr("doc_id", "inline(fingerprints)")
        candidates = lookup_join(
            doc_fingerprints,
            item_fingerprints.select("fingerprint", "span").distinct(),
            ["fingerprint", "span"],
            "left_semi",
        )
        windows = persist_result(
            _expand_to_passages(item_fingerprints, winnower)
            .select("passage", "item_id")
            .distinct()
        )
        matches = lookup_join(
            _expand_to_passages(candidates, winnower),
            windows.select("passage").distinct(),
            "passage",
            "left_semi",
        )
        hits = matches.select("doc_id", "passage", "first_word", "end_word").distinct()
        return Overlaps(
            persist_result(scanned_docs.select("doc_id", "n_words")),
            persist_result(hits),
            windows,
        )


def summarize_contamination(overlaps: Overlaps, **item_exprs: Column) -> DataFrame:
    """Return one row per document: ``doc_id``, ``n_words``, ``n_hit`` (the number of words covered by any hit),
    ``items`` (the sorted non-null ids of matching items) and a ``contaminated`` flag.

    The item list is built once per distinct set of passages. Any ``item_exprs`` are evaluated at the same stage and
    replace the potentially long list in the output.
    """
    item_exprs = item_exprs or {"items": col("items")}
    preceding_hits = (
        Window.partitionBy("doc_id")
        .orderBy("first_word")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    new_words = col("end_word") - greatest(
        "first_word", F.max("end_word").over(preceding_hits)
    )
    doc_totals = materialize(
        overlaps.hits.withColumn("new_words", greatest(new_words, lit(0)))
        .groupBy("doc_id")
        .agg(
            expr("sum(new_words) AS n_hit"),
            expr("sort_array(collect_set(passage)) AS passages"),
        )
        .withColumn("passage_set", expr("sha2(array_join(passages, ','), 256)"))
    )
    # Documents with no hits all map to the empty passage set.
    empty_set = doc_totals.sparkSession.sql("SELECT '', CAST(array() AS array<string>)")
    passage_sets = (
        doc_totals.select("passage_set", "passages").distinct().union(empty_set)
    )
    set_members = passage_sets.selectExpr(
        "passage_set", "explode_outer(passages) AS passage"
    )
    grouped_items = lookup_join(
        set_members, overlaps.windows, "passage", "left"
    ).groupBy("passage_set")
    item_lists = grouped_items.agg(
        expr("sort_array(collect_set(item_id)) AS items")
    ).withColumns(item_exprs)
    set_summaries = materialize(
        item_lists.select("passage_set", struct(*item_exprs).alias("found"))
    )

    contaminated_docs = lookup_join(doc_totals, set_summaries, "passage_set").select(
        "doc_id", "n_hit", "found"
    )
    default_summary = set_summaries.filter("passage_set = ''").select("found").scalar()
    all_docs = overlaps.sizes.join(contaminated_docs, "doc_id", "left").withColumn(
        "found", coalesce("found", default_summary)
    )
    return all_docs.selectExpr(
        "doc_id",
        "n_words",
        "nvl(n_hit, 0) AS n_hit",
        "found.*",
        "n_hit IS NOT NULL AS contaminated",
    )


class _Winnower:
    """Extract winnowing fingerprints along with their surrounding words.

    ``context`` holds ``lead`` words before the k-gram and ``window`` words from its start, null-padded at text
    boundaries. ``span`` is the window length used for a fingerprint, which is less than ``window`` for short items.
    """

    def __init__(self, window: int, k: int):
        self.window = window
        self.k = k
        self.lead = window - k

    def of_items(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            words = WordBatch(batch["text"], NON_ALPHANUMERIC)
            hashes, spans = words.hashes(), words.counts.clip(max=self.window)
            selected = [
                self._choose(words, hashes, span, spans == span)
                for span in np.unique(spans[spans > 0]).tolist()
            ]
            row_indices, fingerprints = self._describe(words, selected)
            yield pa.RecordBatch.from_struct_array(fingerprints).add_column(
                0, "item_id", batch["item_id"].take(row_indices)
            )

    def of_documents(
        self, batches: Iterator[pa.RecordBatch], spans: list[int], bitset: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            words = WordBatch(batch["text"], NON_ALPHANUMERIC)
            hashes, selected = words.hashes(), []
            for span in spans:
                candidates = self._choose(words, hashes, span, words.counts >= span)
                selected.append(
                    candidates[
                        :,
                        bitset[(candidates[0] >> 6) & (len(bitset) - 1)]
                        >> (candidates[0] & 63)
                        & 1
                        == 1,
                    ]
                )
            row_indices, fingerprints = self._describe(words, selected)
            fingerprints_by_doc = pa.ListArray.from_arrays(
                np.searchsorted(row_indices, np.arange(len(batch) + 1)), fingerprints
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_words": words.counts,
                    "fingerprints": fingerprints_by_doc,
                }
            )

    def _choose(
        self, words: WordBatch, hashes: np.ndarray, span: int, text_mask: np.ndarray
    ) -> np.ndarray:
        """Winnow the ``span``-word windows of the selected texts into three rows: fingerprint, span, word position."""
        k = min(self.k, span)
        kgram_hashes = hash_ngrams(hashes, k).view(np.int64)
        # Store each k-gram's offset in the low bits, so a window's minimum also encodes its position.
        offset_mask = (1 << (span - k).bit_length()) - 1
        ranks = kgram_hashes & ~offset_mask
        window_mins = ranks.copy()
        for offset in range(1, span - k + 1):
            np.minimum(
                window_mins[:-offset],
                ranks[offset:] | offset,
                out=window_mins[:-offset],
            )
        starts = concat_ranges(
            words.bounds[:-1][text_mask], words.counts[text_mask] - span + 1
        )
        positions = starts + (window_mins[starts] & offset_mask)
        positions = positions[find_equal_runs(positions)[0]]
        return np.stack(
            [kgram_hashes[positions], np.full(len(positions), span), positions]
        )

    def _describe(
        self, words: WordBatch, selected: list[np.ndarray]
    ) -> tuple[np.ndarray, pa.StructArray]:
        """Return each selected fingerprint's source row index, in ascending order, and its output struct."""
        combined = np.concatenate([np.empty((3, 0), np.int64), *selected], axis=1)
        fingerprints, spans, positions = combined[
            :, np.argsort(combined[2], kind="stable")
        ]
        row_indices = np.searchsorted(words.bounds, positions, side="right") - 1
        context_indices = positions[:, None] + np.arange(-self.lead, self.window)
        out_of_bounds = (context_indices < words.bounds[row_indices, None]) | (
            context_indices >= words.bounds[row_indices + 1, None]
        )
        context = words.column().take(
            pa.array(context_indices.ravel(), mask=out_of_bounds.ravel())
        )
        columns = {
            "fingerprint": fingerprints,
            "span": spans.astype(np.int32),
            "place": positions - words.bounds[row_indices],
            "context": pa.ListArray.from_arrays(
                np.arange(len(positions) + 1) * context_indices.shape[1], context
            ),
        }
        return row_indices, pa.record_batch(columns).to_struct_array()


def _build_bitset(fingerprints: DataFrame, filter_bits: int) -> np.ndarray:
    """Build a bitset of ``2 ** filter_bits`` bits in 64-bit cells, indexed by each fingerprint's low bits."""
    bitset = np.zeros(max(1, (1 << filter_bits) // 64), np.int64)
    nonzero_cells = (
        fingerprints.groupBy(
            expr(f"shiftright(fingerprint, 6) & {len(bitset) - 1} AS cell")
        )
        .agg(expr("bit_or(shiftleft(1L, int(fingerprint & 63))) AS bits"))
        .toArrow()
    )
    bitset[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
    return bitset


def _expand_to_passages(fingerprints: DataFrame, winnower: _Winnower) -> DataFrame:
    """Expand each k-gram to every ``span``-word window containing it, adding ``passage, first_word, end_word``."""
    windows = fingerprints.selectExpr(
        "*", f"explode(sequence(0, greatest(span - {winnower.k}, 0))) AS back"
    )
    words_expr = (
        f"CAST(slice(context, {winnower.lead + 1} - back, span) AS array<string>)"
    )
    is_complete = f"context[{winnower.lead} - back] IS NOT NULL AND context[{winnower.lead - 1} - back + span] IS NOT NULL"
    return windows.filter(is_complete).selectExpr(
        "*",
        f"array_join({words_expr}, ' ') AS passage",
        "place - back AS first_word",
        "place - back + span AS end_word",
    )


def _merge_spans(spans: DataFrame, *group_cols: str) -> DataFrame:
    """Merge overlapping or adjacent spans within each group."""
    window_spec = Window.partitionBy(*group_cols).orderBy("first_word", "end_word")
    prev_max_end = F.max("end_word").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_spans = spans.withColumn(
        "opens", coalesce(col("first_word") > prev_max_end, lit(True))
    )
    return (
        flagged_spans.withColumn("stretch", count_if("opens").over(window_spec))
        .groupBy(*group_cols, "stretch")
        .agg(expr("min(first_word) AS first_word"), expr("max(end_word) AS end_word"))
        .drop("stretch")
    )
