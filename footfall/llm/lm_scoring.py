"""Language-model scoring with a byte-level context-mixing model and a word-level unigram baseline.

Both models use every training document, so their count tables grow with the corpus. The texts are materialized once,
in bounded-size *text batches*. For each predictor of the mixing model (see ``footfall.llm.context_mixing``), every
batch sends its distinct events with their counts in its training texts, and receives their corpus-wide odds (see
``footfall.llm.context_counts``). Training and lookup therefore share one exchange, and the full context table is never
materialized. Only the byte code, which has a fixed size, is broadcast.
"""

from __future__ import annotations

import gc
import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, shiftright, when

from footfall.llm.arrays import (
    gather_runs,
    pack_binary,
    sum_runs,
    chunk_slices,
    slice_batches,
    unpack_binary,
)
from footfall.llm.context_counts import (
    REQUEST_SCHEMA,
    EventCounts,
    answer,
    compress_runs,
    factorize_events,
    assign_partitions,
    decompress_runs,
    read_responses,
)
from footfall.llm.context_mixing import (
    ANY_BYTE,
    PREDICTORS,
    ByteCode,
    EncodedBatch,
    TextBatch,
    after_word_before,
    code_lengths,
    within_word,
)
from footfall.llm.corpus import named, deduplicate_by_id, python_job
from footfall.llm.words import SPACE, get_worker_resource
from footfall.runtime import configured, materialize, repartition_if_needed

LOT_BYTES = 4 << 20
FAN_IN = 512

_LOT_COLUMNS = "source long, doc_ids array<long>, training array<boolean>, words binary, tokens binary"
_SCORE_COLUMNS = (
    "doc_id long, training boolean, n_tokens long, n_known long, log_counts double, shares double, bytes long, "
    "bits double"
)
# Maximum number of passes for cogrouping text batches with their responses, so that only a fraction of each is
# duplicated on disk at a time.
_TURNS = 8
# Target bytes per task in one pass. A pass uses only its own slice of each file, so tasks read correspondingly more
# files.
_TURN_BYTES_PER_TASK = 32 << 20
# Word bigrams generate by far the most requests. They are split into at most this many exchanges, whose shuffle files
# are cleaned up one exchange at a time.
_PAIR_PARTS = 2


def score_texts(
    docs: DataFrame,
    is_training: Column,
    id_col: str = "doc_id",
    text_col: str = "text",
    lot_bytes: int = LOT_BYTES,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Train on the documents where ``is_training`` is true (possibly none), and score all documents.

    Returns ``doc_id, n_tokens, n_known, train_tokens, base_score, score, bits_per_byte`` per document. Tokens are
    words split on ASCII whitespace, with A-Z lower-cased, plus an end-of-text token; ``n_known`` of them occur in the
    training set. ``base_score`` is their unigram log10 probability with add-0.5 smoothing, and ``score`` is the log10
    probability of their bytes under the mixing model. A null or blank text has only the end-of-text token; see
    ``footfall.llm.corpus`` for other edge cases.
    ``lot_bytes`` bounds a task's memory and ``fan_in`` the number of peers it exchanges with. Neither affects scores.
    """
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2")
    spark = docs.sparkSession
    texts = docs.select(
        named(id_col).cast("long").alias("doc_id"),
        coalesce(named(text_col).cast("string"), lit("")).alias("text"),
        is_training.eqNullSafe(True).alias("training"),
    )
    # Disable Parquet compression because text batches and responses are already compressed.
    with python_job(spark) as keep, configured(
        spark, {"spark.sql.parquet.compression.codec": "uncompressed"}
    ):
        text_batches = materialize(
            repartition_if_needed(deduplicate_by_id(texts)).mapInArrow(
                partial(_to_text_batches, lot_bytes), _LOT_COLUMNS
            )
        )
        byte_code = spark.sparkContext.broadcast(_build_byte_code(text_batches))
        n_batches = max(1, text_batches.count())
        n_passes = min(_TURNS, -(-n_batches // spark.sparkContext.defaultParallelism))
        pass_expr = f"pmod(xxhash64(source), {n_passes})"

        def run_exchange(predictor: int, part: int, parts: int) -> DataFrame:
            def make_requests(owners: int) -> DataFrame:
                return text_batches.mapInArrow(
                    partial(_build_requests, byte_code, predictor, owners, part, parts),
                    REQUEST_SCHEMA,
                )

            rows = answer(
                make_requests,
                n_batches,
                fan_in,
                with_counts=PREDICTORS[predictor] is within_word,
            )
            # Store each pass's responses in a separate column, so that column pruning skips the other passes.
            pass_cols = (
                f"if({pass_expr} = {pass_id}, struct(*), NULL) AS turn_{pass_id}"
                for pass_id in range(n_passes)
            )
            return materialize(rows.selectExpr(*pass_cols)).withColumn(
                "predictor", lit(predictor)
            )

        def score_pass(pass_id: int) -> DataFrame:
            pass_responses = responses.filter(f"turn_{pass_id} IS NOT NULL").select(
                f"turn_{pass_id}.*", "predictor"
            )
            grouped_batches, grouped_responses = (
                df.repartition(2 * n_batches // n_passes, "source").groupBy("source")
                for df in (
                    text_batches.filter(f"{pass_expr} = {pass_id}"),
                    pass_responses,
                )
            )
            cogrouped = grouped_batches.cogroup(grouped_responses)
            return materialize(
                cogrouped.applyInArrow(
                    lambda left, right: _score_text_batch(byte_code, left, right),
                    _SCORE_COLUMNS,
                )
            )

        part_counts = (
            min(_PAIR_PARTS, n_passes) if predictor is after_word_before else 1
            for predictor in PREDICTORS
        )
        exchanges = (
            run_exchange(i, part, parts)
            for i, parts in enumerate(part_counts)
            for part in range(parts)
        )
        responses = reduce(DataFrame.union, exchanges)
        with configured(
            spark,
            {"spark.sql.files.maxPartitionBytes": str(_TURNS * _TURN_BYTES_PER_TASK)},
        ):
            scored = reduce(DataFrame.union, map(score_pass, range(n_passes)))
        return keep(_add_totals(scored))


def _add_totals(scored: DataFrame) -> DataFrame:
    """Compute the final scores using the training set's token count and vocabulary size.

    Each training occurrence of a token adds ``1 / count`` to ``shares``, so their sum is the vocabulary size.
    """
    totals = expr("nvl(sum(n_tokens), 0)"), expr("bigint(round(nvl(sum(shares), 0)))")
    train_tokens, vocab_size = scored.filter("training").agg(*totals).first()
    # A token with count c has probability (2c + 1) / (2N + V + 1), for N training tokens and vocabulary size V.
    return scored.selectExpr(
        "doc_id",
        "n_tokens",
        "n_known",
        f"{train_tokens}L AS train_tokens",
        f"log_counts - n_tokens * log10({2 * train_tokens + vocab_size + 1}) AS base_score",
        f"-bits * {math.log10(2)}D AS score",
        "bits / bytes AS bits_per_byte",
    )


def _to_text_batches(
    lot_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack texts into batches and yield one row per batch, with the id of its first document as ``source``."""

    def serialize(rows: pa.RecordBatch) -> pa.RecordBatch:
        text_batch = TextBatch.of_texts(rows["text"])
        list_cols = [
            pa.ListArray.from_arrays([0, len(rows)], rows[name])
            for name in ("doc_id", "training")
        ]
        columns = [
            rows["doc_id"][:1],
            *list_cols,
            compress_runs(unpack_binary(text_batch.words)[0]),
            compress_runs(text_batch.tokens),
        ]
        return pa.record_batch(
            columns, ["source", "doc_ids", "training", "words", "tokens"]
        )

    buffer = []
    for rows in slice_batches(batches, max(1, lot_bytes // 16)):
        buffer.append(rows)
        if sum(chunk.nbytes for chunk in buffer) >= lot_bytes:
            yield serialize(pa.concat_batches(buffer))
            buffer = []
    if buffer:
        yield serialize(pa.concat_batches(buffer))


def _read_text_batch(
    rows: pa.RecordBatch | pa.Table, row: int
) -> tuple[TextBatch, np.ndarray]:
    """Deserialize a text batch and return it with a boolean mask of its training texts."""
    data = decompress_runs(rows["words"][row])
    tokens = decompress_runs(rows["tokens"][row]).astype(np.int64)
    words = pack_binary(
        data, np.concatenate([[0], np.flatnonzero(data == SPACE) + 1, [len(data)]])
    )
    text_batch = TextBatch(
        words, tokens, np.append(0, np.flatnonzero(tokens == len(words) - 1) + 1)
    )
    return text_batch, rows["training"][row].values.to_numpy(zero_copy_only=False)


def _iter_text_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, TextBatch, np.ndarray]]:
    # Workers run garbage collection after every task. Freeze the loaded modules so they are not rescanned each time.
    get_worker_resource("frozen modules", gc.freeze)
    pa.default_memory_pool().release_unused()
    return (
        (batch["source"][row].as_py(), *_read_text_batch(batch, row))
        for batch in batches
        for row in range(len(batch))
    )


def _training_counts(
    run_ids: np.ndarray,
    text_bounds: np.ndarray,
    training: np.ndarray,
    run_bounds: np.ndarray,
) -> np.ndarray:
    """Count each run's occurrences in the training texts, and repeat that count for every element of the run."""
    counts = np.zeros(len(run_bounds) - 1, np.int64)
    training_mask = np.repeat(training, np.diff(text_bounds))
    for chunk in chunk_slices(len(run_ids)):
        np.add.at(
            counts, run_ids[chunk][training_mask[chunk]].astype(np.intp, copy=False), 1
        )
    return np.repeat(counts, np.diff(run_bounds))


def _build_byte_code(text_batches: DataFrame) -> ByteCode:
    """Build the Huffman code from byte trigram counts. Spark sums them by code tree and byte, leaving few rows."""

    def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, text_batch, training in _iter_text_batches(batches):
            trigrams, bounds = text_batch.triples()
            encoded = pa.array(trigrams).dictionary_encode()
            counts = np.bincount(
                encoded.indices,
                _training_counts(
                    text_batch.tokens, text_batch.bounds, training, bounds
                ),
            )
            yield pa.record_batch({"triple": encoded.dictionary, "count": counts})

    def collect_totals(key: Column) -> list[np.ndarray]:
        return [
            column.to_numpy()
            for column in trigram_counts.groupBy(key.alias("key"))
            .sum("count")
            .toArrow()
            .columns
        ]

    partial_counts = text_batches.mapInArrow(
        count_trigrams, "triple long, count double"
    )
    trigram_counts = materialize(
        partial_counts.groupBy("triple").agg(F.sum("count").alias("count"))
    )
    trigram = col("triple")
    prefix = shiftright("triple", 8)
    has_own_tree = prefix.isin(
        ByteCode.frequent_pairs(*collect_totals(prefix)).tolist()
    )
    return ByteCode.huffman(
        *collect_totals(
            when(has_own_tree, trigram).otherwise(trigram.bitwiseOR(ANY_BYTE << 16))
        )
    )


def _build_requests(
    byte_code: Broadcast,
    predictor: int,
    owners: int,
    part: int,
    parts: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each text batch's requests for the owner partitions that belong to ``part``."""
    partition_mask = np.arange(owners) % parts == part
    for source, text_batch, training in _iter_text_batches(batches):
        observed = PREDICTORS[predictor](EncodedBatch(text_batch, byte_code.value))
        if observed.used_in_turn:
            counts = np.repeat(
                training, np.diff(observed.event_bounds[observed.text_bounds])
            )
        else:
            counts = _training_counts(
                observed.uses, observed.text_bounds, training, observed.event_bounds
            )
        if len(
            indices := np.flatnonzero(
                partition_mask.take(assign_partitions(observed.events, owners))
            )
        ):
            yield from EventCounts.of(
                observed.events.take(indices), counts.take(indices)
            ).questions(source, owners).to_batches()


def _score_text_batch(
    byte_code: Broadcast, rows: pa.Table, responses: pa.Table
) -> pa.Table:
    text_batch, training = _read_text_batch(rows, 0)
    encoded = EncodedBatch(text_batch, byte_code.value)

    def read_predictions(predictor: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the odds of every decision and, if the responses include them, the counts of each run's last event."""
        observed = PREDICTORS[predictor](encoded)
        events, inverse = factorize_events(observed.events)
        event_odds, totals = read_responses(
            events,
            responses.filter(pc.equal(responses["predictor"], predictor)),
            inverse,
        )
        data, bounds = unpack_binary(event_odds, np.int8)
        text_odds = (
            data
            if observed.used_in_turn
            else gather_runs(data, bounds[observed.event_bounds], observed.uses)
        )
        return text_odds, (
            totals[inverse[observed.event_bounds[1:] - 1]] if len(totals) else totals
        )

    odds, run_counts = zip(*map(read_predictions, range(len(PREDICTORS))))
    word_counts = run_counts[PREDICTORS.index(within_word)]
    word_stats = {
        "n_known": word_counts.clip(max=1),
        "log_counts": np.log10(2 * word_counts + 1),
        "shares": 1 / word_counts.clip(min=1),
        "bytes": np.diff(unpack_binary(text_batch.words)[1]),
    }
    doc_stats = {
        name: sum_runs(values[text_batch.tokens], text_batch.bounds)
        for name, values in word_stats.items()
    }
    doc_cols = {
        "doc_id": rows["doc_ids"][0].values,
        "training": training,
        "n_tokens": np.diff(text_batch.bounds),
    }
    return pa.table({**doc_cols, **doc_stats, "bits": code_lengths(encoded, odds)})
