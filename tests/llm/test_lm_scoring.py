"""Tests for the unigram baseline and the context-mixing model against naive reference implementations."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from footfall.llm import context_mixing as mixing
from footfall.llm import lm_scoring, queries
from footfall.llm.arrays import (
    gather_prefixes,
    approx_factorize,
    concat_ranges,
    unpack_binary,
    sliding_byte_windows,
)
from footfall.llm.context_counts import (
    LOGIT_UNIT,
    REQUEST_SCHEMA,
    EventCounts,
    answer,
    compress_runs,
    decompress_runs,
    read_responses,
    build_responses,
)
from footfall.llm.context_mixing import PREDICTORS, ByteCode, EncodedBatch, TextBatch
from footfall.llm.lm_scoring import score_texts
from tests.llm import plain
from tests.llm.samples import (
    make_texts_df,
    make_edge_case_texts,
    prose,
    read_texts,
    rows,
)


class ReferenceModel:
    """Reference context-mixing model that keys counts by unhashed context and mixes one binary decision at a time."""

    def __init__(self, training):
        trigram_counts = Counter(
            int.from_bytes(history[-3:])
            for text in training
            for history, _, _ in self.bytes_of(text)
        )
        self.code = ByteCode.huffman(*np.array(list(trigram_counts.items())).T)
        decisions = (decision for text in training for decision in self.decisions(text))
        self.seen = Counter(
            (context, bit) for contexts, _, bit in decisions for context in contexts
        )

    @staticmethod
    def bytes_of(text):
        history, prev_word = b" " * 5, None
        for word in [
            *(word + b" " for word in (text or "").encode().lower().split()),
            b"\n",
        ]:
            for depth, byte in enumerate(word):
                history = history[1:] + bytes([byte])
                yield history, word[:depth], prev_word
            prev_word = word

    def decisions(self, text):
        for history, prefix, prev_word in self.bytes_of(text):
            path = self.code.bits[
                self.code.trees[int.from_bytes(history[2:4])] << 8 | history[4]
            ].as_py()
            for depth, bit in enumerate(path):
                contexts = (
                    ("pair", prev_word, prefix),
                    ("word", prefix),
                    ("bytes", history[:4]),
                )
                yield [
                    (context, path[:depth]) for context in contexts
                ], mixing.GATE_OF_DEPTH[min(len(prefix), 4)], bit

    def odds(self, context):
        logit = math.log((self.seen[context, 1] + 0.4) / (self.seen[context, 0] + 0.4))
        return max(-127, min(127, round(logit * LOGIT_UNIT))) / LOGIT_UNIT

    def bits(self, text):
        decisions = list(self.decisions(text))
        max_logit = mixing.LARGEST_LOGIT
        weights = np.full((3, 3), mixing.FIRST_WEIGHT)
        corrections = np.zeros(2 * max_logit + 1)
        gate_counts = np.full(3, mixing.PRIOR_DECISIONS)
        total_bits = 0.0
        offset = 0
        while offset < len(decisions):
            block = decisions[
                offset : offset
                + min(max(offset, mixing.FIRST_BLOCK), mixing.LARGEST_BLOCK)
            ]
            gradients = np.zeros((3, 3))
            residuals = np.zeros_like(corrections)
            block_counts = np.zeros(3, int)
            for contexts, gate, bit in block:
                inputs = np.array(list(map(self.odds, contexts)))
                logit = max(-max_logit, min(max_logit, weights[gate] @ inputs))
                prob_one = 1 / (
                    1 + math.exp(-logit - corrections[int(logit + max_logit + 0.5)])
                )
                total_bits -= math.log2(prob_one if bit else 1 - prob_one)
                gradients[gate] += inputs * (bit - prob_one)
                residuals[int(logit + max_logit + 0.5)] += bit - prob_one
                block_counts[gate] += 1
            gate_counts = np.where(
                block_counts,
                np.minimum(
                    gate_counts + block_counts,
                    4 * (block_counts + mixing.PRIOR_DECISIONS),
                ),
                gate_counts,
            )
            steps = (mixing.MIXER_RATE * gradients / gate_counts[:, None]).clip(
                -mixing.LARGEST_STEP, mixing.LARGEST_STEP
            )
            weights += steps
            corrections += mixing.MAP_RATE * residuals / gate_counts.sum()
            offset += len(block)
        return total_bits


@pytest.fixture(scope="module")
def split(medium_tables):
    texts = read_texts(medium_tables)
    return [text for doc_id, text in texts.items() if doc_id % 10], [
        texts[doc_id] for doc_id in range(0, 1000, 10)
    ]


@pytest.fixture(scope="module")
def few(split):
    return [*split[0][:50], "thisisaverylongword" * 30]


@pytest.fixture(scope="module")
def plain_model(few):
    return ReferenceModel(few)


def score_in_bits(spark, training, texts, **kwargs):
    docs_df = make_texts_df(spark, enumerate([*training, *texts], start=-len(training)))
    scored_df = score_texts(docs_df, col("doc_id") < 0, **kwargs).filter("doc_id >= 0")
    return np.array(
        [score for _, score in rows(scored_df, "doc_id", "score")]
    ) / -math.log10(2)


def compute_odds_locally(code, training, texts):
    batch = TextBatch.of_texts(pa.array([*training, *texts]))
    for predictor in PREDICTORS:
        observed = predictor(EncodedBatch(batch, code))
        train_indices, eval_indices = np.split(
            observed.uses, [observed.text_bounds[len(training)]]
        )
        sizes = np.diff(observed.event_bounds)
        event_counts = EventCounts.of(
            observed.events,
            np.repeat(np.bincount(train_indices, minlength=len(sizes)), sizes),
        )
        yield unpack_binary(
            event_counts.odds().take(
                event_counts.places[
                    concat_ranges(
                        observed.event_bounds[eval_indices], sizes[eval_indices]
                    )
                ]
            ),
            np.int8,
        )[0]


def test_query_matches_reference_unigram_model(spark, folder):
    actual = rows(queries.lm_scores(spark, folder))
    expected = plain.unigram_scores(read_texts(folder))
    assert [row[:5] for row in actual] == [row[:5] for row in expected]
    assert [row[5] for row in actual] == pytest.approx(
        [row[5] for row in expected], rel=1e-9
    )
    assert all(-math.inf < row[6] < 0 < row[7] for row in actual)


@pytest.mark.parametrize("settings", [{}, {"lot_bytes": 1 << 13, "fan_in": 4}])
def test_scores_match_reference_model_regardless_of_batching(
    spark, split, few, plain_model, settings
):
    texts = [
        *split[1][:8],
        *few[-3:],
        "x" + few[-1],
        *(text for text in make_edge_case_texts().values() if len(text or "") < 200),
    ]
    assert score_in_bits(spark, few, texts, **settings) == pytest.approx(
        list(map(plain_model.bits, texts)), rel=1e-4
    )


def test_log_odds_match_reference_for_seen_and_unseen_contexts(split, few, plain_model):
    decisions = [
        decision for text in split[1][:10] for decision in plain_model.decisions(text)
    ]
    for predictor_index, log_odds in enumerate(
        compute_odds_locally(plain_model.code, few, split[1][:10])
    ):
        expected = [
            plain_model.odds(contexts[predictor_index]) * (2 * bit - 1)
            for contexts, _, bit in decisions
        ]
        assert (log_odds / LOGIT_UNIT).tolist() == expected


def test_texts_of_unseen_characters_get_equal_scores(spark):
    # The synthetic training text has no control characters, so these three get codes of the same length.
    rng = random.Random(0)
    training = [
        " ".join("".join(rng.choices("abcdefgh", k=4)) for _ in range(2000))
        for _ in range(20)
    ]
    bits = score_in_bits(
        spark, training, [f"\x01{chr(byte)}\x01" for byte in (2, 3, 4)]
    )
    assert bits == pytest.approx([bits[0]] * 3)


def test_model_prefers_natural_text_and_probabilities_sum_below_one(spark, split):
    # The corrupted texts are synthetic.
    rng = random.Random(0)
    letters = ["", *"aeinrsth"]
    long_texts = [text for text in split[0] if len(text) > 1000][:40]
    groups = [
        split[1],
        ["".join(rng.sample(text, len(text))) for text in split[1]],
        long_texts,
        [" ".join(reversed(text.split())) for text in long_texts],
        sorted({a + b + c for a in letters for b in letters for c in letters}),
    ]
    bits = score_in_bits(spark, split[0], [text for group in groups for text in group])
    natural_bits, shuffled_bits, forward_bits, reversed_bits, short_bits = np.split(
        bits, np.cumsum(list(map(len, groups)))[:-1]
    )
    assert natural_bits.sum() < 3 * sum(
        len(list(ReferenceModel.bytes_of(text))) for text in split[1]
    )
    assert shuffled_bits.sum() > 2 * natural_bits.sum()
    assert (forward_bits < reversed_bits).all()
    assert 0 < np.exp2(-short_bits).sum() < 1


def test_mixer_adapts_within_a_text(split, monkeypatch):
    training = TextBatch.of_texts(pa.array(split[0]))
    trigrams, offsets = training.triples()
    code = ByteCode.huffman(
        trigrams, np.repeat(np.bincount(training.tokens), np.diff(offsets))
    )
    texts = ["thq erz " * 400, *split[1]]
    batch = TextBatch.of_texts(pa.array(texts))
    log_odds = list(compute_odds_locally(code, split[0], texts))
    adaptive_bits = mixing.code_lengths(EncodedBatch(batch, code), log_odds)
    for rate_name in ("MIXER_RATE", "MAP_RATE"):
        monkeypatch.setattr(mixing, rate_name, 0.0)
    frozen_bits = mixing.code_lengths(EncodedBatch(batch, code), log_odds)
    assert (
        adaptive_bits[0] < 0.9 * frozen_bits[0]
        and adaptive_bits[1:].sum() < 0.97 * frozen_bits[1:].sum()
    )


def test_huffman_code_satisfies_kraft_equality():
    rng = np.random.default_rng(0)
    code = ByteCode.huffman(rng.integers(0, 1 << 24, 1 << 16), rng.zipf(1.5, 1 << 16))
    assert np.exp2(-np.diff(unpack_binary(code.bits)[1])).reshape(-1, 256).sum(
        axis=1
    ) == pytest.approx(1)


def test_untrained_model_is_uniform_and_does_not_truncate_large_text(spark):
    docs_df = make_texts_df(
        spark,
        {1: "some words", 2: None, 3: prose(random.Random(0), 300_000)},
        "training",
        "source",
    )
    scored_df = score_texts(docs_df, lit(None), "training", "source", lot_bytes=1 << 16)
    counts = rows(
        scored_df, "doc_id", "n_tokens", "n_known", "train_tokens", "base_score"
    )
    assert counts == [(1, 3, 0, 0, 0.0), (2, 1, 0, 0, 0.0), (3, 300_001, 0, 0, 0.0)]
    assert [
        bits for (bits,) in rows(scored_df.filter("doc_id < 3"), "bits_per_byte")
    ] == pytest.approx([8, 8])


def test_responses_contain_each_context_branch_once(few, plain_model):
    observed = mixing.within_word(
        EncodedBatch(TextBatch.of_texts(pa.array(few)), plain_model.code)
    )
    event_counts = EventCounts.of(observed.events, np.arange(len(observed.events)) % 4)
    responses = build_responses(
        event_counts.questions(source=0, owners=3), None, with_counts=True
    )
    branches = [context for context, _ in plain_model.seen if context[0][0] == "word"]
    assert sum(len(decompress_runs(log_odds)) for log_odds in responses["odds"]) == len(
        branches
    )
    log_odds, counts = read_responses(
        event_counts.events, responses, event_counts.places
    )
    assert (
        log_odds.equals(event_counts.odds().take(event_counts.places))
        and counts.tolist() == event_counts.counts.tolist()
    )


def test_bigram_requests_are_not_all_on_disk_at_once(spark, monkeypatch):
    request_fractions = []

    def answer_spy(ask, sources, *args, **kwargs):
        request_fractions.append(ask(sources).count() / sources**2)
        return answer(ask, sources, *args, **kwargs)

    texts = [
        prose(random.Random(seed), 400)
        for seed in range(2 * spark.sparkContext.defaultParallelism)
    ]
    expected = score_in_bits(spark, texts[2:], texts[:2])
    monkeypatch.setattr(lm_scoring, "answer", answer_spy)
    assert score_in_bits(spark, texts[2:], texts[:2], lot_bytes=1) == pytest.approx(
        expected
    )
    assert request_fractions[:2] == [0.5, 0.5]


@pytest.mark.parametrize(
    "lowest, spread",
    [(0, 1 << 48), ((1 << 47) - 500, 1000), ((1 << 48) - (1 << 40), 1 << 40)],
)
def test_event_counts_need_slow_argsort_for_few_events(lowest, spread):
    out_of_order = []

    class ArgsortSpy(np.ndarray):
        def argsort(self, **kwargs):
            out_of_order.append(np.count_nonzero(self[1:] < self[:-1]))
            return super().argsort(**kwargs)

    rng = np.random.default_rng(0)
    contexts = rng.choice(
        rng.integers(lowest, lowest + spread, 100_000, np.uint64), 400_000
    )
    events = contexts << 16 | rng.choice(
        np.array([1, 0x4000, 0xC000, 0xFFFF], np.uint64), len(contexts)
    )
    event_counts = EventCounts.of(events.view(ArgsortSpy), np.ones(len(events)))
    distinct, inverse, counts = np.unique(
        events, return_inverse=True, return_counts=True
    )
    assert all(map(np.array_equal, event_counts, (distinct, counts, inverse)))
    assert sum(out_of_order) < len(events) / 100


def test_event_counts_distinguish_contexts_differing_in_low_bits():
    contexts = np.random.default_rng(0).choice(
        np.array([0, 1, 2, (1 << 48) - 2, (1 << 48) - 1], np.uint64), 1000
    )
    events = contexts << 16 | np.arange(1000, dtype=np.uint64) % 7 + 1
    event_counts = EventCounts.of(events, np.ones(len(events)))
    assert list(
        zip(event_counts.events.tolist(), event_counts.counts.tolist())
    ) == sorted(Counter(events.tolist()).items())
    assert np.array_equal(event_counts.events[event_counts.places], events)


def test_one_task_handles_multiple_hash_ranges(spark):
    num_ranges = 8 * spark.sparkContext.defaultParallelism
    events = (
        np.random.default_rng(0).integers(0, 1 << 48, 50 * num_ranges, np.uint64) << 16
        | 1
    )
    requests_df = spark.createDataFrame(
        EventCounts.of(events, np.ones(len(events))).questions(0, num_ranges),
        REQUEST_SCHEMA,
    )
    responses_df = answer(
        lambda _: requests_df, num_ranges, fan_in=num_ranges, with_counts=False
    )
    range_ids, partition_ids = zip(
        *responses_df.select("hashes", spark_partition_id()).collect()
    )
    assert (
        sorted(range_ids) == list(range(num_ranges))
        and len(set(partition_ids)) <= num_ranges / 4
    )


@pytest.mark.parametrize(
    "size, kinds", [(0, 1), (1, 1), (500_000, 1), (500_000, 2000), (500_000, 1 << 62)]
)
def test_approx_factorize_is_lossless_despite_hash_collisions(size, kinds):
    values = np.random.default_rng(0).integers(0, kinds, size)
    entries, codes = approx_factorize(values)
    assert (
        np.array_equal(entries[codes], values)
        and len(np.unique(codes)) == len(entries) <= kinds + size / 10
    )


@pytest.mark.parametrize("count", [0, 40_000])
def test_gather_prefixes_handles_empty_overlapping_and_trailing_slices(count):
    rng = np.random.default_rng(0)
    data = rng.bytes(100)
    starts = rng.integers(0, 101, count)
    sizes = np.minimum(rng.integers(0, 16, count), len(data) - starts)
    actual = gather_prefixes(
        sliding_byte_windows(np.frombuffer(data, np.uint8)), starts, sizes
    )
    assert actual.tobytes() == b"".join(
        data[start : start + size] for start, size in zip(starts, sizes)
    )


def test_runs_of_any_integer_width_decompress_separately_and_together():
    runs = [[0, 255], [0x0102030405060708, 9], [256], [7, 0x01020304, 0], [0]]
    values = [value for run in runs for value in run]
    compressed = pa.array(
        compress_runs(np.array(values), np.cumsum([0, *map(len, runs)])[:-1])
    )
    assert [
        decompress_runs(run).tolist() for run in compressed
    ] == runs and decompress_runs(*compressed).tolist() == values
    assert [decompress_runs(run).itemsize for run in compressed] == [1, 8, 2, 4, 1]
