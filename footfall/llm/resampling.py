"""Importance resampling: sample the documents most similar to a target dataset, using hashed n-gram features.

Words are delimited by non-alphanumeric ASCII characters, with A-Z lower-cased. A *feature* is a word n-gram joined by
single spaces, and its *bucket* is its CRC-32 modulo the number of buckets. A bucket's *gain* is the log ratio of its
smoothed probability in the target to that in the corpus, in thousandths and rounded down.

Corpora contain many duplicate lines, so texts are split on line feeds and each distinct line is featurized only once.
Its bucket counts are weighted by its number of occurrences, and its total gain is joined back to the documents that
contain it. A line feed is only a word delimiter, so n-grams that span lines are hashed separately, per text, and added.

Lines are deduplicated by their bytes. The join key is the first 128 bits of their SHA-256.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    conv,
    count,
    desc,
    explode_outer,
    expr,
    floor,
    lit,
    ln,
    sha2,
    split,
    struct,
    substring,
    when,
)

from footfall.llm.arrays import (
    sizes_to_offsets,
    sizes_to_run_ids,
    pack_binary,
    sum_runs,
    slice_batches,
    unpack_binary,
)
from footfall.llm.corpus import prepare_corpus_for_udfs, named, python_job
from footfall.llm.totals import TreeSum
from footfall.llm.words import NON_ALPHANUMERIC, WordBatch
from footfall.operators.ranking import rank_all
from footfall.operators.skew import lookup_join
from footfall.runtime import materialize, temporary_tables

GAIN_UNIT = 1000
MAX_HOT_LINES = 1 << 16

_MAX_BUCKETS = 1 << 22
_SUM_COLUMNS = ("n_words", "n_features", "gain")


@dataclass(frozen=True)
class HashedNgramFeatures:
    """Word n-grams of length ``shortest`` to ``longest``, hashed into ``buckets`` buckets."""

    shortest: int = 1
    longest: int = 2
    buckets: int = 10_000

    def __post_init__(self) -> None:
        if not 1 <= self.shortest <= self.longest:
            raise ValueError("features need 1 <= shortest <= longest")
        if not 1 <= self.buckets <= _MAX_BUCKETS:
            raise ValueError(f"buckets must be between 1 and {_MAX_BUCKETS}")

    @property
    def dtype(self) -> np.dtype:
        """The smallest dtype that can hold a bucket index."""
        return np.min_scalar_type(self.buckets - 1)

    def hashed(
        self, texts: pa.Array, across_lines: bool
    ) -> tuple[np.ndarray, pa.Array]:
        """Return each text's word count and the buckets of either its within-line or its cross-line n-grams."""
        words = WordBatch(texts, NON_ALPHANUMERIC)
        tokens = words.column()
        text_ids = sizes_to_run_ids(words.counts)
        line_ids = text_ids
        if across_lines:
            line_ids = sizes_to_run_ids(
                WordBatch(
                    pc.split_pattern(texts, "\n").flatten(), NON_ALPHANUMERIC
                ).counts
            )
        ngram_text_ids, buckets = [], []
        for last_offset in range(self.shortest - 1, self.longest):
            starts = np.arange(len(tokens) - last_offset)
            spans_lines = line_ids[starts] != line_ids[last_offset:]
            starts = starts[
                (text_ids[starts] == text_ids[last_offset:])
                & (spans_lines == across_lines)
            ]
            ngrams = pc.binary_join_element_wise(
                *(tokens.take(starts + i) for i in range(last_offset + 1)), b" "
            )
            ngram_text_ids.append(text_ids[starts])
            buckets.append(self._buckets_of(ngrams))
        ngram_text_ids = np.concatenate(ngram_text_ids)
        by_text = np.concatenate(buckets)[np.argsort(ngram_text_ids, kind="stable")]
        return words.counts, pack_binary(
            by_text, sizes_to_offsets(np.bincount(ngram_text_ids, minlength=len(texts)))
        )

    def _buckets_of(self, features: pa.Array) -> np.ndarray:
        encoded = features.dictionary_encode()
        checksums = np.fromiter(
            map(zlib.crc32, encoded.dictionary.to_numpy(zero_copy_only=False)), np.int64
        )
        return (checksums % self.buckets).astype(self.dtype)[encoded.indices.to_numpy()]


def importance_weights(
    docs: DataFrame,
    target: DataFrame,
    features: HashedNgramFeatures = HashedNgramFeatures(),
    id_col: str = "doc_id",
    text_col: str = "text",
    target_col: str = "text",
    max_hot_lines: int = MAX_HOT_LINES,
) -> DataFrame:
    """Return each document's ``doc_id, n_words, n_features``, total ``gain`` and ``weight`` (floored mean gain).

    Null and empty texts have no features and a weight of 0. Texts and lines are never truncated. Every row of
    ``target`` is counted, including duplicates; an empty target is treated as uniform. See ``footfall.llm.corpus`` for
    null and duplicate ids, extra columns and an empty ``docs``. At most ``max_hot_lines`` lines are broadcast; this
    limit does not affect the result.
    """
    spark = docs.sparkSession
    texts = prepare_corpus_for_udfs(docs, id_col, text_col)
    examples = target.select(
        lit(0).cast("long").alias("doc_id"),
        named(target_col).cast("string").alias("text"),
    )
    with python_job(spark) as keep:
        segments, target_segments = (
            materialize(_featurize_segments(df, features))
            for df in (texts, examples.dropna())
        )
        gains = spark.sparkContext.broadcast(
            bucket_gains(
                _bucket_counts(segments, features),
                _bucket_counts(target_segments, features),
            )
        )
        schema = "doc_id long, key binary, occurrences long, n_words long, n_features long, gain long"
        segment_sums = materialize(
            segments.mapInArrow(partial(_sum_gains, features, gains), schema)
        )

        line_sums = _join_line_sums(
            texts, segment_sums.filter("key IS NOT NULL"), max_hot_lines
        )
        partial_sums = line_sums.union(
            segment_sums.filter("key IS NULL").select(*line_sums.columns)
        )
        doc_sums = partial_sums.groupBy("doc_id").agg(
            *(F.sum(name).alias(name) for name in _SUM_COLUMNS)
        )
        mean_expr = (
            "if(n_features = 0, 0, (gain - pmod(gain, n_features)) div n_features)"
        )
        return keep(doc_sums.withColumn("weight", expr(mean_expr)))


def resample(
    weights: DataFrame, percent: int, seed: int, min_words: int = 0
) -> DataFrame:
    """Sample ``percent``% (rounded down) of the documents with at least ``min_words`` words, without replacement.

    Adds two columns to the output of ``importance_weights``: ``score``, the weight plus Gumbel noise, and ``rank``, by
    descending score with ties broken by ascending id. Unsampled documents have a null rank. The noise depends only on
    the seed and the id, so the sample is deterministic across task retries and reruns.
    """
    if not 0 <= percent <= 100:
        raise ValueError("percent must be between 0 and 100")
    is_eligible = col("n_words") >= min_words
    with temporary_tables(weights.sparkSession) as keep:
        sample_size = percent * weights.filter(is_eligible).count() // 100
        scored = weights.select("doc_id", *_SUM_COLUMNS, "weight").withColumn(
            "score", col("weight") + _gumbel_noise(seed)
        )
        ranked = rank_all(scored, [is_eligible.desc(), desc("score"), "doc_id"])
        return keep(
            ranked.withColumn("rank", when(col("rank") <= sample_size, col("rank")))
        )


def bucket_gains(corpus_counts: np.ndarray, target_counts: np.ndarray) -> np.ndarray:
    """Compute each bucket's gain from its corpus and target counts, with add-one smoothing."""
    corpus_total, target_total = (
        float(counts.sum() + len(counts)) for counts in (corpus_counts, target_counts)
    )
    ratios = (target_counts + 1) * corpus_total / ((corpus_counts + 1) * target_total)
    return np.array(
        [math.floor(GAIN_UNIT * math.log(ratio)) for ratio in ratios], np.int64
    )


def _gumbel_noise(seed: int) -> Column:
    digest = sha2(concat(lit(f"{seed}:"), col("doc_id").cast("string")), 256)
    uniform = (conv(substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    return floor(-GAIN_UNIT * ln(-ln(uniform)))


def _explode_lines(texts: DataFrame) -> DataFrame:
    return texts.select("doc_id", explode_outer(split("text", "\n")).alias("line"))


def _line_key() -> Column:
    return expr("unhex(left(sha2(line, 256), 32)) AS key")


def _featurize_segments(texts: DataFrame, features: HashedNgramFeatures) -> DataFrame:
    """Compute ``buckets`` for each distinct line (by ``key``) and each text's cross-line n-grams (by ``doc_id``)."""

    def hash_features(
        across_lines: bool, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            n_words, buckets = features.hashed(batch["text"], across_lines)
            with_counts = batch.drop_columns("text").append_column(
                "n_words", pa.array(n_words * (not across_lines))
            )
            yield with_counts.append_column("buckets", buckets)

    schema = "doc_id long, key binary, occurrences long, n_words long, buckets binary"
    line_counts = (
        _explode_lines(texts).groupBy("line").agg(count("*").alias("occurrences"))
    )
    lines = line_counts.select(
        expr("bigint(NULL) AS doc_id"),
        _line_key(),
        "occurrences",
        col("line").alias("text"),
    )
    line_features = lines.mapInArrow(partial(hash_features, False), schema)
    if features.longest == 1:
        return line_features
    multiline_texts = texts.filter(col("text").contains("\n"))
    text_segments = multiline_texts.selectExpr(
        "doc_id", "binary(NULL) AS key", "1L AS occurrences", "text"
    )
    return line_features.union(
        text_segments.mapInArrow(partial(hash_features, True), schema)
    )


def _bucket_counts(segments: DataFrame, features: HashedNgramFeatures) -> np.ndarray:
    def count_buckets(batch: pa.RecordBatch) -> np.ndarray:
        buckets, offsets = unpack_binary(batch["buckets"], features.dtype)
        counts = np.zeros(features.buckets, np.int64)
        np.add.at(
            counts,
            buckets,
            np.repeat(batch["occurrences"].to_numpy(), np.diff(offsets)),
        )
        return counts

    return TreeSum(segments.select("occurrences", "buckets"))(count_buckets) + np.zeros(
        features.buckets, np.int64
    )


def _sum_gains(
    features: HashedNgramFeatures, gains: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        buckets, offsets = unpack_binary(batch["buckets"], features.dtype)
        with_counts = batch.drop_columns("buckets").append_column(
            "n_features", pa.array(np.diff(offsets))
        )
        yield with_counts.append_column(
            "gain", pa.array(sum_runs(gains.value[buckets], offsets))
        )


def _join_line_sums(
    texts: DataFrame, lines: DataFrame, max_hot_lines: int
) -> DataFrame:
    """Return ``doc_id`` and the line's precomputed sums for every line of every text.

    A line is hot if it accounts for more than ``1 / (max_hot_lines + 1)`` of all occurrences, so there are at most
    ``max_hot_lines`` of them. Hot lines are broadcast. Their occurrences still pass through the join with the remaining
    lines, salted with the document id to avoid skew.
    """
    total = lines.agg(expr("nvl(sum(occurrences), 0)")).first()[0]
    is_hot = col("occurrences") > total // (max_hot_lines + 1)
    hot_lines = lines.filter(is_hot).select(
        "key", struct(*_SUM_COLUMNS).alias("popular")
    )
    cold_lines = lines.filter(~is_hot).select(
        "key", expr("0L AS salt"), struct(*_SUM_COLUMNS).alias("other")
    )
    with_hot = (
        _explode_lines(texts)
        .select("doc_id", _line_key())
        .join(broadcast(hot_lines), "key", "left")
    )
    joined = lookup_join(
        with_hot.withColumn("salt", expr("nvl2(popular, doc_id, 0)")),
        cold_lines,
        ["key", "salt"],
        "left",
    )
    return joined.selectExpr("doc_id", "nvl(popular, other) AS sums").select(
        "doc_id", "sums.*"
    )
