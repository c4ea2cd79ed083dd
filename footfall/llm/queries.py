"""Run each operator with its production settings over a folder of Parquet tables, as ``query(spark, folder)``.

The tables are ``documents (doc_id, text)``, ``labels (doc_id, toxic)``, ``benchmark (item_id, text)``,
``pages (page_id, url, html)`` and ``embeddings (vec_id, embedding)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    col,
    crc32,
    expr,
    get,
    lit,
    try_add,
    try_multiply,
    try_subtract,
    zip_with,
)

from footfall.llm import decontamination, jaccard_join, licenses, packing, warc
from footfall.llm.corpus import read_corpus_table
from footfall.llm.exact_dedup import find_exact_duplicates
from footfall.llm.lm_scoring import score_texts
from footfall.llm.pii import detect_pii
from footfall.llm.pii_candidates import BASE_KINDS
from footfall.llm.resampling import HashedNgramFeatures, importance_weights, resample
from footfall.llm.sentence_pieces import decode_ids, encode_texts
from footfall.llm.token_counts import count_tokens
from footfall.llm.tokenizing import tokenizer_path
from footfall.llm.toxicity import score_toxicity, train_toxicity
from footfall.llm.whitening import fit_whitening, whiten
from footfall.runtime import (
    evaluate_once,
    materialize,
    scratch_folder,
    temporary_tables,
)

PACKING_TOKENIZER, END_ID = "word_bpe_49k.json", 2
COUNTING_TOKENIZER = "piece_bpe_32k.model"
TOKEN_LIMIT = 4096
SENTENCEPIECE_MODEL = "piece_bpe_32k.model"


def in_fold(fold: int) -> Column:
    """Return whether ``doc_id`` is in the given fold. The five folds are deterministic across engines and runs."""
    return crc32(col("doc_id").cast("string")) % 5 == fold


def exact_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return, for each document, the lowest id with the same whitespace-normalized text and the size of that group."""
    return find_exact_duplicates(read_corpus_table(spark, folder, "documents"))


def lm_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's likelihood under language models trained on four folds, with the fifth held out."""
    scores = score_texts(
        read_corpus_table(spark, folder, "documents"), is_training=~in_fold(1)
    )
    return scores.select("doc_id", in_fold(1).alias("held_out"), *scores.columns[1:])


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document piece to a position in a 4096-token training sequence."""
    return packing_plan(read_corpus_table(spark, folder, "documents"))


def packing_plan(docs: DataFrame) -> DataFrame:
    """Tokenize, split and pack the documents, replacing each piece's token ids with a checksum."""
    pieces = packing.tokenize_and_split(docs, tokenizer_path(PACKING_TOKENIZER), END_ID)
    return packing.pack_pieces(
        pieces.selectExpr(
            "doc_id", "start", "length", "crc32(ids) AS ids_crc32", "doc_tokens"
        )
    )


def token_pieces(docs: DataFrame) -> DataFrame:
    """Tokenize and split the documents into pieces, each with its token ``ids`` and their checksum."""
    pieces = packing.tokenize_and_split(docs, tokenizer_path(PACKING_TOKENIZER), END_ID)
    return pieces.selectExpr(
        "doc_id", "start", "length", "crc32(ids) AS ids_crc32", "doc_tokens", "ids"
    )


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's license phrase spans and the licenses it names or quotes."""
    return licenses.summarize_licenses(
        licenses.find_license_spans(read_corpus_table(spark, folder, "documents"))
    )


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the bytes and tokens in each document, and flag documents that exceed a 4096-token context window."""
    counts = count_tokens(
        read_corpus_table(spark, folder, "documents"),
        tokenizer_path(COUNTING_TOKENIZER),
    )
    return counts.selectExpr(
        "doc_id",
        "n_bytes",
        "n_tokens",
        f"n_tokens > {TOKEN_LIMIT} AS over_limit",
        "n_chunks",
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the lowest id in its connected component (five-word shingle Jaccard similarity >= 80%)."""
    return jaccard_join.find_near_duplicate_groups(
        read_corpus_table(spark, folder, "documents")
    )


def similar_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's representative (same shingle set) and all representative pairs with similarity >= 80%.

    Every document has one row with a null ``partner_id``. Each pair adds a row for its smaller id, with the larger as
    ``partner_id`` and their ``similarity``. A near-duplicate cluster yields a row for almost every pair of members.
    """
    members, pairs = jaccard_join.find_similar_pairs(
        read_corpus_table(spark, folder, "documents")
    )
    edges = pairs.selectExpr(
        "left_id AS doc_id",
        "left_id AS representative",
        "right_id AS partner_id",
        "similarity",
    )
    return members.select("doc_id", "representative").unionByName(
        edges, allowMissingColumns=True
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and summarize the matching benchmark items."""
    docs, benchmark = (
        read_corpus_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return decontamination.summarize_contamination(
        decontamination.find_overlaps(docs, benchmark),
        n_items=expr("bigint(size(items))"),
        items_sha256=expr(
            "sha2(array_join(sort_array(CAST(items AS array<string>)), ','), 256)"
        ),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity, with the labels of one of the five folds held out from training."""
    return train_and_score_toxicity(
        *(read_corpus_table(spark, folder, name) for name in ("documents", "labels"))
    )


def train_and_score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Train on the labelled documents outside fold 0, then score all documents."""
    scores = score_toxicity(docs, train_toxicity(docs, labels.filter(~in_fold(0))))
    return scores.select("doc_id", in_fold(0).alias("held_out"), "score", "predicted")


def warc_revisits(spark: SparkSession, folder: str) -> DataFrame:
    """Write the pages to WARC archives with deduplicated payloads, then read back each page's record metadata."""
    archive_dir = scratch_folder(spark, "archives")
    with temporary_tables(spark) as persist_result:
        warc.write_archives(
            warc.pages_to_captures(read_corpus_table(spark, folder, "pages")),
            archive_dir,
        )
        headers = materialize(
            warc.read_archives(spark, archive_dir).drop("http_head", "payload")
        )
        resolved = warc.resolve_revisits(headers)
        return persist_result(
            resolved.select(
                "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
            )
        )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's e-mail, IP, card and phone counts, a digest of those base spans, and all its PII spans."""

    def build_span_list_sql(spans_col: str) -> str:
        return f"array_join(transform({spans_col}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    doc_spans = detect_pii(read_corpus_table(spark, folder, "documents")).documents
    return doc_spans.withColumn(
        "base", expr("filter(spans, span -> span.base)")
    ).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(base, span -> span.kind = '{kind}'))) AS n_{kind}"
            for kind in BASE_KINDS
        ),
        f"sha2({build_span_list_sql('base')}, 256) AS base_sha256",
        f"{build_span_list_sql('spans')} AS spans",
    )


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Quantize each embedding in steps of 1/64 and return its top 16 whitened components, one per row.

    The model is fitted on the ``n`` distinct quantized vectors. ``deviation`` is exactly ``n`` squared times a vector's
    squared distance from their mean, or null if that overflows a long. Entries with a magnitude of 1e17 or more cannot
    be quantized and are treated as non-finite.
    """
    quantize_sql = "transform(embedding, c -> if(abs(c) < 1e17, floor(64 * double(c)) + 1000000, NULL)) AS embedding"
    quantized = read_corpus_table(spark, folder, "embeddings").selectExpr(
        "vec_id", quantize_sql
    )
    model = fit_whitening(quantized.select("embedding").distinct(), components=16)

    n = lit(model.count).cast("long")
    sums = lit([total if abs(total) < 2**63 else None for total in model.sums]).cast(
        "array<long>"
    )
    scaled_diffs = zip_with(
        "vector", sums, lambda x, total: try_subtract(try_multiply(n, x), total)
    )
    deviation = aggregate(
        scaled_diffs, expr("0L"), lambda acc, x: try_add(acc, try_multiply(x, x))
    )
    whitened = evaluate_once(whiten(quantized, model), deviation=deviation)
    return whitened.selectExpr(
        "vec_id", "deviation", "posexplode(whitened) AS (place, whitened)"
    ).select(
        "vec_id",
        expr("place + 1 AS component"),
        n.alias("n"),
        "deviation",
        "whitened",
        get(lit(model.explained.tolist()).cast("array<double>"), "place").alias(
            "explained"
        ),
        lit(model.identity_error).alias("identity_error"),
    )


def piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SentencePiece token count, a digest of its token ids, and a digest of the decoded text."""
    model_path = tokenizer_path(SENTENCEPIECE_MODEL)
    return decode_ids(
        encode_texts(read_corpus_table(spark, folder, "documents"), model_path),
        model_path,
    ).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(CAST(ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(text, 256) AS decoded_sha256",
    )


def importance_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Weight each document by its similarity to the benchmark, and sample 10% of those with at least 20 words."""
    docs, benchmark = (
        read_corpus_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    weights = importance_weights(
        docs, benchmark, HashedNgramFeatures(shortest=1, longest=1, buckets=10_000)
    )
    sampled = resample(weights, percent=10, seed=2024, min_words=20)
    return sampled.select("doc_id", "n_features", "weight", "score", "rank")
