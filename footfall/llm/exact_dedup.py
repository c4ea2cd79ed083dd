"""Exact deduplication with an extendible hash index, using only DataFrame functions.

A text's key is a prefix of its SHA-256. The directory maps a key's leading bits to a bucket, which is a range of
keys, and doubles whenever an overfull bucket needs one more bit to split. The index stores no texts. A document with
a unique key has no duplicates, so only the remaining documents are repartitioned by bucket, where texts with the same
key are compared byte by byte. A hash collision therefore never merges two different documents.

Splitting a bucket cannot separate copies of the same text. A hot key is instead salted across overflow pages that
are deduplicated independently, and only the first copy on each page is compared in a second pass.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, regexp_replace, sha2, shiftright

from footfall.llm.corpus import prepare_corpus
from footfall.operators.skew import lookup_join
from footfall.runtime import materialize, temporary_tables

KEY_BITS = 60


@dataclass(frozen=True)
class HashIndex:
    """An extendible hash index, materialized as two tables in shared storage.

    ``directory`` has a row for each ``slot`` (the first ``global_depth`` bits of a key), with the ``bucket`` it
    points to and that bucket's ``local_depth``. A bucket is identified by the first key in its range.
    ``entries`` has ``bucket, page, key, doc_id, text_sha256`` plus per-key counts of ``documents`` and ``pages``.
    """

    global_depth: int
    directory: DataFrame
    entries: DataFrame


def normalize_whitespace(text: Column | str) -> Column:
    """Collapse each run of ASCII whitespace into a single space."""
    return regexp_replace(text, r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")


def find_exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    bucket_rows: int = 1024,
    key_bits: int = KEY_BITS,
) -> DataFrame:
    """Group exact duplicates, returning ``doc_id, keep_id, group_size, kept, text_sha256`` for each document.

    Documents are duplicates if their texts match after ``normalize_whitespace``, and the smallest id in each group is
    kept. Null and empty texts form one group, and whitespace-only texts another. For other edge cases see
    ``footfall.llm.corpus``. ``bucket_rows`` and ``key_bits`` tune the index and never change the result.
    """
    texts = prepare_corpus(docs, id_col, text_col)
    with temporary_tables(docs.sparkSession) as persist_result:
        entries = build_index(texts, bucket_rows, key_bits).entries
        unique_docs = entries.filter("documents = 1").selectExpr(
            "doc_id", "doc_id AS keep_id", "1L AS group_size", "text_sha256"
        )
        candidates = (
            entries.filter("documents > 1")
            .join(texts, "doc_id")
            .withColumn("text", normalize_whitespace("text"))
        )
        groups = unique_docs.unionByName(
            _merge_overflow_pages(materialize(_deduplicate_within_pages(candidates)))
        )
        return persist_result(
            groups.selectExpr(
                "doc_id",
                "keep_id",
                "group_size",
                "doc_id = keep_id AS kept",
                "text_sha256",
            )
        )


def build_index(
    texts: DataFrame, bucket_rows: int = 1024, key_bits: int = KEY_BITS
) -> HashIndex:
    """Index ``doc_id, text`` so that no bucket has more than ``bucket_rows`` entries outside its overflow pages."""
    if bucket_rows < 1 or not 1 <= key_bits <= KEY_BITS:
        raise ValueError(
            f"bucket_rows must be positive and key_bits between 1 and {KEY_BITS}"
        )
    page_rows = max(1, bucket_rows // 8)
    key = expr(
        f"shiftright(bigint(conv(left(text_sha256, {KEY_BITS // 4}), 16, 10)), {KEY_BITS - key_bits})"
    )
    digests = materialize(
        texts.select(
            "doc_id", sha2(normalize_whitespace("text"), 256).alias("text_sha256")
        )
    )
    keyed_docs = digests.withColumn("key", key)
    key_counts = materialize(
        keyed_docs.groupBy("key").agg(count("*").alias("documents"))
    )

    key_loads = key_counts.selectExpr("key", f"least(documents, {page_rows}) AS load")
    depth, directory = _grow_directory(key_loads, bucket_rows, key_bits)
    key_buckets = key_counts.withColumn(
        "slot", shiftright("key", key_bits - depth)
    ).join(directory, "slot")
    key_buckets = key_buckets.selectExpr(
        "key", "bucket", "documents", f"ceil(documents / {page_rows}) AS pages"
    )
    entries = lookup_join(keyed_docs, key_buckets, "key").withColumn(
        "page", expr("pmod(xxhash64(doc_id), pages)")
    )
    sorted_entries = entries.repartition("bucket", "page").sortWithinPartitions(
        "bucket", "page", "key"
    )
    return HashIndex(depth, directory, materialize(sorted_entries))


def _grow_directory(
    key_loads: DataFrame, bucket_rows: int, key_bits: int
) -> tuple[int, DataFrame]:
    """Split overfull buckets until none remain, starting at the minimum depth required by the total load."""
    total_load = key_loads.agg(expr("nvl(sum(load), 0)")).first()[0]
    depth = min(key_bits, (max(total_load - 1, 0) // bucket_rows).bit_length())
    slots = key_loads.sparkSession.range(1 << depth).selectExpr(
        "id AS slot", f"{depth} AS local_depth"
    )
    while True:
        first_key_expr = f"shiftleft(shiftright(slot, {depth} - local_depth), {key_bits} - local_depth)"
        slot_loads = key_loads.groupBy(
            shiftright("key", key_bits - depth).alias("slot")
        ).agg(expr("sum(load) AS load"))
        directory = materialize(
            slots.join(slot_loads, "slot", "left")
            .withColumn("bucket", expr(first_key_expr))
            .withColumn(
                "overfull",
                expr(f"sum(nvl(load, 0)) OVER (PARTITION BY bucket) > {bucket_rows}"),
            )
        )
        max_overfull_depth = (
            directory.filter("overfull").agg(F.max("local_depth")).first()[0]
        )
        if max_overfull_depth is None:
            return depth, directory.select("slot", "bucket", "local_depth")
        slots = directory.selectExpr(
            "slot", "local_depth + int(overfull) AS local_depth"
        )
        if max_overfull_depth == depth:
            slots = slots.selectExpr(
                "explode(array(2 * slot, 2 * slot + 1)) AS slot", "local_depth"
            )
            depth += 1


def _deduplicate_within_pages(candidates: DataFrame) -> DataFrame:
    """Annotate each document with the smallest id (``head``) and count (``copies``) of identical texts on its page.

    Sorting each key's texts bytewise resolves hash collisions, since only identical texts share a range frame.
    """
    key_window = Window.partitionBy("bucket", "page", "key").orderBy("text")
    same_text_window = key_window.rangeBetween(Window.currentRow, Window.currentRow)
    page_results = candidates.repartition("bucket", "page").withColumns(
        {
            "head": F.min("doc_id").over(same_text_window),
            "copies": count("*").over(same_text_window),
        }
    )
    return page_results.selectExpr(
        "doc_id",
        "text_sha256",
        "key",
        "head",
        "copies",
        "if(pages > 1 AND doc_id = head, text, NULL) AS text",
    )


def _merge_overflow_pages(page_results: DataFrame) -> DataFrame:
    """Merge duplicate groups across a key's overflow pages by comparing their ``head`` documents."""
    heads = page_results.filter("text IS NOT NULL")
    groups = heads.groupBy("key", "text").agg(
        expr("min(head) AS first"), expr("sum(copies) AS total")
    )
    merged_heads = lookup_join(heads, groups, ["key", "text"]).select(
        "head", "first", "total"
    )
    return page_results.join(merged_heads, "head", "left").selectExpr(
        "doc_id",
        "nvl(first, head) AS keep_id",
        "nvl(total, copies) AS group_size",
        "text_sha256",
    )
