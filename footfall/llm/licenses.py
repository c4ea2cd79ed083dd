"""License detection by diagonal voting, using only DataFrame functions.

Each word ``k``-gram in a document is joined by hash to its positions in the templates. A hit at word ``p`` of the
document and word ``q`` of a template votes for the diagonal ``p - q``, the offset at which the template would start.
An exact match puts all its votes on one diagonal. Each inserted or deleted word shifts the later votes by one, so
neighbouring diagonals are merged. A span with enough votes is then verified by its word-level edit distance from the
template.

Only hits are shuffled for voting. The texts are then joined to the few candidates that are not exact matches, so
that those can be verified against the full template.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Sequence
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode_outer,
    expr,
    get,
    lag,
    lit,
    posexplode,
    regexp_extract_all,
    struct,
    translate,
    when,
    xxhash64,
)

from footfall.llm.corpus import prepare_corpus
from footfall.llm.license_templates import TEMPLATES, LicenseTemplate
from footfall.operators.skew import lookup_join
from footfall.runtime import evaluate_once, materialize, temporary_tables

_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# Maximum number of words per broadcast batch of templates. Each batch requires one scan of the corpus.
BATCH_WORDS = 500_000
# To compute the edit distance, each template word is encoded as one character below the UTF-16 surrogate range.
_MAX_TEMPLATE_WORDS = 0xD7FF
_COLLECT_EDITED_EXPR = (
    "collect_list(struct(template, k, template_words, first, last)) AS edited"
)


def find_license_spans(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    id_col: str = "doc_id",
    text_col: str = "text",
    k: int = 3,
    max_gap: int = 4,
    min_similarity: float = 0.8,
    batch_words: int = BATCH_WORDS,
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_words`` and verified license ``spans`` in text order.

    A span has ``first_word``, ``end_word`` (zero-based, exclusive), ``label``, ``base`` and ``similarity``, defined as
    1 - edit distance / longer length. Words are split on ASCII control characters, spaces and punctuation, with A-Z
    lower-cased. Up to ``max_gap`` consecutive words may be inserted or missing. Every exact match yields a span, even
    where matches overlap. A null or empty text has no words and no spans; see ``footfall.llm.corpus`` for other edge
    cases.
    """
    spark = docs.sparkSession
    sizes = [len(re.findall(_WORD, template.text)) for template in templates]
    if not sizes or not all(
        0 < size <= min(_MAX_TEMPLATE_WORDS, batch_words) for size in sizes
    ):
        raise ValueError(
            f"give templates of 1 to {min(_MAX_TEMPLATE_WORDS, batch_words)} words"
        )
    texts = prepare_corpus(docs, id_col, text_col)
    ngram_lengths = [
        _choose_ngram_length(template, size, k, min_similarity)
        for template, size in zip(templates, sizes)
    ]
    template_table = _build_template_table(spark, templates, ngram_lengths)
    with temporary_tables(spark) as keep:
        batch_hits = [
            _hits(
                texts,
                template_table.filter(col("template").isin(batch)),
                {ngram_lengths[i] for i in batch},
            )
            for batch in _batch_by_size(sizes, batch_words)
        ]
        hits = materialize(reduce(DataFrame.unionByName, batch_hits))
        candidates = materialize(
            _vote_on_diagonals(
                hits.filter("template IS NOT NULL"), max_gap, min_similarity
            )
        )
        spans = _verify(candidates, texts, template_table, max_gap).filter(
            f"similarity >= if(base, 1, {min_similarity})"
        )
        span = struct("first_word", "end_word", "label", "base", "similarity")
        spans_by_doc = spans.groupBy("doc_id").agg(
            array_sort(collect_list(span)).alias("spans")
        )
        all_docs = hits.filter("place = 0").select("doc_id", "n_words").distinct()
        return keep(
            all_docs.join(spans_by_doc, "doc_id", "left").withColumn(
                "spans", expr("nvl(spans, array())")
            )
        )


def summarize_licenses(doc_spans: DataFrame) -> DataFrame:
    """Summarize ``find_license_spans`` output as base phrase positions, matched labels and the highest similarity."""

    def labels_expr(spans: str) -> str:
        return f"array_join(array_sort(array_distinct({spans}.label)), ',')"

    return doc_spans.withColumn(
        "base", expr("filter(spans, span -> span.base)")
    ).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "array_min(base.first_word) AS first_word",
        "array_max(base.first_word) AS last_word",
        f"{labels_expr('base')} AS base_labels",
        f"{labels_expr('spans')} AS labels",
        "nvl(array_max(spans.similarity), 0D) AS score",
    )


def _words(text_col: str) -> Column:
    return regexp_extract_all(
        translate(text_col, ascii_uppercase, ascii_lowercase), lit(_WORD), 0
    )


def _ngram_hash(k: int) -> Column:
    """Hash the ``k``-gram of ``words`` that starts at index ``place``."""
    return xxhash64(
        lit(k), *(get("words", col("place") + offset) for offset in range(k))
    )


def _batch_by_size(sizes: Sequence[int], batch_words: int) -> Iterator[list[int]]:
    batch, n_words = [], 0
    for index, size in enumerate(sizes):
        if n_words + size > batch_words:
            yield batch
            batch, n_words = [], 0
        batch.append(index)
        n_words += size
    yield batch


def _choose_ngram_length(
    template: LicenseTemplate, n_words: int, k: int, min_similarity: float
) -> int:
    """Choose a length of at most ``k`` such that every sufficiently similar span shares an n-gram with the template."""
    if template.base:
        return min(k, n_words)
    min_run_length = n_words
    for insertions in range(int(n_words / min_similarity) - n_words + 1):
        max_edits = int((n_words + insertions) * (1 - min_similarity) + 1e-9)
        min_run_length = min(
            min_run_length,
            math.ceil((n_words + insertions - max_edits) / (max_edits + 1)),
        )
    return max(1, min(k, min_run_length))


def _build_template_table(
    spark: SparkSession,
    templates: Sequence[LicenseTemplate],
    ngram_lengths: Sequence[int],
) -> DataFrame:
    """Build a DataFrame of ``template, label, base, words``, required words (``needs``) and n-gram length (``k``)."""
    fields = zip([*LicenseTemplate._fields, "k"], [*zip(*templates), ngram_lengths])
    columns = [lit(list(values)).alias(name) for name, values in fields]
    exploded = spark.range(1, numPartitions=1).select(
        posexplode(arrays_zip(*columns)).alias("template", "row")
    )
    token_cols = _words("row.text").alias("words"), _words("row.needs").alias("needs")
    return exploded.select("template", "row.label", "row.base", "row.k", *token_cols)


def _hits(texts: DataFrame, templates: DataFrame, ngram_lengths: set[int]) -> DataFrame:
    """Return one row per n-gram a document shares with a template, and at least one per document at ``place`` 0."""
    template_hash = coalesce(
        *(when(col("k") == k, _ngram_hash(k)) for k in ngram_lengths)
    )
    template_ngrams = templates.selectExpr(
        "*", "explode(sequence(0, size(words) - k)) AS place"
    ).select(
        template_hash.alias("hash"),
        "template",
        "k",
        expr("size(words) AS template_words"),
        expr("place AS template_place"),
        expr("slice(words, place + 1, k) AS gram"),
    )
    # Whole-stage codegen fuses everything up to the final projection, so rows reference the words without copying them.
    doc_ngrams = (
        texts.select("doc_id", _words("text").alias("words"))
        .selectExpr(
            "*", "explode_outer(sequence(0, greatest(size(words) - 1, 0))) AS place"
        )
        .select(
            "*",
            explode_outer(array(*map(_ngram_hash, sorted(ngram_lengths)))).alias(
                "hash"
            ),
        )
    )
    joined = doc_ngrams.join(broadcast(template_ngrams), "hash", "left").filter(
        "template IS NOT NULL OR place = 0"
    )
    return joined.selectExpr(
        "doc_id",
        "bigint(size(words)) AS n_words",
        "place",
        "if(slice(words, place + 1, k) = gram, template, NULL) AS template",
        "k",
        "template_words",
        "place - template_place AS diagonal",
    )


def _vote_on_diagonals(
    hits: DataFrame, max_gap: int, min_similarity: float
) -> DataFrame:
    """Group hits by diagonal, merge neighbouring diagonals, and keep the groups that have enough votes.

    A complete diagonal is an exact match and is never merged. Each edit removes at most ``k`` votes, which gives a
    lower bound on the votes of a span that meets ``min_similarity``.
    """
    group_cols = ["doc_id", "template", "k", "template_words"]
    hit = struct("place", "diagonal")
    diagonals = (
        hits.repartition("doc_id")
        .groupBy(*group_cols, "diagonal")
        .agg(
            expr("count(*) AS votes"),
            F.min(hit).alias("first"),
            F.max(hit).alias("last"),
        )
        .withColumn("complete", expr("votes = template_words - k + 1"))
    )
    window = Window.partitionBy(*group_cols, "complete").orderBy("diagonal")
    exceeds_gap = coalesce(
        col("diagonal") - lag("diagonal").over(window) > max_gap, lit(True)
    )
    bands = diagonals.withColumn("opens", (col("complete") | exceeds_gap).cast("int"))
    merged = (
        bands.withColumn("band", F.sum("opens").over(window))
        .groupBy(*group_cols, "complete", "band")
        .agg(
            expr("sum(votes) AS votes"),
            expr("min(first) AS first"),
            expr("max(last) AS last"),
        )
    )
    max_edits = f"ceil(template_words * {1 / min_similarity - 1})"
    return merged.filter(f"votes >= template_words - k + 1 - k * {max_edits}")


def _verify(
    candidates: DataFrame, texts: DataFrame, templates: DataFrame, max_gap: int
) -> DataFrame:
    """Score each candidate against its template. Exact matches skip the join back to the text.

    For fuzzy matches, try every start and end within ``max_gap`` of the template boundaries implied by the first and
    last hits, as well as the boundaries of the hits themselves. Keep the most similar span, or the shortest on a tie.
    """

    def encode_words(words: str) -> str:
        codes = f"transform({words}, word -> lpad(hex(array_position(words, word)), 4, '0'))"
        return f"decode(unhex(array_join({codes}, '')), 'UTF-16BE')"

    def nearby_positions_expr(position: str, lower: str, upper: str) -> str:
        shifts = f"sequence(-{max_gap}, {max_gap})"
        return f"transform({shifts}, shift -> least(greatest({position} + shift, {lower}), {upper}))"

    fuzzy_candidates = materialize(
        candidates.filter("NOT complete")
        .groupBy("doc_id")
        .agg(expr(_COLLECT_EDITED_EXPR))
    )
    with_text = evaluate_once(
        texts.join(fuzzy_candidates, "doc_id"), text=_words("text")
    ).selectExpr("*", "inline(edited)")
    ends = nearby_positions_expr(
        "last.diagonal + template_words", "last.place + k", "size(text)"
    )
    excerpts = with_text.selectExpr(
        "doc_id",
        "template",
        f"array_union({nearby_positions_expr('first.diagonal', '0', 'first.place')}, array(first.place)) AS starts",
        f"array_union({ends}, array(last.place + k)) AS ends",
        "array_min(starts) AS origin",
        "slice(text, origin + 1, array_max(ends) - origin) AS stretch",
    )
    encoded = evaluate_once(
        lookup_join(excerpts, templates, "template"),
        found=expr(encode_words("stretch")),
        expected=expr(encode_words("words")),
    )
    max_length = "greatest(end - start, length(expected))"
    similarity = f"({max_length} - levenshtein(substr(found, start - origin + 1, end - start), expected)) / {max_length}"
    scored_span = f"struct({similarity} AS similarity, start - end AS brevity, start AS first_word, end AS end_word)"
    best_span = expr(
        f"array_max(flatten(transform(starts, start -> transform(ends, end -> {scored_span}))))"
    )
    has_required_words = "size(array_except(needs, slice(stretch, best.first_word - origin + 1, -best.brevity))) = 0"
    fuzzy_matches = (
        evaluate_once(encoded, best=best_span)
        .filter(has_required_words)
        .select("doc_id", "label", "base", "best.*")
    )

    exact_matches = lookup_join(
        candidates.filter("complete"), templates, "template"
    ).selectExpr(
        "doc_id",
        "label",
        "base",
        "1D AS similarity",
        "bigint(first.place) AS first_word",
        "bigint(first.place + template_words) AS end_word",
    )
    return exact_matches.unionByName(fuzzy_matches.drop("brevity"))
