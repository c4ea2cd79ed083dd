"""Batch prefix search over the published pages, evaluating a whole table of queries at once."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    array_position,
    array_remove,
    col,
    collect_list,
    concat,
    equal_null,
    exists,
    explode,
    expr,
    flatten,
    get,
    inline,
    lit,
    lower,
    regexp_replace,
    sequence,
    size,
    sort_array,
    startswith,
    struct,
    substring,
    transform,
    when,
)

from footfall.functions.text import bind_once, strip, tokens
from footfall.operators.ranking import top_k
from footfall.operators.skew import lookup_join
from footfall.runtime import evaluate_once, materialize, compute_num_partitions

# The searchable fields in result order, and the markup that highlights a matching word.
FIELDS = ("title", "content", "tags")
HIGHLIGHT_TAGS = ('<span class="highlight">', "</span>")
# Target number of postings or matches that one task sorts or groups. A larger site gets more tasks.
ROWS_PER_TASK = 400_000

# Maximum join key length. Longer terms are joined on this prefix and then compared in full.
_JOIN_PREFIX_LENGTH = 64
_PUSHED_RANGES, _BOUND_CHARS = 64, 8
_MAX_UNICODE_CHAR = "\U0010ffff"


class SearchIndex(NamedTuple):
    """An inverted index: ``postings`` from ``build_search_index`` and ``tokens`` from ``build_token_dictionary``."""

    postings: DataFrame
    tokens: DataFrame


def build_search_index(pages: DataFrame) -> DataFrame:
    """Build one posting per field, lowercased token and page, with its 1-based ``first_position`` and ``occurrences``.

    Tokens are counted within each page's row, so a task holds only one page's tokens at a time. Rows with the same slug
    are treated as one page.
    """
    fields = pages.selectExpr(
        "slug",
        "stack(3, 'title', title, 'content', text, 'tags', array_join(tags, ' ')) AS (field, value)",
    )
    texts = fields.groupBy("slug", "field").agg(collect_list("value").alias("texts"))
    postings = texts.select("slug", "field", inline(_count_token_occurrences("texts")))
    return postings.select("field", "token", "slug", "first_position", "occurrences")


def build_token_dictionary(postings: DataFrame) -> DataFrame:
    """Return each field's distinct tokens with their document frequency (``pages``)."""
    return postings.groupBy("field", "token").agg(expr("count(*) AS pages"))


def parse_searches(searches: DataFrame) -> DataFrame:
    """Parse each ``query_text`` into ``terms``, an ``in_tags`` flag (tag or text search) and a ``tag_filter``.

    ``#name`` searches the tags; ``#name some words`` searches the pages that have exactly that tag.
    """
    text = lower(strip("query_text"))
    tokenized = searches.select(
        "search_id",
        text.startswith("#").alias("hashed"),
        tokens(regexp_replace(text, r"\A#", "")).alias("words"),
    )
    return tokenized.filter("size(words) > 0").selectExpr(
        "search_id",
        "hashed AND size(words) = 1 AS in_tags",
        "if(hashed AND size(words) > 1, words[0], NULL) AS tag_filter",
        "array_distinct(slice(words, if(tag_filter IS NULL, 1, 2), size(words))) AS terms",
    )


def find_term_postings(index: SearchIndex, terms: DataFrame) -> DataFrame:
    """Join each posting to every ``term`` that is a prefix of its token. ``in_tags`` selects tag or text postings.

    Terms are first resolved to full tokens in the dictionary, using an equi-join on token prefixes of each distinct term
    length. A posting is therefore joined only to matching terms, once per term regardless of how many searches use it.
    """
    return _resolve(index, terms)[0]


def search(
    index: SearchIndex,
    searches: DataFrame,
    k: int = 8,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Run searches against an index, returning up to ``k`` hits per field, deduplicated by page.

    A page matches in a field if every term is a prefix of one of that field's tokens; the earliest match ranks first.
    Match counts are computed up front from the dictionary and determine the number of shuffle partitions.
    ``rows_per_task`` therefore bounds a task's memory and never changes the result.
    """
    parsed = parse_searches(searches)
    terms = parsed.selectExpr(
        "search_id",
        "in_tags",
        "tag_filter",
        "size(terms) AS needed",
        "explode(terms) AS term",
    )
    postings, resolved = _resolve(index, terms)
    term_usage = lookup_join(
        resolved,
        terms.groupBy("term", "in_tags").agg(expr("count(*) AS uses")),
        ["term", "in_tags"],
    )
    tag_counts = index.tokens.filter("field = 'tags'").selectExpr("0L", "pages")
    row_counts = (
        term_usage.selectExpr("pages", "pages * uses AS met")
        .union(tag_counts)
        .agg(F.sum("pages"), F.sum("met"))
        .first()
    )
    term_partitions, search_partitions = (
        compute_num_partitions(searches.sparkSession, count or 0, rows_per_task)
        for count in row_counts
    )

    min_position = expr("min(first_position) AS first_position")
    matches = (
        postings.repartition(term_partitions, "term", "slug")
        .groupBy("term", "in_tags", "field", "slug")
        .agg(min_position)
    )
    tag_join_keys = ["tag_filter", "slug"]
    full_matches = (
        lookup_join(matches, terms, ["term", "in_tags"])
        .repartition(search_partitions, *tag_join_keys)
        .groupBy("search_id", "tag_filter", "needed", "field", "slug")
        .agg(expr("count(*) AS found"), min_position)
        .filter("found = needed")
    )
    page_tags = index.postings.filter("field = 'tags'").selectExpr(
        "token AS tag_filter", "slug", "true AS has_tag"
    )
    hits = full_matches.join(
        page_tags.repartition(search_partitions, *tag_join_keys), tag_join_keys, "left"
    ).filter("tag_filter IS NULL OR has_tag")

    top_hits = top_k(hits, k, ["first_position", "slug"], by=["search_id", "field"])
    sortable_hit = struct(
        array_position(lit(list(FIELDS)), col("field")), "rank", "slug", "field"
    )
    hit_lists = top_hits.groupBy("search_id").agg(
        sort_array(collect_list(sortable_hit)).alias("hits")
    )
    dedup_expr = (
        "filter(hits, (hit, place) -> array_position(hits.slug, hit.slug) = place + 1)"
    )
    unique_hits = hit_lists.selectExpr(
        "search_id", f"posexplode({dedup_expr}) AS (place, hit)"
    )
    return unique_hits.selectExpr(
        "search_id", "place + 1L AS rank", "hit.slug", "hit.field"
    )


def build_search_snippets(
    hits: DataFrame, searches: DataFrame, pages: DataFrame, window_size: int = 30
) -> DataFrame:
    """Build a snippet of the page's ``text`` for each title or content hit, with matching words highlighted.

    The snippet is two windows long and ends with the last window of ``window_size`` words that has the most ``matches``.
    """

    def is_match(word: Column) -> Column:
        return exists("terms", lambda term: startswith(lower(word), term))

    def score_window(start: Column) -> Column:
        matches = size(array_remove(F.slice("matched", start + 1, window_size), False))
        return struct(matches.cast("long").alias("matches"), start.alias("start"))

    def highlight(word: Column) -> Column:
        return when(
            is_match(word), concat(lit(HIGHLIGHT_TAGS[0]), word, lit(HIGHLIGHT_TAGS[1]))
        ).otherwise(word)

    text_hits = hits.filter("field != 'tags'").join(
        parse_searches(searches), "search_id"
    )
    tokenized = evaluate_once(
        lookup_join(text_hits, pages.select("slug", "text"), "slug"),
        words=tokens("text"),
    )
    flagged = evaluate_once(tokenized, matched=transform("words", is_match))
    # Sliding a window past a non-matching word never lowers its score, so the last top-scoring window starts
    # either at a match or at the last possible position.
    max_start = f"greatest(size(words) - {window_size}, 0)"
    candidate_starts = expr(
        f"filter(sequence(0, {max_start}), start -> start = {max_start} OR get(matched, start))"
    )
    best_windows = evaluate_once(
        flagged, best=array_max(transform(candidate_starts, score_window))
    )
    snippet = concat(
        expr("if(skipped > 0, '...', '')"),
        array_join(
            transform(expr(f"slice(words, skipped + 1, {2 * window_size})"), highlight),
            " ",
        ),
        expr(f"if(skipped + {2 * window_size} < size(words), '...', '')"),
    )
    with_offsets = best_windows.withColumn(
        "skipped", expr(f"greatest(best.start - {window_size}, 0)")
    )
    return with_offsets.select(
        "search_id", "slug", "best.matches", snippet.alias("snippet")
    )


def _count_token_occurrences(texts: Column | str) -> Column:
    """Return each distinct ``token`` in an array of texts, with its lowest ``first_position`` and total ``occurrences``."""

    def tokenize_with_positions(text: Column) -> Column:
        return transform(
            tokens(lower(text)),
            lambda token, idx: struct(token.alias("token"), idx.alias("place")),
        )

    def aggregate_tokens(sorted_tokens: Column) -> Column:
        def is_boundary(idx: Column) -> Column:
            return ~equal_null(
                get(sorted_tokens, idx - 1)["token"], get(sorted_tokens, idx)["token"]
            )

        def build_posting(start: Column, end: Column) -> Column:
            return struct(
                sorted_tokens[start]["token"].alias("token"),
                (sorted_tokens[start]["place"] + 1)
                .cast("long")
                .alias("first_position"),
                (end - start).cast("long").alias("occurrences"),
            )

        return bind_once(
            F.filter(sequence(lit(0), size(sorted_tokens)), is_boundary),
            lambda bounds: transform(
                array_remove(bounds, 0),
                lambda end, idx: build_posting(bounds[idx], end),
            ),
        )

    return bind_once(
        sort_array(flatten(transform(texts, tokenize_with_positions))), aggregate_tokens
    )


def _resolve(index: SearchIndex, terms: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the ``find_term_postings`` result, and the dictionary rows joined to each ``term`` that prefixes their token."""
    token_filter, lengths = _build_token_filter(terms)
    prefixes = array_distinct(
        array(*(substring("token", 1, length) for length in lengths))
    )
    token_prefixes = index.tokens.filter(token_filter).withColumns(
        {"in_tags": expr("field = 'tags'"), "prefix": explode(prefixes)}
    )
    term_prefixes = terms.selectExpr(
        "term", "in_tags", f"left(term, {_JOIN_PREFIX_LENGTH}) AS prefix"
    ).distinct()
    resolved = materialize(
        lookup_join(token_prefixes, term_prefixes, ["prefix", "in_tags"])
        .filter("startswith(token, term)")
        .drop("prefix")
    )
    return (
        lookup_join(
            index.postings.filter(token_filter),
            resolved.drop("pages"),
            ["field", "token"],
        ),
        resolved,
    )


def _build_token_filter(terms: DataFrame) -> tuple[Column, list[int]]:
    """Return a pushdown filter that keeps every token prefixed by some term, and the terms' join key lengths.

    Terms that share their first two bytes form one token range, and adjacent ranges are merged to cap the filter's size
    for any number of terms. With a sorted index, Parquet skips the files and pages outside these ranges.
    """
    prefix_ranges = terms.groupBy(expr("substring(binary(term), 1, 2)")).agg(
        expr(f"min(left(term, {_BOUND_CHARS})) AS first"),
        F.max(
            concat(expr(f"left(term, {_BOUND_CHARS})"), lit(_MAX_UNICODE_CHAR))
        ).alias("last"),
        expr(f"collect_set(least(length(term), {_JOIN_PREFIX_LENGTH})) AS lengths"),
    )
    ranges = sorted(prefix_ranges.select("first", "last", "lengths").collect())
    chunk_size = -(-len(ranges) // _PUSHED_RANGES) or 1
    chunks = [
        ranges[start : start + chunk_size]
        for start in range(0, len(ranges), chunk_size)
    ]
    token = col("token")
    predicates = [
        (token >= chunk[0].first)
        & _within_prefix_upper_bound(token, max(row.last for row in chunk))
        for chunk in chunks
    ]
    return _balanced_or(predicates), sorted(
        {length for row in ranges for length in row.lengths}
    ) or [1]


def _within_prefix_upper_bound(token: Column, upper_bound: str) -> Column:
    """Return true for tokens that sort before ``upper_bound`` or start with its prefix."""
    prefix = upper_bound.rstrip(_MAX_UNICODE_CHAR + "\ud7ff")
    return token < prefix[:-1] + chr(ord(prefix[-1]) + 1) if prefix else lit(True)


def _balanced_or(predicates: list[Column]) -> Column:
    """Combine predicates into a balanced OR tree to keep Catalyst's recursion shallow."""
    if len(predicates) < 2:
        return predicates[0] if predicates else lit(False)
    return _balanced_or(predicates[::2]) | _balanced_or(predicates[1::2])
