"""Pure-Python reference implementations of the exact operators. Texts are passed as a mapping from ID to text."""

from __future__ import annotations

import base64
import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict
from itertools import combinations
from string import ascii_lowercase, ascii_uppercase

NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]+"
ALPHANUMERIC_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text, pattern):
    return re.findall(
        pattern, (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))
    )


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def assign_fold(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5


def exact_dedup(texts):
    ids_by_text = defaultdict(list)
    for doc_id, text in texts.items():
        ids_by_text[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    return sorted(
        (member_id, min(ids), len(ids), member_id == min(ids), sha256(text))
        for text, ids in ids_by_text.items()
        for member_id in ids
    )


def unigram_scores(texts):
    tokens_by_id = {
        doc_id: [*words(text, NON_WHITESPACE_PATTERN), None]
        for doc_id, text in texts.items()
    }
    counts = Counter(
        token
        for doc_id, tokens in tokens_by_id.items()
        if assign_fold(doc_id) != 1
        for token in tokens
    )
    total = counts.total()
    return sorted(
        (
            doc_id,
            assign_fold(doc_id) == 1,
            len(tokens),
            sum(token in counts for token in tokens),
            total,
            sum(
                math.log10((counts[token] + 0.5) / (total + 0.5 * (len(counts) + 1)))
                for token in tokens
            ),
        )
        for doc_id, tokens in tokens_by_id.items()
    )


def license_phrases(texts):
    phrases = {
        "cc-by": ["cc", "by"],
        "gpl": ["general", "public", "license"],
        "reserved": ["all", "rights", "reserved"],
    }
    rows = []
    for doc_id, text in texts.items():
        tokens = words(text, ALPHANUMERIC_PATTERN)
        matches = [
            (pos, label)
            for pos in range(len(tokens))
            for label, phrase in phrases.items()
            if tokens[pos : pos + len(phrase)] == phrase
        ]
        first_pos, last_pos = (
            (matches[0][0], matches[-1][0]) if matches else (None, None)
        )
        rows.append(
            (
                doc_id,
                len(tokens),
                len(matches),
                first_pos,
                last_pos,
                ",".join(sorted({label for _, label in matches})),
            )
        )
    return sorted(rows)


def shingles(text, n=5):
    tokens = words(text, NON_WHITESPACE_PATTERN)
    return frozenset(
        " ".join(tokens[pos : pos + n])
        for pos in range(max(len(tokens) - n + 1, bool(tokens)))
    )


def jaccard_links(texts, n=5, threshold_pct=80):
    shingles_by_id = {
        doc_id: doc_shingles
        for doc_id, text in sorted(texts.items())
        if (doc_shingles := shingles(text, n))
    }
    edges = {}
    for (left, left_shingles), (right, right_shingles) in combinations(
        shingles_by_id.items(), 2
    ):
        intersection = len(left_shingles & right_shingles)
        if 100 * intersection >= threshold_pct * (
            union := len(left_shingles) + len(right_shingles) - intersection
        ):
            edges[left, right] = intersection / union
    return edges


def jaccard_groups(texts, n=5, threshold_pct=80):
    component_ids = {doc_id: doc_id for doc_id in texts}
    edges = jaccard_links(texts, n, threshold_pct)
    while any(component_ids[left] != component_ids[right] for left, right in edges):
        for left, right in edges:
            component_ids[left] = component_ids[right] = min(
                component_ids[left], component_ids[right]
            )
    return sorted(
        (doc_id, len(shingles(text, n)), component_ids[doc_id])
        for doc_id, text in texts.items()
    )


def contamination(texts, benchmark_items, window=10):
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in benchmark_items:
        tokens = words(text, ALPHANUMERIC_PATTERN)
        for pos in range(max(len(tokens) - window + 1, bool(tokens))):
            item_ids_by_ngram[tuple(tokens[pos : pos + window])].add(item_id)
    rows = []
    lengths = set(map(len, item_ids_by_ngram))
    for doc_id, text in texts.items():
        tokens = words(text, ALPHANUMERIC_PATTERN)
        matched_positions = set()
        matched_ids = set()
        for length in lengths:
            for pos in range(len(tokens) - length + 1):
                if item_ids := item_ids_by_ngram.get(tuple(tokens[pos : pos + length])):
                    matched_positions.update(range(pos, pos + length))
                    matched_ids.update(item_ids)
        rows.append(
            (
                doc_id,
                len(tokens),
                len(matched_positions),
                sorted(matched_ids - {None}),
                bool(matched_positions),
            )
        )
    return sorted(rows)


def revisits(pages, min_bytes=0):
    payloads = {
        page_id: (html or "").encode() for page_id, html in sorted(pages.items())
    }
    latest_ids = {payload: page_id for page_id, payload in payloads.items()}
    rows = []
    for page_id, payload in payloads.items():
        original_id = (
            latest_ids[payload]
            if len(payload) >= min_bytes and latest_ids[payload] != page_id
            else None
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        rows.append(
            (
                page_id,
                len(payload),
                digest,
                "response" if original_id is None else "revisit",
                original_id,
            )
        )
    return rows


def base_spans(text):
    def extract_digits(value):
        return [int(char) for char in value if char.isdigit()]

    def is_luhn_valid(number):
        return (
            sum(number[::-2])
            + sum(sum(divmod(2 * digit, 10)) for digit in number[-2::-2])
        ) % 10 == 0

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda value: 12 <= len(extract_digits(value)) <= 19
            and is_luhn_valid(extract_digits(value)),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    }
    spans = [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])
