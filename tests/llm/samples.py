"""Synthetic test texts, and helpers for loading them into Spark and collecting results."""

from __future__ import annotations

import random

import pyarrow as pa
import pyarrow.parquet as pq

_SYLLABLES = [
    "ba",
    "ce",
    "dro",
    "fu",
    "gai",
    "hen",
    "jo",
    "ké",
    "lam",
    "mü",
    "nak",
    "pe",
    "qua",
    "ri",
    "sev",
    "tun",
    "vo",
    "zy",
]


def prose(rng: random.Random, num_words: int) -> str:
    """Generate sentences of random synthetic words."""
    tokens = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )
    return " ".join(word + "." * (rng.random() < 0.1) for word in tokens)


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Randomly replace, insert or delete words in the text."""
    words = text.split()
    for _ in range(num_edits):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randint(0, 1)] = prose(rng, rng.randint(0, 1)).split()
    return " ".join(words)


def make_edge_case_texts() -> dict[int, str | None]:
    """Return null, blank, tiny, huge, repetitive and non-ASCII texts, including duplicates and extreme IDs."""
    rng = random.Random(7)
    long_text = prose(rng, 40_000)
    typical_text = prose(rng, 120)
    texts = [
        None,
        "",
        None,
        " ",
        " \t\r\n\x0b\x0c ",
        "...",
        "a",
        "A",
        "one two three",
        "One  two\nthree",
        " one two three",
        typical_text,
        typical_text,
        typical_text.upper(),
        apply_random_edits(rng, typical_text, 1),
        long_text,
        apply_random_edits(rng, long_text, 30),
        "x" * 9_000,
        "ha " * 20_000,
        "ÉCOLE école İstanbul ẞ K 漢字かな 😀👍🏽 é ́ ▁marked▁▁ no\xa0break line\u2028\x85next \x00nul \x1f",
        "<|endoftext|> inside<|startoftext|>too </s> <s> <unk> <0x41> it's 'll",
        "CC BY cc-by CC_BY cc by-nc. All rights\nreserved; GNU General Public License, general public",
        "a.b@c.de@f.gh 1.2.3.4.5.6.7.8 256.1.1.1 001.02.3.004",
        "4111 1111 1111 1111 +4111111111119 +1 (555) 010-2233 é x@y.z",
    ]
    return dict(zip([-(2**63), 2**63 - 1, -5, *range(10, 10 + len(texts))], texts))


def make_texts_df(spark, texts, id_col="doc_id", text_col="text"):
    """Create a multi-partition DataFrame from an ID-to-text dict or ``(id, text)`` pairs."""
    pairs = list(texts.items() if isinstance(texts, dict) else texts)
    columns = {
        id_col: pa.array([row_id for row_id, _ in pairs], pa.int64()),
        text_col: pa.array([text for _, text in pairs], pa.string()),
    }
    return spark.createDataFrame(pa.table(columns)).repartition(3)


def rows(df, *columns) -> list[tuple]:
    return sorted(map(tuple, df.select(*columns or "*").collect()))


def read_texts(
    folder: str,
    table: str = "documents",
    id_col: str = "doc_id",
    text_col: str = "text",
) -> dict:
    """Read a table into an ID-to-text dict, dropping null IDs and keeping the maximum text for each ID."""
    records = pq.read_table(f"{folder}/{table}.parquet").to_pylist()
    return {
        row[id_col]: row[text_col]
        for row in sorted(records, key=lambda row: row[text_col] or "")
        if row[id_col] is not None
    }


def write_corpus(folder, docs, benchmark_items=(), toxicity_labels=()) -> str:
    """Write the four input tables. Documents and pages get extra columns that collide with operator column names."""
    ids = pa.array([doc_id for doc_id, _ in docs], pa.int64())
    texts = pa.array([text for _, text in docs], pa.string())
    colliding_names = (
        "lang",
        "source",
        "id",
        "key",
        "count",
        "row",
        "score",
        "kept",
        "length",
        "start",
        "toxic",
        "item_id",
        "payload",
        "a.b",
    )
    extra_cols = {
        name: pa.array([None, "x"] * len(docs), pa.string())[: len(docs)]
        for name in colliding_names
    }
    tables = {
        "documents": {**extra_cols, "doc_id": ids, "text": texts},
        "pages": {
            "page_id": ids,
            "url": extra_cols["lang"],
            "html": texts,
            **extra_cols,
        },
        "benchmark": {
            "item_id": pa.array(
                [item_id for item_id, _ in benchmark_items], pa.int64()
            ),
            "text": pa.array([text for _, text in benchmark_items], pa.string()),
        },
        "labels": {
            "doc_id": pa.array([doc_id for doc_id, _ in toxicity_labels], pa.int64()),
            "toxic": pa.array([label for _, label in toxicity_labels], pa.int32()),
        },
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), f"{folder}/{name}.parquet")
    return str(folder)
