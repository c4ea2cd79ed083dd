"""Pipeline that turns raw documents into packed training sequences using the ``footfall.llm`` operators.

Each stage takes the Spark session, the previous stage's output, and the directory containing the ``labels``
and ``benchmark`` tables. Every stage except the last filters rows and leaves the columns unchanged.

Null and empty texts are never flagged as toxic, near-duplicate or contaminated, but are exact duplicates of each other.
Rows with a null ``doc_id`` are dropped, and the rest are deduplicated on ``doc_id`` (see ``footfall.llm.corpus``).
Texts are evaluated and packed without truncation. Each exact or near-duplicate group keeps its smallest id. Extra
columns may have any name and are ignored, and an empty input produces an empty output with the usual schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from footfall.llm.corpus import read_corpus_table, exclude_documents
from footfall.llm.decontamination import find_overlaps
from footfall.llm.exact_dedup import find_exact_duplicates
from footfall.llm.jaccard_join import find_near_duplicate_groups
from footfall.llm.packing import pack_pieces
from footfall.llm.queries import token_pieces, train_and_score_toxicity
from footfall.runtime import materialize, temporary_tables


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the labelled documents and drop all documents it predicts to be toxic."""
    predictions = train_and_score_toxicity(
        docs, read_corpus_table(spark, sf_dir, "labels")
    )
    return exclude_documents(docs, predictions.filter("predicted = 1"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents on whitespace-normalised text, keeping the smallest ``doc_id``."""
    return exclude_documents(docs, find_exact_duplicates(docs).filter("NOT kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest ``doc_id`` in each near-duplicate group (Jaccard threshold of 0.8 on five-word shingles)."""
    return exclude_documents(
        docs, find_near_duplicate_groups(docs).filter("doc_id != component_id")
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item, or a shorter item in full."""
    return exclude_documents(
        docs, find_overlaps(docs, read_corpus_table(spark, sf_dir, "benchmark")).hits
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into 4096-token sequences and return one row per piece with its token ``ids``.

    ``footfall.llm.packing.assemble_sequences`` concatenates these rows into padded arrays.
    """
    return pack_pieces(token_pieces(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("jaccard_join", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materialising each result as Parquet for the next stage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    with temporary_tables(spark) as persist_result:
        for _, stage in STAGES[:-1]:
            docs = materialize(stage(spark, docs, sf_dir))
        return persist_result(STAGES[-1][1](spark, docs, sf_dir))
