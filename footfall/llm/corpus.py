"""Input preparation and edge-case handling shared by all operators.

* Null text is treated as an empty string. Texts are never truncated.
* Rows with a null id are dropped, since results could not reference them.
* Rows with the same id are deduplicated. If they differ, the row whose text sorts last is kept.
* Only the specified columns are read, so other columns may have any name.
* An empty table produces an empty result with the usual schema.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_get,
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    max_by,
    pmod,
    shiftright,
    struct,
    to_json,
    xxhash64,
)

from footfall.runtime import (
    configured,
    materialize,
    ship_package,
    repartition_if_needed,
    temporary_tables,
)

# A 4 MB bitmap, giving a false positive rate of about 3% for a million ids.
BLOOM_FILTER_WORDS = 1 << 19


def read_corpus_table(
    spark: SparkSession, base_path: str, table_name: str
) -> DataFrame:
    """Read ``documents``, ``labels``, ``benchmark``, ``pages`` or ``embeddings`` from a directory of Parquet tables."""
    return spark.read.parquet(f"{base_path}/{table_name}.parquet")


def named(column: str) -> Column:
    """Reference a top-level column, quoting its name to escape special characters."""
    return col("`" + column.replace("`", "``") + "`")


def deduplicate_by_id(
    df: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Drop null ids and keep the row whose text sorts last for each id, preserving all columns.

    The duplicate check shuffles only the ids, so texts are not shuffled if the ids are already unique.
    """
    df = df.filter(named(id_col).isNotNull())
    if df.groupBy(named(id_col).alias("id")).count().filter("count > 1").isEmpty():
        return df
    row_struct = struct(*map(named, df.columns))
    sort_key = struct(named(text_col), xxhash64(to_json(row_struct)))
    return (
        df.groupBy(named(id_col).alias("id"))
        .agg(max_by(row_struct, sort_key).alias("row"))
        .select("row.*")
    )


def prepare_corpus(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return non-null ``doc_id`` and ``text`` columns, with one row per id."""
    texts = docs.select(
        named(id_col).cast("long").alias("doc_id"),
        coalesce(named(text_col).cast("string"), lit("")).alias("text"),
    )
    return deduplicate_by_id(texts)


def prepare_corpus_for_udfs(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Ship this package to the workers, run ``prepare_corpus`` and repartition if needed to use every core."""
    ship_package(docs.sparkSession.sparkContext)
    return repartition_if_needed(prepare_corpus(docs, id_col, text_col))


@contextmanager
def python_job(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Wrap ``temporary_tables`` for an operator that runs Python UDFs, limiting the Arrow batch size.

    Spark's default batch size is costly because the JVM and the Python worker hold several off-heap copies of a batch.
    """
    ship_package(spark.sparkContext)
    small_batches = configured(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "2m"}
    )
    with small_batches, temporary_tables(spark) as persist_result:
        yield persist_result


def split_by_bloom_filter(
    docs: DataFrame, ids: DataFrame, num_words: int = BLOOM_FILTER_WORDS
) -> tuple[DataFrame, DataFrame]:
    """Split documents, without shuffling them, into possible matches for ``ids`` and definite non-matches.

    Only the possible matches need to be shuffled for a join with ``ids`` on ``doc_id``. The broadcast Bloom filter has
    at most ``num_words`` 64-bit words regardless of the number of ids. ``ids`` is read more than once, so materialize
    it if it is expensive to compute.
    """

    def get_bit_position(doc_id: Column) -> tuple[Column, Column]:
        id_hash = xxhash64(doc_id.try_cast(ids.schema["doc_id"].dataType))
        return pmod(shiftright(id_hash, 6), lit(num_words)), id_hash.bitwiseAND(
            63
        ).cast("int")

    bit_positions = ids.select(*get_bit_position(ids["doc_id"])).toDF("word", "bit")
    bitmap = broadcast(
        bit_positions.groupBy("word").agg(expr("bit_or(shiftleft(1L, bit)) AS bits"))
    )
    word_index, bit_index = get_bit_position(col("doc_id"))
    is_set = (word_index == bitmap["word"]) & (bit_get(bitmap["bits"], bit_index) == 1)
    return docs.join(bitmap, is_set, "left_semi"), docs.join(
        bitmap, is_set, "left_anti"
    )


def exclude_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is not in ``rejected``, preserving their columns and column order."""
    rejected_ids = materialize(rejected.select("doc_id"))
    candidates, non_matches = split_by_bloom_filter(
        deduplicate_by_id(docs), rejected_ids
    )
    return non_matches.union(
        candidates.join(rejected_ids, "doc_id", "left_anti").select(
            *map(named, docs.columns)
        )
    )
