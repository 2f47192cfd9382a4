"""Column expressions for documents, and helpers for joining per-document results back to the original rows."""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    crc32,
    floor,
    length,
    lit,
    log2,
    regexp_extract_all,
    size,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegerType, LongType

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"

ROW_KEY = ["id_key", "content_key"]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from a dataset directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def select_id_and_text(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select ``doc_id``, a non-null ``text`` and any ``extra_columns``."""
    return docs.select(
        col("doc_id").cast("long"), text_or_empty().alias("text"), *extra_columns
    )


def words(text: Column) -> Column:
    """Split ``text`` into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def word_count(text: Column) -> Column:
    return size(words(text)).cast("long")


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, equals ``fold``. False for a null id."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda, Spark would recompute it for each element."""
    return transform(array(value), body)[0]


def most_frequent(counts: DataFrame, count_column: str, limit: int) -> DataFrame:
    """Return at most ``limit`` rows of a materialized table: those whose positive ``count_column`` meets a threshold.

    The threshold comes from a histogram of at most 256 buckets, which avoids merging all top rows in a single task.
    """
    bucket = floor(4 * log2(count_column))
    min_bucket, cumulative_rows = math.inf, 0
    for bucket_id, bucket_size in sorted(
        counts.groupBy(bucket).count().collect(), reverse=True
    ):
        if (cumulative_rows := cumulative_rows + bucket_size) <= limit:
            min_bucket = bucket_id
    return counts.filter(bucket >= min_bucket)


def row_key(*content_columns: str) -> list[Column]:
    """Build the two non-null :data:`ROW_KEY` columns by hashing the id, text and ``content_columns``.

    Narrow intermediate tables carry this join key instead of the text. Unlike ``doc_id`` alone, it distinguishes
    documents with duplicate or null ids. Identical texts with different ids get different keys.
    """
    return [
        xxhash64("doc_id").alias("id_key"),
        xxhash64(text_or_empty(), *content_columns).alias("content_key"),
    ]


def join_by_row_key(
    docs: DataFrame, results: DataFrame, how: str, *content_columns: str
) -> DataFrame:
    """Join documents to ``results`` on :func:`row_key`, nesting each in a ``row`` struct to avoid name collisions."""
    return docs.select(*row_key(*content_columns), struct("*").alias("row")).join(
        results, ROW_KEY, how
    )


def replace_text(joined_docs: DataFrame, text: Column) -> DataFrame:
    """Unnest the documents from :func:`join_by_row_key` into their original columns, replacing ``text``.

    An int or long ``n_chars`` column, if present, is set to the new length wherever the text has changed.
    """
    row = col("row").withField("text", col("text"))
    is_unchanged = col("text").eqNullSafe(col("row.text"))
    length_types = [
        field.dataType
        for field in joined_docs.schema["row"].dataType
        if field.name == "n_chars"
    ]
    if length_types in ([IntegerType()], [LongType()]):
        row = row.withField(
            "n_chars", when(is_unchanged, col("row.n_chars")).otherwise(length("text"))
        )
    return (
        joined_docs.select("row", text.alias("text"))
        .select(row.alias("row"))
        .select("row.*")
    )
