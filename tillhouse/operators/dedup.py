"""Deterministic deduplication and top-N selection per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, row_number, when, xxhash64

from tillhouse.operators.skew import find_hot_keys, salt_bucket, salt_bucket_count
from tillhouse.session import (
    shuffle_partitions,
    required_shuffle_partitions,
    repartition_if_needed,
)


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows per key by ``order_by``, numbered from 1 in ``rank_col``. Null is a valid key.

    For limits up to 1,000, Spark applies the limit in each map task before the shuffle, so a hot key
    sends at most ``n`` rows per task. The key hash is sorted first because IDs tend to share their
    first eight bytes, which is all that Spark's fast prefix comparison uses.
    """
    window = Window.partitionBy(xxhash64(*keys), *keys).orderBy(*order_by)
    return df.withColumn(rank_col, row_number().over(window)).filter(col(rank_col) <= n)


def deduplicate(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Return the first row per key, ordered by ``order_by``."""
    return top_n_per_key(df, keys, order_by, 1, "_place").drop("_place")


def repartition_and_deduplicate(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Run :func:`deduplicate` with a partition count suited to the size of ``df``.

    Spark applies no map-side limit before an explicit repartition, so hot keys are deduplicated first.
    A large ``df`` is therefore scanned more than once and should be materialized.
    """
    num_partitions = required_shuffle_partitions(df)
    if num_partitions > shuffle_partitions(df.sparkSession) and (
        hot_keys := find_hot_keys(df, keys, num_partitions)
    ):
        is_hot = xxhash64(*keys).isin(
            [key_hash for key_hashes in hot_keys.values() for key_hash in key_hashes]
        )
        df = df.filter(~is_hot).union(deduplicate(df.filter(is_hot), keys, order_by))
    return deduplicate(repartition_if_needed(df, keys, num_partitions), keys, order_by)


def flag_first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], flag_col: str
) -> DataFrame:
    """Add ``flag_col``, true for exactly one row per key: the one :func:`deduplicate` keeps.

    All rows must be retained, so a single window would send a hot key to one task. Hot keys are salted
    instead, and only the first row of each salt bucket is ranked again to find the overall first.
    ``df`` is scanned more than once, so materialize it first.
    """

    def is_first_row(*extra_keys: str) -> Column:
        return (
            row_number().over(
                Window.partitionBy(xxhash64(*keys), *keys, *extra_keys).orderBy(
                    *order_by
                )
            )
            == 1
        )

    num_buckets = salt_bucket_count(df, keys)
    is_hot = num_buckets > 1
    bucket = col("_heat")
    merge_bucket = -1
    hot_df = (
        df.filter(is_hot)
        .withColumn("_heat", salt_bucket(num_buckets, df.columns))
        .withColumn(
            "_heat", when(is_first_row("_heat"), merge_bucket).otherwise(bucket)
        )
        .withColumn(flag_col, (bucket == merge_bucket) & is_first_row("_heat"))
        .drop("_heat")
    )
    return df.filter(~is_hot).withColumn(flag_col, is_first_row()).union(hot_df)
