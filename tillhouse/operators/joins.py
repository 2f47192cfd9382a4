"""Skew-aware joins for data where one key, such as a shared counter account, may hold a large share of the rows."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from tillhouse.operators.skew import salt_bucket, salt_bucket_count
from tillhouse.session import (
    estimated_bytes,
    fits_broadcast,
    fits_broadcast_uncompressed,
    shuffle_partitions,
    required_shuffle_partitions,
)

# Bitmap filter size bounds, in 64-bit words. The filter uses as many bytes as the keys themselves, up to 8 MB.
_MIN_SIEVE_WORDS = 1 << 8
_MAX_SIEVE_WORDS = 1 << 20


def skew_join(
    rows: DataFrame,
    other: DataFrame,
    on: Sequence[str],
    how: str = "left",
    *,
    nulls_match: bool = False,
    skewed_like: DataFrame | None = None,
    scatter_by: Sequence[str] = (),
    may_broadcast: bool = True,
) -> DataFrame:
    """Join ``rows``, whose keys may be skewed, to ``other`` without concentrating a hot key in one task.

    If ``other`` is within the session's broadcast threshold, ``rows`` is not shuffled. Otherwise
    hot keys are salted: their rows are spread over a number of buckets based on their size, and the
    matching rows in ``other`` are replicated to each. Which keys count as hot never changes the result.

    Detecting hot keys scans the key columns. If ``rows`` is expensive to compute, set ``skewed_like``
    to a materialized DataFrame with a similar key distribution, such as its source.
    Rows from one input partition get the same salt unless they differ in ``scatter_by``. Set it in
    chained joins, where partition skew would otherwise grow with each join.
    Disable ``may_broadcast`` if Spark is known to underestimate the size of ``other``.

    ``how`` is ``left``, ``inner``, ``semi`` or ``anti``. Join keys must have the same types on both sides.
    """
    left_types = dict(rows.dtypes)
    right_types = dict(other.dtypes)
    if mismatched_keys := [key for key in on if left_types[key] != right_types[key]]:
        raise TypeError(
            f"the keys {mismatched_keys} have different types on the two sides, so their hashes would differ"
        )

    join = null_safe_join if nulls_match else DataFrame.join
    if not may_broadcast:
        other = other.hint("merge")
    elif fits_broadcast(other):
        return join(rows, broadcast(other), list(on), how)
    if how == "inner" and fits_broadcast(rows):
        # Stop Spark from broadcasting the left side: its size estimate ignores the rows added by an explode.
        rows = rows.hint("merge")

    key_hash = xxhash64(*on)
    num_buckets = salt_bucket_count(rows if skewed_like is None else skewed_like, on)
    salted = rows.withColumn("_salt", salt_bucket(num_buckets, scatter_by))
    replicated = other.withColumn("_salt", explode(sequence(lit(0), num_buckets - 1)))
    # XOR the salt with the key hash and join on it first, so the join's sort can avoid comparing the full keys.
    salted, replicated = (
        side.withColumn("_salt", key_hash.bitwiseXOR(col("_salt")))
        for side in (salted, replicated)
    )
    return join(salted, replicated, ["_salt", *on], how).drop("_salt")


def narrowed_to(table: DataFrame, batch: DataFrame, on: Sequence[str]) -> DataFrame:
    """Prefilter ``table`` to reduce the shuffle when joining it to a small ``batch`` read from files.

    If only the batch is within the broadcast threshold, return the rows whose key occurs in it; otherwise all rows.
    """
    keys = batch.select(*on)
    if fits_broadcast(table) or not fits_broadcast(keys):
        return table
    return table.join(broadcast(keys), list(on), "semi")


def having_keys(rows: DataFrame, keys: DataFrame, may_be_hot: bool = True) -> DataFrame:
    """Return the ``rows`` that match ``keys`` on all its columns (null-safe semi join). Materialize both inputs first.

    If ``keys`` is too large to broadcast, a bitmap filter still keeps most unmatched rows out of the shuffle.
    Hot key detection takes an extra scan of ``rows``; disable ``may_be_hot`` to skip it.
    """
    if fits_broadcast_uncompressed(keys):
        return null_safe_join(rows, broadcast(keys), keys.columns, "semi")
    candidates, _ = _split_by_bitmap_filter(rows, keys)
    if may_be_hot:
        return skew_join(
            candidates,
            keys.distinct(),
            keys.columns,
            "semi",
            nulls_match=True,
            may_broadcast=False,
        )
    return _repartitioned_filter_join(candidates, keys, "semi")


def lacking_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows :func:`having_keys` excludes (anti join). Rows rejected by the bitmap filter are not shuffled."""
    if fits_broadcast_uncompressed(keys):
        return null_safe_join(rows, broadcast(keys), keys.columns, "anti")
    candidates, unmatched = _split_by_bitmap_filter(rows, keys)
    return unmatched.union(_repartitioned_filter_join(candidates, keys, "anti"))


def join_pair_attributes(pairs: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Join ``lookup`` to materialized ``pairs`` on each of ``<key>_a`` and ``<key>_b``, suffixing columns to match."""
    joined = pairs
    pair_cols = [f"{key}_a", f"{key}_b"]
    for suffix in ("_a", "_b"):
        suffixed = lookup.toDF(*[name + suffix for name in lookup.columns])
        joined = skew_join(
            joined, suffixed, [key + suffix], skewed_like=pairs, scatter_by=pair_cols
        )
    return joined


def null_safe_join(
    rows: DataFrame, other: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Perform a left, inner, semi or anti join that treats null keys as equal."""
    key_aliases = {key: f"_other_{key}" for key in on}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()]
    return rows.join(other.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def hash_prefixed_join(rows: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Perform a null-safe join on all columns of ``keys``, with their hash as the first key to speed up the sort."""
    hashed = [
        side.withColumn("_hash", xxhash64(*keys.columns)) for side in (rows, keys)
    ]
    return null_safe_join(*hashed, ["_hash", *keys.columns], how).drop("_hash")


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union all tables by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tables
    )


def union_with_source(source_col: str, /, **tables: DataFrame) -> DataFrame:
    """Union all tables, adding a leading ``source_col`` with the name of each row's source table."""
    return union_all(
        rows.select(lit(name).alias(source_col), "*") for name, rows in tables.items()
    )


def _repartitioned_filter_join(rows: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Perform a null-safe semi or anti join sized for the unfiltered input, as a saturated bitmap filters nothing."""
    num_partitions, keys = required_shuffle_partitions(rows), keys.distinct()
    if num_partitions <= shuffle_partitions(rows.sparkSession):
        return hash_prefixed_join(rows, keys.hint("merge"), how)
    # Struct fields compare null-safely, and a plain equi-join preserves the existing partitioning.
    join_cols = {"_hash": xxhash64(*keys.columns), "_key": struct(*keys.columns)}
    left, right = (
        side.withColumns(join_cols).repartition(num_partitions, *join_cols)
        for side in (rows, keys)
    )
    return left.join(right.hint("merge"), list(join_cols), how).select(rows.columns)


def _split_by_bitmap_filter(
    rows: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches for ``keys`` and definite non-matches, using a bounded broadcast bitmap."""
    num_words = min(max(estimated_bytes(keys) // 8, _MIN_SIEVE_WORDS), _MAX_SIEVE_WORDS)
    key_hash = xxhash64(*keys.columns)
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), shiftrightunsigned(key_hash, 58).cast("int")
    )
    bitmap_cols = {"_word": pmod(key_hash, lit(num_words)), "_bit": bit_mask}
    bitmap = (
        keys.withColumns(bitmap_cols)
        .groupBy("_word")
        .agg(bit_or("_bit").alias("_bits"))
    )
    joined = rows.withColumns(bitmap_cols).join(broadcast(bitmap), "_word", "left")
    might_match = coalesce("_bits", lit(0)).bitwiseAND(col("_bit")) != 0
    return joined.filter(might_match).select(rows.columns), joined.filter(
        ~might_match
    ).select(rows.columns)
