"""An exact edit-distance self-join with bounded work per string, regardless of block size.

Strings are compared only within buckets, starting with one bucket per block. Oversized buckets are split with the
pigeonhole filter of Li, Deng, Wang and Feng ("Pass-Join", VLDB 2011): if a string is split into k + 1 segments, any
string within k edits contains one of them unchanged, at nearly the same position. Each segment defines a sub-bucket.

Many strings may share a segment, such as a common first name. Removing that segment leaves matching strings
within k edits of each other, so buckets that are still oversized are split again on the remaining characters.
"""

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    call_function,
    col,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    least,
    levenshtein,
    lit,
    overlay,
    split,
    transform,
    when,
    xxhash64,
)

from tillhouse.operators.joins import skew_join, union_all
from tillhouse.scratch import materialize
from tillhouse.session import shuffle_partitions

# A bucket that would need more comparisons than this is split further.
MAX_BUCKET_COMPARISONS = 4096

# Strings that still share a bucket after this many splits have over 90% of their characters in common.
MAX_SPLIT_DEPTH = 6


def find_similar_texts(
    df: DataFrame,
    block_cols: Sequence[str],
    text_col: str,
    max_edits: int,
    max_comparisons: int = MAX_BUCKET_COMPARISONS,
) -> DataFrame:
    """Find all unique pairs of distinct strings in the same block that are at most ``max_edits`` apart.

    Returns ``block_cols``, ``text_a < text_b`` and their Levenshtein ``distance``. Rows with a
    null in ``block_cols`` or ``text_col`` are ignored.
    """
    texts = df.select(*block_cols, col(text_col).alias("text")).dropna().distinct()
    entries = texts.withColumns(
        {
            "letters": _char_bitmask(col("text")),
            "bucket": xxhash64(*block_cols),
            "rest": col("text"),
        }
    ).withColumn("is_longer", explode(lit([True, False])))

    # Equal-length pairs appear in both orders, so keep one. An edit adds at most one character and removes at most one.
    longer = col("longer")
    shorter = col("shorter")
    passes_prefilter = (
        (bit_count(expr("longer_letters & ~shorter_letters")) <= max_edits)
        & (bit_count(expr("shorter_letters & ~longer_letters")) <= max_edits)
        & ((longer < shorter) | (F.length(longer) > F.length(shorter)))
    )
    return (
        union_all(
            _generate_candidate_pairs(entries, block_cols, max_edits, max_comparisons)
        )
        .select(
            *block_cols,
            least(longer, shorter).alias("text_a"),
            greatest(longer, shorter).alias("text_b"),
            when(passes_prefilter, levenshtein(longer, shorter, max_edits)).alias(
                "distance"
            ),
        )
        .filter("distance > 0")
        .distinct()
    )


def _char_bitmask(text: Column) -> Column:
    """Return a 64-bit mask of the characters in ``text``, indexed by character code modulo 64."""
    zero = lit(0).cast("bigint")
    one = lit(1).cast("bigint")
    bits = transform(
        split(text, ""),
        lambda char: call_function("shiftleft", one, F.ascii(char) % 64),
    )
    return when(
        text != "", aggregate(bits, zero, lambda acc, bit: acc.bitwiseOR(bit))
    ).otherwise(zero)


def _generate_candidate_pairs(
    entries: DataFrame, block_cols: Sequence[str], max_edits: int, max_comparisons: int
) -> Iterator[DataFrame]:
    """Yield the pairs of entries that share a bucket, as one DataFrame per split depth."""
    for _ in range(MAX_SPLIT_DEPTH):
        entries = materialize(entries)
        buckets = materialize(_buckets_with_pairs(entries, max_comparisons))
        small, oversized = (
            buckets.filter(col("is_crowded") == flag).select("bucket")
            for flag in (False, True)
        )
        longer, shorter = _split_join_sides(
            skew_join(entries, small, ["bucket"], "semi"), block_cols
        )
        yield longer.join(shorter, ["bucket", *block_cols])
        if oversized.isEmpty():
            return
        entries = _split_buckets(
            skew_join(entries, oversized, ["bucket"], "semi").distinct(), max_edits
        )

    longer, shorter = _split_join_sides(materialize(entries.distinct()), block_cols)
    repartitioned = longer.repartition(
        shuffle_partitions(entries.sparkSession), "longer"
    )
    yield skew_join(
        repartitioned, shorter, ["bucket", *block_cols], "inner", skewed_like=longer
    )


def _split_buckets(entries: DataFrame, max_edits: int) -> DataFrame:
    """Assign each entry to one sub-bucket per candidate segment, and remove that segment from ``rest``.

    The longer side of a pair emits its own segments. The shorter side emits the substrings at every
    position to which the segments of a string ``length_diff`` characters longer could have shifted: some
    shared segment i has at most i edits before it, and the remaining edits after it.
    """
    segments = range(max_edits + 1)
    unshifted = [[segment, 0, 0] for segment in segments]
    shifted = [
        [segment, length_diff, shift]
        for segment in segments
        for length_diff in range(max_edits + 1)
        for shift in range(-segment, segment + 1)
        if abs(shift + length_diff) <= max_edits - segment
    ]
    segment, length_diff, shift = (col("offer")[index] for index in range(3))
    remainder = col("rest")
    length = F.length(remainder) + length_diff
    start, end = (
        floor(index * length / len(segments)).cast("int")
        for index in (segment, segment + 1)
    )
    position, size = start + shift + 1, end - start
    return (
        entries.withColumn(
            "offer",
            explode(when(col("is_longer"), lit(unshifted)).otherwise(lit(shifted))),
        )
        .filter((position >= 1) & (end + shift <= F.length(remainder)))
        .withColumns(
            {
                "bucket": xxhash64(
                    "bucket", length, segment, remainder.substr(position, size)
                ),
                "rest": overlay(remainder, lit(""), position, size),
            }
        )
        .drop("offer")
    )


def _buckets_with_pairs(entries: DataFrame, max_comparisons: int) -> DataFrame:
    comparisons = count_if("is_longer").cast("double") * count_if(~col("is_longer"))
    texts_differ = F.min(xxhash64("text")) != F.max(xxhash64("text"))
    return (
        entries.groupBy("bucket")
        .agg(
            ((comparisons > 0) & texts_differ).alias("has_pairs"),
            (comparisons > max_comparisons).alias("is_crowded"),
        )
        .filter("has_pairs")
    )


def _split_join_sides(
    entries: DataFrame, block_cols: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    def select_side(side: str, is_longer: bool) -> DataFrame:
        df = entries.filter(col("is_longer") == is_longer)
        return df.select(
            "bucket",
            *block_cols,
            col("text").alias(side),
            col("letters").alias(f"{side}_letters"),
        )

    return select_side("longer", True), select_side("shorter", False)
