"""Conversion between text files and DataFrames of numbered lines (``file_id``, ``line_no``, ``line_text``).

This allows line-level validation without loading an entire file into a single task.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_if,
    floor,
    greatest,
    lit,
    lpad,
    monotonically_increasing_id,
    row_number,
    xxhash64,
)

from tillhouse.functions.aggregates import alias_columns
from tillhouse.functions.csv_text import is_blank
from tillhouse.functions.text import is_missing, remove_suffix
from tillhouse.operators.dedup import deduplicate
from tillhouse.scratch import materialize
from tillhouse.session import shuffle_partitions
from tillhouse.sources.csv_files import file_id_from_url

# Large files are split into parts, each big enough to justify a task and at most about one Spark input partition.
MIN_PART_LINES = 20_000
MAX_PART_LINES = 1_000_000

_HASH_SEEDS = (1, 2)


def read_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read the files under ``path`` as lines numbered from 1, skipping headers repeated in later part files."""
    return _read_numbered_lines(spark, path, {"line_text": col("line_text")})


def header_lines(
    lines: DataFrame, is_skipped: Callable[[str], Column] = is_blank
) -> DataFrame:
    """Return each file's first non-skipped (by default, non-blank) line as ``file_id``, ``header_no``, ``header``."""
    headers = deduplicate(
        lines.filter(~is_skipped("line_text")), ["file_id"], [col("line_no")]
    )
    return headers.select(
        "file_id", col("line_no").alias("header_no"), col("line_text").alias("header")
    )


def fingerprint_files(lines: DataFrame) -> DataFrame:
    """Compute each file's ``data_lines`` count and an order-sensitive 128-bit ``fingerprint`` of its lines.

    Each line is hashed with its position in the file, so the hashes can be combined in any order.
    Because ``line_no`` may have gaps, lines are renumbered first, which shuffles the hashes.
    """
    return _aggregate_fingerprints(
        _renumber_lines(lines.withColumns(_line_digests()).drop("line_text"))
    )


def fingerprint_folder(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Like :func:`fingerprint_files`, but for the files under ``path``. Materializes line hashes, not line text."""
    return _aggregate_fingerprints(_read_numbered_lines(spark, path, _line_digests()))


def restore_files(lines: DataFrame, path: str) -> str:
    """Append ``lines`` to ``path`` as text files partitioned by ``file_id=<n>/piece=<k>/``, and return ``path``.

    A file that exceeds the per-task line count is split into part files, each starting with the header.
    """
    total_lines, max_line_no = lines.agg(count("*"), F.max("line_no")).first()
    lines_per_part = min(
        max(total_lines // shuffle_partitions(lines.sparkSession), MIN_PART_LINES),
        MAX_PART_LINES,
    )
    lines = lines.withColumn("piece", _part_index("line_no", lines_per_part))
    if total_lines and max_line_no >= lines_per_part:
        repeated_headers = (
            lines.select("file_id", "piece")
            .distinct()
            .join(header_lines(lines), "file_id")
            .filter(col("piece") > _part_index("header_no", lines_per_part))
            .withColumnsRenamed({"header_no": "line_no", "header": "line_text"})
        )
        lines = lines.unionByName(repeated_headers)
    (
        lines.withColumn("piece", lpad("piece", 13, "0"))
        .repartition("file_id", "piece")
        .sortWithinPartitions("file_id", "piece", "line_no")
        .drop("line_no")
        .write.partitionBy("file_id", "piece")
        .mode("append")
        .text(path)
    )
    return path


def _read_numbered_lines(
    spark: SparkSession, path: str | list[str], output_cols: dict[str, Column]
) -> DataFrame:
    """Return ``file_id``, ``line_no`` and ``output_cols`` (derived from ``line_text``) for each line under ``path``.

    Lines are numbered within each file block, then offset by the line count of the preceding blocks.
    The numbering is materialized because another scan might split the files into different blocks.
    """
    block_keys = ["file_path", "file_block_start"]
    line_cols = {
        "read_order": monotonically_increasing_id(),
        "has_text": ~is_blank("line_text"),
        **output_cols,
    }
    lines = materialize(
        spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
        .select(
            *[f"_metadata.{name}" for name in block_keys],
            remove_suffix(col("value"), "\r").alias("line_text"),
        )
        .select(*block_keys, *alias_columns(line_cols))
    )
    preceding_window = (
        Window.partitionBy("file_id")
        .orderBy(*block_keys)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    repeats_header = (col("file_block_start") == 0) & bool_or("has_text").over(
        preceding_window
    ).eqNullSafe(True)
    blocks = (
        lines.groupBy(*block_keys)
        .agg(
            F.min("read_order").alias("first"),
            count("*").alias("lines"),
            bool_or("has_text").alias("has_text"),
        )
        .withColumn("file_id", file_id_from_url(col("file_path")))
        .withColumn("skipped", repeats_header.cast("int"))
        .withColumn(
            "preceding",
            coalesce(
                F.sum(col("lines") - col("skipped")).over(preceding_window), lit(0)
            ),
        )
    )
    block_line_no = col("read_order") - col("first") + 1 - col("skipped")
    line_no = (col("preceding") + block_line_no).alias("line_no")
    return (
        lines.join(blocks, block_keys)
        .filter(block_line_no > 0)
        .select("file_id", line_no, *output_cols)
    )


def _line_digests() -> dict[str, Column]:
    hashes = {f"hash_{seed}": xxhash64(lit(seed), "line_text") for seed in _HASH_SEEDS}
    return {**hashes, "is_filled": ~is_missing("line_text")}


def _aggregate_fingerprints(digests: DataFrame) -> DataFrame:
    hex_hashes = [
        lpad(F.hex(bit_xor(xxhash64(f"hash_{seed}", "line_no"))), 16, "0")
        for seed in _HASH_SEEDS
    ]
    data_lines = greatest(count_if("is_filled") - 1, lit(0))
    return digests.groupBy("file_id").agg(
        data_lines.alias("data_lines"), concat(*hex_hashes).alias("fingerprint")
    )


def _part_index(line_no_col: str, lines_per_part: int) -> Column:
    return greatest(floor(col(line_no_col) / lines_per_part), lit(0))


def _renumber_lines(lines: DataFrame) -> DataFrame:
    part_keys = ["file_id", "piece"]
    lines = lines.withColumn("piece", _part_index("line_no", MIN_PART_LINES))
    offset = F.sum("count").over(Window.partitionBy("file_id").orderBy("piece")) - col(
        "count"
    )
    part_offsets = (
        lines.groupBy(*part_keys).count().select(*part_keys, offset.alias("preceding"))
    )
    part_line_no = row_number().over(Window.partitionBy(*part_keys).orderBy("line_no"))
    return lines.join(part_offsets, part_keys).withColumn(
        "line_no", col("preceding") + part_line_no
    )
