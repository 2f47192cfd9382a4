"""Batch and streaming CSV readers.

Each input file is identified by ``file_id``, a hash of its URL. A file too large for a single writer may instead
arrive as a ``file_id=<n>`` directory of part files, each with its own header, as produced by distributed exports.
"""

import re
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, substring_index, when, xxhash64
from pyspark.sql.streaming import DataStreamReader

from tillhouse.functions.text import empty_to_null, remove_suffix
from tillhouse.schemas import text_schema

CSV_OPTIONS = {"header": "true", "mode": "PERMISSIVE", "recursiveFileLookup": "true"}

_FILE_ID_PARTITION_PREFIX = "/file_id="


def read_csv(
    spark: SparkSession, path: str | list[str], fields: Sequence[str]
) -> DataFrame:
    """Read the CSV files under ``path`` with all columns as strings.

    Values map to ``fields`` by position, regardless of the header. Short rows are padded with nulls,
    long rows are truncated, and empty values become null. Both LF and CRLF line endings are supported;
    a carriage return is preserved unless it is the last character of a field.
    """
    return _read_lines_as_rows(spark.read, path, fields)


def stream_csv(spark: SparkSession, path: str, fields: Sequence[str]) -> DataFrame:
    """Like :func:`read_csv`, but stream files as they arrive under ``path``."""
    return _read_lines_as_rows(spark.readStream, path, fields)


def read_csv_inferred(
    spark: SparkSession, path: str, separator: str = ","
) -> DataFrame:
    """Read CSV files, taking column names from the header and inferring types from all values.

    Returns a DataFrame with no rows or columns if the directory contains no files.
    """
    try:
        return spark.read.options(**CSV_OPTIONS).csv(
            path, sep=separator, inferSchema=True
        )
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return spark.range(0).select()


def file_id_from_url(url: Column) -> Column:
    """Extract the file ID from the ``file_id=<n>`` directory in ``url``, falling back to a hash of the URL."""
    parsed_id = substring_index(
        substring_index(url, _FILE_ID_PARTITION_PREFIX, -1), "/", 1
    ).try_cast("bigint")
    return coalesce(
        when(url.contains(_FILE_ID_PARTITION_PREFIX), parsed_id), xxhash64(url)
    )


def with_file_id(df: DataFrame) -> DataFrame:
    """Prepend a ``file_id`` column identifying each row's source file. ``df`` must come directly from a file scan."""
    return df.select(file_id_from_url(col("_metadata.file_path")).alias("file_id"), "*")


def list_part_files(spark: SparkSession, path: str) -> DataFrame:
    """List the ``file_id`` and ``path`` of every part file under ``path`` without reading file contents."""
    return with_file_id(
        spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    ).select("file_id", "path")


def with_path(files: DataFrame, part_files: DataFrame) -> DataFrame:
    """Add the ``path`` of each file's first part, using the output of :func:`list_part_files`."""
    return files.join(
        part_files.groupBy("file_id").agg(F.min("path").alias("path")), "file_id"
    )


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in ``path``, since Spark treats every input path as a glob pattern."""
    return re.sub(r"[\\\[\]{}*?]", r"\\\g<0>", path)


def _read_lines_as_rows(
    reader: DataFrameReader | DataStreamReader,
    path: str | list[str],
    fields: Sequence[str],
) -> DataFrame:
    """Split lines on LF only, as Spark otherwise splits on any CR, then strip the trailing CR left by CRLF."""
    df = reader.options(**CSV_OPTIONS, lineSep="\n").csv(path, text_schema(fields))
    return df.withColumns(
        {name: empty_to_null(remove_suffix(col(name), "\r")) for name in fields}
    )
