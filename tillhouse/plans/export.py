"""Export for reporting tools: the sales fact as CSV files partitioned by month, with a manifest of control totals."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    date_format,
    isnull,
    length,
    lit,
    make_date,
    xxhash64,
)
from pyspark.sql.types import StructType

from tillhouse.errors import DataCheckError
from tillhouse.functions.aggregates import sum_or_zero
from tillhouse.scratch import materialize

# RFC 4180, preserving leading and trailing whitespace. Nulls are written as empty fields and empty strings as "".
CSV_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Values may contain line breaks, so files are not splittable and must be small enough for one task to read.
ROWS_PER_FILE = 2_000_000


def export_by_month(fact: DataFrame, destination: str) -> DataFrame:
    """Overwrite the export under ``destination`` and return its manifest.

    Rows are written to ``sales/period=<yyyy-MM>/`` or ``sales/period=undated/``, then read back and
    reconciled with the fact before ``manifest/`` is populated. The manifest is empty while an export
    is in progress, so consumers that rely on it never load a partial export.
    """
    spark = fact.sparkSession
    manifest_path = f"{destination}/manifest"
    expected = _control_totals(fact)
    _write_csv(expected.drop("checksum").limit(0), manifest_path)

    period = coalesce(
        date_format(make_date("Year", "Month", lit(1)), "yyyy-MM"), lit("undated")
    )
    # Each task writes its own file to a month's partition, which avoids a shuffle.
    _write_csv(fact.withColumn("period", period), f"{destination}/sales", "period")

    actual = materialize(_control_totals(read_export(spark, destination, fact.schema)))
    compare_cols = ["Year", "Month", "row_count", "checksum"]
    mismatches = (
        expected.unionByName(actual)
        .groupBy(*compare_cols)
        .count()
        .filter("count != 2")
        .take(5)
    )
    if mismatches:
        raise DataCheckError(
            f"the exported files do not read back as the fact, for example in {mismatches}"
        )

    manifest = actual.drop("checksum")
    _write_csv(manifest, manifest_path)
    return manifest


def read_export(spark: SparkSession, destination: str, schema: StructType) -> DataFrame:
    """Read the exported CSV files with the given schema."""
    # Spark reads quoted empty strings as null unless nullValue is set to a sentinel that never occurs in the data.
    options = {
        **CSV_DIALECT,
        "multiLine": "true",
        "recursiveFileLookup": "true",
        "nullValue": uuid.uuid4().hex,
    }
    return spark.read.options(**options).csv(f"{destination}/sales", schema)


def _control_totals(fact: DataFrame) -> DataFrame:
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    row_hash = xxhash64(*fact.columns, *[isnull(name) for name in fact.columns])
    return fact.groupBy("Year", "Month").agg(
        count("*").alias("row_count"),
        count("product_name").alias("named_rows"),
        sum_or_zero(length("product_name")).alias("name_length"),
        sum_or_zero("Total_orders").alias("order_count"),
        sum_or_zero("Total_revenue").alias("revenue"),
        F.sum(row_hash.cast("decimal(38,0)")).alias("checksum"),
    )


def _write_csv(df: DataFrame, path: str, *partition_by: str) -> None:
    writer = df.write.options(
        **CSV_DIALECT, maxRecordsPerFile=ROWS_PER_FILE, partitionOverwriteMode="static"
    )
    writer.partitionBy(*partition_by).csv(path, "overwrite")
