"""Readers for Parquet input: a batch of bronze rows, or a directory with a retail chain's six input tables."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tillhouse.errors import DataCheckError
from tillhouse.functions.csv_text import normalise_for_spark_csv
from tillhouse.rules import CUSTOMERS, ORDERS
from tillhouse.schemas import CUSTOMER_FIELDS, LINES_SCHEMA, ORDER_FIELDS, bronze_schema
from tillhouse.scratch import scratch_folder
from tillhouse.session import run_concurrently
from tillhouse.sources import file_lines


def read_bronze(spark: SparkSession, path: str, fields: Sequence[str]) -> DataFrame:
    """Read bronze rows from Parquet. Raises :class:`DataCheckError` if a column is missing or has the wrong type.

    Spark would otherwise fill missing columns with nulls, and those rows would overwrite valid ones in a merge.
    """
    df = spark.read.parquet(path, recursiveFileLookup=True)
    expected_dtypes = [
        (column.name, column.dataType.simpleString())
        for column in bronze_schema(fields)
    ]
    if missing := [
        " ".join(column) for column in expected_dtypes if column not in df.dtypes
    ]:
        raise DataCheckError(f"{path} lacks the columns {', '.join(missing)}")
    return df.select(*[name for name, _ in expected_dtypes])


@dataclass(frozen=True)
class Dataset:
    """Orders and customers, each in three forms: landed history, an incremental feed and CSV files not yet loaded."""

    spark: SparkSession
    folder: str

    @property
    def landed_orders(self) -> DataFrame:
        """All landed versions of each order, as raw strings with a load timestamp."""
        return self._read("landed_orders", bronze_schema(ORDER_FIELDS))

    @property
    def landed_customers(self) -> DataFrame:
        """All landed versions of each customer record, as raw strings with a load timestamp."""
        return self._read("landed_customers", bronze_schema(CUSTOMER_FIELDS))

    @property
    def order_feed(self) -> DataFrame:
        """Incremental order records that follow the landed history: new orders, corrections and replays."""
        return self._read("order_feed", bronze_schema(ORDER_FIELDS))

    @property
    def customer_feed(self) -> DataFrame:
        """Incremental customer records that follow the landed history."""
        return self._read("customer_feed", bronze_schema(CUSTOMER_FIELDS))

    @property
    def order_file_lines(self) -> DataFrame:
        """The text of order CSV files, one row per line."""
        return self._read("order_file_lines", LINES_SCHEMA)

    @property
    def customer_file_lines(self) -> DataFrame:
        """The text of customer CSV files, one row per line."""
        return self._read("customer_file_lines", LINES_SCHEMA)

    def clean_orders(self) -> DataFrame:
        """Apply the standard cleaning rules to the landed orders and return the silver rows."""
        return ORDERS.clean(self.landed_orders)

    def clean_customers(self) -> DataFrame:
        """Apply the standard cleaning rules to the landed customers and return the silver rows."""
        return CUSTOMERS.clean(self.landed_customers)

    def restore_order_files(self) -> str:
        """Write the order lines as CSV files to a scratch directory and return its path."""
        return file_lines.restore_files(
            self.order_file_lines, scratch_folder(self.spark, "order-files").path
        )

    def restore_customer_files(self) -> str:
        """Write the customer lines as CSV files to a scratch directory and return its path."""
        return file_lines.restore_files(
            self.customer_csv_lines(), scratch_folder(self.spark, "customer-files").path
        )

    def customer_csv_lines(self) -> DataFrame:
        """Return the customer lines as they are written to files, normalised for Spark's CSV reader."""
        return self.customer_file_lines.withColumn(
            "line_text", normalise_for_spark_csv(col("line_text"))
        )

    def restore_files(self) -> list[str]:
        """Write both sets of CSV files concurrently and return the order and customer directory paths."""
        return run_concurrently(
            self.spark, self.restore_order_files, self.restore_customer_files
        )

    def _read(self, table: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{table}.parquet")
