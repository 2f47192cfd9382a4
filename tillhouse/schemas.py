"""Schemas for the order and customer sources. All fields are ingested as strings and cast in the silver layer."""

from collections.abc import Sequence

from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Columns of the order export, in file order. The first is the business key.
ORDER_FIELDS = (
    "order_id",
    "order_date",
    "customer_id",
    "product_id",
    "product_name",
    "category",
    "quantity",
    "unit_price",
    "discount",
    "total_amount",
    "payment_method",
    "store_location",
    "order_status",
)

# Columns of the customer export, in file order. The first is the business key.
CUSTOMER_FIELDS = (
    "customer_id",
    "customer_name",
    "email",
    "phone",
    "gender",
    "date_of_birth",
    "city",
    "state",
    "registration_date",
    "loyalty_points",
    "status",
)

LOAD_TIME = "ingest_timestamp"

LINES_SCHEMA = (
    StructType()
    .add("file_id", LongType())
    .add("line_no", LongType())
    .add("line_text", StringType())
)


def text_schema(fields: Sequence[str]) -> StructType:
    """Return a source file schema in which every column is a nullable string."""
    return StructType([StructField(name, StringType()) for name in fields])


def bronze_schema(fields: Sequence[str]) -> StructType:
    """Return the bronze schema: the source's string columns plus the load timestamp."""
    return text_schema(fields).add(LOAD_TIME, TimestampType())


def bronze_schema_with_file_id(fields: Sequence[str]) -> StructType:
    """Return the bronze schema with the source file id as the first column."""
    return StructType([LINES_SCHEMA["file_id"], *bronze_schema(fields)])
