"""Profiling of raw columns: type inference, value statistics, and drift between a feed and its history."""

from collections.abc import Sequence
from itertools import starmap

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    get,
    greatest,
    length,
    lit,
    log,
    struct,
    trim,
    when,
)
from pyspark.sql.types import NullType, StructField

from tillhouse.functions.aggregates import most_frequent_value, sum_or_zero
from tillhouse.functions.numbers import is_number, to_integer
from tillhouse.functions.text import trim_upper
from tillhouse.operators.joins import union_all
from tillhouse.operators.summaries import summary_rows

# Ordered from narrowest to widest.
INFERRED_TYPES = ("int", "bigint", "double", "string")

DRIFT_COLUMNS = (
    "category",
    "discount",
    "payment_method",
    "store_location",
    "order_status",
)


def schema_report(df: DataFrame) -> DataFrame:
    """Return the schema as a DataFrame: each column's position, name and type, with the table's row count."""

    def describe_column(position: int, field: StructField) -> Column:
        return struct(
            lit(position).alias("position"),
            lit(field.name).alias("column_name"),
            lit(field.dataType.simpleString()).alias("data_type"),
            F.count("*").alias("row_count"),
        )

    # Files without a header have no columns; the placeholder at position 0 ensures the report still has a schema.
    fields = [StructField("", NullType()), *df.schema]
    return summary_rows(df, starmap(describe_column, enumerate(fields))).filter(
        "position > 0"
    )


def narrowest_type(value: Column) -> Column:
    """Return the narrowest of :data:`INFERRED_TYPES` that fits every string in a group; ``string`` if all are null."""
    type_rank = {name: index for index, name in enumerate(INFERRED_TYPES)}
    integer_value = to_integer(value, "bigint")
    required_rank = (
        when(~is_number(value), type_rank["string"])
        .when(integer_value.between(-(2**31), 2**31 - 1), type_rank["int"])
        .when(integer_value.isNotNull(), type_rank["bigint"])
        .when(value.isNotNull(), type_rank["double"])
    )
    return coalesce(get(lit(list(INFERRED_TYPES)), F.max(required_rank)), lit("string"))


def inferred_types(df: DataFrame) -> DataFrame:
    """Infer the :func:`narrowest_type` of each string column in a single pass, without sampling."""

    def describe_column(position: int, name: str) -> Column:
        return struct(
            lit(position).alias("position"),
            lit(name).alias("column_name"),
            narrowest_type(col(name)).alias("inferred_type"),
            F.count("*").alias("row_count"),
            F.count(name).alias("filled_count"),
        )

    return summary_rows(df, starmap(describe_column, enumerate(df.columns, 1)))


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Profile each string column: null, blank, padded and exact distinct counts, max length and most frequent value."""
    value, count = col("value"), col("count")
    is_blank = trim(value) == ""
    frequencies = (
        df.unpivot([], list(columns), "column_name", "value")
        .groupBy("column_name", "value")
        .count()
    )
    # Add a zero-count row per column so that every column is reported even when the table is empty.
    placeholders = df.sparkSession.range(1).select(
        explode(lit(list(columns))).alias("column_name"), lit(0).alias("count")
    )
    return (
        union_all([frequencies, placeholders])
        .groupBy("column_name")
        .agg(
            F.sum(count).alias("row_count"),
            sum_or_zero(when(value.isNull(), count)).alias("null_count"),
            sum_or_zero(when(is_blank, count)).alias("blank_count"),
            sum_or_zero(when(~is_blank & (trim(value) != value), count)).alias(
                "padded_count"
            ),
            F.count(value).alias("distinct_count"),
            F.max(length(value)).alias("max_length"),
            most_frequent_value(value, count).alias("top_value"),
            F.max(when(value.isNotNull(), count).otherwise(0)).alias("top_count"),
        )
    )


def drift(
    history: DataFrame, feed: DataFrame, columns: Sequence[str] = DRIFT_COLUMNS
) -> DataFrame:
    """Compute each column's population stability index (PSI) between feed and history, with add-one smoothing.

    PSI is the sum of (f/F - h/H) * ln((f/F) / (h/H)) over smoothed counts f and h with totals F
    and H. Both distributions sum to 1, so the totals cancel out of the logarithm, and a single
    aggregation computes PSI without first joining the totals to every value.
    """

    def unpivot_values(df: DataFrame, in_feed: bool) -> DataFrame:
        normalized = df.select(
            lit(in_feed).alias("in_feed"),
            *[trim_upper(name).alias(name) for name in columns]
        )
        return normalized.unpivot("in_feed", list(columns), "column_name", "value")

    in_feed = col("in_feed")
    feed_count = col("feed_rows")
    history_count = col("history_rows")
    counts = (
        unpivot_values(history, False)
        .union(unpivot_values(feed, True))
        .groupBy("column_name", "value")
        .agg(
            count_if(in_feed).alias("feed_rows"),
            count_if(~in_feed).alias("history_rows"),
        )
    )
    placeholders = history.sparkSession.range(1).select(
        explode(lit(list(columns))).alias("column_name")
    )
    log_ratio = log((feed_count + 1) / (history_count + 1))
    psi = F.sum((feed_count + 1) * log_ratio) / F.sum(feed_count + 1) - F.sum(
        (history_count + 1) * log_ratio
    ) / F.sum(history_count + 1)
    return (
        union_all([counts, placeholders])
        .groupBy("column_name")
        .agg(
            F.count(feed_count).alias("value_count"),
            count_if(history_count == 0).alias("new_values"),
            count_if(feed_count == 0).alias("vanished_values"),
            greatest(psi, lit(0.0)).alias("drift"),
        )
    )
