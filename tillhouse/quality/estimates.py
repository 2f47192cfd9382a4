"""Approximate key profiling with fixed-size sketches, in a single scan and without shuffling the input rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    spark_partition_id,
    struct,
)

from tillhouse.functions.aggregates import distinct_sketch, sum_or_zero
from tillhouse.operators.summaries import summary_rows

KEY_COLUMNS = ("order_id", "customer_id", "product_id", "store_location")

# Halfway between 0.4% and 0.5% of the rows; the top-k sketch's error is under 0.03% of the row count.
MIN_FREQUENCY = 0.0045
MAX_TRACKED_VALUES = 10_000

_MERGE_GROUPS = 256


def estimate_column_cardinality(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the exact non-null count and the approximate distinct count of each column."""

    def build_sketch(name: str) -> Column:
        return struct(
            count(name).alias("filled"), distinct_sketch(name).alias("sketch")
        ).alias(name)

    def merge_sketches(name: str) -> Column:
        return struct(
            lit(name).alias("column_name"),
            sum_or_zero(col(name)["filled"]).alias("filled_count"),
            hll_sketch_estimate(hll_union_agg(col(name)["sketch"])).alias(
                "approx_distinct"
            ),
        )

    return summary_rows(
        _group_partitions_for_merge(df).agg(*map(build_sketch, columns)),
        map(merge_sketches, columns),
    )


def estimate_frequent_values(
    df: DataFrame,
    columns: Sequence[str] = KEY_COLUMNS,
    min_frequency: float = MIN_FREQUENCY,
) -> DataFrame:
    """Return the values, including null, found in roughly ``min_frequency`` of rows or more, with estimated counts."""

    def build_sketch(name: str) -> Column:
        return call_function(
            "approx_top_k_accumulate", col(name), lit(MAX_TRACKED_VALUES)
        ).alias(name)

    partial_sketches = _group_partitions_for_merge(df).agg(
        count("*").alias("table_rows"), *map(build_sketch, columns)
    )
    merged_sketch = call_function(
        "approx_top_k_combine", col("sketch"), lit(MAX_TRACKED_VALUES)
    )
    return (
        partial_sketches.unpivot("table_rows", list(columns), "column_name", "sketch")
        .groupBy("column_name")
        .agg(
            F.sum("table_rows").alias("table_rows"),
            call_function(
                "approx_top_k_estimate", merged_sketch, lit(int(2 / min_frequency))
            ).alias("values"),
        )
        .select(
            "column_name",
            inline("values").alias("key_value", "approx_rows"),
            "table_rows",
        )
        .filter(col("approx_rows") >= col("table_rows") * min_frequency)
    )


def _group_partitions_for_merge(df: DataFrame) -> GroupedData:
    """Group the input partitions so that no single task has to merge every partition's sketches."""
    return df.withColumn("_merge_group", spark_partition_id() % _MERGE_GROUPS).groupBy(
        "_merge_group"
    )
