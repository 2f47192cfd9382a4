"""Aggregate expressions shared by several reports."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    hll_sketch_agg,
    lit,
    struct,
    when,
    xxhash64,
)


def alias_columns(expressions: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its key."""
    return [expression.alias(name) for name, expression in expressions.items()]


def sum_or_zero(column: Column | str) -> Column:
    """Sum the column, returning 0 instead of null if the group has no non-null values."""
    return coalesce(F.sum(column), lit(0))


def count_by_condition(conditions: Mapping[str, Column]) -> list[Column]:
    """Count the rows matching each named condition."""
    return [count_if(condition).alias(name) for name, condition in conditions.items()]


def most_frequent_value(value: Column, count: Column) -> Column:
    """Return the most frequent non-null value from pre-aggregated counts, breaking ties by smallest value."""
    return F.min(
        when(value.isNotNull(), struct((-count).alias("rank"), value.alias("value")))
    )["value"]


def distinct_sketch(column: str) -> Column:
    """Build a mergeable HyperLogLog sketch of the column's non-null values (16 KB at most, 0.8% standard error).

    Values are hashed first because the sketch ignores empty strings.
    """
    return hll_sketch_agg(when(col(column).isNotNull(), xxhash64(column)), 14)


def round_for_comparison(amount: Column | str) -> Column:
    """Round a monetary amount to four decimal places.

    This preserves real totals exactly and removes floating-point noise that would break ties nondeterministically.
    """
    return F.round(amount, 4)
