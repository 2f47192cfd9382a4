"""Diagnostics for the cleaning rules: raw versus cleaned values, parse failures, and the impact of rule changes."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count, count_if, desc, lit, struct, when

from tillhouse.functions.text import shape
from tillhouse.operators.dedup import top_n_per_key
from tillhouse.operators.joins import null_safe_join
from tillhouse.operators.summaries import summary_rows
from tillhouse.rules import CUSTOMERS, ORDERS, OrderRules, CleaningRules
from tillhouse.schemas import LOAD_TIME

# Rule extensions for values seen in the raw data. Not enabled by default because they would change published figures.
_EXTRA_DATE_LAYOUTS = ("dd.MM.yyyy", "yyyyMMdd")
PROPOSED_ORDERS = ORDERS.extended(
    date_layouts=_EXTRA_DATE_LAYOUTS,
    category_spellings={
        "CLOTHS": "CLOTHING",
        "ELECTORNICS": "ELECTRONICS",
        "HOME&LIVING": "HOME & LIVING",
    },
    discount_words={
        "none": 0.0,
        "five": 0.05,
        "Ten": 0.1,
        **{f"{n}%": n / 100 for n in range(0, 35, 5)},
    },
)
PROPOSED_CUSTOMERS = CUSTOMERS.extended(
    date_layouts=_EXTRA_DATE_LAYOUTS, gender_codes={"M": "M", "F": "F"}
)


def trace_cleaning(bronze: DataFrame, rules: CleaningRules) -> DataFrame:
    """Return each converted field's raw and cleaned value, and any ``rejection``, without deduplicating bronze rows."""
    fields = rules.converted_fields
    validated = rules.prepare(bronze).withColumns(
        {
            **{f"raw_{name}": col(name) for name in fields},
            "rejection": when(~rules.accepts(), rules.rejection()),
        }
    )
    comparison_columns = [column for name in fields for column in (f"raw_{name}", name)]
    return rules.convert(validated).select(
        rules.key, LOAD_TIME, *comparison_columns, "rejection"
    )


def category_spellings(bronze: DataFrame, rules: OrderRules = ORDERS) -> DataFrame:
    """List each raw category with its normalized category, its row count, and that category's number of spellings."""
    spellings = (
        bronze.groupBy("category")
        .agg(count("*").alias("row_count"))
        .select(
            col("category").alias("raw_category"),
            rules.values()["category"].alias("category"),
            "row_count",
        )
    )
    return null_safe_join(
        spellings,
        spellings.groupBy("category").agg(count("*").alias("spellings")),
        ["category"],
    )


def cleaning_losses(
    bronze: DataFrame, rules: CleaningRules, top: int = 20
) -> DataFrame:
    """Return the ``top`` most frequent unparseable values and the total failure count for each rule that can fail."""
    failure_counts = (
        _describe_values(bronze, rules, lambda raw, is_failure: when(is_failure, raw))
        .groupBy("column_name", col("described").alias("raw_value"))
        .agg(count("*").alias("row_count"))
        .dropna(subset="raw_value")
    )
    totals = failure_counts.groupBy("column_name").agg(
        F.sum("row_count").alias("column_losses")
    )
    return (
        top_n_per_key(
            failure_counts,
            ["column_name"],
            [desc("row_count"), asc("raw_value")],
            top,
            "place",
        )
        .join(totals, "column_name")
        .select("column_name", "place", "raw_value", "row_count", "column_losses")
    )


def value_shapes(bronze: DataFrame, rules: CleaningRules) -> DataFrame:
    """Count rows and parse failures by raw value :func:`~tillhouse.functions.text.shape` for each rule that can fail.

    An unsupported format, such as ``$99.99``, is spread over too many distinct values to show up in per-value counts.
    """

    def describe_value(raw: Column, is_failure: Column) -> Column:
        return struct(shape(raw).alias("shape"), is_failure.alias("fails"))

    return (
        _describe_values(bronze, rules, describe_value)
        .groupBy("column_name", "described.shape")
        .agg(
            count("*").alias("row_count"),
            count_if("described.fails").alias("lost_rows"),
        )
        .dropna(subset="shape")
    )


def preview_rule_change(
    bronze: DataFrame, current: CleaningRules, proposed: CleaningRules
) -> DataFrame:
    """Count the rows whose value the ``proposed`` rules would change or recover, per converted silver column."""
    current_failures = current.failures()
    proposed_failures = proposed.failures()
    fields = struct(*current.fields)
    recovery_flags = struct(
        *[
            (current_failures[name] & ~proposed_failures[name]).alias(name)
            for name in current_failures
        ]
    )
    accepted = (
        current.latest(bronze)
        .filter(current.accepts())
        .withColumns({"raw": fields, "mended": recovery_flags})
    )
    comparison = proposed.convert(
        current.convert(accepted).select("raw.*", "mended", fields.alias("old"))
    )

    def summarize_changes(name: str) -> Column:
        old, new = col("old")[name], col(name)
        is_recovered = (
            col("mended")[name]
            if name in current_failures
            else old.isNull() & new.isNotNull()
        )
        return struct(
            lit(name).alias("column_name"),
            count("*").alias("silver_rows"),
            count_if(~old.eqNullSafe(new)).alias("changed_rows"),
            count_if(is_recovered).alias("recovered_rows"),
        )

    return summary_rows(comparison, map(summarize_changes, current.converted_fields))


def _describe_values(
    bronze: DataFrame,
    rules: CleaningRules,
    describe: Callable[[Column, Column], Column],
) -> DataFrame:
    """Unpivot to one row per value, with its ``column_name`` and ``describe(raw, is_failure)`` as ``described``."""
    failures = rules.failures()
    prepared = bronze.select(struct(*failures).alias("raw"), *rules.prepared_fields())
    values = prepared.select(
        *[
            describe(col("raw")[name], is_failure).alias(name)
            for name, is_failure in failures.items()
        ]
    )
    return values.unpivot([], None, "column_name", "described")
