"""How late orders and corrections change months that were already reported."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count_if,
    explode,
    isnull,
    lag,
    lead,
    lit,
    when,
)

from tillhouse.functions.aggregates import sum_or_zero
from tillhouse.functions.dates import month_start, utc_day
from tillhouse.functions.money import (
    EXACT,
    OUTSIZED,
    split_amount,
    combine_amount_parts,
)
from tillhouse.incremental.silver import Advance
from tillhouse.operators.dedup import deduplicate
from tillhouse.operators.joins import lacking_keys, null_safe_join, union_all
from tillhouse.rules import ORDERS, OrderRules
from tillhouse.schemas import LOAD_TIME, ORDER_FIELDS
from tillhouse.scratch import materialize
from tillhouse.sources.keyed_table import SIGN_COLUMN
from tillhouse.sources.warehouse import Warehouse

TABLE = "silver_orders_by_month"
MONTH = "order_month"


def publish_by_month(warehouse: Warehouse, orders: DataFrame) -> DataFrame:
    """Replace the whole monthly table with these silver orders. Undated orders form a month of their own."""
    return warehouse.write(TABLE, _add_month_column(orders), partition_by=MONTH)


def restate(warehouse: Warehouse, step: Advance) -> DataFrame:
    """Rewrite the months in which ``step`` changed an order; return their orders and revenue before and after.

    A mere resend changes nothing, and an order that moved touches both its months. Repeating the call
    for the same step, say after a stop, gives the same table and the same report. Only the step's changes and
    the touched months of the monthly table are read.
    """
    touched = _collect_distinct_months(
        _add_month_column(step.changes(ORDER_FIELDS[1:]))
    )
    is_touched = col(MONTH).cast("string").isin(touched) | (
        isnull(MONTH) & (None in touched)
    )
    moved = materialize(
        _add_month_column(step.changes([*ORDER_FIELDS[1:], LOAD_TIME])).filter(
            is_touched
        )
    )
    staying = lacking_keys(
        warehouse.read(TABLE).filter(is_touched), moved.select("order_id")
    )
    rows = union_all([staying.withColumn(SIGN_COLUMN, lit(0)), moved])
    is_before = col(SIGN_COLUMN) <= 0
    is_after = col(SIGN_COLUMN) >= 0
    amount = col("total_amount")
    report = materialize(
        rows.groupBy(MONTH).agg(
            count_if(is_before).alias("orders_before"),
            count_if(is_after).alias("orders_after"),
            sum_or_zero(when(is_before, amount)).alias("revenue_before"),
            sum_or_zero(when(is_after, amount)).alias("revenue_after"),
        )
    )
    emptied = _collect_distinct_months(report.filter("orders_after = 0"))
    warehouse.replace_partitions(TABLE, rows.filter(is_after), MONTH, emptied)
    return report


def revenue_vintages(bronze: DataFrame, rules: OrderRules = ORDERS) -> DataFrame:
    """Each order month's orders and revenue as they were known at the end of each ``load_month`` that changed them.

    This shows how far a month's first figure is from its final one, and reproduces any earlier report.
    Each order keeps one version per load month, which counts from then until the next one replaces it.
    Versions are summed by that span, so the calendar bounds all further work.
    """
    monthly = rules.prepare(bronze).withColumn("since", month_start(utc_day(LOAD_TIME)))
    replaced_in = lead("since").over(Window.partitionBy(rules.key).orderBy("since"))
    versions = deduplicate(
        monthly, [rules.key, "since"], rules.precedence()
    ).withColumn("until", replaced_in)
    figures = ("order_count", EXACT, OUTSIZED)
    sums = [sum_or_zero(name).alias(name) for name in figures]
    spans = materialize(
        _add_month_column(
            rules.finish(versions, since=col("since"), until=col("until"))
        )
        .select("*", lit(1).alias("order_count"), *split_amount(col("total_amount")))
        .groupBy(MONTH, "since", "until")
        .agg(*sums)
    )
    moments = spans.select(
        MONTH, explode(array_compact(array("since", "until"))).alias("load_month")
    ).distinct()
    in_force = (col("since") <= col("load_month")) & ~(
        col("until") <= col("load_month")
    ).eqNullSafe(True)

    def change(name: str) -> Column:
        earlier = lag(name, 1, 0).over(Window.partitionBy(MONTH).orderBy("load_month"))
        return when(col(name) != earlier, col(name) - earlier).otherwise(0)

    return (
        null_safe_join(moments, spans, [MONTH], "inner")
        .withColumns({name: when(in_force, col(name)) for name in figures})
        .groupBy(MONTH, "load_month")
        .agg(*sums)
        .select(
            MONTH,
            "load_month",
            change("order_count").alias("order_change"),
            combine_amount_parts(change(EXACT), change(OUTSIZED)).alias(
                "revenue_change"
            ),
            "order_count",
            combine_amount_parts(col(EXACT), col(OUTSIZED)).alias("revenue"),
        )
        .filter("order_change != 0 OR revenue_change != 0")
    )


def _add_month_column(orders: DataFrame) -> DataFrame:
    return orders.withColumn(MONTH, month_start("order_date"))


def _collect_distinct_months(rows: DataFrame) -> list[str | None]:
    """The calendar bounds this list. It holds text, as PySpark cannot pass dates before the year 1000 back in."""
    return [
        month
        for (month,) in rows.select(col(MONTH).cast("string")).distinct().collect()
    ]
