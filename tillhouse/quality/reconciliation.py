"""Reconciliation of order row counts and revenue across the bronze, silver and gold layers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from tillhouse.errors import DataCheckError
from tillhouse.functions.aggregates import alias_columns, sum_or_zero
from tillhouse.functions.dates import month_start
from tillhouse.operators.joins import union_all
from tillhouse.rules import ORDERS, OrderRules
from tillhouse.scratch import materialize
from tillhouse.sources.warehouse import Warehouse

# Relative to the sum of absolute amounts. The layers add the same doubles in different orders, so rounding can differ.
REVENUE_TOLERANCE = 1e-9


def reconcile(
    warehouse: Warehouse, bronze: DataFrame, rules: OrderRules = ORDERS
) -> DataFrame:
    """Reconcile bronze rows against the stored silver and gold tables, returning one row per order month.

    Raises :class:`DataCheckError` if, in any month, silver has missing or extra rows, or gold's order count or
    revenue differs from silver's.
    """
    totals = materialize(
        _monthly_layer_totals(
            bronze,
            warehouse.read("silver_orders"),
            warehouse.read("gold_fact_sales"),
            rules,
        )
    )
    gold_revenue = col("gold_revenue")
    silver_revenue = col("silver_revenue")
    mismatches = totals.filter(
        (col("silver_rows") != col("chosen_rows") - col("bad_quantity_rows"))
        | (col("gold_orders") != col("silver_ids"))
        | (
            (gold_revenue != silver_revenue)
            & (
                F.abs(gold_revenue - silver_revenue)
                > col("turnover") * REVENUE_TOLERANCE
            )
        )
    ).take(3)
    if mismatches:
        raise DataCheckError(f"the layers do not balance, for example in {mismatches}")

    return totals.select(
        "order_month",
        "bronze_rows",
        (col("bronze_rows") - col("chosen_rows")).alias("duplicate_rows"),
        "bad_quantity_rows",
        "silver_rows",
        "gold_orders",
        "silver_revenue",
        "gold_revenue",
    )


def _monthly_layer_totals(
    bronze: DataFrame, silver: DataFrame, gold: DataFrame, rules: OrderRules
) -> DataFrame:
    """Return one row per month with the metrics of every layer, using 0 where a layer has no data for the month."""

    def aggregate_by_month(
        df: DataFrame, date_column: Column | str, **metrics: Column
    ) -> DataFrame:
        return df.groupBy(month_start(date_column).alias("order_month")).agg(
            *alias_columns(metrics)
        )

    parsed_date = rules.values()["order_date"]
    latest = rules.latest(bronze)
    layer_totals = [
        aggregate_by_month(bronze, parsed_date, bronze_rows=count("*")),
        aggregate_by_month(
            latest,
            parsed_date,
            chosen_rows=count("*"),
            bad_quantity_rows=count_if(~rules.accepts()),
        ),
        aggregate_by_month(
            silver,
            "order_date",
            silver_rows=count("*"),
            silver_ids=count("order_id"),
            silver_revenue=F.sum("total_amount"),
            turnover=F.sum(F.abs("total_amount")),
        ),
        aggregate_by_month(
            gold,
            "order_date",
            gold_orders=F.sum("Total_orders"),
            gold_revenue=F.sum("Total_revenue"),
        ),
    ]
    combined = union_all(layer_totals)
    return combined.groupBy("order_month").agg(
        *[sum_or_zero(name).alias(name) for name in combined.columns[1:]]
    )
