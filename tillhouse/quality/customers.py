"""Referential integrity and date consistency checks between orders and customers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, trim, upper, when

from tillhouse.functions.aggregates import alias_columns
from tillhouse.functions.dates import utc_day
from tillhouse.functions.text import is_missing, trim_upper
from tillhouse.plans.gold import sales_per_buyer
from tillhouse.schemas import LOAD_TIME


def find_unmatched_buyers(
    orders: DataFrame, customers: DataFrame, bronze_customers: DataFrame
) -> DataFrame:
    """Return buyer ids with no matching silver customer, with the ``reason`` and the affected orders and revenue.

    Orders are aggregated per buyer first, so every join has one row per id on each side.
    """
    buyer_sales = sales_per_buyer(orders)
    known_ids = bronze_customers.select(
        trim("customer_id").alias("known_id")
    ).distinct()
    normalized_ids = known_ids.select(
        upper("known_id").alias("known_spelling")
    ).distinct()
    reason = (
        when(is_missing("customer_id"), "no_id")
        .when(col("known_id").isNotNull(), "customer_rejected")
        .when(col("known_spelling").isNotNull(), "id_spelling")
        .otherwise("unknown_customer")
    )
    return (
        buyer_sales.join(customers, "customer_id", "anti")
        .join(known_ids, col("customer_id") == col("known_id"), "left")
        .join(
            normalized_ids, trim_upper("customer_id") == col("known_spelling"), "left"
        )
        .select("customer_id", reason.alias("reason"), "order_count", "revenue")
    )


def find_date_violations(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Return one row per customer and violated date ordering ``rule``, with the days between the two dates."""
    first_orders = orders.groupBy("customer_id").agg(
        F.min("order_date").alias("first_order_date")
    )
    date_diffs = {
        "born_after_registration": datediff("date_of_birth", "registration_date"),
        "registered_after_load": datediff("registration_date", utc_day(LOAD_TIME)),
        "ordered_before_registration": datediff(
            "registration_date", "first_order_date"
        ),
    }
    return (
        customers.dropna(subset="customer_id")
        .join(first_orders, "customer_id", "left")
        .select("customer_id", *alias_columns(date_diffs))
        .unpivot("customer_id", None, "rule", "days_off")
        .filter("days_off > 0")
    )
