"""Store reports. Stores, statuses and payment methods are grouped regardless of case and padding."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, percentile_approx, unix_date, when

from tillhouse.functions.aggregates import sum_or_zero
from tillhouse.functions.dates import month_start
from tillhouse.functions.text import label, recode

# Maps each separately reported payment method to its pivot column.
PAYMENT_COLUMNS = {
    "CARD": "card",
    "CASH": "cash",
    "WALLET": "wallet",
    "BANK TRANSFER": "bank_transfer",
    "GIFT CARD": "gift_card",
}

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def status_counts(orders: DataFrame) -> DataFrame:
    """Break down each store's orders and revenue by order status."""
    counts = orders.groupBy(_store_label(), label("order_status").alias("status")).agg(
        count("*").alias("order_count"), F.sum("total_amount").alias("revenue")
    )
    share = col("order_count") / F.sum("order_count").over(Window.partitionBy("store"))
    return counts.select(
        "store", "status", "order_count", share.alias("share_of_store"), "revenue"
    )


def daily_revenue(orders: DataFrame) -> DataFrame:
    """Compute daily store revenue with moving averages over 7 and 28 calendar days; days without orders count as 0."""
    daily_sales = (
        orders.groupBy(_store_label(), "order_date")
        .agg(
            count("*").alias("order_count"),
            sum_or_zero("total_amount").alias("revenue"),
        )
        .dropna(subset="order_date")
    )
    store_window = Window.partitionBy("store").orderBy(unix_date("order_date"))
    return daily_sales.withColumns(
        {
            f"avg_{days}_days": F.sum("revenue").over(
                store_window.rangeBetween(1 - days, 0)
            )
            / days
            for days in (7, 28)
        }
    )


def payment_mix(orders: DataFrame) -> DataFrame:
    """Pivot monthly store revenue into one column per payment method, with unmapped methods under ``other``."""
    orders_with_method = orders.withColumn(
        "method", recode(label("payment_method"), PAYMENT_COLUMNS, default=lit("other"))
    )
    pivot_columns = [
        sum_or_zero(when(col("method") == column, col("total_amount"))).alias(column)
        for column in (*PAYMENT_COLUMNS.values(), "other")
    ]
    return orders_with_method.groupBy(
        _store_label(), month_start("order_date").alias("order_month")
    ).agg(*pivot_columns)


def order_value_quantiles(orders: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Estimate the :data:`QUANTILES` of order value per store.

    Each estimate is an observed value with a relative rank error of at most 1/``accuracy``.
    """
    return (
        orders.dropna(subset="total_amount")
        .groupBy(_store_label())
        .agg(
            count("*").alias("valued_orders"),
            percentile_approx("total_amount", list(QUANTILES.values()), accuracy).alias(
                "values"
            ),
        )
        .select(
            "store",
            "valued_orders",
            *[col("values")[index].alias(name) for index, name in enumerate(QUANTILES)],
        )
    )


def _store_label() -> Column:
    return label("store_location").alias("store")
