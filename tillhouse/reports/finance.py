"""Finance reports: gross-to-net sales and the year-over-year revenue bridge."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tillhouse.functions.aggregates import sum_or_zero
from tillhouse.functions.dates import month_start
from tillhouse.functions.text import label
from tillhouse.reports import REPORT_DATE


def net_sales(orders: DataFrame) -> DataFrame:
    """Compute monthly gross revenue less discounts, cancellations and returns, excluding orders with a null total."""
    gross = (col("quantity") * col("unit_price")).cast("double")
    total = col("total_amount")
    is_cancelled, is_returned = (
        label("order_status").eqNullSafe(status) for status in ("CANCELLED", "RETURNED")
    )
    components = {
        "gross_revenue": gross,
        "discounts": gross - total,
        "cancellations": when(is_cancelled, total),
        "returns": when(is_returned, total),
        "net_revenue": when(~is_cancelled & ~is_returned, total),
    }
    by_month = orders.dropna(subset="total_amount").groupBy(
        month_start("order_date").alias("order_month")
    )
    return by_month.agg(
        *[sum_or_zero(amount).alias(name) for name, amount in components.items()]
    )


def revenue_bridge(orders: DataFrame, year: int = REPORT_DATE.year - 1) -> DataFrame:
    """Decompose each category's revenue change from the prior year to ``year`` into four additive effects.

    For a product sold in both years, ``volume_effect`` is the change in units times the prior year's revenue per
    unit, and ``price_effect`` is the remainder, including discounts. Other products count as new or dropped.
    """

    def sum_for_year(target_year: int, measure: str) -> Column:
        return F.sum(when(F.year("order_date") == target_year, col(measure)))

    product_sales = (
        orders.filter(
            F.year("order_date").between(year - 1, year) & (col("quantity") > 0)
        )
        .dropna(subset="total_amount")
        .groupBy("category", "product_id")
        .agg(
            sum_for_year(year - 1, "total_amount").alias("old"),
            sum_for_year(year, "total_amount").alias("new"),
            (sum_for_year(year, "quantity") / sum_for_year(year - 1, "quantity")).alias(
                "growth"
            ),
        )
    )
    prior_revenue = col("old")
    current_revenue = col("new")
    volume_ratio = col("growth")
    components = {
        "revenue_before": prior_revenue,
        "volume_effect": prior_revenue * (volume_ratio - 1),
        "price_effect": current_revenue - prior_revenue * volume_ratio,
        "new_products": when(prior_revenue.isNull(), current_revenue),
        "dropped_products": when(current_revenue.isNull(), -prior_revenue),
        "revenue_after": current_revenue,
    }
    return product_sales.groupBy("category").agg(
        *[sum_or_zero(amount).alias(name) for name, amount in components.items()]
    )
