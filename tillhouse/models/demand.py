"""Demand forecasts, fitted for all products or categories at once using grouped aggregations."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    date_add,
    datediff,
    explode,
    greatest,
    lit,
    map_from_entries,
    sequence,
    size,
    struct,
    transform,
    try_element_at,
    when,
)

from tillhouse.functions.aggregates import sum_or_zero
from tillhouse.functions.dates import month_number
from tillhouse.functions.numbers import snap_to_zero
from tillhouse.models import CUTOFF_DATE
from tillhouse.reports import REPORT_DATE
from tillhouse.scratch import materialize

# Lookback windows before the cutoff for estimating a category's level and its weekly seasonality.
LEVEL_WEEKS = 8
SEASONALITY_WEEKS = 52

# Weight of the chain-wide seasonality prior, in orders. Small categories shrink toward this prior.
SEASONALITY_PRIOR_ORDERS = 5000


def forecast_product_demand(
    orders: DataFrame,
    report_date: date = REPORT_DATE,
    smoothing_level: float = 0.5,
    smoothing_trend: float = 0.2,
) -> DataFrame:
    """Forecast next month's units per product with Holt's linear smoothing of monthly units before ``report_date``.

    Each series starts in the product's first month, and months without orders count as 0. Orders are aggregated
    by month first, so the list collected per product is bounded by the number of months.
    """
    last_month = month_number(lit(report_date - timedelta(days=1)))
    series_df = (
        orders.filter(col("product_id").isNotNull() & (col("order_date") < report_date))
        .groupBy("product_id", month_number("order_date").alias("month"))
        .agg(F.sum("quantity").cast("double").alias("units"))
        .groupBy("product_id")
        .agg(
            sequence(F.min("month"), last_month).alias("calendar"),
            map_from_entries(collect_list(struct("month", "units"))).alias("sold"),
        )
    )

    def get_units(month: Column) -> Column:
        return coalesce(try_element_at("sold", month), lit(0.0))

    def update_state(state: Column, month: Column) -> Column:
        level = smoothing_level * get_units(month) + (1 - smoothing_level) * (
            state["level"] + state["trend"]
        )
        trend = (
            smoothing_trend * (level - state["level"])
            + (1 - smoothing_trend) * state["trend"]
        )
        return struct(level.alias("level"), trend.alias("trend"))

    initial_state = struct(
        get_units(col("calendar")[0]).alias("level"), lit(0.0).alias("trend")
    )
    final_state = aggregate(
        F.slice("calendar", 2, size("calendar")), initial_state, update_state
    )
    level = col("final.level")
    trend = col("final.trend")
    results = {
        "level": level,
        "trend": trend,
        "next_month_units": greatest(level + trend, lit(0.0)),
    }
    return series_df.withColumn("final", final_state).select(
        "product_id",
        size("calendar").alias("months"),
        *[snap_to_zero(value, 1e-9).alias(name) for name, value in results.items()],
    )


def category_forecast(
    orders: DataFrame, cut_off: date = CUTOFF_DATE, days: int = 28
) -> DataFrame:
    """Return actual, baseline and forecast daily orders per category for ``days`` days starting at ``cut_off``.

    The baseline is the daily mean over the same number of days before the cutoff. The forecast is the category's
    recent weekly level multiplied by the weekday's share of weekly orders.
    """
    daily_df = materialize(orders.groupBy("category", "order_date").count().dropna())
    days_ago = datediff(lit(cut_off), "order_date")
    weekday = F.weekday("order_date")

    def count_recent_orders(
        lookback_days: int, condition: Column | bool = True
    ) -> Column:
        return sum_or_zero(
            when(days_ago.between(1, lookback_days) & condition, col("count"))
        )

    by_weekday = array(
        *[
            count_recent_orders(SEASONALITY_WEEKS * 7, weekday == day)
            for day in range(7)
        ]
    )
    global_counts = daily_df.agg(by_weekday).first()[0]
    global_shares = lit(
        [(count + 1) / (sum(global_counts) + 7) for count in global_counts]
    )
    category_stats_df = (
        daily_df.filter(days_ago > 0)
        .groupBy("category")
        .agg(
            (count_recent_orders(days) / days).alias("baseline_orders"),
            (count_recent_orders(LEVEL_WEEKS * 7) / LEVEL_WEEKS).alias("weekly_level"),
            by_weekday.alias("by_weekday"),
            count_recent_orders(SEASONALITY_WEEKS * 7).alias("all_weekdays"),
        )
    )

    forecast_dates = transform(
        sequence(lit(0), lit(days - 1)), lambda offset: date_add(lit(cut_off), offset)
    )
    weekday_share = (
        col("by_weekday")[weekday] + SEASONALITY_PRIOR_ORDERS * global_shares[weekday]
    ) / (col("all_weekdays") + SEASONALITY_PRIOR_ORDERS)
    return (
        category_stats_df.withColumn("order_date", explode(forecast_dates))
        .join(daily_df, ["category", "order_date"], "left")
        .select(
            "category",
            col("order_date").alias("forecast_date"),
            coalesce("count", lit(0)).alias("actual_orders"),
            "baseline_orders",
            (col("weekly_level") * weekday_share).alias("forecast_orders"),
        )
    )
