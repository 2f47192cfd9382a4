"""Sales KPIs, trends and breakdowns."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    grouping,
    least,
    lit,
    upper,
    when,
    xxhash64,
    year,
)

from tillhouse.functions.aggregates import round_for_comparison, sum_or_zero
from tillhouse.functions.dates import age_in_years, month_number, month_start
from tillhouse.operators.dedup import top_n_per_key
from tillhouse.operators.joins import null_safe_join
from tillhouse.operators.ordered import exact_percentiles
from tillhouse.plans.gold import with_customer_attributes
from tillhouse.scratch import materialize

MAX_PLAUSIBLE_AGE = 119


def sales_kpis(orders: DataFrame) -> DataFrame:
    """Return one row with orders, buyers, units, revenue before and after discounts, and average order value."""
    gross = when(col("total_amount").isNotNull(), col("quantity") * col("unit_price"))
    return orders.agg(
        count("*").alias("order_count"),
        count("total_amount").alias("valued_orders"),
        count_distinct("customer_id").alias("customers"),
        F.sum("quantity").alias("units"),
        F.sum(gross).cast("double").alias("gross_revenue"),
        F.sum("total_amount").alias("revenue"),
        avg("total_amount").alias("avg_order_value"),
    )


def monthly_trend(orders: DataFrame) -> DataFrame:
    """Compute monthly sales with month-over-month and year-over-year ratios and year-to-date revenue.

    Undated orders form one row that is excluded from comparisons. The windows process only one row per month.
    """
    month = col("order_month")
    revenue = col("revenue")
    monthly_sales = orders.groupBy(month_start("order_date").alias("order_month")).agg(
        count("*").alias("order_count"),
        F.sum("quantity").alias("units"),
        sum_or_zero("total_amount").alias("revenue"),
    )
    month_window = Window.partitionBy(month.isNull()).orderBy(month_number(month))
    dated_revenue = when(month.isNotNull(), revenue)

    def compute_revenue_ratio(months_back: int) -> Column:
        prior_revenue = F.max(dated_revenue).over(
            month_window.rangeBetween(-months_back, -months_back)
        )
        return when(round_for_comparison(prior_revenue) != 0, revenue / prior_revenue)

    return monthly_sales.select(
        year(month).alias("year"),
        F.month(month).alias("month"),
        "order_count",
        "units",
        revenue,
        compute_revenue_ratio(1).alias("ratio_to_prior_month"),
        compute_revenue_ratio(12).alias("ratio_to_prior_year"),
        F.sum(dated_revenue)
        .over(Window.partitionBy(year(month)).orderBy(month))
        .alias("revenue_year_to_date"),
    )


def category_summary(orders: DataFrame) -> DataFrame:
    """Summarize each category's orders, price range, revenue, and exact median and 90th percentile order value."""
    orders = materialize(
        orders.select("category", "quantity", "unit_price", "total_amount")
    )
    totals = orders.groupBy("category").agg(
        count("*").alias("order_count"),
        avg("quantity").alias("avg_quantity"),
        F.min("unit_price").alias("min_price"),
        F.max("unit_price").alias("max_price"),
        F.sum("total_amount").alias("revenue"),
        avg("total_amount").alias("avg_order_value"),
    )
    percentiles = {"median_order_value": 0.5, "p90_order_value": 0.9}
    return null_safe_join(
        totals,
        exact_percentiles(orders, ["category"], "total_amount", percentiles),
        ["category"],
    )


def sales_cube(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Build a sales cube by year, category and customer state; ``all_*`` flags distinguish subtotals from nulls.

    Orders are pre-aggregated by customer, year and category. This avoids skew in the join and greatly
    reduces the number of rows that the cube expands eightfold.
    """
    customer_sales = orders.groupBy(
        "customer_id", year("order_date").alias("year"), "category"
    ).agg(
        count("*").alias("order_count"),
        F.sum("quantity").alias("units"),
        F.sum("total_amount").alias("revenue"),
    )
    subtotal_flags = {
        "year": "all_years",
        "category": "all_categories",
        "state": "all_states",
    }
    return (
        customer_sales.join(
            customers.select("customer_id", upper("state").alias("state")),
            "customer_id",
            "left",
        )
        .cube(*subtotal_flags)
        .agg(
            *[
                (grouping(dimension) == 1).alias(flag)
                for dimension, flag in subtotal_flags.items()
            ],
            F.sum("order_count").alias("order_count"),
            count_distinct("customer_id").alias("customers"),
            F.sum("units").alias("units"),
            F.sum("revenue").alias("revenue"),
        )
    )


def by_age_and_gender(
    orders: DataFrame, customers: DataFrame, skewed_like: DataFrame | None = None
) -> DataFrame:
    """Aggregate category sales by the customer's gender and ten-year age band on the order date.

    See :func:`~tillhouse.plans.gold.with_customer_attributes` for ``skewed_like``.
    """
    age = age_in_years(col("date_of_birth"), col("order_date"))
    age_band = when(age.between(0, MAX_PLAUSIBLE_AGE), age - age % 10)
    return (
        with_customer_attributes(
            orders,
            customers,
            ["gender", "date_of_birth", "loyalty_points"],
            skewed_like,
        )
        .groupBy(age_band.alias("age_band"), "gender", "category")
        .agg(
            count("*").alias("order_count"),
            count_distinct("customer_id").alias("customers"),
            F.sum("total_amount").alias("revenue"),
            avg("loyalty_points").alias("avg_loyalty_points"),
        )
    )


def stratified_sample(
    orders: DataFrame, rows_per_category: int = 100, seed: int = 42
) -> DataFrame:
    """Randomly sample orders from each category, adding a ``weight`` that scales the sample to the category size.

    Orders are selected by a hash of their id and the seed, so the sample does not depend on input
    order or partitioning.
    """
    orders = orders.select(
        "order_id",
        "category",
        "order_date",
        "customer_id",
        "product_id",
        "total_amount",
    )
    sort_order = [xxhash64(lit(seed), "order_id"), col("order_id")]
    sampled = top_n_per_key(orders, ["category"], sort_order, rows_per_category, "draw")
    category_sizes = orders.groupBy("category").agg(count("*").alias("category_rows"))
    weight = col("category_rows") / least("category_rows", lit(rows_per_category))
    return null_safe_join(sampled, category_sizes, ["category"]).select(
        *orders.columns, "category_rows", weight.alias("weight")
    )
