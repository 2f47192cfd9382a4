"""Product reports: revenue rankings, price history and market basket analysis."""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    concat_ws,
    count,
    datediff,
    desc,
    isnull,
    lag,
    lead,
    row_number,
    size,
    unix_date,
    when,
)

from tillhouse.functions.aggregates import (
    most_frequent_value,
    round_for_comparison,
    sum_or_zero,
)
from tillhouse.functions.dates import month_start, utc_day
from tillhouse.operators.dedup import top_n_per_key
from tillhouse.operators.itemsets import frequent_pairs, frequent_sets
from tillhouse.operators.joins import join_pair_attributes
from tillhouse.operators.ordered import running_total
from tillhouse.quality.orders import flag_price_outliers
from tillhouse.schemas import LOAD_TIME
from tillhouse.scratch import materialize

# A product qualifies for a class if higher-ranked products account for less than this percentage of revenue.
CLASS_A_PERCENT = 80
CLASS_B_PERCENT = 95


def top_by_category_month(orders: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` products by revenue per category and month, breaking ties by lowest product id."""
    sales = (
        orders.dropna(subset=["order_date", "product_id", "total_amount"])
        .groupBy(
            month_start("order_date").alias("order_month"), "category", "product_id"
        )
        .agg(F.sum("total_amount").alias("revenue"), F.sum("quantity").alias("units"))
    )
    sort_order = [round_for_comparison("revenue").desc(), asc("product_id")]
    return top_n_per_key(
        sales, ["order_month", "category"], sort_order, top_n, "place"
    ).select("order_month", "category", "place", "product_id", "revenue", "units")


def abc_classes(orders: DataFrame) -> DataFrame:
    """Rank all products with positive revenue and add their cumulative revenue share and ABC class."""
    product_sales = (
        orders.dropna(subset="product_id")
        .groupBy("product_id")
        .agg(
            count("*").alias("order_count"),
            F.sum("quantity").alias("units"),
            round_for_comparison(sum_or_zero("total_amount")).alias("revenue"),
        )
        .filter("revenue > 0")
    )
    preceding_revenue = col("before")
    total_revenue = col("total")

    def is_below_cutoff(percent: int) -> Column:
        return (
            round_for_comparison(preceding_revenue * 100 - total_revenue * percent) < 0
        )

    abc_class = (
        when(is_below_cutoff(CLASS_A_PERCENT), "A")
        .when(is_below_cutoff(CLASS_B_PERCENT), "B")
        .otherwise("C")
    )
    return running_total(
        product_sales, [], [desc("revenue"), asc("product_id")], col("revenue")
    ).select(
        "product_id",
        "place",
        "order_count",
        "units",
        "revenue",
        (
            round_for_comparison(preceding_revenue + col("revenue"))
            / round_for_comparison(total_revenue)
        ).alias("cumulative_share"),
        abc_class.alias("abc_class"),
    )


def price_history(orders: DataFrame, max_delay_days: int = 1000) -> DataFrame:
    """Build an SCD Type 2 history of each product's list price, with numbered versions at monthly grain.

    A month's list price is its most frequent positive price, with ties going to the lowest. Months without
    orders keep the current version. Outliers from the product's median price, such as a missing decimal point,
    are excluded, as are orders dated after their load date or more than ``max_delay_days`` before it.
    """
    required_columns = ["product_id", "unit_price"]
    load_delay = datediff(utc_day(LOAD_TIME), "order_date").alias("delay")
    priced_orders = materialize(
        orders.select("order_id", "order_date", load_delay, *required_columns).dropna(
            subset=required_columns
        )
    )
    is_plausible = (
        isnull("direction")
        & (col("unit_price") > 0)
        & col("delay").between(0, max_delay_days)
    )
    product_window = Window.partitionBy("product_id").orderBy("valid_from")
    price = col("list_price")
    previous_price = lag("list_price").over(product_window)
    return (
        flag_price_outliers(priced_orders)
        .filter(is_plausible)
        .groupBy(
            "product_id", month_start("order_date").alias("valid_from"), "unit_price"
        )
        .count()
        .groupBy("product_id", "valid_from")
        .agg(most_frequent_value(col("unit_price"), col("count")).alias("list_price"))
        .withColumn("price_before", previous_price)
        .filter(~price.eqNullSafe(col("price_before")))
        .select(
            "product_id",
            row_number().over(product_window).alias("version_no"),
            price,
            "price_before",
            "valid_from",
            lead("valid_from").over(product_window).alias("valid_to"),
        )
    )


def frequently_bought_together(orders: DataFrame, min_baskets: int = 3) -> DataFrame:
    """Find product pairs that co-occur in at least ``min_baskets`` baskets, with lift and confidence in both directions."""
    basket_items, total_baskets = _build_baskets(orders)
    pairs = materialize(frequent_pairs(basket_items, min_baskets))
    pairs = join_pair_attributes(
        pairs, basket_items.groupBy("item").agg(count("*").alias("with")), "item"
    )
    pair_count = col("baskets")
    return pairs.select(
        col("item_a").alias("product_a"),
        col("item_b").alias("product_b"),
        pair_count,
        (pair_count / col("with_a")).alias("confidence_a_to_b"),
        (pair_count / col("with_b")).alias("confidence_b_to_a"),
        (
            pair_count.cast("double")
            * total_baskets
            / (col("with_a").cast("double") * col("with_b"))
        ).alias("lift"),
    )


def bundle_candidates(
    orders: DataFrame,
    min_support: Fraction = Fraction(1, 1000),
    min_baskets: int = 3,
    max_size: int = 4,
) -> DataFrame:
    """Find frequent itemsets of 2 to ``max_size`` products that meet both ``min_support`` and ``min_baskets``."""
    basket_items, total_baskets = _build_baskets(orders)
    return frequent_sets(
        basket_items, max(min_baskets, math.ceil(total_baskets * min_support)), max_size
    ).select(
        col("items").alias("products"),
        size("items").alias("set_size"),
        "baskets",
        (col("baskets") / total_baskets).alias("support"),
    )


def _build_baskets(orders: DataFrame) -> tuple[DataFrame, int]:
    """Return the distinct (basket, item) rows and the basket count, with one basket per customer and day."""
    purchases = (
        orders.select("customer_id", "order_date", "product_id").dropna().distinct()
    )
    basket_id = concat_ws(" ", unix_date("order_date"), "customer_id")
    basket_items = materialize(
        purchases.select(basket_id.alias("basket"), col("product_id").alias("item"))
    )
    return basket_items, basket_items.select("basket").distinct().count()
