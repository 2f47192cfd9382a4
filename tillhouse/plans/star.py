"""The star schema: customer, product, store and date dimensions around a fact with one row per order."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from operator import attrgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    dayofmonth,
    lit,
    monotonically_increasing_id,
    month,
    quarter,
    weekday,
    weekofyear,
    year,
)

from tillhouse.errors import DataCheckError
from tillhouse.functions.aggregates import most_frequent_value
from tillhouse.functions.dates import date_key
from tillhouse.functions.text import label
from tillhouse.operators.days import fill_missing_days
from tillhouse.operators.joins import skew_join, union_all
from tillhouse.plans.gold import customer_dimension
from tillhouse.scratch import materialize
from tillhouse.session import run_concurrently
from tillhouse.sources.warehouse import Warehouse

UNKNOWN_MEMBER_KEY = -1
FACT_TABLE = "gold_star_orders"


@dataclass(frozen=True)
class Dimension:
    """A dimension table with its surrogate key column (``key``) and natural key column (``member``)."""

    table: str
    key: str
    member: str


CUSTOMER = Dimension("gold_star_customer", "customer_key", "customer_id")
PRODUCT = Dimension("gold_star_product", "product_key", "product_id")
STORE = Dimension("gold_star_store", "store_key", "store")
DATE = Dimension("gold_star_date", "date_key", "calendar_date")

_LOOKUP_DIMENSIONS = (CUSTOMER, PRODUCT, STORE)
DIMENSIONS = (DATE, *_LOOKUP_DIMENSIONS)


def build_product_dimension(orders: DataFrame) -> DataFrame:
    """Return one row per product, using the most frequent name and category in its orders."""
    # Count names and categories separately in one pass; each grouping set covers all of a product's orders.
    variants = (
        orders.filter(col("product_id").isNotNull())
        .groupingSets(
            [["product_id", "product_name"], ["product_id", "category"]],
            "product_id",
            "product_name",
            "category",
        )
        .agg(
            count("*").alias("orders"),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
            F.min("unit_price").alias("min_price"),
            F.max("unit_price").alias("max_price"),
        )
    )
    return variants.groupBy("product_id").agg(
        most_frequent_value(col("product_name"), col("orders")).alias("product_name"),
        most_frequent_value(col("category"), col("orders")).alias("category"),
        count("product_name").alias("name_variants"),
        F.min("first_order_date").alias("first_order_date"),
        F.max("last_order_date").alias("last_order_date"),
        F.min("min_price").alias("min_price"),
        F.max("max_price").alias("max_price"),
    )


def build_date_dimension(orders: DataFrame) -> DataFrame:
    """Return one row per day from the first order date to the last, with calendar attributes and ``has_orders``."""
    day = col("calendar_date")
    order_days = orders.select(
        col("order_date").alias("calendar_date"), lit(True).alias("has_orders")
    ).distinct()
    return fill_missing_days(materialize(order_days), "calendar_date").select(
        day,
        date_key(day).alias("date_key"),
        year(day).alias("year"),
        quarter(day).alias("quarter"),
        month(day).alias("month"),
        dayofmonth(day).alias("day"),
        (weekday(day) + 1).alias("day_of_week"),
        weekofyear(day).alias("iso_week"),
        col("has_orders").isNotNull().alias("has_orders"),
    )


def build_store_dimension(orders: DataFrame) -> DataFrame:
    """Return one row per store with at least one order."""
    return orders.select(label("store_location").alias("store")).distinct().dropna()


def publish_star_schema(warehouse: Warehouse) -> None:
    """Rebuild the four dimensions and the fact from the stored silver tables, then check referential integrity."""
    orders = warehouse.read("silver_orders")
    customers = warehouse.read("silver_customers")
    builders = {
        DATE: lambda: build_date_dimension(orders),
        CUSTOMER: lambda: _with_surrogate_key(
            customer_dimension(customers).dropna(subset="customer_id"), CUSTOMER
        ),
        PRODUCT: lambda: _with_surrogate_key(build_product_dimension(orders), PRODUCT),
        STORE: lambda: _with_surrogate_key(build_store_dimension(orders), STORE),
    }

    def write_dimension(dimension: Dimension) -> None:
        unknown = warehouse.spark.range(0, 1, numPartitions=1).select(
            lit(UNKNOWN_MEMBER_KEY).alias(dimension.key)
        )
        warehouse.write(dimension.table, union_all([builders[dimension](), unknown]))

    run_concurrently(
        warehouse.spark,
        *[partial(write_dimension, dimension) for dimension in DIMENSIONS],
    )

    keyed_orders = orders.withColumns(
        {"store": label("store_location"), DATE.key: date_key("order_date")}
    )
    fact = _join_dimensions(warehouse, keyed_orders, by=attrgetter("member"))
    keys = [dimension.key for dimension in DIMENSIONS]
    warehouse.write(
        FACT_TABLE,
        fact.select("order_id", *keys, "quantity", "total_amount").fillna(
            UNKNOWN_MEMBER_KEY, keys
        ),
    )
    check_referential_integrity(warehouse)


def check_referential_integrity(warehouse: Warehouse) -> None:
    """Raise :class:`DataCheckError` unless every foreign key in the stored fact matches exactly one dimension row."""
    keys = [col(dimension.key).cast("bigint") for dimension in DIMENSIONS]
    fact_keys = (
        warehouse.read(FACT_TABLE).select(*keys).unpivot([], None, "dimension", "key")
    )
    dimension_keys = [
        warehouse.read(dimension.table).select(
            lit(dimension.key).alias("dimension"),
            key.alias("key"),
            lit(True).alias("defined"),
        )
        for dimension, key in zip(DIMENSIONS, keys, strict=True)
    ]
    violations = (
        union_all([fact_keys, *dimension_keys])
        .groupBy("dimension", "key")
        .agg(count("defined").alias("members"))
        .filter("members != 1")
        .take(5)
    )
    if violations:
        raise DataCheckError(
            f"keys without exactly one member, for example {violations}"
        )


def read_fact_with_natural_keys(warehouse: Warehouse) -> DataFrame:
    """Read the stored fact and look up the customer id, product id and store for its surrogate keys."""
    fact = _join_dimensions(warehouse, warehouse.read(FACT_TABLE), by=attrgetter("key"))
    surrogate_keys = [dim.key for dim in DIMENSIONS]
    natural_keys = [dim.member for dim in _LOOKUP_DIMENSIONS]
    return fact.select(
        "order_id", *surrogate_keys, *natural_keys, "quantity", "total_amount"
    )


def _with_surrogate_key(df: DataFrame, dimension: Dimension) -> DataFrame:
    """Add a positive surrogate key without a global sort. Keys are stable only once they are written."""
    key = monotonically_increasing_id() + 1
    return df.sortWithinPartitions(dimension.member).select(
        key.alias(dimension.key), "*"
    )


def _join_dimensions(
    warehouse: Warehouse, orders: DataFrame, by: Callable[[Dimension], str]
) -> DataFrame:
    """Join stored orders to each lookup dimension's surrogate and natural keys; ``by`` selects the join key."""
    joined = orders
    for dimension in _LOOKUP_DIMENSIONS:
        key_map = warehouse.read(dimension.table).select(
            dimension.key, dimension.member
        )
        joined = skew_join(
            joined,
            key_map,
            [by(dimension)],
            skewed_like=orders,
            scatter_by=["order_id"],
        )
    return joined
