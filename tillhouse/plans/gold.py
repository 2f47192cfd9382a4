"""Gold layer: the customer dimension and the sales fact."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    dayofmonth,
    explode,
    lit,
    month,
    pmod,
    sequence,
    xxhash64,
    year,
)

from tillhouse.functions.aggregates import alias_columns
from tillhouse.operators.joins import skew_join
from tillhouse.operators.skew import find_hot_keys, salt_bucket_count
from tillhouse.session import fits_broadcast
from tillhouse.sources.warehouse import Warehouse

DIM_CUSTOMER_COLUMNS = (
    "customer_id",
    "customer_name",
    "email",
    "city",
    "state",
    "loyalty_points",
    "status",
)

# The customer attributes included in the sales tables.
BUYER_COLUMNS = ("customer_name", "gender", "city", "state", "loyalty_points")

# The columns that identify a row of the sales fact. Its other key columns are functionally dependent on these.
FACT_GRAIN = ("product_id", "product_name", "customer_id", "category", "order_date")

# The published columns of the sales fact: its keys, then its measures.
FACT_KEYS = (
    "product_id",
    "product_name",
    "customer_id",
    "customer_name",
    "category",
    "Year",
    "Month",
    "order_date",
    "gender",
    "city",
    "state",
    "loyalty_points",
)
FACT_MEASURES = (
    "Total_revenue",
    "Total_quantity",
    "Total_orders",
    "Avg_revenue",
    "Avg_quantity",
    "Avg_loyalty_points",
    "Min_price",
    "Max_price",
)

# The published columns of the sales table at order grain.
ENRICHED_COLUMNS = (
    "order_id",
    "order_date",
    "customer_id",
    "customer_name",
    "product_id",
    "product_name",
    "category",
    "quantity",
    "unit_price",
    "discount",
    "total_amount",
    "city",
    "state",
    "gender",
    "loyalty_points",
    "Year",
    "Month",
    "Day",
)


def customer_dimension(customers: DataFrame) -> DataFrame:
    """Select the customer attributes exposed to reports, one row per silver customer."""
    return customers.select(*DIM_CUSTOMER_COLUMNS)


def with_customer_attributes(
    rows: DataFrame,
    customers: DataFrame,
    columns: Sequence[str] = BUYER_COLUMNS,
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Left join ``columns`` from the silver customers on an exact ``customer_id`` match; unmatched rows get nulls.

    If ``rows`` is not materialized, pass the stored orders it derives from as ``skewed_like`` so that
    hot keys are detected from that table instead.
    """
    return skew_join(
        rows,
        customers.select("customer_id", *columns),
        ["customer_id"],
        skewed_like=skewed_like,
    )


def with_date_parts(rows: DataFrame) -> DataFrame:
    """Add ``Year``, ``Month`` and ``Day`` columns derived from ``order_date``."""
    date_parts = {"Year": year, "Month": month, "Day": dayofmonth}
    return rows.withColumns(
        {name: extract("order_date") for name, extract in date_parts.items()}
    )


def enrich_sales(
    orders: DataFrame, customers: DataFrame, skewed_like: DataFrame | None = None
) -> DataFrame:
    """Add customer attributes and date parts, one row per silver order. See :func:`with_customer_attributes`."""
    return with_date_parts(
        with_customer_attributes(orders, customers, skewed_like=skewed_like)
    ).select(*ENRICHED_COLUMNS)


def build_sales_fact(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Aggregate sales by product, customer and day, and add customer attributes."""
    return aggregate_and_enrich_sales(orders, customers).select(
        *FACT_KEYS, *FACT_MEASURES
    )


def aggregate_and_enrich_sales(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Combine :func:`aggregate_sales` and :func:`enrich_aggregated_sales`, shuffling the orders only once.

    If the customers are too large to broadcast, the join reuses the aggregation's partitioning, with hot customer keys
    salted by group. Only a group too large for one task requires partial aggregation first, costing a second shuffle.
    """
    customer_attrs = customers.select("customer_id", *BUYER_COLUMNS)
    if fits_broadcast(customer_attrs) or find_hot_keys(orders, FACT_GRAIN):
        return enrich_aggregated_sales(
            aggregate_sales(orders), customers, skewed_like=orders
        )

    num_salts = salt_bucket_count(orders, ["customer_id"])
    join_keys = ["_lane", "customer_id"]
    salted_orders = orders.withColumn("_lane", pmod(xxhash64(*FACT_GRAIN), num_salts))
    salted_customers = customer_attrs.withColumn(
        "_lane", explode(sequence(lit(0), num_salts - 1))
    )
    # XOR the salt with the customer id hash so the join's sort can avoid comparing the ids themselves.
    salted_hash = xxhash64("customer_id").bitwiseXOR(col("_lane"))
    salted_orders, salted_customers = (
        df.withColumn("_lane", salted_hash) for df in (salted_orders, salted_customers)
    )
    aggregated = aggregate_sales(
        salted_orders.repartition(*join_keys), within=["_lane"]
    )
    return _with_derived_columns(
        aggregated.join(salted_customers, join_keys, "left").drop("_lane")
    )


def aggregate_sales(orders: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Aggregate orders to the fact grain, computing ``row_count`` and the measures that need no customer data.

    Silver order ids are unique, so no distinct count is needed. ``within`` lists additional grouping columns.
    """
    measures = {
        "Total_revenue": F.sum("total_amount"),
        "Total_quantity": F.sum("quantity").cast("double"),
        "Total_orders": count("order_id"),
        "Avg_revenue": avg("total_amount"),
        "Avg_quantity": avg("quantity"),
        "Min_price": F.min("unit_price"),
        "Max_price": F.max("unit_price"),
    }
    return orders.groupBy(*within, *FACT_GRAIN).agg(
        *alias_columns(measures), count("*").alias("row_count")
    )


def enrich_aggregated_sales(
    sales: DataFrame, customers: DataFrame, skewed_like: DataFrame | None = None
) -> DataFrame:
    """Add the remaining fact columns. Each row has one customer, so its average loyalty points are that customer's."""
    return _with_derived_columns(
        with_customer_attributes(sales, customers, skewed_like=skewed_like)
    )


def sales_per_buyer(orders: DataFrame) -> DataFrame:
    """Return ``order_count`` and ``revenue`` for each ``customer_id`` in the orders, including null."""
    return orders.groupBy("customer_id").agg(
        count("*").alias("order_count"), F.sum("total_amount").alias("revenue")
    )


def publish_customer_dimension(warehouse: Warehouse) -> DataFrame:
    """Rebuild ``gold_dim_customer`` from the stored silver customers."""
    return warehouse.write(
        "gold_dim_customer", customer_dimension(warehouse.read("silver_customers"))
    )


def publish_sales_fact(warehouse: Warehouse) -> DataFrame:
    """Rebuild ``gold_fact_sales`` from the two stored silver tables."""
    fact = build_sales_fact(
        warehouse.read("silver_orders"), warehouse.read("silver_customers")
    )
    return warehouse.write("gold_fact_sales", fact)


def _with_derived_columns(sales: DataFrame) -> DataFrame:
    return (
        with_date_parts(sales)
        .drop("Day")
        .withColumn("Avg_loyalty_points", col("loyalty_points").cast("double"))
    )
