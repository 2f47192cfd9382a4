"""Quality checks for orders that pass cleaning: conflicts, duplicates, and suspicious dates, prices and totals."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    datediff,
    floor,
    lit,
    regexp_extract,
    replace,
    struct,
    unix_micros,
    when,
)

from tillhouse.functions.dates import parse_date, utc_day
from tillhouse.functions.numbers import line_total, to_double
from tillhouse.functions.text import matching_condition_names
from tillhouse.operators.days import as_of_join
from tillhouse.operators.joins import skew_join
from tillhouse.operators.ordered import values_at_positions
from tillhouse.rules import GRACE_DAYS, ORDERS, OrderRules
from tillhouse.schemas import LOAD_TIME, ORDER_FIELDS
from tillhouse.scratch import materialize

# Orders that match on all of these columns are treated as duplicate entries of the same order.
DUPLICATE_MATCH_COLUMNS = (
    "customer_id",
    "product_id",
    "order_date",
    "quantity",
    "unit_price",
    "discount",
    "store_location",
)

MONTH_FIRST_LAYOUTS = ("MM/dd/yyyy", "MM-dd-yyyy")

_PERCENTAGE_PATTERN = r"^(\d++(?:\.\d++)?)%\z"


def find_duplicate_conflicts(bronze: DataFrame) -> DataFrame:
    """Count the copies, versions and loads of each duplicated order id, and list the columns that conflict.

    ``tied_latest`` is true when the latest load contains multiple versions, so the tiebreaker decides which is kept.
    """
    value_columns = ORDER_FIELDS[1:]
    duplicate_ids = materialize(
        bronze.filter(col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.count("*").alias("copies"), count_distinct(LOAD_TIME).alias("loads"))
        .filter("copies > 1")
    )
    versions = (
        skew_join(bronze, duplicate_ids, ["order_id"], "inner")
        .groupBy(*duplicate_ids.columns, *value_columns)
        .agg(F.max(unix_micros(LOAD_TIME)).alias("last_seen"))
    )

    def has_conflict(name: str) -> Column:
        return (F.min(name) != F.max(name)) | F.count(name).between(1, F.count("*") - 1)

    version = struct(*value_columns).alias("version")
    last_seen = col("last_seen")
    is_tied = (
        F.max(struct(last_seen, version))["version"]
        != F.min(struct(-last_seen, version))["version"]
    )
    return (
        versions.groupBy(*duplicate_ids.columns)
        .agg(
            F.count("*").alias("versions"),
            matching_condition_names(
                {name: has_conflict(name) for name in value_columns}
            ).alias("differing_columns"),
            is_tied.alias("tied_latest"),
        )
        .select(
            "order_id",
            "copies",
            "versions",
            "loads",
            "differing_columns",
            "tied_latest",
        )
    )


def find_duplicate_entries(orders: DataFrame) -> DataFrame:
    """Return orders that duplicate another on :data:`DUPLICATE_MATCH_COLUMNS`, with the group's lowest id and size."""
    required_columns = [
        "order_id",
        "customer_id",
        "product_id",
        "order_date",
        "unit_price",
    ]
    complete_orders = materialize(
        orders.select("order_id", *DUPLICATE_MATCH_COLUMNS, "total_amount").dropna(
            subset=required_columns
        )
    )
    duplicate_groups = materialize(
        complete_orders.groupBy(*DUPLICATE_MATCH_COLUMNS)
        .agg(F.min("order_id").alias("first_order_id"), F.count("*").alias("set_size"))
        .filter("set_size > 1")
    )
    return (
        skew_join(
            complete_orders,
            duplicate_groups,
            DUPLICATE_MATCH_COLUMNS,
            "inner",
            nulls_match=True,
            scatter_by=["order_id"],
        )
        .filter("order_id != first_order_id")
        .select("order_id", "first_order_id", "set_size", "total_amount")
    )


def find_month_first_dates(
    bronze: DataFrame, rules: OrderRules = ORDERS, grace_days: int = GRACE_DAYS
) -> DataFrame:
    """Return cleaned orders whose date is probably month-first, with that interpretation as ``likely_date``.

    Cleaning parses ``03/04/2024`` as 3 April and ``12/31/2024`` as null. The load time resolves the ambiguity: an
    order is returned if the month-first date is within ``grace_days`` before its load and the cleaned date is not.
    """

    def is_within_grace_period(date_column: str) -> Column:
        return (
            datediff(utc_day(LOAD_TIME), date_column)
            .between(0, grace_days)
            .eqNullSafe(True)
        )

    raw_date = col("order_date")
    return (
        rules.clean(
            bronze,
            raw_order_date=raw_date,
            likely_date=parse_date(raw_date, MONTH_FIRST_LAYOUTS),
        )
        .filter(
            is_within_grace_period("likely_date")
            & ~is_within_grace_period("order_date")
        )
        .select(
            "order_id",
            "raw_order_date",
            "order_date",
            "likely_date",
            LOAD_TIME,
            "total_amount",
        )
    )


def find_total_mismatches(
    bronze: DataFrame, rules: OrderRules = ORDERS, tolerance: float = 0.01
) -> DataFrame:
    """Return cleaned orders whose stated total is missing, cannot be verified, or is off by more than ``tolerance``."""
    stated = col("stated_total")
    computed = col("computed_total")
    problem = (
        when(computed.isNull(), "no_computed_total")
        .when(stated.isNull(), "no_stated_total")
        .when(F.round(F.abs(stated - computed), 4) > tolerance, "differs")
    )
    return (
        rules.clean(bronze, stated_total=to_double(col("total_amount")))
        .withColumnRenamed("total_amount", "computed_total")
        .select(
            "order_id",
            problem.alias("problem"),
            stated,
            computed,
            (stated - computed).alias("difference"),
        )
        .dropna(subset="problem")
    )


def discount_impact(bronze: DataFrame, rules: OrderRules = ORDERS) -> DataFrame:
    """Compare current revenue with the revenue if percentages were parsed literally, per raw discount value."""
    percent = regexp_extract(
        replace("raw_discount", lit(" ")), _PERCENTAGE_PATTERN, 1
    ).try_cast("double")
    proposed_discount = coalesce(percent / 100, "discount")
    gross = col("gross").cast("double")
    return (
        rules.clean(bronze, raw_discount=col("discount"))
        .groupBy("raw_discount", "discount")
        .agg(
            F.count("*").alias("order_count"),
            F.sum(col("quantity") * col("unit_price")).alias("gross"),
        )
        .select(
            "raw_discount",
            "order_count",
            col("discount").alias("current_discount"),
            proposed_discount.alias("proposed_discount"),
            (gross * (1 - col("discount"))).alias("current_revenue"),
            (gross * (1 - proposed_discount)).alias("proposed_revenue"),
        )
    )


def flag_price_outliers(
    priced_orders: DataFrame, factor: int = 3, min_orders: int = 5
) -> DataFrame:
    """Flag price outliers, adding each product's exact ``median_price`` and its ``priced_orders`` count.

    Expects materialized orders with a non-null product and price. ``direction`` is ``high`` or ``low`` for a price
    more than ``factor`` times above or below the median, and null otherwise. Products with fewer than ``min_orders``
    prices or a non-positive median are not evaluated.
    """
    median_positions = {
        "lower": lambda count: floor((count - 1) / 2),
        "upper": lambda count: floor(count / 2),
    }
    # Keep the median as a decimal for the comparison, so that a price exactly on a threshold is never flagged.
    price = col("unit_price")
    median = col("median")
    medians = (
        values_at_positions(
            priced_orders, ["product_id"], "unit_price", median_positions
        )
        .select(
            "product_id",
            "value_count",
            ((col("lower") + col("upper")) / 2).alias("median"),
        )
        .filter((col("value_count") >= min_orders) & (median > 0))
    )
    direction = when(price > median * factor, "high").when(
        price * factor < median, "low"
    )
    return skew_join(
        priced_orders, materialize(medians), ["product_id"], scatter_by=["order_id"]
    ).select(
        *priced_orders.columns,
        median.cast("double").alias("median_price"),
        col("value_count").alias("priced_orders"),
        direction.alias("direction"),
    )


def find_price_outliers(
    orders: DataFrame, factor: int = 3, min_orders: int = 5
) -> DataFrame:
    """Return the orders that :func:`flag_price_outliers` flags as far above or below their product's median price."""
    required_columns = ["product_id", "unit_price"]
    priced_orders = materialize(
        orders.select("order_id", *required_columns).dropna(subset=required_columns)
    )
    return flag_price_outliers(priced_orders, factor, min_orders).dropna(
        subset="direction"
    )


def impute_missing_prices(orders: DataFrame) -> DataFrame:
    """Return orders with a null price, imputing the product's lowest price from the last day that had one."""
    orders = materialize(
        orders.select(
            "order_id", "product_id", "order_date", "quantity", "unit_price", "discount"
        )
    )
    prices = (
        orders.filter("unit_price > 0")
        .groupBy("product_id", "order_date")
        .agg(F.min("unit_price").alias("price"))
    )
    return as_of_join(
        orders.filter("unit_price IS NULL"), prices, "product_id", "order_date", "known"
    ).select(
        "order_id",
        "product_id",
        "order_date",
        col("known.order_date").alias("price_date"),
        col("known.price").alias("filled_price"),
        line_total(col("quantity"), col("known.price"), col("discount")).alias(
            "filled_total"
        ),
    )
