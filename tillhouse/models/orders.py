"""Order-level models: return risk and discount response."""

from datetime import date

from pyspark.ml.feature import FeatureHasher
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    covar_pop,
    greatest,
    lit,
    log1p,
    rint,
    try_divide,
    var_pop,
    when,
)

from tillhouse.functions.aggregates import alias_columns
from tillhouse.functions.numbers import snap_to_zero
from tillhouse.functions.text import label
from tillhouse.models import CUTOFF_DATE
from tillhouse.models.logistic import with_predicted_probability
from tillhouse.scratch import materialize

# Prices and quantities are binned on a log scale, in steps of roughly 25%.
_LOG_STEPS = 4


def return_risk(orders: DataFrame, cut_off: date = CUTOFF_DATE) -> DataFrame:
    """Predict the return probability of delivered and returned orders from ``cut_off`` on, training on earlier ones.

    Uses only features known at checkout. Feature hashing keeps the model size fixed and handles nulls
    and unseen stores or categories. Numeric features are binned, so an order history of any size
    aggregates to a bounded number of distinct training examples.
    """
    features = {
        "category": col("category"),
        "store": label("store_location"),
        "payment_method": label("payment_method"),
        "discount": when(col("discount").between(0, 1), rint(col("discount") * 100)),
        "log_price": rint(log1p(greatest(col("unit_price"), lit(0))) * _LOG_STEPS),
        "has_price": coalesce(col("unit_price") > 0, lit(False)),
        "log_quantity": rint(log1p("quantity") * _LOG_STEPS),
    }
    status = label("order_status")
    order_date = col("order_date")
    labelled_df = materialize(
        orders.filter(
            order_date.isNotNull() & status.isin("DELIVERED", "RETURNED")
        ).select(
            "order_id",
            order_date,
            (status == "RETURNED").alias("was_returned"),
            *alias_columns(features)
        )
    )
    train_df = materialize(
        labelled_df.filter(order_date < cut_off)
        .groupBy(*features, col("was_returned").alias("label"))
        .count()
    )
    hash_features = FeatureHasher(
        inputCols=list(features), outputCol="features", numFeatures=2**14
    ).transform
    scored_df = with_predicted_probability(
        hash_features(train_df),
        hash_features(labelled_df.filter(order_date >= cut_off)),
        penalty=5e-3,
    )
    return scored_df.select("order_id", order_date, "was_returned", "probability")


def discount_response(orders: DataFrame) -> DataFrame:
    """Fit a least-squares regression of quantity on discount per category, using orders with a discount in [0, 1]."""
    discount = col("discount")
    quantity = col("quantity")
    discounts_vary = F.min(discount) < F.max(discount)
    quantities_vary = F.min(quantity) < F.max(quantity)
    covariance = covar_pop(discount, quantity)
    raw_slope = when(
        quantities_vary, try_divide(covariance, var_pop(discount))
    ).otherwise(0.0)
    slope = when(discounts_vary, raw_slope)
    fit_stats = {
        "slope": slope,
        "intercept": avg(quantity) - slope * avg(discount),
        "r_squared": when(
            quantities_vary, try_divide(slope * covariance, var_pop(quantity))
        ),
    }
    stat_cols = [
        snap_to_zero(value, 1e-12).alias(name) for name, value in fit_stats.items()
    ]
    return (
        orders.filter(discount.between(0, 1))
        .groupBy("category")
        .agg(count("*").alias("order_count"), *stat_cols)
    )
