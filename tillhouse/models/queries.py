"""Query entry points that run each model on a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.models import categories, customers, demand, orders, recommendations
from tillhouse.plans.star import build_product_dimension
from tillhouse.sources.dataset import Dataset


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and monetary value (RFM)."""
    return customers.segment_customers(Dataset(spark, data_dir).clean_orders())


def repeat_purchase_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict which customers will buy again next quarter, alongside the actual outcomes."""
    return customers.repeat_purchases(Dataset(spark, data_dir).clean_orders())


def order_return_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict which orders will be returned, using features known at order time."""
    return orders.return_risk(Dataset(spark, data_dir).clean_orders())


def discount_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of units per order on discount for each category."""
    return orders.discount_response(Dataset(spark, data_dir).clean_orders())


def product_demand_smoothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth each product's monthly units into a level and a trend, and forecast the next month."""
    return demand.forecast_product_demand(Dataset(spark, data_dir).clean_orders())


def category_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast daily orders per category four weeks ahead, alongside the actuals."""
    return demand.category_forecast(Dataset(spark, data_dir).clean_orders())


def product_category_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on product names to impute missing categories."""
    return categories.predict_categories(
        build_product_dimension(Dataset(spark, data_dir).clean_orders())
    )


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten products to each customer that they have not bought yet."""
    return recommendations.recommend(Dataset(spark, data_dir).clean_orders())
