"""Query entry points that run the business reports against a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.reports import customers, finance, products, sales, stores
from tillhouse.sources.dataset import Dataset
from tillhouse.sources.warehouse import Warehouse


def revenue_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sales KPIs: orders, buyers, units, revenue and average order value."""
    return sales.sales_kpis(Dataset(spark, data_dir).clean_orders())


def monthly_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly sales with month-over-month and year-over-year ratios and year-to-date revenue."""
    return sales.monthly_trend(Dataset(spark, data_dir).clean_orders())


def category_sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare categories by revenue, price range and exact order value percentiles."""
    return sales.category_summary(Dataset(spark, data_dir).clean_orders())


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the sales cube by year, category and customer state, including subtotals."""
    dataset = Dataset(spark, data_dir)
    cube = sales.sales_cube(dataset.clean_orders(), dataset.clean_customers())
    return Warehouse.temporary(spark).write("gold_sales_cube", cube)


def sales_by_age_and_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down category sales by the customer's gender and age on the order date."""
    dataset = Dataset(spark, data_dir)
    return sales.by_age_and_gender(
        dataset.clean_orders(),
        dataset.clean_customers(),
        skewed_like=dataset.landed_orders,
    )


def stratified_order_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic sample of up to 100 clean orders per category for manual review."""
    return sales.stratified_sample(Dataset(spark, data_dir).clean_orders())


def monthly_net_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down monthly gross revenue into discounts, cancellations, returns and net revenue."""
    return finance.net_sales(Dataset(spark, data_dir).clean_orders())


def category_revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each category's yearly revenue change into volume, price, new product and dropped product effects."""
    return finance.revenue_bridge(Dataset(spark, data_dir).clean_orders())


def store_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each store's orders by status, such as cancelled or returned."""
    return stores.status_counts(Dataset(spark, data_dir).clean_orders())


def store_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each store's daily revenue with moving averages over one and four weeks."""
    return stores.daily_revenue(Dataset(spark, data_dir).clean_orders())


def payment_mix_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot monthly store revenue into one column per payment method."""
    return stores.payment_mix(Dataset(spark, data_dir).clean_orders())


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each store's median and upper quantiles of order value."""
    return stores.order_value_quantiles(Dataset(spark, data_dir).clean_orders())


def top_products_by_category_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top five products by revenue in each category and month."""
    return products.top_by_category_month(Dataset(spark, data_dir).clean_orders())


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all products by revenue and classify them as A, B or C by cumulative share."""
    return products.abc_classes(Dataset(spark, data_dir).clean_orders())


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each product's list prices and their effective months from order unit prices."""
    return products.price_history(Dataset(spark, data_dir).clean_orders())


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of products that customers buy on the same day, with confidence and lift."""
    return products.frequently_bought_together(Dataset(spark, data_dir).clean_orders())


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent itemsets of up to four products as bundle candidates."""
    return products.bundle_candidates(Dataset(spark, data_dir).clean_orders())


def customer_order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize lifetime orders, revenue, purchase cadence and favourite category for each silver customer."""
    dataset = Dataset(spark, data_dir)
    return customers.order_summary(dataset.clean_orders(), dataset.clean_customers())


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every buyer from 1 to 5 on recency, frequency and monetary value."""
    return customers.rfm_scores(Dataset(spark, data_dir).clean_orders())


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention and revenue for customer cohorts defined by registration month."""
    dataset = Dataset(spark, data_dir)
    return customers.cohort_retention(dataset.clean_orders(), dataset.clean_customers())


def lapsed_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List customers marked active who have not ordered for 180 days, for a win-back campaign."""
    dataset = Dataset(spark, data_dir)
    return customers.find_lapsed_customers(
        dataset.clean_orders(), dataset.clean_customers()
    )


def rolling_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each sales day's first-time buyers and the distinct buyers over the last 1, 7 and 30 days."""
    return customers.rolling_buyer_counts(Dataset(spark, data_dir).clean_orders())


def approx_buyers_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write monthly buyer sketches per category and roll them up into monthly, yearly and all-time estimates."""
    sketches = customers.monthly_buyer_sketches(Dataset(spark, data_dir).clean_orders())
    return customers.estimate_buyers_by_period(
        Warehouse.temporary(spark).write("gold_buyer_sketches", sketches)
    )
