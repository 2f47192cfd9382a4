"""Query entry points for the incremental jobs: each runs an initial load of the landed rows, then applies the feeds."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.incremental import history, restatement
from tillhouse.incremental.files import FileLoader
from tillhouse.incremental.gold import merge_sales
from tillhouse.incremental.silver import MergedSilver
from tillhouse.rules import CUSTOMERS, ORDERS, CleaningRules
from tillhouse.scratch import materialize
from tillhouse.session import run_concurrently
from tillhouse.sources.dataset import Dataset
from tillhouse.sources.replay import FileReplay, split_at_median_load_time
from tillhouse.sources.warehouse import Warehouse


def bronze_new_files_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the customer files in two runs, skipping already loaded and duplicate files, and return the load log."""
    replay = FileReplay.of_files(
        Dataset(spark, data_dir).customer_csv_lines(), instalments=2
    )
    loader = FileLoader(Warehouse.temporary(spark), CUSTOMERS)
    for batch_index in range(2):
        replay.deliver(batch_index)
        loader.load_new_files(replay.inbox.path)
    return loader.log().drop("fingerprint", "path")


def silver_orders_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the order feed into the silver orders table in two batches."""
    dataset = Dataset(spark, data_dir)
    return _merge_batches(spark, ORDERS, dataset.landed_orders, dataset.order_feed)


def silver_customers_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the customer feed into the silver customers table in two batches."""
    dataset = Dataset(spark, data_dir)
    return _merge_batches(
        spark, CUSTOMERS, dataset.landed_customers, dataset.customer_feed
    )


def gold_fact_sales_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the sales fact table from both feeds, recomputing only the affected rows."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    orders = MergedSilver(warehouse, ORDERS)
    customers = MergedSilver(warehouse, CUSTOMERS)
    merge_sales(orders, customers, dataset.landed_orders, dataset.landed_customers)
    return merge_sales(
        orders, customers, dataset.order_feed, dataset.customer_feed
    ).read()


def monthly_revenue_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite only the month partitions affected by the order feed, and report their metrics before and after."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    orders = MergedSilver(warehouse, ORDERS)
    orders.merge(dataset.landed_orders)
    published_version = orders.table.version
    run_concurrently(
        spark,
        lambda: restatement.publish_by_month(warehouse, orders.read(published_version)),
        lambda: orders.merge(dataset.order_feed),
    )
    return restatement.restate(warehouse, orders.since(published_version))


def monthly_revenue_vintages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's order count and revenue as of the end of every load month that changed them."""
    dataset = Dataset(spark, data_dir)
    return restatement.revenue_vintages(dataset.landed_orders.union(dataset.order_feed))


def dim_customer_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the inserts, updates and deletes that the customer feed causes in the customer dimension."""
    dataset = Dataset(spark, data_dir)
    changes = history.dimension_changes(dataset.landed_customers, dataset.customer_feed)
    return Warehouse.temporary(spark).write("gold_dim_customer_changes", changes)


def dim_customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of each customer's city, state and status."""
    dataset = Dataset(spark, data_dir)
    customer_history = history.CustomerHistory(Warehouse.temporary(spark))
    customer_history.merge(dataset.landed_customers)
    customer_history.merge(dataset.customer_feed)
    return customer_history.read()


def sales_by_customer_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each order with its customer's city, state and status using a point-in-time join."""
    dataset = Dataset(spark, data_dir)
    orders, customer_versions = run_concurrently(
        spark,
        lambda: materialize(
            dataset.clean_orders().select(
                "order_id", "order_date", "customer_id", "total_amount"
            )
        ),
        lambda: materialize(
            history.build_customer_versions(
                dataset.landed_customers.union(dataset.customer_feed)
            )
        ),
    )
    return history.join_customer_version(orders, customer_versions)


def order_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report order status transitions and their durations."""
    dataset = Dataset(spark, data_dir)
    return history.status_transitions(dataset.landed_orders.union(dataset.order_feed))


def _merge_batches(
    spark: SparkSession, rules: CleaningRules, initial_load: DataFrame, feed: DataFrame
) -> DataFrame:
    silver = MergedSilver(Warehouse.temporary(spark), rules)
    _, batches = run_concurrently(
        spark,
        lambda: silver.merge(initial_load),
        lambda: split_at_median_load_time(feed),
    )
    for batch in batches:
        silver.merge(batch)
    return silver.read()
