"""Predefined queries that run the layer jobs on a dataset folder. Each writes to its own temporary warehouse."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans import bronze, export, gold, silver, star
from tillhouse.plans.refresh import refresh, refresh_status
from tillhouse.rules import CUSTOMERS, ORDERS
from tillhouse.sources.dataset import Dataset
from tillhouse.sources.warehouse import Warehouse


def bronze_orders_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the order files into the bronze order table, adding only the ingestion timestamp."""
    return bronze.load_orders(
        Warehouse.temporary(spark), Dataset(spark, data_dir).restore_order_files()
    )


def bronze_customers_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the customer files into the bronze customer table, adding only the ingestion timestamp."""
    return bronze.load_customers(
        Warehouse.temporary(spark), Dataset(spark, data_dir).restore_customer_files()
    )


def silver_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the landed orders into the silver table: one typed row per order, with a recomputed total."""
    return silver.publish(
        Warehouse.temporary(spark), ORDERS, Dataset(spark, data_dir).landed_orders
    )


def silver_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the landed customers into the silver table: the latest record per customer, if its email is valid."""
    return silver.publish(
        Warehouse.temporary(spark), CUSTOMERS, Dataset(spark, data_dir).landed_customers
    )


def order_id_duplicate_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and distinct order ids before and after deduplication."""
    return silver.deduplication_report(Dataset(spark, data_dir).landed_orders, ORDERS)


def gold_dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the customer dimension from the stored silver customers."""
    warehouse = Warehouse.temporary(spark)
    warehouse.write("silver_customers", Dataset(spark, data_dir).clean_customers())
    return gold.publish_customer_dimension(warehouse)


def gold_fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the sales fact, aggregated by product, customer and day, from the stored silver tables."""
    return gold.publish_sales_fact(_silver_warehouse(spark, data_dir))


def sales_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each clean order with customer attributes and its year, month and day."""
    dataset = Dataset(spark, data_dir)
    return gold.enrich_sales(
        dataset.clean_orders(),
        dataset.clean_customers(),
        skewed_like=dataset.landed_orders,
    )


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the product dimension, resolving conflicting names and categories to the most frequent value."""
    orders = Dataset(spark, data_dir).clean_orders()
    return Warehouse.temporary(spark).write(
        "gold_dim_product", star.build_product_dimension(orders)
    )


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a date dimension covering every day from the first order to the last."""
    orders = Dataset(spark, data_dir).clean_orders()
    return Warehouse.temporary(spark).write(
        "gold_dim_date", star.build_date_dimension(orders)
    )


def star_schema_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish four dimensions and an order fact that references them, and check referential integrity."""
    warehouse = _silver_warehouse(spark, data_dir)
    star.publish_star_schema(warehouse)
    return star.read_fact_with_natural_keys(warehouse)


def bi_monthly_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the sales fact as CSV files partitioned by month, verify them, and return the manifest."""
    warehouse = _silver_warehouse(spark, data_dir)
    return export.export_by_month(
        gold.publish_sales_fact(warehouse), (warehouse.root / "export").path
    )


def files_to_silver_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both sets of files into bronze and stop after building the silver orders."""
    warehouse = Warehouse.temporary(spark)
    refresh(
        warehouse, *Dataset(spark, data_dir).restore_files(), stop_after="silver_orders"
    )
    return warehouse.read("silver_orders")


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline from CSV files to all six tables, and return the sales fact."""
    warehouse = Warehouse.temporary(spark)
    refresh(warehouse, *Dataset(spark, data_dir).restore_files())
    return warehouse.read("gold_fact_sales")


def full_refresh_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop the pipeline after the silver orders, resume it, and report which run wrote each table."""
    folders = Dataset(spark, data_dir).restore_files()
    warehouse = Warehouse.temporary(spark)
    refresh(warehouse, *folders, stop_after="silver_orders")
    reopened = Warehouse(spark, warehouse.root.path)
    refresh(reopened, *folders, resume=True)
    return refresh_status(reopened)


def _silver_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    silver.publish_silver_tables(
        warehouse, dataset.landed_orders, dataset.landed_customers
    )
    return warehouse
