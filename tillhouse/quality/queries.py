"""Query entry points that run the data quality checks on a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.joins import union_with_source
from tillhouse.plans import gold, silver
from tillhouse.quality import (
    customers,
    estimates,
    files,
    loads,
    orders,
    profile,
    quarantine,
    rule_checks,
)
from tillhouse.quality.reconciliation import reconcile
from tillhouse.rules import CUSTOMERS, ORDERS
from tillhouse.schemas import CUSTOMER_FIELDS, ORDER_FIELDS
from tillhouse.sources.csv_files import read_csv
from tillhouse.sources.dataset import Dataset
from tillhouse.sources.warehouse import Warehouse


def orders_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine every order row that cleaning rejects, with the reason."""
    return quarantine.quarantine_orders(
        Warehouse.temporary(spark), Dataset(spark, data_dir).landed_orders
    )


def customers_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine every customer row that cleaning rejects, with the reason and whether it could restore the customer."""
    return quarantine.quarantine_customers(
        Warehouse.temporary(spark), Dataset(spark, data_dir).landed_customers
    )


def load_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each order load and quarantine those in which more than 20% of rows fail the same check."""
    return quarantine.apply_quality_gate(
        Warehouse.temporary(spark), Dataset(spark, data_dir).landed_orders
    )


def daily_load_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days with no loaded orders, or with unusually low or high volume for the weekday."""
    return loads.daily_volumes(Dataset(spark, data_dir).landed_orders)


def order_arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the cumulative share of orders by arrival delay in days, to decide when to close a sales day."""
    return loads.arrival_delays(Dataset(spark, data_dir).landed_orders)


def csv_schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each distinct CSV header with its file count, column names and inferred types."""
    dataset = Dataset(spark, data_dir)
    return union_with_source(
        "source",
        orders=files.infer_schemas_by_header(dataset.order_file_lines),
        customers=files.infer_schemas_by_header(dataset.customer_file_lines),
    )


def csv_inferred_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in the order and customer files and infer each column's type from all its values."""
    orders_dir, customers_dir = Dataset(spark, data_dir).restore_files()
    return union_with_source(
        "source",
        orders=profile.inferred_types(read_csv(spark, orders_dir, ORDER_FIELDS)),
        customers=profile.inferred_types(
            read_csv(spark, customers_dir, CUSTOMER_FIELDS)
        ),
    )


def csv_malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine CSV lines with invalid quoting or the wrong number of fields."""
    dataset = Dataset(spark, data_dir)
    malformed_lines = union_with_source(
        "source",
        orders=files.find_malformed_lines(dataset.order_file_lines),
        customers=files.find_malformed_lines(dataset.customer_file_lines),
    )
    return Warehouse.temporary(spark).write("quarantine_csv_lines", malformed_lines)


def csv_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the delivered files for header drift, empty files and duplicate deliveries."""
    dataset = Dataset(spark, data_dir)
    return union_with_source(
        "source",
        orders=files.audit_files(dataset.order_file_lines, ORDER_FIELDS),
        customers=files.audit_files(dataset.customer_file_lines, CUSTOMER_FIELDS),
    )


def csv_load_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the order files by header name instead of position, keeping each row's source file and line number."""
    parsed_orders = files.parse_rows_by_header(
        Dataset(spark, data_dir).order_file_lines, ORDER_FIELDS
    )
    return Warehouse.temporary(spark).write("bronze_orders_by_header", parsed_orders)


def csv_split_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover order records split across multiple lines by quoted newlines."""
    return files.recover_multiline_records(
        Dataset(spark, data_dir).order_file_lines, ORDER_FIELDS
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every raw column: nulls, blanks, padding, distinct values, length and most frequent value."""
    dataset = Dataset(spark, data_dir)
    return union_with_source(
        "table_name",
        landed_orders=profile.profile_columns(dataset.landed_orders, ORDER_FIELDS),
        landed_customers=profile.profile_columns(
            dataset.landed_customers, CUSTOMER_FIELDS
        ),
    )


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of every raw column in a single scan."""
    dataset = Dataset(spark, data_dir)
    return union_with_source(
        "table_name",
        landed_orders=estimates.estimate_column_cardinality(
            dataset.landed_orders, ORDER_FIELDS
        ),
        landed_customers=estimates.estimate_column_cardinality(
            dataset.landed_customers, CUSTOMER_FIELDS
        ),
    )


def approx_frequent_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ids and stores that appear in roughly 0.5% or more of raw orders."""
    return estimates.estimate_frequent_values(Dataset(spark, data_dir).landed_orders)


def order_cleaning_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the raw and cleaned date, category, quantity, price, discount and total of every raw order."""
    return rule_checks.trace_cleaning(Dataset(spark, data_dir).landed_orders, ORDERS)


def customer_cleaning_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the raw and cleaned gender, dates, points and status of every raw customer."""
    return rule_checks.trace_cleaning(
        Dataset(spark, data_dir).landed_customers, CUSTOMERS
    )


def category_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every raw category spelling with its normalized category, to show gaps in the mapping."""
    return rule_checks.category_spellings(Dataset(spark, data_dir).landed_orders)


def top_cleaning_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the 20 most frequent raw values that each cleaning rule fails to parse."""
    dataset = Dataset(spark, data_dir)
    order_failures = rule_checks.cleaning_losses(dataset.landed_orders, ORDERS)
    return order_failures.union(
        rule_checks.cleaning_losses(dataset.landed_customers, CUSTOMERS)
    )


def raw_value_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the format patterns of raw dates, numbers and codes, to show which formats the rules do not support."""
    dataset = Dataset(spark, data_dir)
    order_patterns = rule_checks.value_shapes(dataset.landed_orders, ORDERS)
    return order_patterns.union(
        rule_checks.value_shapes(dataset.landed_customers, CUSTOMERS)
    )


def rule_change_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the silver values that the proposed extensions of the cleaning rules would change or recover."""
    dataset = Dataset(spark, data_dir)
    order_changes = rule_checks.preview_rule_change(
        dataset.landed_orders, ORDERS, rule_checks.PROPOSED_ORDERS
    )
    return order_changes.union(
        rule_checks.preview_rule_change(
            dataset.landed_customers, CUSTOMERS, rule_checks.PROPOSED_CUSTOMERS
        )
    )


def feed_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure distribution drift between the order feed and the loaded history."""
    dataset = Dataset(spark, data_dir)
    return profile.drift(dataset.landed_orders, dataset.order_feed)


def duplicate_order_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show which duplicated order ids have conflicting values, and in which columns."""
    return orders.find_duplicate_conflicts(Dataset(spark, data_dir).landed_orders)


def double_entered_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate orders entered under different ids."""
    return orders.find_duplicate_entries(Dataset(spark, data_dir).clean_orders())


def month_first_order_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose date is probably in month-first format, based on their load time."""
    return orders.find_month_first_dates(Dataset(spark, data_dir).landed_orders)


def stated_total_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose point-of-sale total does not match the recomputed total."""
    return orders.find_total_mismatches(Dataset(spark, data_dir).landed_orders)


def discount_mapping_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how revenue would change if percentage discounts were parsed literally."""
    return orders.discount_impact(Dataset(spark, data_dir).landed_orders)


def unit_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag prices more than three times above or below their product's median, e.g. due to a missing decimal point."""
    return orders.find_price_outliers(Dataset(spark, data_dir).clean_orders())


def missing_price_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing or unparseable order prices from the product's last known price."""
    return orders.impute_missing_prices(Dataset(spark, data_dir).clean_orders())


def unmatched_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the buyer ids with no matching cleaned customer, with the reason and the affected revenue."""
    dataset = Dataset(spark, data_dir)
    return customers.find_unmatched_buyers(
        dataset.clean_orders(), dataset.clean_customers(), dataset.landed_customers
    )


def customer_date_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers whose dates parse but are logically impossible."""
    dataset = Dataset(spark, data_dir)
    return customers.find_date_violations(
        dataset.clean_customers(), dataset.clean_orders()
    )


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver and gold, then reconcile order row counts and revenue across the layers by month."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    silver.publish_silver_tables(
        warehouse, dataset.landed_orders, dataset.landed_customers
    )
    gold.publish_sales_fact(warehouse)
    return reconcile(warehouse, dataset.landed_orders)
