"""Customer identity resolution queries over a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.identity import best_known, clusters, lookalikes, match_model
from tillhouse.sources.dataset import Dataset
from tillhouse.sources.warehouse import Warehouse


def best_known_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid value of each field per customer id, including customers dropped from silver."""
    dataset = Dataset(spark, data_dir)
    return best_known.build_golden_records(
        dataset.landed_customers.union(dataset.customer_feed)
    )


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customer ids that are transitively linked by shared e-mail addresses or phone numbers."""
    return clusters.identity_clusters(Dataset(spark, data_dir).landed_customers)


def merged_customer_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the customer-to-cluster mapping and one master record per cluster with loyalty points and sales."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    customer_clusters = warehouse.write(
        "gold_customer_clusters", clusters.identity_clusters(dataset.landed_customers)
    )
    master_records = clusters.build_master_records(
        customer_clusters, dataset.clean_customers(), dataset.clean_orders()
    )
    return warehouse.write("gold_master_customers", master_records)


def similar_customer_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find possible duplicate customers: same birth date and city, with names at most two edits apart."""
    return lookalikes.find_similar_pairs(Dataset(spark, data_dir).clean_customers())


def customer_match_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate match probabilities for customer record pairs with an unsupervised model."""
    dataset = Dataset(spark, data_dir)
    return match_model.match_probabilities(
        dataset.landed_customers.union(dataset.customer_feed)
    )
