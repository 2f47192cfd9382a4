"""Cluster customer ids by shared contact details and build one master record per cluster."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    lit,
    struct,
    unix_micros,
)

from tillhouse.functions.aggregates import sum_or_zero
from tillhouse.identity.contacts import email_key, phone_key
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import skew_join
from tillhouse.plans.gold import sales_per_buyer
from tillhouse.rules import CUSTOMERS
from tillhouse.schemas import LOAD_TIME
from tillhouse.scratch import materialize


def identity_clusters(bronze: DataFrame) -> DataFrame:
    """Return each customer id with its cluster id (the smallest member id) and cluster size.

    Ids belong to the same cluster if they are linked, directly or transitively, by a shared e-mail
    address or phone number in any version of their records.
    """
    contact = explode(array(email_key(col("email")), phone_key(col("phone"))))
    records = CUSTOMERS.prepare(bronze).filter(col("customer_id") != "")
    contacts = materialize(
        records.select("customer_id", contact.alias("contact")).distinct()
    )
    return assign_clusters(
        contacts.select("customer_id").distinct(),
        link_by_shared_keys(contacts, ["contact"]),
    )


def link_by_shared_keys(df: DataFrame, join_keys: list[str]) -> DataFrame:
    """Link each ``customer_id`` to ``first_id``, the smallest id with the same non-null ``join_keys``.

    Self-links are dropped. This gives the same connected components as linking all pairs, with at most
    one edge per row however frequent a key is.
    """
    df = df.dropna(subset=join_keys)
    min_ids = df.groupBy(*join_keys).agg(
        F.min("customer_id").alias("first_id"), count("*").alias("rows")
    )
    linked = skew_join(df, min_ids.filter("rows > 1"), join_keys, "inner")
    return linked.filter("first_id != customer_id").select("first_id", "customer_id")


def assign_clusters(ids: DataFrame, edges: DataFrame) -> DataFrame:
    """Assign ``cluster_id`` and ``cluster_size`` to each ``customer_id`` in ``ids`` from the id pairs in ``edges``."""
    components = connected_components(edges).toDF("customer_id", "component")
    clusters = components.groupBy("component").agg(
        F.min("customer_id").alias("cluster_id"), count("*").alias("cluster_size")
    )
    return ids.join(
        skew_join(components, clusters, ["component"]), "customer_id", "left"
    ).select(
        "customer_id",
        coalesce("cluster_id", "customer_id").alias("cluster_id"),
        coalesce("cluster_size", lit(1)).alias("cluster_size"),
    )


def build_master_records(
    clusters: DataFrame, customers: DataFrame, orders: DataFrame
) -> DataFrame:
    """Return one row per cluster with its latest silver customer's name and e-mail, and total points and sales."""
    record = struct(
        (-unix_micros(LOAD_TIME)).alias("age"),
        col("customer_id").alias("master_id"),
        "customer_name",
        "email",
    )
    measures = ["loyalty_points", "order_count", "revenue"]
    return (
        clusters.join(
            customers.select("customer_id", "loyalty_points", record.alias("record")),
            "customer_id",
            "left",
        )
        .join(sales_per_buyer(orders), "customer_id", "left")
        .groupBy("cluster_id", "cluster_size")
        .agg(
            F.min("record").alias("master"),
            *[sum_or_zero(name).alias(name) for name in measures]
        )
        .select(
            "cluster_id",
            "cluster_size",
            "master.master_id",
            "master.customer_name",
            "master.email",
            *measures
        )
    )
