"""Recommend products a customer has not bought yet, based on similar customers' purchases.

Customers are clustered by label propagation on the customer-product graph (Raghavan, Albert and Kumara,
"Near linear time algorithm to detect community structures in large-scale networks", 2007), then
recommended the most popular products in their cluster. All purchases and products are used, but
there are no pairwise comparisons, so the cost scales linearly with the order history.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    asc_nulls_last,
    ceil,
    col,
    desc,
    explode,
    lit,
    sequence,
    when,
    xxhash64,
)

from tillhouse.functions.aggregates import most_frequent_value, sum_or_zero
from tillhouse.models import CUTOFF_DATE
from tillhouse.operators.dedup import top_n_per_key
from tillhouse.operators.joins import skew_join, union_all
from tillhouse.operators.ordered import with_row_number
from tillhouse.scratch import materialize
from tillhouse.session import partitions_for_bytes

# A customer's vote weight saturates around this many orders, so a shared account cannot dominate the product labels.
FULL_WEIGHT_ORDERS = 200

_PURCHASE_KEYS = ["customer_id", "product_id"]

# Estimated size of one candidate row if it were materialized.
_CANDIDATE_BYTES = 16


def recommend(
    orders: DataFrame, count: int = 10, cut_off: date = CUTOFF_DATE, sweeps: int = 1
) -> DataFrame:
    """Return up to ``count`` unpurchased products, best first, for each customer who bought before ``cut_off``.

    If a cluster has too few candidates, the list is filled with the products that have the most buyers overall.
    More ``sweeps`` (iterations) give fewer, broader clusters; each costs two more passes over the purchases.
    """
    history = orders.filter(col("order_date") < cut_off).dropna(subset=_PURCHASE_KEYS)
    purchases = materialize(
        history.groupBy(*_PURCHASE_KEYS).agg(F.count("*").alias("orders"))
    )
    customers = cluster_customers(purchases, sweeps)
    rankings = _rank_products_by_popularity(purchases, customers)
    ranking_depths = _required_ranking_depths(customers, rankings, count)

    # Candidates far outnumber the customer rows they are exploded from, so size the partitions by candidate count.
    [candidate_count] = ranking_depths.agg(sum_or_zero("depth")).first()
    num_partitions = max(
        partitions_for_bytes(candidate_count * _CANDIDATE_BYTES),
        orders.sparkSession.sparkContext.defaultParallelism,
    )
    ranks = explode(sequence(lit(1), "depth")).alias("place")
    required_ranks = ranking_depths.repartition(num_partitions, "customer_id").select(
        "customer_id", "chart", ranks
    )
    candidates = skew_join(
        required_ranks, rankings, ["chart", "place"], "inner", nulls_match=True
    )
    is_global = col("chart").isNull()
    unpurchased = (
        union_all([candidates, purchases])
        .repartition(num_partitions, *_PURCHASE_KEYS)
        .groupBy(*_PURCHASE_KEYS)
        .agg(
            F.min(when(~is_global, col("place"))).alias("own_place"),
            F.min(when(is_global, col("place"))).alias("common_place"),
            F.count("orders").alias("bought"),
        )
        .filter("bought = 0")
    )
    order_by = [asc_nulls_last("own_place"), asc("common_place")]
    recommendations = top_n_per_key(
        unpurchased, ["customer_id"], order_by, count, "place"
    )
    return recommendations.select("customer_id", "place", "product_id")


def cluster_customers(purchases: DataFrame, sweeps: int) -> DataFrame:
    """Return each customer's cluster label (``taste``) and their ``orders`` and ``products`` counts.

    Each product starts in its own cluster, and customers take the most frequent label among their orders.
    Each iteration relabels products by a weighted vote of their buyers, then reassigns the customers.
    ``purchases`` should be materialized.
    """
    customers = _assign_clusters(purchases.withColumn("taste", xxhash64("product_id")))
    for _ in range(sweeps):
        customer_labels = customers.select(
            "customer_id", "taste", col("orders").alias("all_orders")
        )
        # Scale the weights to integers so that sums are order-independent and the clusters are deterministic.
        vote_weight = ceil(
            1_000_000 * col("orders") / (col("all_orders") + FULL_WEIGHT_ORDERS)
        )
        product_labels = materialize(
            skew_join(purchases, customer_labels, ["customer_id"], "inner")
            .groupBy("product_id", "taste")
            .agg(F.sum(vote_weight).alias("votes"))
            .groupBy("product_id")
            .agg(most_frequent_value(col("taste"), col("votes")).alias("taste"))
        )
        customers = _assign_clusters(
            skew_join(purchases, product_labels, ["product_id"], "inner")
        )
    return customers


def _assign_clusters(labelled_purchases: DataFrame) -> DataFrame:
    return materialize(
        labelled_purchases.groupBy("customer_id", "taste")
        .agg(F.sum("orders").alias("orders"), F.count("*").alias("products"))
        .groupBy("customer_id")
        .agg(
            most_frequent_value(col("taste"), col("orders")).alias("taste"),
            F.sum("orders").alias("orders"),
            F.sum("products").alias("products"),
        )
    )


def _explode_cluster_and_global_ranking() -> Column:
    """Explode into two ranking keys: the customer's cluster label, and null for the global ranking."""
    return explode(array("taste", lit(None)))


def _required_ranking_depths(
    customers: DataFrame, rankings: DataFrame, count: int
) -> DataFrame:
    """Return the rankings needed for each customer and the ``depth`` to read them to.

    For a customer who has bought n products, the top n + ``count`` of any ranking include enough unpurchased ones.
    The global ranking is therefore needed only when the cluster ranking is shorter than that.
    """
    ranking_lengths = materialize(
        rankings.groupBy(col("chart").alias("taste")).agg(F.count("*").alias("length"))
    )
    return materialize(
        skew_join(customers, ranking_lengths, ["taste"])
        .select(
            "customer_id", "length", (col("products") + count).alias("depth"), "taste"
        )
        .withColumn("chart", _explode_cluster_and_global_ranking())
        .filter("chart IS NOT NULL OR length < depth")
        .select("customer_id", "chart", "depth")
    )


def _rank_products_by_popularity(
    purchases: DataFrame, customers: DataFrame
) -> DataFrame:
    """Rank products by buyer count, per cluster and globally. ``chart`` is the ranking key and ``place`` the rank."""
    buyer_counts = (
        skew_join(
            purchases,
            customers.select("customer_id", "taste"),
            ["customer_id"],
            "inner",
        )
        .withColumn("chart", _explode_cluster_and_global_ranking())
        .groupBy("chart", "product_id")
        .agg(F.count("*").alias("buyers"), F.sum("orders").alias("orders"))
    )
    ranked = with_row_number(
        buyer_counts, ["chart"], [desc("buyers"), desc("orders"), asc("product_id")]
    )
    return materialize(ranked.select("chart", "place", "product_id"))
