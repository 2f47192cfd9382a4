"""Rule-based detection of possible duplicate customers: exact match on birth date and city, fuzzy match on name."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, least, lit, lower

from tillhouse.operators.joins import skew_join
from tillhouse.operators.similarity import find_similar_texts
from tillhouse.scratch import materialize
from tillhouse.session import shuffle_partitions


def find_similar_pairs(customers: DataFrame, max_edits: int = 2) -> DataFrame:
    """Return all silver customer pairs with the same birth date and city and names within ``max_edits`` edits.

    Matching is case-insensitive. Distinct names are matched first and then joined back to customers, so the
    cost scales with the number of customers and output pairs rather than quadratically with block size.
    """
    blocking_keys = ["date_of_birth", "city"]
    normalised = materialize(
        customers.select(
            "customer_id",
            "date_of_birth",
            *[lower(name).alias(name) for name in ("city", "customer_name", "email")],
        ).filter(
            "date_of_birth IS NOT NULL AND customer_id != '' AND customer_name != '' AND city != ''"
        )
    )
    name = col("customer_name")
    duplicates = normalised.groupBy(*blocking_keys, name).count().filter("count > 1")
    name_pairs = materialize(
        find_similar_texts(
            normalised, blocking_keys, "customer_name", max_edits
        ).unionByName(
            duplicates.select(
                *blocking_keys,
                name.alias("text_a"),
                name.alias("text_b"),
                lit(0).alias("distance"),
            )
        )
    )

    def build_join_side(side: str) -> DataFrame:
        column_mapping = {
            "customer_name": f"text_{side}",
            "customer_id": f"id_{side}",
            "email": f"email_{side}",
        }
        return normalised.withColumnsRenamed(column_mapping)

    left_matches = skew_join(
        build_join_side("a"), name_pairs, [*blocking_keys, "text_a"], "inner"
    )
    repartitioned = left_matches.repartition(
        shuffle_partitions(customers.sparkSession), "id_a"
    )
    return (
        skew_join(
            repartitioned, build_join_side("b"), [*blocking_keys, "text_b"], "inner"
        )
        .filter("distance > 0 OR id_a < id_b")
        .select(
            least("id_a", "id_b").alias("customer_id_a"),
            greatest("id_a", "id_b").alias("customer_id_b"),
            col("distance").alias("name_distance"),
            (col("email_a") == col("email_b")).alias("same_email"),
        )
    )
