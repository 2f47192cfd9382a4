"""Silver layer: one validated, typed row per order and per customer."""

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import bit_xor, col, count, count_distinct, xxhash64

from tillhouse.errors import DataCheckError
from tillhouse.functions.aggregates import sum_or_zero
from tillhouse.operators.joins import union_with_source
from tillhouse.rules import CUSTOMERS, ORDERS, CleaningRules
from tillhouse.session import run_concurrently
from tillhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def publish(
    warehouse: Warehouse, rules: CleaningRules, bronze: DataFrame | None = None
) -> DataFrame:
    """Rebuild a source's silver table from ``bronze``, which defaults to its stored bronze table.

    Logs total and distinct id counts before and after deduplication. The count and checksum of the deduplicated ids
    are observed during the write. If either differs from that of the distinct input ids,
    :class:`DataCheckError` is raised.
    """
    table = f"silver_{rules.source}"
    bronze = warehouse.read(f"bronze_{rules.source}") if bronze is None else bronze
    key, observation = col(rules.key), Observation()
    metrics = count(key).alias("ids"), bit_xor(xxhash64(key)).alias("checksum")
    deduplicated = rules.latest(bronze).observe(observation, *metrics)
    counts_by_id = rules.prepare(bronze).groupBy(key).agg(count(key).alias("rows"))
    silver_df, (id_count, distinct_count, checksum) = run_concurrently(
        warehouse.spark,
        lambda: warehouse.write(table, rules.finish(deduplicated)),
        lambda: counts_by_id.agg(sum_or_zero("rows"), *metrics).first(),
    )
    log.info(
        "%s: %d ids (%d distinct) before duplicates are removed",
        table,
        id_count,
        distinct_count,
    )
    if observation.get != {"ids": distinct_count, "checksum": checksum}:
        raise DataCheckError(
            f"{table}: the {observation.get['ids']} ids left are not the {distinct_count} distinct ones"
        )
    log.info(
        "%s: %d ids (%d distinct) after duplicates are removed",
        table,
        observation.get["ids"],
        distinct_count,
    )
    return silver_df


def publish_silver_tables(
    warehouse: Warehouse, bronze_orders: DataFrame, bronze_customers: DataFrame
) -> None:
    """Rebuild both silver tables concurrently, without the id logging and validation of :func:`publish`."""
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.write("silver_orders", ORDERS.clean(bronze_orders)),
        lambda: warehouse.write("silver_customers", CUSTOMERS.clean(bronze_customers)),
    )


def deduplication_report(bronze: DataFrame, rules: CleaningRules) -> DataFrame:
    """Count rows, ids and distinct ids ``before`` deduplication and in the actual output ``after`` it."""

    def compute_counts(df: DataFrame) -> DataFrame:
        return df.agg(
            count("*").alias("row_count"),
            count(rules.key).alias("id_count"),
            count_distinct(rules.key).alias("distinct_ids"),
        )

    return union_with_source(
        "stage",
        before=compute_counts(rules.prepare(bronze)),
        after=compute_counts(rules.latest(bronze)),
    )
