"""Quarantine for rows rejected by cleaning and for entire loads that fail the quality gate."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, greatest, lit, when

from tillhouse.errors import DataCheckError
from tillhouse.functions.aggregates import count_by_condition
from tillhouse.functions.text import is_missing
from tillhouse.operators.joins import skew_join
from tillhouse.rules import CUSTOMERS, ORDERS, CustomerRules, OrderRules, CleaningRules
from tillhouse.schemas import LOAD_TIME
from tillhouse.scratch import materialize
from tillhouse.session import run_concurrently
from tillhouse.sources.warehouse import Warehouse

MAX_ERROR_RATE = 0.2


def quarantine_orders(
    warehouse: Warehouse, bronze: DataFrame, rules: OrderRules = ORDERS
) -> DataFrame:
    """Split bronze orders into ``silver_orders`` and ``quarantine_orders``; return the latter.

    Quarantined rows are unchanged except for an added ``reason``: ``duplicate``, or the quantity validation error.
    """
    versions = materialize(rules.flag_latest(bronze))
    return _write_silver_and_quarantine(
        warehouse,
        rules,
        bronze,
        versions,
        _get_rejected_rows(versions, rules, "duplicate"),
    )


def quarantine_customers(
    warehouse: Warehouse, bronze: DataFrame, rules: CustomerRules = CUSTOMERS
) -> DataFrame:
    """Split bronze customers into ``silver_customers`` and ``quarantine_customers``; return the latter.

    ``reason`` is ``superseded``, or the email validation error. ``could_restore`` flags versions
    that have a valid email address but whose customer is missing from silver.
    """
    versions = materialize(rules.flag_latest(bronze))
    rejected_keys = versions.filter(col("chosen") & ~rules.accepts()).select(
        rules.key, lit(True).alias("could_restore")
    )
    rejected = skew_join(
        _get_rejected_rows(versions, rules, "superseded"),
        rejected_keys,
        [rules.key],
        nulls_match=True,
    )
    rejected = rejected.withColumn(
        "could_restore", col("could_restore").isNotNull() & rules.accepts()
    )
    return _write_silver_and_quarantine(warehouse, rules, bronze, versions, rejected)


def score_loads(
    bronze: DataFrame,
    rules: OrderRules = ORDERS,
    max_error_rate: float = MAX_ERROR_RATE,
) -> DataFrame:
    """Count rows failing each check per order load. ``verdict`` is ``hold`` if any rate exceeds ``max_error_rate``."""
    error_conditions = {"missing_ids": is_missing(rules.key), **rules.faults()}
    scores = bronze.groupBy(LOAD_TIME).agg(
        count("*").alias("row_count"), *count_by_condition(error_conditions)
    )
    worst_error_rate = greatest(*error_conditions) / col("row_count")
    return scores.withColumn(
        "verdict", when(worst_error_rate > max_error_rate, "hold").otherwise("pass")
    )


def apply_quality_gate(
    warehouse: Warehouse,
    bronze: DataFrame,
    rules: OrderRules = ORDERS,
    max_error_rate: float = MAX_ERROR_RATE,
) -> DataFrame:
    """Route each order load in full to ``bronze_accepted_orders`` or ``quarantine_order_loads``; return the scores."""
    scores = warehouse.write(
        "bronze_load_scores", score_loads(bronze, rules, max_error_rate)
    )
    failed_loads = scores.filter(col("verdict") == "hold").select(LOAD_TIME)
    accepted = skew_join(bronze, failed_loads, [LOAD_TIME], "anti").select(
        bronze.columns
    )
    quarantined = skew_join(bronze, failed_loads, [LOAD_TIME], "semi").select(
        bronze.columns
    )
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.write("bronze_accepted_orders", accepted),
        lambda: warehouse.write("quarantine_order_loads", quarantined),
    )
    return scores


def _get_rejected_rows(
    versions: DataFrame, rules: CleaningRules, duplicate_reason: str
) -> DataFrame:
    is_latest = col("chosen")
    reason = when(is_latest, rules.rejection()).otherwise(duplicate_reason)
    return (
        versions.filter(~(is_latest & rules.accepts()))
        .withColumn("reason", reason)
        .drop("chosen")
    )


def _write_silver_and_quarantine(
    warehouse: Warehouse,
    rules: CleaningRules,
    bronze: DataFrame,
    versions: DataFrame,
    rejected: DataFrame,
) -> DataFrame:
    quarantine_table = f"quarantine_{rules.source}"
    silver_count, rejected_count, bronze_count = run_concurrently(
        warehouse.spark,
        lambda: warehouse.write(
            f"silver_{rules.source}", rules.finish(versions.filter("chosen"))
        ).count(),
        lambda: warehouse.write(quarantine_table, rejected).count(),
        bronze.count,
    )
    if silver_count + rejected_count != bronze_count:
        raise DataCheckError(
            f"{silver_count} kept and {rejected_count} quarantined {rules.source} out of {bronze_count}"
        )
    return warehouse.read(quarantine_table)
