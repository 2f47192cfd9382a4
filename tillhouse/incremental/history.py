"""Customer and order change history, built from the record versions that silver discards."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    struct,
    to_json,
    unix_micros,
    upper,
    when,
    xxhash64,
)

from tillhouse.functions.dates import utc_day
from tillhouse.functions.text import label, matching_condition_names
from tillhouse.operators.days import as_of_join
from tillhouse.operators.joins import skew_join
from tillhouse.operators.ordered import collapse_consecutive_runs
from tillhouse.plans.gold import DIM_CUSTOMER_COLUMNS
from tillhouse.rules import CUSTOMERS, ORDERS, CustomerRules, OrderRules
from tillhouse.schemas import LOAD_TIME
from tillhouse.scratch import materialize
from tillhouse.sources.keyed_table import KeyedTable, build_changeset
from tillhouse.sources.warehouse import Warehouse

# A change in any of these columns starts a new customer version.
TRACKED_COLUMNS = ("city", "state", "status")

MICROSECONDS_PER_HOUR = 3_600_000_000


def build_customer_versions(
    bronze: DataFrame, rules: CustomerRules = CUSTOMERS
) -> DataFrame:
    """Build numbered SCD Type 2 versions of each customer's :data:`TRACKED_COLUMNS`.

    Each version is valid from its load time until the next version's. E-mail addresses are not
    validated, because a customer's location history is useful either way.
    """
    tracked_values = {
        "city": upper("city"),
        "state": upper("state"),
        "status": rules.values()["status"],
    }
    timeline = (
        rules.latest_per_load(bronze)
        .filter(col("customer_id") != "")
        .withColumns(tracked_values)
    )
    return collapse_consecutive_runs(
        timeline, ["customer_id"], LOAD_TIME, TRACKED_COLUMNS
    ).select(
        "customer_id",
        col("run_no").cast("int").alias("version_no"),
        *TRACKED_COLUMNS,
        col(LOAD_TIME).alias("valid_from"),
        col("next_run")[LOAD_TIME].alias("valid_to"),
        col("next_run").isNull().alias("is_current"),
    )


class CustomerHistory:
    """Maintains the output of :func:`build_customer_versions` in the table ``gold_dim_customer_history``.

    Records may arrive out of order. A late-arriving record can split an existing version or combine two,
    so all records are retained and each merge rebuilds the versions of only the affected customers.
    """

    def __init__(self, warehouse: Warehouse, rules: CustomerRules = CUSTOMERS):
        self.rules = rules
        self.table = KeyedTable(
            warehouse, "gold_dim_customer_history", ["customer_id", "version_no"]
        )
        self._records = KeyedTable(
            warehouse, "bronze_customer_records", ["customer_id", LOAD_TIME, "digest"]
        )

    def merge(self, bronze: DataFrame) -> None:
        """Merge the given records, along with any that an interrupted merge stored but did not apply."""
        digest = xxhash64(to_json(struct(*self.rules.fields)))
        self._records.commit(
            self.rules.latest_per_load(bronze).withColumn("digest", digest)
        )
        records_version = self._records.version
        if checkpoint := self.table.progress:
            changed_ids = self._records.changes(
                checkpoint["records"], records_version
            ).select("customer_id")
            records = self._records.read(keys_in=changed_ids)
            updates = build_changeset(
                removed=self.table.read(keys_in=changed_ids),
                added=build_customer_versions(records, self.rules),
            )
        else:
            updates = build_customer_versions(self._records.read(), self.rules)
        self.table.commit(updates, progress={"records": records_version})

    def read(self) -> DataFrame:
        """Return all versions of all customers."""
        return self.table.read()


def join_customer_version(orders: DataFrame, versions: DataFrame) -> DataFrame:
    """Join each order to the customer version in effect at the end of the order date (UTC).

    Orders that predate the customer's first record get version 1 and are flagged as ``backdated``.
    Both inputs are read more than once, so pass materialized tables.
    """
    version_columns = ["version_no", *TRACKED_COLUMNS, "backdated"]

    def select_versions(
        condition: Column, effective_date: Column, backdated: bool
    ) -> DataFrame:
        flagged = versions.filter(condition).withColumn("backdated", lit(backdated))
        return flagged.select(
            "customer_id", effective_date.alias("order_date"), *version_columns
        )

    start_date = utc_day("valid_from")
    min_date = lit("0000-01-01").cast("date")
    is_valid_at_day_end = ~start_date.eqNullSafe(utc_day("valid_to"))
    timeline = select_versions(is_valid_at_day_end, start_date, backdated=False).union(
        select_versions(col("version_no") == 1, min_date, backdated=True)
    )
    joined = as_of_join(orders, timeline, "customer_id", "order_date", "version")
    return joined.select(
        *orders.columns, *[f"version.{name}" for name in version_columns]
    )


def dimension_changes(
    existing: DataFrame, incoming: DataFrame, rules: CustomerRules = CUSTOMERS
) -> DataFrame:
    """Return customer dimension inserts, updates and deletes from adding ``incoming`` to ``existing`` bronze rows.

    Deletes carry the old values; inserts and updates carry the new ones. Only customers in ``incoming`` are cleaned.
    """
    key, *attributes = DIM_CUSTOMER_COLUMNS
    incoming = rules.prepare(incoming)
    previous = skew_join(
        rules.prepare(existing),
        incoming.select(key).distinct(),
        [key],
        "semi",
        nulls_match=True,
    )
    old, new = col("old"), col("new")
    before, after = (
        rules.clean(df).select(struct(*DIM_CUSTOMER_COLUMNS).alias(side))
        for side, df in (("old", previous), ("new", previous.unionByName(incoming)))
    )
    is_update = old.isNotNull() & new.isNotNull()
    change_conditions = {
        name: is_update & ~old[name].eqNullSafe(new[name]) for name in attributes
    }
    return (
        before.join(after, old[key].eqNullSafe(new[key]), "full")
        .filter(~old.eqNullSafe(new))
        .select(
            *[coalesce(new, old)[name].alias(name) for name in DIM_CUSTOMER_COLUMNS],
            when(is_update, "update")
            .when(old.isNull(), "insert")
            .otherwise("delete")
            .alias("change_type"),
            matching_condition_names(change_conditions).alias("changed_columns"),
        )
    )


def status_transitions(bronze: DataFrame, rules: OrderRules = ORDERS) -> DataFrame:
    """Return the count, distinct orders, and average and maximum elapsed hours for each order status transition."""
    versions = rules.latest_per_load(bronze).select(
        "order_id", LOAD_TIME, label("order_status").alias("status")
    )
    timeline = materialize(versions.dropna())
    # Most orders have a single version and no transitions, so only sort those with multiple versions.
    multi_version_ids = materialize(
        timeline.groupBy("order_id").count().filter("count > 1").drop("count")
    )
    next_run = col("next_run")
    hours = (
        unix_micros(next_run[LOAD_TIME]) - unix_micros(LOAD_TIME)
    ) / MICROSECONDS_PER_HOUR
    return (
        collapse_consecutive_runs(
            skew_join(timeline, multi_version_ids, ["order_id"], "semi"),
            ["order_id"],
            LOAD_TIME,
            ["status"],
        )
        .filter(next_run.isNotNull())
        .groupBy(
            col("status").alias("from_status"), next_run["status"].alias("to_status")
        )
        .agg(
            count("*").alias("transitions"),
            count_distinct("order_id").alias("order_count"),
            avg(hours).alias("avg_hours"),
            F.max(hours).alias("max_hours"),
        )
    )
