"""Gold tables maintained incrementally from merged silver tables by recomputing only the affected rows."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tillhouse.functions.aggregates import sum_or_zero
from tillhouse.functions.money import (
    EXACT,
    OUTSIZED,
    split_amount,
    combine_amount_parts,
)
from tillhouse.incremental.silver import Advance, MergedSilver
from tillhouse.operators.joins import hash_prefixed_join, union_all
from tillhouse.plans import gold
from tillhouse.scratch import materialize
from tillhouse.session import run_concurrently
from tillhouse.sources.keyed_table import SIGN_COLUMN, KeyedTable, build_changeset
from tillhouse.sources.warehouse import Warehouse

# The grain of the sales fact, ordered so that rows are clustered by customer and then by date.
_CUSTOMER_GRAIN = (
    "customer_id",
    "order_date",
    "product_id",
    "product_name",
    "category",
)
_SALES_COLUMNS = (*_CUSTOMER_GRAIN, "quantity", "unit_price", "total_amount")


class DerivedTable(ABC):
    """Base class for a table derived from the merged silver tables in ``sources``.

    Each commit checkpoints the source versions it reflects. A refresh resumes from that checkpoint, so it
    is idempotent and can safely catch up after any number of merges.
    """

    name: ClassVar[str]
    keys: ClassVar[Sequence[str]]

    def __init__(self, warehouse: Warehouse, *sources: MergedSilver):
        self.sources = sources
        self.table = KeyedTable(warehouse, self.name, self.keys)

    def refresh(self) -> None:
        """Build the full table on the first refresh, then apply source changes incrementally."""
        checkpoint = self.table.progress
        increments = {
            source.rules.source: source.since(checkpoint.get(source.rules.source))
            for source in self.sources
        }
        current_versions = {
            name: increment.end for name, increment in increments.items()
        }
        if not checkpoint:
            self.table.commit(
                self._build(*[increment.after() for increment in increments.values()]),
                progress=current_versions,
            )
        elif current_versions != checkpoint:
            self.table.commit(
                self._update(*increments.values()), progress=current_versions
            )

    def read(self) -> DataFrame:
        """Return the stored rows as of the last refresh."""
        return self.table.read()

    @abstractmethod
    def _build(self, *silver: DataFrame) -> DataFrame:
        """Compute the full table from the silver sources."""

    @abstractmethod
    def _update(self, *increments: Advance) -> DataFrame:
        """Return the signed changeset that brings the table up to date."""


class CustomerDimension(DerivedTable):
    """The customer dimension, maintained incrementally from silver customers."""

    name = "gold_merged_dim_customer"
    keys = ("customer_id",)

    def _build(self, customers: DataFrame) -> DataFrame:
        return gold.customer_dimension(customers)

    def _update(self, customers: Advance) -> DataFrame:
        return customers.changes(gold.DIM_CUSTOMER_COLUMNS[1:])


class OrdersByCustomer(DerivedTable):
    """The silver order columns needed by the sales fact, clustered by the fact's keys for group lookups."""

    name = "gold_merged_orders_by_buyer"
    keys = (*_CUSTOMER_GRAIN, "order_id")

    def _build(self, orders: DataFrame) -> DataFrame:
        return orders.select("order_id", *_SALES_COLUMNS)

    def _update(self, orders: Advance) -> DataFrame:
        return orders.changes(_SALES_COLUMNS)


class SalesFact(DerivedTable):
    """The sales fact, maintained incrementally from silver orders and silver customers, passed in that order.

    Groups affected by an order change are re-aggregated. A changed customer's other rows keep their aggregates
    and only have their customer attributes updated. Orders, stored aggregates and customers are looked up by key.
    """

    name = "gold_merged_fact_sales"
    keys = _CUSTOMER_GRAIN

    def __init__(self, warehouse: Warehouse, *sources: MergedSilver):
        super().__init__(warehouse, *sources)
        self._orders = OrdersByCustomer(warehouse, *sources[:1])

    def refresh(self) -> None:
        if self.table.version is None:
            run_concurrently(
                self.table.warehouse.spark, self._orders.refresh, super().refresh
            )
        else:
            super().refresh()

    def read(self) -> DataFrame:
        return self.table.read().select(*gold.FACT_KEYS, *gold.FACT_MEASURES)

    def _build(self, orders: DataFrame, customers: DataFrame) -> DataFrame:
        return gold.aggregate_and_enrich_sales(orders, customers)

    def _update(self, orders: Advance, customers: Advance) -> DataFrame:
        _, changed_groups, changed_customer_ids = run_concurrently(
            self.table.warehouse.spark,
            self._orders.refresh,
            lambda: materialize(
                orders.changes(_SALES_COLUMNS).select(*self.keys).distinct()
            ),
            lambda: materialize(
                customers.changes(gold.BUYER_COLUMNS).select("customer_id").distinct()
            ),
        )
        recomputed_totals = gold.aggregate_sales(
            self._orders.table.read(keys_in=changed_groups)
        )
        unchanged_totals = hash_prefixed_join(
            self.table.read(keys_in=changed_customer_ids), changed_groups, "anti"
        )
        totals = materialize(
            recomputed_totals.union(unchanged_totals.select(recomputed_totals.columns))
        )
        return build_changeset(
            removed=changed_groups,
            added=gold.enrich_aggregated_sales(totals, customers.after(keys_in=totals)),
        )


class DailyCategoryRevenue(DerivedTable):
    """Order count, units and revenue per order date and category, maintained incrementally from silver orders.

    A changed order is subtracted from its old group and added to its new one. Outsized amounts cannot be
    subtracted exactly, so they are stored in the key instead, and retracting one only decrements a count.
    """

    name = "gold_daily_category_revenue"
    keys = ("order_date", "category", OUTSIZED)

    _SUMS = ("order_count", "units", EXACT)

    def read(self) -> DataFrame:
        revenue = combine_amount_parts(
            F.sum(EXACT), sum_or_zero(col(OUTSIZED) * col("order_count"))
        )
        sums = [F.sum(name).alias(name) for name in ("order_count", "units")]
        return (
            self.table.read()
            .groupBy("order_date", "category")
            .agg(*sums, revenue.alias("revenue"))
        )

    def _build(self, orders: DataFrame) -> DataFrame:
        return self._totals(self._contributions(orders.withColumn(SIGN_COLUMN, lit(1))))

    def _update(self, orders: Advance) -> DataFrame:
        deltas = self._contributions(orders.movements())
        return self._totals(union_all([deltas, self.table.read(keys_in=deltas)]))

    def _contributions(self, orders: DataFrame) -> DataFrame:
        sign = col(SIGN_COLUMN)
        return orders.select("*", *split_amount(col("total_amount"))).select(
            *self.keys,
            sign.alias("order_count"),
            (col("quantity") * sign).alias("units"),
            when(sign > 0, col(EXACT)).otherwise(-col(EXACT)).alias(EXACT),
        )

    def _totals(self, df: DataFrame) -> DataFrame:
        """Sum the measures per key and mark groups with no remaining orders for deletion."""
        totals = df.groupBy(*self.keys).agg(
            *[sum_or_zero(name).alias(name) for name in self._SUMS]
        )
        return totals.withColumn(
            SIGN_COLUMN, when(col("order_count") > 0, 1).otherwise(-1)
        )


def merge_sales(
    orders: MergedSilver,
    customers: MergedSilver,
    bronze_orders: DataFrame,
    bronze_customers: DataFrame,
) -> SalesFact:
    """Merge each bronze batch into its silver table, then refresh the sales fact in the same warehouse."""
    warehouse = orders.table.warehouse
    run_concurrently(
        warehouse.spark,
        lambda: orders.merge(bronze_orders),
        lambda: customers.merge(bronze_customers),
    )
    fact = SalesFact(warehouse, orders, customers)
    fact.refresh()
    return fact
