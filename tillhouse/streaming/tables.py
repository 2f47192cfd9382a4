"""Streaming jobs that update a table incrementally. Each micro-batch is idempotent and writes only changed rows."""

from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, window
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.functions.aggregates import alias_columns
from tillhouse.incremental.gold import (
    CustomerDimension,
    DailyCategoryRevenue,
    DerivedTable,
)
from tillhouse.incremental.silver import MergedSilver
from tillhouse.rules import CUSTOMERS, ORDERS, CustomerRules, OrderRules, CleaningRules
from tillhouse.schemas import LOAD_TIME
from tillhouse.sources.keyed_table import KeyedTable
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.job import StreamJob


class LiveSilver(StreamJob):
    """Upserts one source into its silver table. The table is the only state, so its size is limited only by storage."""

    def __init__(self, warehouse: Warehouse, rules: CleaningRules):
        self.silver = MergedSilver(warehouse, rules)
        super().__init__(warehouse, self.silver.table.name)

    def take_in(self, bronze_df: DataFrame) -> None:
        """Merge one batch of bronze rows. Call before the stream first starts to backfill historical data."""
        self.silver.merge(bronze_df)

    def read(self) -> DataFrame:
        return self.silver.read()

    def _writer(self, feed: DataFrame) -> DataStreamWriter:
        return feed.writeStream.foreachBatch(lambda batch_df, _: self.take_in(batch_df))


class LiveGold(LiveSilver):
    """A :class:`LiveSilver` that also refreshes a gold table after each micro-batch. Run only one of the two jobs."""

    def __init__(
        self, warehouse: Warehouse, rules: CleaningRules, table_cls: type[DerivedTable]
    ):
        super().__init__(warehouse, rules)
        self.gold = table_cls(warehouse, self.silver)

    @classmethod
    def customer_dimension(
        cls, warehouse: Warehouse, rules: CustomerRules = CUSTOMERS
    ) -> Self:
        """Create a job that maintains the customer dimension from the customer feed."""
        return cls(warehouse, rules, CustomerDimension)

    @classmethod
    def daily_revenue(cls, warehouse: Warehouse, rules: OrderRules = ORDERS) -> Self:
        """Create a job that aggregates order feed revenue by order date and category. Corrections retract prior versions."""
        return cls(warehouse, rules, DailyCategoryRevenue)

    def take_in(self, bronze_df: DataFrame) -> None:
        super().take_in(bronze_df)
        self.gold.refresh()

    def read(self) -> DataFrame:
        return self.gold.read()


class QualityWindows(StreamJob):
    """Counts invalid order values over sliding load-time windows. The state is one small row per window."""

    def __init__(
        self,
        warehouse: Warehouse,
        rules: OrderRules = ORDERS,
        window_duration: str = "1 hour",
        slide_duration: str = "15 minutes",
    ):
        super().__init__(warehouse, "bronze_quality_windows")
        self.rules = rules
        self.length = window_duration
        self.slide = slide_duration
        self.table = KeyedTable(warehouse, self.name, ["window_start"])

    def read(self) -> DataFrame:
        return self.table.read()

    def _writer(self, orders: DataFrame) -> DataStreamWriter:
        violations = self.rules.faults()
        window_bounds = {
            "window_start": col("window.start"),
            "window_end": col("window.end"),
        }
        counts = (
            orders.select(LOAD_TIME, *alias_columns(violations))
            .groupBy(window(LOAD_TIME, self.length, self.slide))
            .agg(
                count("*").alias("row_count"),
                *[count_if(name).alias(name) for name in violations]
            )
            .select(*alias_columns(window_bounds), "row_count", *violations)
        )
        return counts.writeStream.outputMode("update").foreachBatch(
            lambda batch_df, _: self.table.commit(batch_df)
        )
