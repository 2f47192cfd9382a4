"""Join orders from customers not yet loaded to the customer feed, regardless of which side arrives first."""

from collections.abc import Iterable
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    explode,
    lit,
    sequence,
    unix_micros,
)
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.folders import Folder
from tillhouse.operators.joins import narrowed_to, skew_join, union_all
from tillhouse.rules import CUSTOMERS
from tillhouse.schemas import LOAD_TIME
from tillhouse.sources.batch_table import BATCH_COLUMN, BatchTable
from tillhouse.sources.keyed_table import KeyedTable
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.job import StreamJob

ORDER_COLUMNS = ("order_id", "customer_id", "order_loaded_at")
CUSTOMER_COLUMNS = ("customer_loaded_at", "customer_name", "city")

_ARRIVAL_SCHEMA = (
    "order_id string, customer_id string, order_loaded_at timestamp, "
    f"customer_loaded_at timestamp, customer_name string, city string, period long, {BATCH_COLUMN} long"
)


class NewCustomerOrders(StreamJob):
    """Joins orders from customers not in bronze ``known_customers`` to customer records loaded at most ``reach`` apart.

    Start it with the order feed and the customer feed. Spark's stream-stream outer join requires a watermark,
    which would drop replayed rows, and processes each customer in a single task. Instead, incoming rows are stored
    partitioned by load-time periods of length ``reach``. Each micro-batch joins the new rows on each side to the
    other side's stored rows, reading only the same and adjacent partitions. Known customer IDs are stored
    on the first run and looked up by key afterwards.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        known_customers: DataFrame,
        reach: timedelta = timedelta(hours=24),
    ):
        super().__init__(warehouse, "silver_new_customer_orders")
        self._known_customers = known_customers
        self._known_ids = KeyedTable(
            warehouse, "silver_known_customer_ids", ["customer_id"]
        )
        self._reach = reach // timedelta(microseconds=1)
        self._arrivals = self.location / "arrivals"
        self._matched = BatchTable(self.location / "matched")
        self._unmatched = BatchTable(self.location / "unmatched")

    def close(self) -> None:
        """Write the orders that still have no matching customer record. Call after the streams have ended."""
        matched_keys = (
            self._matched.read().select("customer_id", "order_loaded_at").distinct()
        )
        unmatched = skew_join(
            _orders(self._read_arrivals([self._arrivals])),
            matched_keys,
            matched_keys.columns,
            "anti",
        )
        self._unmatched.write(self._matched.last_batch(), unmatched.drop("period"))

    def read(self) -> DataFrame:
        """Return the matches so far. Unmatched orders are included after :meth:`close`, until the next micro-batch."""
        last_batch_id = self._matched.last_batch()
        unmatched = (
            [self._unmatched.read([last_batch_id])]
            if self._unmatched.has(last_batch_id)
            else []
        )
        return union_all([self._matched.read(), *unmatched]).drop(BATCH_COLUMN)

    def _writer(self, orders: DataFrame, customers: DataFrame) -> DataStreamWriter:
        streams = [
            orders.withColumnRenamed(LOAD_TIME, "order_loaded_at").select(
                *ORDER_COLUMNS
            ),
            CUSTOMERS.prepare(customers)
            .withColumnRenamed(LOAD_TIME, "customer_loaded_at")
            .select("customer_id", *CUSTOMER_COLUMNS),
        ]
        loaded_at = unix_micros(coalesce("order_loaded_at", "customer_loaded_at"))
        arrivals = union_all(streams).withColumn(
            "period", call_function("div", loaded_at, lit(self._reach))
        )
        return arrivals.dropna(
            subset=["customer_id", "period"]
        ).writeStream.foreachBatch(self._take_in)

    def _take_in(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._known_ids.version is None:
            self._known_ids.commit(
                CUSTOMERS.prepare(self._known_customers)
                .select("customer_id")
                .distinct()
            )
        new_customer_rows = skew_join(
            batch_df, self._known_ids.read(keys_in=batch_df), ["customer_id"], "anti"
        )
        writer = (
            new_customer_rows.withColumn(BATCH_COLUMN, lit(batch_id))
            .hint("rebalance", "period")
            .write
        )
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            self._arrivals.path, "overwrite", ["period", BATCH_COLUMN]
        )

        periods = (
            batch_df.select(_explode_adjacent_periods("period")).distinct().collect()
        )
        stored_rows = self._read_arrivals(
            self._arrivals / f"period={period}" for (period,) in periods
        )
        current_rows = stored_rows.filter(col(BATCH_COLUMN) == batch_id)
        candidates = narrowed_to(stored_rows, batch_df, ["customer_id"])
        previous_rows = candidates.filter(col(BATCH_COLUMN) < batch_id)
        self._matched.write(
            batch_id,
            self._pairs(current_rows, candidates).union(
                self._pairs(previous_rows, current_rows)
            ),
        )

    def _read_arrivals(self, folders: Iterable[Folder]) -> DataFrame:
        reader = self.warehouse.spark.read.schema(_ARRIVAL_SCHEMA).option(
            "basePath", self._arrivals.path
        )
        return reader.parquet(*[folder.path for folder in folders if folder.exists()])

    def _pairs(
        self, order_arrivals: DataFrame, customer_arrivals: DataFrame
    ) -> DataFrame:
        customers = customer_arrivals.filter(
            col("customer_loaded_at").isNotNull()
        ).select("customer_id", *CUSTOMER_COLUMNS, _explode_adjacent_periods("period"))
        time_diff_micros = F.abs(
            unix_micros("order_loaded_at") - unix_micros("customer_loaded_at")
        )
        join_keys = ["customer_id", "period"]
        joined = skew_join(
            _orders(order_arrivals),
            customers,
            join_keys,
            "inner",
            scatter_by=ORDER_COLUMNS,
        )
        return joined.filter(time_diff_micros <= self._reach).select(
            *ORDER_COLUMNS, *CUSTOMER_COLUMNS
        )


def _orders(arrivals: DataFrame) -> DataFrame:
    return arrivals.filter(col("order_loaded_at").isNotNull()).select(
        *ORDER_COLUMNS, "period"
    )


def _explode_adjacent_periods(period_col: str) -> Column:
    return explode(sequence(col(period_col) - 1, col(period_col) + 1)).alias(period_col)
