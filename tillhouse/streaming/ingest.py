"""Streams that only ever append: raw files, first sightings, enriched rows and routed rows."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, datediff, sha2, struct, to_json, when
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.functions.dates import utc_day
from tillhouse.operators.dedup import deduplicate
from tillhouse.operators.joins import narrowed_to, null_safe_join, union_all
from tillhouse.plans.bronze import with_ingest_timestamp
from tillhouse.plans.gold import with_customer_attributes
from tillhouse.rules import GRACE_DAYS, ORDERS, OrderRules
from tillhouse.schemas import LOAD_TIME, ORDER_FIELDS, bronze_schema_with_file_id
from tillhouse.session import run_concurrently
from tillhouse.sources.batch_table import BATCH_COLUMN, BatchTable
from tillhouse.sources.csv_files import with_file_id
from tillhouse.sources.keyed_table import KeyedTable
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.job import StreamJob


class OrderFilesToBronze(StreamJob):
    """Ingests order files from :func:`~tillhouse.sources.csv_files.stream_csv` once each, adding file ID and load time."""

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse, "bronze_streamed_orders")

    def read(self) -> DataFrame:
        return self.warehouse.spark.read.schema(
            bronze_schema_with_file_id(ORDER_FIELDS)
        ).parquet(self.location.path)

    def _writer(self, files: DataFrame) -> DataStreamWriter:
        return (
            with_ingest_timestamp(with_file_id(files))
            .writeStream.format("parquet")
            .option("path", self.location.path)
        )


class FirstSightings(StreamJob):
    """Emits each distinct version of an order once, no matter how late its duplicates arrive.

    The only state is one SHA-256 digest per version, stored in a table clustered by order ID. Unlike Spark's state
    store, this allows partial deduplication before the shuffle.
    """

    _KEYS = ("order_id", "digest")

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse, "bronze_order_versions")
        self._output = BatchTable(self.location)
        self._seen = KeyedTable(warehouse, f"{self.name}_seen", self._KEYS)

    def read(self) -> DataFrame:
        return self._output.read().drop(BATCH_COLUMN, "digest")

    def _writer(self, orders: DataFrame) -> DataStreamWriter:
        digest = sha2(to_json(struct(*ORDER_FIELDS)), 256)
        return orders.withColumn("digest", digest).writeStream.foreachBatch(
            self._append
        )

    def _append(self, orders: DataFrame, batch_id: int) -> None:
        deduplicated = deduplicate(orders, self._KEYS, [col(LOAD_TIME)])
        if self._seen.version is not None:
            deduplicated = null_safe_join(
                deduplicated, self._seen.read(keys_in=orders), self._KEYS, "anti"
            )
        self._output.write(batch_id, deduplicated)
        self._seen.commit(self._output.read([batch_id]).select(*self._KEYS))


class OrderEnricher(StreamJob):
    """Cleans each incoming order row independently and enriches it from the silver ``customers`` table."""

    _ORDER_COLUMNS = (
        "order_id",
        "order_date",
        "customer_id",
        "product_id",
        "category",
        "quantity",
        "total_amount",
    )
    _BUYER_COLUMNS = ("customer_name", "city", "state", "gender")

    def __init__(
        self, warehouse: Warehouse, customers: DataFrame, rules: OrderRules = ORDERS
    ):
        super().__init__(warehouse, "gold_enriched_orders")
        self.customers = customers
        self.rules = rules
        self._output = BatchTable(self.location)

    def read(self) -> DataFrame:
        return self._output.read().drop(BATCH_COLUMN)

    def _writer(self, orders: DataFrame) -> DataStreamWriter:
        return (
            self.rules.finish(orders)
            .select(*self._ORDER_COLUMNS, LOAD_TIME)
            .writeStream.foreachBatch(self._append)
        )

    def _append(self, orders: DataFrame, batch_id: int) -> None:
        enriched = with_customer_attributes(
            orders,
            narrowed_to(self.customers, orders, ["customer_id"]),
            self._BUYER_COLUMNS,
        )
        self._output.write(
            batch_id,
            enriched.select(*self._ORDER_COLUMNS, *self._BUYER_COLUMNS, LOAD_TIME),
        )


class LateOrderRouter(StreamJob):
    """Routes each order row to one of three outputs based on the days between its order date and load date.

    Rows are ``on_time`` within ``grace_days``, ``late`` beyond that, and ``suspect`` if the order date is null or
    after the load date. Each output keeps the full row, with the original date string in ``raw_order_date``.
    """

    ROUTES = ("on_time", "late", "suspect")

    def __init__(
        self,
        warehouse: Warehouse,
        rules: OrderRules = ORDERS,
        grace_days: int = GRACE_DAYS,
    ):
        super().__init__(warehouse, "bronze_routed_orders")
        self.rules = rules
        self.grace_days = grace_days
        self._outputs = {
            route: BatchTable(self.location / route) for route in self.ROUTES
        }

    def read(self) -> DataFrame:
        return union_all(self.read_route(route) for route in self.ROUTES)

    def read_route(self, route: str) -> DataFrame:
        """Read the output for one of the :attr:`ROUTES`."""
        return self._outputs[route].read().drop(BATCH_COLUMN)

    def _writer(self, orders: DataFrame) -> DataStreamWriter:
        days_late = col("days_late")
        route = (
            when(days_late > self.grace_days, "late")
            .when(days_late >= 0, "on_time")
            .otherwise("suspect")
        )
        return (
            orders.withColumns(
                {
                    "raw_order_date": col("order_date"),
                    "order_date": self.rules.values()["order_date"],
                }
            )
            .withColumn("days_late", datediff(utc_day(LOAD_TIME), "order_date"))
            .withColumn("route", route)
            .writeStream.foreachBatch(self._append)
        )

    def _append(self, routed: DataFrame, batch_id: int) -> None:
        routed.persist()
        try:
            writes = [
                partial(output.write, batch_id, routed.filter(col("route") == route))
                for route, output in self._outputs.items()
            ]
            run_concurrently(self.warehouse.spark, *writes)
        finally:
            routed.unpersist()
