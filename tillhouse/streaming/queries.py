"""Query entry points that replay a dataset's feeds through a streaming job and return the final table.

Each feed is replayed in :data:`REPLAY_BATCHES` batches. The stream stops after each and resumes from its checkpoint.
"""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.rules import ORDERS
from tillhouse.schemas import CUSTOMER_FIELDS, ORDER_FIELDS
from tillhouse.session import run_concurrently
from tillhouse.sources.csv_files import stream_csv
from tillhouse.sources.dataset import Dataset
from tillhouse.sources.replay import FileReplay
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming import ingest, tables
from tillhouse.streaming.job import StreamJob, read_bronze_stream
from tillhouse.streaming.new_customers import NewCustomerOrders

REPLAY_BATCHES = 3

_Feed = tuple[FileReplay, DataFrame]


def stream_order_files_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each order file into bronze exactly once as it arrives in the input directory."""
    replay = FileReplay.of_files(
        Dataset(spark, data_dir).order_file_lines, REPLAY_BATCHES
    )
    job = ingest.OrderFilesToBronze(Warehouse.temporary(spark))
    _replay_feeds(job, (replay, stream_csv(spark, replay.inbox.path, ORDER_FIELDS)))
    return job.read()


def stream_drop_resent_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate resent and replayed orders, emitting each distinct version once."""
    return _run_on_order_feed(
        ingest.FirstSightings(Warehouse.temporary(spark)), data_dir
    )


def stream_enrich_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean each incoming order row and enrich it with attributes from the silver customers table."""
    warehouse = Warehouse.temporary(spark)
    customers = warehouse.write(
        "silver_customers", Dataset(spark, data_dir).clean_customers()
    )
    return _run_on_order_feed(ingest.OrderEnricher(warehouse, customers), data_dir)


def stream_late_order_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route incoming orders to on-time, late and suspect outputs."""
    routed = _run_on_order_feed(
        ingest.LateOrderRouter(Warehouse.temporary(spark)), data_dir
    )
    return routed.select(
        "order_id", "order_date", "ingest_timestamp", "days_late", "route"
    )


def stream_silver_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the order feed into an initially empty silver orders table."""
    return _run_on_order_feed(
        tables.LiveSilver(Warehouse.temporary(spark), ORDERS), data_dir
    )


def stream_dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension from landed customers, then update it incrementally from the customer feed."""
    dataset = Dataset(spark, data_dir)
    job = tables.LiveGold.customer_dimension(Warehouse.temporary(spark))
    _, feed = run_concurrently(
        spark,
        lambda: job.take_in(dataset.landed_customers),
        lambda: _customer_feed(dataset),
    )
    _replay_feeds(job, feed)
    return job.read()


def stream_daily_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain revenue by order date and category, accounting for duplicates, corrections and late orders."""
    return _run_on_order_feed(
        tables.LiveGold.daily_revenue(Warehouse.temporary(spark)), data_dir
    )


def stream_quality_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid values in the order feed over one-hour windows that slide every 15 minutes."""
    return _run_on_order_feed(
        tables.QualityWindows(Warehouse.temporary(spark)), data_dir
    )


def stream_new_customer_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join orders from customers not yet loaded to customer records arriving up to a day before or after."""
    dataset = Dataset(spark, data_dir)
    job = NewCustomerOrders(Warehouse.temporary(spark), dataset.landed_customers)
    _replay_feeds(
        job,
        *run_concurrently(
            spark, lambda: _order_feed(dataset), lambda: _customer_feed(dataset)
        )
    )
    job.close()
    return job.read()


def _order_feed(dataset: Dataset) -> _Feed:
    replay = FileReplay.of_rows(dataset.order_feed, REPLAY_BATCHES)
    return replay, read_bronze_stream(dataset.spark, replay.inbox.path, ORDER_FIELDS)


def _customer_feed(dataset: Dataset) -> _Feed:
    replay = FileReplay.of_rows(dataset.customer_feed, REPLAY_BATCHES)
    return replay, read_bronze_stream(dataset.spark, replay.inbox.path, CUSTOMER_FIELDS)


def _run_on_order_feed(job: StreamJob, data_dir: str) -> DataFrame:
    _replay_feeds(job, _order_feed(Dataset(job.warehouse.spark, data_dir)))
    return job.read()


def _replay_feeds(job: StreamJob, *feeds: _Feed) -> None:
    replays, streams = zip(*feeds, strict=True)
    for batch_index in range(REPLAY_BATCHES):
        for replay in replays:
            replay.deliver(batch_index)
        job.start(*streams).awaitTermination()
