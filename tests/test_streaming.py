"""Streams must neither lose nor double rows, also when a batch is handed to them a second time."""

from datetime import timedelta

import pytest

from tests.support import (
    assert_data_equal,
    customer,
    customers,
    load_time,
    order,
    orders,
    collect_sorted_rows,
    run_reference_sql,
    watching_writes,
)
from tillhouse.operators import joins
from tillhouse.rules import CUSTOMERS, ORDERS
from tillhouse.schemas import CUSTOMER_FIELDS, LOAD_TIME, ORDER_FIELDS
from tillhouse.streaming import ingest, new_customers, queries, tables
from tillhouse.streaming.job import read_bronze_stream

ORDER_JOBS = {
    "first sightings": ingest.FirstSightings,
    "enriched": lambda house: ingest.OrderEnricher(
        house, CUSTOMERS.clean(customers(house.spark, customer("C1")))
    ),
    "routed": ingest.LateOrderRouter,
    "silver": lambda house: tables.LiveSilver(house, ORDERS),
    "daily revenue": tables.LiveGold.daily_revenue,
    "quality windows": tables.QualityWindows,
}


class Inbox:
    def __init__(self, spark, folder, fields):
        folder.mkdir()
        self.folder = folder
        self.feed = read_bronze_stream(spark, str(folder), fields)

    def deliver(self, rows):
        rows.coalesce(1).write.parquet(str(self.folder), mode="append")


@pytest.fixture
def order_inbox(spark, tmp_path):
    return Inbox(spark, tmp_path / "orders", ORDER_FIELDS)


@pytest.fixture
def customer_inbox(spark, tmp_path):
    return Inbox(spark, tmp_path / "customers", CUSTOMER_FIELDS)


def process_available_batches(job, *inboxes):
    """Run the job until it has taken in all that was delivered; return the numbers of the batches it ran."""
    query = job.start(*[inbox.feed for inbox in inboxes])
    query.awaitTermination()
    return [progress.batchId for progress in query.recentProgress]


def delete_checkpoint_commit(tmp_path, batch):
    """Leave the checkpoint as a crash would that came after the sink had written the batch."""
    for commit in [
        *tmp_path.rglob(f"commits/{batch}"),
        *tmp_path.rglob(f"commits/.{batch}.crc"),
    ]:
        commit.unlink()


@pytest.mark.parametrize("make_job", ORDER_JOBS.values(), ids=ORDER_JOBS)
def test_a_batch_that_is_run_again_after_a_crash_changes_nothing(
    spark, warehouse, tmp_path, order_inbox, make_job
):
    for batch in (
        [order("O1"), order("O2")],
        [order("O1"), order("O2", 200, quantity="7"), order("O3", -48)],
    ):
        order_inbox.deliver(orders(spark, *batch))
        process_available_batches(make_job(warehouse), order_inbox)
    before = make_job(warehouse).read().toArrow()

    delete_checkpoint_commit(tmp_path, 1)
    assert process_available_batches(make_job(warehouse), order_inbox) == [1]
    assert_data_equal(make_job(warehouse).read(), before)


def test_a_running_stream_takes_in_files_as_they_come(spark, warehouse, order_inbox):
    job = tables.LiveSilver(warehouse, ORDERS)
    query = job.start(order_inbox.feed, every="100 milliseconds")
    try:
        for hours, quantity in enumerate((1, 2)):
            order_inbox.deliver(
                orders(spark, order("O1", hours, quantity=str(quantity)))
            )
            query.processAllAvailable()
            assert collect_sorted_rows(job.read(), "quantity") == [(quantity,)]
    finally:
        query.stop()


def test_every_file_reaches_bronze_once_with_one_load_time(spark, hostile_dir):
    stored = queries.stream_order_files_to_bronze(spark, hostile_dir)
    assert_data_equal(
        stored.drop(LOAD_TIME), run_reference_sql("order_file_rows", hostile_dir)
    )
    loads = collect_sorted_rows(stored.select("file_id", LOAD_TIME).distinct())
    assert len(loads) == len(dict(loads)) and all(dict(loads).values())


def test_every_distinct_version_is_passed_on_once(spark, hostile):
    passed = queries.stream_drop_resent_orders(spark, hostile.folder)
    assert_data_equal(
        passed.drop(LOAD_TIME), hostile.order_feed.drop(LOAD_TIME).distinct()
    )
    assert set(collect_sorted_rows(passed)) <= set(
        collect_sorted_rows(hostile.order_feed)
    )


@pytest.mark.parametrize(
    "query", [queries.stream_enrich_orders, queries.stream_new_customer_orders]
)
def test_batches_that_are_small_beside_the_stored_tables_give_the_same_rows(
    spark, hostile_dir, monkeypatch, query
):
    def narrowed_as_if_large(*arguments):
        with monkeypatch.context() as patch:
            patch.setattr(
                joins, "fits_broadcast", lambda rows: rows is not arguments[0]
            )
            return joins.narrowed_to(*arguments)

    for module in (ingest, new_customers):
        monkeypatch.setattr(module, "narrowed_to", narrowed_as_if_large)
    assert_data_equal(
        query(spark, hostile_dir), run_reference_sql(query.__name__, hostile_dir)
    )


def test_each_route_has_an_output_of_its_own(spark, warehouse, order_inbox):
    written = {
        "third day": "2024-02-27",
        "fourth day": "2024-02-26",
        "tomorrow": "2024-03-02",
        "undated": "soon",
    }
    order_inbox.deliver(
        orders(
            spark, *[order(name, 23.9, order_date=day) for name, day in written.items()]
        )
    )
    job = ingest.LateOrderRouter(warehouse)
    process_available_batches(job, order_inbox)
    assert {
        route: collect_sorted_rows(job.read_route(route), "order_id", "raw_order_date")
        for route in job.ROUTES
    } == {
        "on_time": [("third day", "2024-02-27")],
        "late": [("fourth day", "2024-02-26")],
        "suspect": [("tomorrow", "2024-03-02"), ("undated", "soon")],
    }


def test_orders_meet_their_customers_whichever_comes_first(
    spark, warehouse, tmp_path, order_inbox, customer_inbox
):
    job = new_customers.NewCustomerOrders(
        warehouse, customers(spark, customer(" known")), reach=timedelta(hours=24)
    )

    def arrive(buyers, *records):
        order_inbox.deliver(
            orders(spark, *[order("O1", customer_id=buyer) for buyer in buyers])
        )
        customer_inbox.deliver(customers(spark, *records))
        process_available_batches(job, order_inbox, customer_inbox)

    arrive(["order first", "too late", "known", None], customer("record first", -24))
    arrive(
        ["record first"],
        customer("order first", 24),
        customer("too late", 24.001),
        customer("known"),
    )
    delete_checkpoint_commit(tmp_path, 1)
    process_available_batches(job, order_inbox, customer_inbox)

    matches = [("order first", load_time(24)), ("record first", load_time(-24))]
    assert (
        collect_sorted_rows(job.read(), "customer_id", "customer_loaded_at") == matches
    )
    job.close()
    assert collect_sorted_rows(job.read(), "customer_id", "customer_loaded_at") == [
        *matches,
        ("too late", None),
    ]


def test_a_batch_opens_only_the_arrivals_of_neighbouring_periods(
    spark, warehouse, order_inbox, customer_inbox
):
    job = new_customers.NewCustomerOrders(warehouse, customers(spark))
    written = []
    customer_inbox.deliver(
        customers(spark, *[customer("C1", 24 * day) for day in range(10)])
    )
    process_available_batches(job, order_inbox, customer_inbox)
    order_inbox.deliver(orders(spark, order("O1", 24 * 5)))
    with watching_writes(written.append):
        process_available_batches(job, order_inbox, customer_inbox)
    assert (
        len(
            {
                file
                for rows in written
                for file in rows.inputFiles()
                if "/arrivals/" in file
            }
        )
        == 3 + 1
    )
    assert collect_sorted_rows(job.read(), "customer_loaded_at") == [
        (load_time(24 * day),) for day in (4, 5, 6)
    ]
