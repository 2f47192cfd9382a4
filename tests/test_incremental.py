"""Incremental tables must match a full rebuild, regardless of batch boundaries, batch order or interruptions."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import input_file_name, lit, pmod

from tests.support import (
    LARGE_SCALE_CONF,
    assert_data_equal,
    customer,
    customers,
    get_file_mtimes,
    get_shuffle_partition_counts,
    load_time,
    order,
    orders,
    collect_sorted_rows,
    create_session_with_conf,
    shuffled_rows,
    watching_writes,
)
from tillhouse.folders import Folder
from tillhouse.incremental import restatement
from tillhouse.incremental.files import FileLoader
from tillhouse.incremental.gold import DailyCategoryRevenue, merge_sales
from tillhouse.incremental.history import CustomerHistory
from tillhouse.incremental.silver import MergedSilver
from tillhouse.plans import gold
from tillhouse.rules import CUSTOMERS, ORDERS, RuleSet
from tillhouse.scratch import materialize
from tillhouse.session import input_bytes
from tillhouse.sources import keyed_table
from tillhouse.sources.warehouse import Warehouse


def stop_before_commit(operation):
    """Run ``operation`` and interrupt it after it writes its files but before it commits them."""

    def interrupt(*_):
        raise InterruptedError

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "write_note", interrupt)
        operation()


class TestMergedSilver:
    @pytest.mark.parametrize("rules", RuleSet(), ids=RuleSet._fields)
    def test_out_of_order_batches_match_full_rebuild_and_replay_is_idempotent(
        self, warehouse, hostile, rules, monkeypatch
    ):
        monkeypatch.setattr(keyed_table, "MAX_CHANGE_PARTS", 2)
        monkeypatch.setattr(keyed_table, "RANGE_BYTES", 10_000)
        bronze_df = getattr(hostile, f"landed_{rules.source}")
        silver = MergedSilver(warehouse, rules)
        for batch_id in (2, 0, 1, 0):
            version = silver.table.version
            silver.merge(
                bronze_df.filter(pmod(F.hash(*bronze_df.columns), lit(3)) == batch_id)
            )
        assert silver.table.changes(version, silver.table.version).isEmpty()
        assert_data_equal(silver.read(), rules.clean(bronze_df))

    def test_deleted_order_is_restored_by_newer_version_but_not_by_replay(
        self, spark, warehouse
    ):
        silver = MergedSilver(warehouse, ORDERS)
        steps = [(0, "1", [(1,)]), (1, "-1", []), (0, "1", []), (2, "3", [(3,)])]
        for hours, quantity, expected in steps:
            silver.merge(orders(spark, order("O1", hours, quantity=quantity)))
            assert collect_sorted_rows(silver.read(), "quantity") == expected

    def test_interrupted_merge_preserves_last_committed_version(self, spark, warehouse):
        first_df = orders(spark, order("O1"))
        second_df = orders(spark, order("O2"))
        stop_before_commit(lambda: MergedSilver(warehouse, ORDERS).merge(second_df))
        MergedSilver(warehouse, ORDERS).merge(first_df)
        stop_before_commit(lambda: MergedSilver(warehouse, ORDERS).merge(second_df))
        reopened = MergedSilver(warehouse, ORDERS)
        assert collect_sorted_rows(reopened.read(), "order_id") == [("O1",)]
        reopened.merge(second_df)
        assert collect_sorted_rows(reopened.read(), "order_id") == [("O1",), ("O2",)]


class TestDerivedTables:
    def test_fact_merge_rewrites_only_affected_rows(self, spark, warehouse):
        silver_tables = MergedSilver(warehouse, ORDERS), MergedSilver(
            warehouse, CUSTOMERS
        )
        customer_ids = [
            "corrected",
            "moved",
            "removed",
            "arrived",
            "resent",
            "untouched",
        ]
        merge_sales(
            *silver_tables,
            orders(spark, *[order(key, customer_id=key) for key in customer_ids]),
            customers(
                spark, *[customer(key) for key in customer_ids if key != "arrived"]
            ),
        )
        corrected_order = order(
            "corrected", 1, customer_id="corrected", product_id="P2"
        )
        updates = [
            customer("moved", 1, city="Öst"),
            customer("removed", 1, email=None),
            customer("arrived", 1),
        ]
        fact = merge_sales(
            *silver_tables,
            orders(spark, corrected_order, order("resent", 1, customer_id="resent")),
            customers(spark, *updates, customer("resent", 1)),
        )
        assert_data_equal(
            fact.read(),
            gold.build_sales_fact(*[table.read() for table in silver_tables]),
        )
        assert {
            key
            for (key,) in collect_sorted_rows(fact.table.changes(0, 1), "customer_id")
        } == set(customer_ids[:4])

    def test_fact_merge_aggregates_existing_orders_with_those_moved_into_group(
        self, spark, warehouse
    ):
        silver_tables = (
            MergedSilver(warehouse, ORDERS),
            MergedSilver(warehouse, CUSTOMERS),
        )
        buyer = customer("C1")
        existing = [
            order(None),
            order("dearest", product_id="P2", unit_price="99"),
            order("stays", product_id="P2"),
        ]
        merge_sales(*silver_tables, orders(spark, *existing), customers(spark, buyer))
        fact = merge_sales(
            *silver_tables,
            orders(spark, order("dearest", 1, unit_price="99")),
            customers(spark),
        )
        measures = collect_sorted_rows(
            fact.read(),
            "product_id",
            "Total_orders",
            "Total_quantity",
            "Min_price",
            "Max_price",
        )
        assert measures == [("P1", 1, 4.0, 10, 99), ("P2", 1, 2.0, 10, 10)]

    def test_totals_catch_up_after_missed_merges_and_drop_empty_groups(
        self, spark, warehouse, monkeypatch
    ):
        monkeypatch.setattr(keyed_table, "MAX_CHANGE_PARTS", 1)
        silver = MergedSilver(warehouse, ORDERS)
        totals = DailyCategoryRevenue(warehouse, silver)
        silver.merge(orders(spark, order("O1"), order("O2", category="Books")))
        totals.refresh()
        silver.merge(orders(spark, order("O1", 1, category="Garden")))
        silver.merge(orders(spark, order("O1", 2, category="Books", quantity="5")))
        for _ in range(2):
            totals.refresh()
            assert collect_sorted_rows(totals.read()) == [
                (date(2024, 2, 29), "BOOKS", 2, 7, 70.0)
            ]

    @pytest.mark.parametrize("discount", ["1e308", "1e40"])
    def test_extreme_amount_is_retracted_without_precision_loss(
        self, spark, warehouse, discount
    ):
        silver = MergedSilver(warehouse, ORDERS)
        totals = DailyCategoryRevenue(warehouse, silver)
        revenues = []
        for batch in ([order("O1", discount=discount), order("O2")], [order("O1", 1)]):
            silver.merge(orders(spark, *batch))
            totals.refresh()
            revenues += collect_sorted_rows(totals.read(), "revenue")
        assert revenues == [(pytest.approx(-20 * float(discount)),), (40.0,)]

    def test_update_prunes_most_files_and_shuffles_few_rows(
        self, spark, tmp_path, monkeypatch
    ):
        monkeypatch.setattr(
            keyed_table, "input_bytes", lambda _: 12 * keyed_table.RANGE_BYTES
        )
        conf = {
            **LARGE_SCALE_CONF,
            "spark.sql.shuffle.partitions": "12",
            "spark.sql.adaptive.enabled": "false",
        }
        session = create_session_with_conf(spark, conf)
        silver_tables = [
            MergedSilver(Warehouse(session, str(tmp_path)), rules)
            for rules in RuleSet()
        ]
        initial_df = orders(
            session,
            *[order(f"O{n:04}", customer_id=f"C{n // 4:03}") for n in range(2400)],
        )
        merge_sales(
            *silver_tables,
            initial_df,
            customers(session, *[customer(f"C{n:03}") for n in range(600)]),
        )
        existing_files = {
            path.name + path.parent.name for path in get_file_mtimes(tmp_path)
        }
        written_dfs = []

        order_update = order("O0100", 1, customer_id="C026")
        customer_update = customer("C027", 1, city="Öst")
        with watching_writes(written_dfs.append):
            fact = merge_sales(
                *silver_tables,
                orders(session, order_update),
                customers(session, customer_update),
            )
        scanned_files = {
            Path(file).name + Path(file).parent.name
            for df in written_dfs
            for file in df.inputFiles()
        }
        assert 0 < len(scanned_files & existing_files) <= len(existing_files) / 6
        assert sum(map(shuffled_rows, written_dfs)) < 240
        assert_data_equal(
            fact.read(),
            gold.build_sales_fact(*[table.read() for table in silver_tables]),
        )


def test_late_arriving_record_splits_history_version_after_interrupted_merge(
    spark, warehouse, monkeypatch
):
    history = CustomerHistory(warehouse)
    history.merge(
        customers(spark, customer("C1", 0), customer("C1", 2), customer("C2", 0))
    )
    with monkeypatch.context() as patch:
        patch.setattr(history.table, "commit", lambda *_, **__: None)
        history.merge(customers(spark, customer("C1", 1, city="Öst")))
    history.merge(customers(spark, customer("C2", 1, city=" tarn")))
    assert collect_sorted_rows(
        history.read(), "customer_id", "version_no", "city", "valid_from", "valid_to"
    ) == [
        ("C1", 1, "TARN", load_time(0), load_time(1)),
        ("C1", 2, "ÖST", load_time(1), load_time(2)),
        ("C1", 3, "TARN", load_time(2), None),
        ("C2", 1, "TARN", load_time(0), None),
    ]


def test_restatement_overwrites_only_affected_month_partitions(
    spark, warehouse, tmp_path
):
    silver = MergedSilver(warehouse, ORDERS)
    resent_order = order("O1", order_date="2024-01-05")
    silver.merge(
        orders(
            spark,
            resent_order,
            order("O2", order_date="0001-01-01"),
            order("O3", order_date=None),
        )
    )
    restatement.publish_by_month(warehouse, silver.read())
    [january_partition] = tmp_path.rglob("order_month=2024-01-01")
    january_mtimes = get_file_mtimes(january_partition)

    redated_orders = [
        order(order_id, 1, order_date="2024-03-05") for order_id in ("O2", "O3")
    ]
    silver.merge(orders(spark, resent_order, *redated_orders))
    for _ in range(2):
        assert collect_sorted_rows(restatement.restate(warehouse, silver.since(0))) == [
            (None, 1, 0, 20.0, 0.0),
            (date.min, 1, 0, 20.0, 0.0),
            (date(2024, 3, 1), 0, 2, 0.0, 40.0),
        ]
        assert_data_equal(
            warehouse.read(restatement.TABLE).drop(restatement.MONTH), silver.read()
        )
    assert get_file_mtimes(january_partition) == january_mtimes


@pytest.mark.parametrize("files_per_batch", [1, 100])
def test_files_are_ingested_exactly_once_despite_interruptions_and_redelivery(
    warehouse, tmp_path, files_per_batch
):
    landing_dir = tmp_path / "till [exports]"
    landing_dir.mkdir()

    def write_csv(file_number: int, *customer_ids: str) -> None:
        (landing_dir / f"customers {file_number}.csv").write_text(
            "\n".join(["customer_id", *customer_ids])
        )

    def run_loader() -> None:
        FileLoader(warehouse, CUSTOMERS, files_per_batch).load_new_files(
            str(tmp_path / "till*")
        )

    write_csv(1, "C1", "C2")
    run_loader()
    write_csv(2, "C1", "C2")
    write_csv(3, "C2", "C1")
    write_csv(4, "C2", "C1")
    stop_before_commit(run_loader)
    loader = FileLoader(warehouse, CUSTOMERS)
    assert loader.bronze().count() == 2
    run_loader()
    mtimes_before = get_file_mtimes(tmp_path / "warehouse")
    run_loader()

    assert get_file_mtimes(tmp_path / "warehouse") == mtimes_before
    assert collect_sorted_rows(loader.bronze(), "customer_id") == [
        ("C1",),
        ("C1",),
        ("C2",),
        ("C2",),
    ]
    log_entries = collect_sorted_rows(loader.log(), "run_no", "outcome", "rows_loaded")
    assert log_entries == [
        (1, "loaded", 2),
        (2, "loaded", 2),
        (2, "skipped_copy", 0),
        (2, "skipped_copy", 0),
    ]
    assert collect_sorted_rows(loader.log().filter("run_no = 1"), "path") == [
        (f"file:{landing_dir}/customers 1.csv",)
    ]


@pytest.fixture
def two_ranges(spark, warehouse, monkeypatch):
    """Return a silver table of February orders, with the size estimate patched to produce two key ranges."""
    monkeypatch.setattr(keyed_table, "RANGE_BYTES", 32 << 20)
    monkeypatch.setattr(keyed_table, "input_bytes", lambda _: 64 << 20)
    silver = MergedSilver(warehouse, ORDERS)
    silver.merge(orders(spark, *[order(f"O{n}") for n in range(400)]))
    return silver


def max_rows_per_file(df):
    return (
        df.select(input_file_name().alias("file"))
        .groupBy("file")
        .count()
        .agg(F.max("count"))
        .first()[0]
    )


def test_merge_matches_orders_in_key_ranges_written_by_multiple_tasks(
    spark, two_ranges
):
    assert max_rows_per_file(two_ranges.read()) < 100
    two_ranges.merge(
        orders(
            spark,
            order("O7", 1, quantity="5"),
            order("O399", 1, quantity="-1"),
            order(None),
        )
    )
    expected = {f"O{n}": 2 for n in range(399)} | {"O7": 5, None: 2}
    merged_rows = collect_sorted_rows(two_ranges.read(), "order_id", "quantity")
    assert len(merged_rows) == 400 and dict(merged_rows) == expected


def test_restatement_reads_key_ranges_written_by_multiple_tasks(
    spark, warehouse, two_ranges
):
    assert max_rows_per_file(two_ranges.read()) < 100
    published_version = two_ranges.table.version
    restatement.publish_by_month(warehouse, two_ranges.read())
    two_ranges.merge(
        orders(
            spark,
            *[
                order(order_id, 1, order_date="2024-03-01")
                for order_id in ("O0", "O99")
            ],
        )
    )
    assert collect_sorted_rows(
        restatement.restate(warehouse, two_ranges.since(published_version))
    ) == [
        (date(2024, 2, 1), 400, 398, 8000.0, 7960.0),
        (date(2024, 3, 1), 0, 2, 0.0, 40.0),
    ]


@pytest.fixture
def outgrown(as_if_large, tmp_path, monkeypatch):
    """Return an empty warehouse plus initial and update batches, each sized for ~12 tasks in a 3-partition session."""
    initial = [order(order_id) for order_id in (None, *[f"O{n}" for n in range(600)])]
    redated = [order(f"O{n}", 1, order_date="2024-03-01") for n in range(100, 700)]
    others = [
        order(None, 1, quantity="5"),
        order("O0", 1, quantity="-1"),
        order("O1", -1, quantity="9"),
        order("O2"),
    ]
    initial_df, updates_df = (
        materialize(orders(as_if_large, *rows).coalesce(1))
        for rows in (initial, redated + others)
    )
    monkeypatch.setattr("tillhouse.session.TASK_BYTES", input_bytes(initial_df) // 12)
    return Warehouse(as_if_large, str(tmp_path)), initial_df, updates_df


def test_merge_scales_shuffle_partitions_with_input_size(outgrown):
    warehouse, initial_df, updates_df = outgrown
    silver = MergedSilver(warehouse, ORDERS)
    partition_counts = []
    with watching_writes(
        lambda df: partition_counts.append(get_shuffle_partition_counts(df))
    ):
        silver.merge(initial_df)
        silver.merge(updates_df)
    partition_counts.append(get_shuffle_partition_counts(silver.read()))
    # Initial load: deduplicate (1). Update: also join (2) and resolve conflicts (1). Read: join (2), deduplicate (1).
    assert [
        sum(count >= 12 for count in plan_counts) for plan_counts in partition_counts
    ] == [1, 4, 3]
    assert max_rows_per_file(silver.read(0)) < 100
    assert max_rows_per_file(silver.table.changes(0, 1)) < 200
    assert_data_equal(
        silver.read(),
        ORDERS.finish(
            ORDERS.flag_latest(initial_df.union(updates_df)).filter("chosen")
        ),
    )


def test_restatement_scales_shuffle_partitions_with_change_set_size(
    outgrown, monkeypatch
):
    warehouse, initial_df, updates_df = outgrown
    monkeypatch.setattr("tillhouse.session.TASK_BYTES", input_bytes(initial_df))
    silver = MergedSilver(warehouse, ORDERS)
    silver.merge(initial_df)
    restatement.publish_by_month(warehouse, silver.read())
    silver.merge(updates_df)
    change_set = silver.since(0)
    monkeypatch.setattr(
        "tillhouse.session.TASK_BYTES", input_bytes(change_set.movements()) // 8 + 1
    )
    assert get_shuffle_partition_counts(change_set.changes(["order_date"])) == [8]
    assert collect_sorted_rows(restatement.restate(warehouse, change_set)) == [
        (date(2024, 2, 1), 601, 100, 12020.0, 2030.0),
        (date(2024, 3, 1), 0, 600, 0.0, 12000.0),
    ]
    assert_data_equal(
        warehouse.read(restatement.TABLE).drop(restatement.MONTH), silver.read()
    )
