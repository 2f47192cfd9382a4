"""Tests for the bronze, silver and gold layers, the star schema and the export."""

import logging
from datetime import UTC, datetime

import pytest
from pyspark.sql.functions import isnull

from tests.support import (
    LARGE_SCALE_CONF,
    assert_data_equal,
    customer,
    customers,
    get_file_mtimes,
    max_partition_fraction,
    order,
    orders,
    get_physical_plan,
    collect_sorted_rows,
    create_session_with_conf,
    run_reference_sql,
    watching_writes,
)
from tillhouse.errors import DataCheckError
from tillhouse.plans import bronze, export, gold, queries, silver, star
from tillhouse.plans.refresh import TABLES, refresh, refresh_status
from tillhouse.rules import CUSTOMERS, ORDERS, OrderRules, RuleSet
from tillhouse.schemas import LOAD_TIME
from tillhouse.scratch import materialize
from tillhouse.sources.warehouse import Warehouse


@pytest.fixture(scope="module")
def folders(hostile):
    return hostile.restore_files()


@pytest.fixture(scope="module")
def refreshed(spark, folders):
    warehouse = Warehouse.temporary(spark)
    refresh(warehouse, *folders)
    return warehouse


@pytest.fixture(scope="module")
def fact(spark, hostile_dir):
    return queries.gold_fact_sales(spark, hostile_dir)


def assert_same_tables(actual, expected):
    for table in TABLES:
        assert_data_equal(
            actual.read(table).drop(LOAD_TIME), expected.read(table).drop(LOAD_TIME)
        )


class TestBronze:
    @pytest.mark.parametrize("source", ["order", "customer"])
    def test_stores_raw_rows_with_single_load_timestamp(
        self, refreshed, hostile_dir, source
    ):
        bronze_df = refreshed.read(f"bronze_{source}s")
        assert_data_equal(
            bronze_df.drop(LOAD_TIME),
            run_reference_sql(f"{source}_file_rows", hostile_dir).drop_columns(
                "file_id"
            ),
        )
        [(loaded_at,)] = collect_sorted_rows(bronze_df.select(LOAD_TIME).distinct())
        assert loaded_at is not None

    def test_load_logs_summary_and_accepts_explicit_timestamp(
        self, warehouse, folders, caplog
    ):
        loaded_at = datetime(2024, 5, 6, tzinfo=UTC)
        with caplog.at_level(logging.INFO, "tillhouse"):
            bronze_df = bronze.load_customers(warehouse, folders[1], loaded_at)
        assert collect_sorted_rows(bronze_df.select(LOAD_TIME).distinct()) == [
            (loaded_at,)
        ]
        assert (
            f"bronze_customers: {bronze_df.count()} rows, struct<customer_id:string,"
            in caplog.text
        )


class TestSilver:
    def test_logs_id_counts_before_and_after_deduplication(
        self, spark, warehouse, caplog
    ):
        orders_df = orders(
            spark, order("O1"), order("O1", 1), order("O2", quantity="-1"), order(None)
        )
        with caplog.at_level(logging.INFO, "tillhouse"):
            silver.publish(warehouse, ORDERS, orders_df)
        assert "3 ids (2 distinct) before" in caplog.text
        assert "2 ids (2 distinct) after" in caplog.text

    def test_detects_remaining_duplicates(self, spark, warehouse):
        class NoDedupRules(OrderRules):
            latest = OrderRules.prepare

        orders_df = orders(
            spark, order("O1"), order("O1", 1), order(""), order(None), order(None, 1)
        )
        assert collect_sorted_rows(silver.deduplication_report(orders_df, ORDERS)) == [
            ("after", 3, 2, 2),
            ("before", 5, 3, 2),
        ]
        assert collect_sorted_rows(
            silver.deduplication_report(orders_df, NoDedupRules())
        ) == [("after", 5, 3, 2), ("before", 5, 3, 2)]
        with pytest.raises(DataCheckError, match="3 ids left"):
            silver.publish(warehouse, NoDedupRules(), orders_df)

    def test_cleaning_drops_duplicates_before_its_only_shuffle(self, hostile):
        for clean_df in (hostile.clean_orders(), hostile.clean_customers()):
            _, before_shuffle = get_physical_plan(clean_df).split("Exchange")
            assert "WindowGroupLimit" in before_shuffle


class TestGold:
    def test_fact_prunes_unused_columns_and_shuffles_orders_once(self, refreshed):
        plan = get_physical_plan(
            gold.build_sales_fact(
                refreshed.read("silver_orders"), refreshed.read("silver_customers")
            )
        )
        assert plan.count("Exchange hashpartitioning") == 1
        assert "payment_method" not in plan and "email" not in plan

    @pytest.mark.parametrize(
        ("products", "shuffles"), [(500, 2), (1, 3)], ids=["busy buyer", "busy group"]
    )
    def test_aggregation_and_customer_join_share_a_shuffle_unless_groups_are_skewed(
        self, spark, products, shuffles
    ):
        session = create_session_with_conf(
            spark, {**LARGE_SCALE_CONF, "spark.sql.shuffle.partitions": "8"}
        )
        skewed_orders = [
            order(f"O{n}", product_id=f"P{n % products}") for n in range(1000)
        ]
        other_orders = [
            order(f"X{n}", customer_id=f"C{n}" if n else None, product_id="X")
            for n in range(50)
        ]
        orders_df = materialize(
            ORDERS.clean(orders(session, *skewed_orders, *other_orders))
        )
        customers_df = materialize(
            CUSTOMERS.clean(customers(session, customer("C1"), customer("C2")))
        )
        fact_df = gold.build_sales_fact(orders_df, customers_df)
        assert get_physical_plan(fact_df).count("Exchange hashpartitioning") == shuffles
        assert max_partition_fraction(fact_df) < 0.4
        assert_data_equal(
            fact_df,
            gold.enrich_aggregated_sales(
                gold.aggregate_sales(orders_df), customers_df
            ).select(fact_df.columns),
        )

    def test_customer_join_requires_exact_key_match(self, spark):
        join_keys = ["C1", " C1", "c1", None]
        orders_df = ORDERS.clean(
            orders(
                spark,
                *[order(f"O{n}", customer_id=key) for n, key in enumerate(join_keys)],
            )
        )
        fact_df = gold.build_sales_fact(
            orders_df,
            CUSTOMERS.clean(customers(spark, customer("C1 "), customer(None))),
        )
        assert dict(collect_sorted_rows(fact_df, "customer_id", "city")) == {
            "C1": "Tarn",
            " C1": None,
            "c1": None,
            None: None,
        }


class TestRefresh:
    def test_can_stop_after_silver_orders(self, spark, hostile_dir):
        silver_df = queries.files_to_silver_orders(spark, hostile_dir)
        assert_data_equal(
            silver_df.drop(LOAD_TIME),
            run_reference_sql("cleaned_order_files", hostile_dir),
        )

    def test_second_refresh_overwrites_every_table(self, warehouse, folders, refreshed):
        refresh(warehouse, folders[1], folders[0])
        refresh(warehouse, *folders)
        assert_same_tables(warehouse, refreshed)

    def test_resumes_after_partial_write_failure(
        self, warehouse, tmp_path, folders, refreshed
    ):
        def fail_after_partial_write(warehouse):
            warehouse.write(
                "gold_fact_sales", refreshed.read("gold_fact_sales").limit(1)
            )
            raise OSError("disk full")

        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            OSError, match="disk full"
        ):
            patch.setattr(gold, "publish_sales_fact", fail_after_partial_write)
            refresh(warehouse, *folders)
        assert ("gold_fact_sales", None, None) in collect_sorted_rows(
            refresh_status(warehouse)
        )
        completed_mtimes = {
            path: mtime
            for path, mtime in get_file_mtimes(tmp_path).items()
            if "gold_fact_sales" not in path.parts
        }

        refresh(Warehouse(warehouse.spark, warehouse.root.path), *folders, resume=True)
        assert_same_tables(warehouse, refreshed)
        assert completed_mtimes.items() <= get_file_mtimes(tmp_path).items()
        run_by_table = dict(
            collect_sorted_rows(
                refresh_status(warehouse), "table_name", "written_in_run"
            )
        )
        assert run_by_table == {**dict.fromkeys(TABLES, 1), "gold_fact_sales": 2}

    def test_resume_rejects_different_folders_or_rules(self, refreshed, folders):
        with pytest.raises(DataCheckError, match="other folders"):
            refresh(refreshed, folders[0], folders[0], resume=True)
        with pytest.raises(DataCheckError, match="other rules"):
            refresh(
                refreshed,
                *folders,
                RuleSet(ORDERS.extended(discount_words={"5%": 0.05})),
                resume=True,
            )

    def test_refresh_status_is_read_only(self, warehouse):
        assert collect_sorted_rows(refresh_status(warehouse), "row_count") == [
            (None,)
        ] * len(TABLES)
        assert not warehouse.root.exists()


class TestStar:
    @pytest.fixture
    def loaded(self, warehouse, hostile):
        silver.publish_silver_tables(
            warehouse, hostile.landed_orders, hostile.landed_customers
        )
        star.publish_star_schema(warehouse)
        return warehouse

    def test_surrogate_keys_map_one_to_one_to_natural_keys(self, loaded, hostile_dir):
        fact = star.read_fact_with_natural_keys(loaded).toArrow()
        expected = run_reference_sql("star_members", hostile_dir)
        assert_data_equal(fact.select(expected.column_names), expected)
        for dimension in (star.CUSTOMER, star.PRODUCT, star.STORE):
            key_pairs = set(collect_sorted_rows(fact, dimension.key, dimension.member))
            assert (
                len(key_pairs)
                == len({key for key, _ in key_pairs})
                == len({member for _, member in key_pairs})
            )
            assert {(key, member) for key, member in key_pairs if key <= 0} == {
                (star.UNKNOWN_MEMBER_KEY, None)
            }

    def test_integrity_check_detects_missing_or_duplicate_dimension_rows(
        self, spark, loaded
    ):
        stores_df = spark.createDataFrame(loaded.read(star.STORE.table).toArrow())
        for invalid_df in (
            stores_df.filter("store != 'ONLINE'"),
            stores_df.union(stores_df.limit(1)),
        ):
            loaded.write(star.STORE.table, invalid_df)
            with pytest.raises(DataCheckError, match="store_key"):
                star.check_referential_integrity(loaded)


class TestExport:
    def test_export_round_trips_and_rerun_removes_stale_partitions(
        self, spark, fact, tmp_path
    ):
        export.export_by_month(fact, str(tmp_path))
        assert_data_equal(export.read_export(spark, str(tmp_path), fact.schema), fact)

        manifest_df = export.export_by_month(fact.filter(isnull("Year")), str(tmp_path))
        assert {path.parent.name for path in get_file_mtimes(tmp_path / "sales")} == {
            "period=undated"
        }
        assert_data_equal(
            spark.read.csv(str(tmp_path / "manifest"), manifest_df.schema, header=True),
            manifest_df,
        )

    def test_rows_are_written_without_a_shuffle(self, fact, tmp_path):
        materialized_df = materialize(fact)
        written_dfs = []
        with watching_writes(written_dfs.append):
            export.export_by_month(materialized_df, str(tmp_path))
        [sales_df] = [df for df in written_dfs if "period" in df.columns]
        assert "Exchange" not in get_physical_plan(sales_df)

    def test_failed_round_trip_check_leaves_manifest_empty(
        self, spark, fact, tmp_path, monkeypatch
    ):
        monkeypatch.setitem(export.CSV_DIALECT, "ignoreLeadingWhiteSpace", "true")
        with pytest.raises(DataCheckError, match="do not read back"):
            export.export_by_month(fact, str(tmp_path))
        assert spark.read.csv(str(tmp_path / "manifest"), header=True).isEmpty()
