"""Test the CLI end to end, starting from raw CSV files. All personal data is synthetic."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import (
    assert_data_equal,
    customer,
    customers,
    order,
    orders,
    collect_sorted_rows,
    run_reference_sql,
)
from tillhouse.catalog import all_queries
from tillhouse.cli import commands, main
from tillhouse.incremental.gold import SalesFact
from tillhouse.schemas import CUSTOMER_FIELDS, ORDER_FIELDS
from tillhouse.sources.warehouse import Warehouse


def write_csv(path: Path, fields, *rows) -> None:
    path.parent.mkdir(exist_ok=True)
    path.write_text(
        "\n".join(
            [
                ",".join(fields),
                *[",".join(row[name] or "" for name in fields) for row in rows],
            ]
        )
    )


def run(*args) -> int:
    return main([str(arg) for arg in args])


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    """Create a directory with order and customer CSV files and a warehouse built from them by ``refresh``."""
    root = tmp_path_factory.mktemp("shop")
    write_csv(
        root / "orders/orders-1.csv",
        ORDER_FIELDS,
        order("O1", discount="5%"),
        order("O2", quantity="-1"),
    )
    write_csv(root / "customers/customers-1.csv", CUSTOMER_FIELDS, customer("C1"))
    (root / "rules.toml").write_text('[orders.discount_words]\n"5%" = 0.05\n')
    source_args = [
        "--orders",
        root / "orders",
        "--customers",
        root / "customers",
        "--rules",
        root / "rules.toml",
    ]
    assert (
        run(
            "refresh",
            *source_args,
            "--warehouse",
            root / "tables",
            "--stop-after",
            "silver_orders",
        )
        == 0
    )
    assert run("refresh", *source_args, "--warehouse", root / "tables", "--resume") == 0
    return root


@pytest.fixture
def result_of(spark, tmp_path):
    def run_and_read_output(*args):
        assert run(*args, "--output", tmp_path / "result") == 0
        return pq.read_table(tmp_path / "result")

    return run_and_read_output


def test_status_shows_the_run_that_wrote_each_table(shop, result_of):
    runs = dict(
        collect_sorted_rows(
            result_of("status", "--warehouse", shop / "tables"),
            "table_name",
            "written_in_run",
        )
    )
    assert (runs["silver_orders"], runs["gold_fact_sales"]) == (1, 2)


@pytest.mark.parametrize("name", ["revenue_kpis", "customer_order_summary"])
def test_reports_read_the_stored_silver_tables(shop, result_of, name):
    assert collect_sorted_rows(
        result_of("report", name, "--warehouse", shop / "tables"),
        "order_count",
        "revenue",
    ) == [(1, 19.0)]


def test_report_uses_as_of_date(shop, result_of):
    scores = result_of(
        "report",
        "customer_rfm_scores",
        "--warehouse",
        shop / "tables",
        "--as-of",
        "2024-03-10",
    )
    assert collect_sorted_rows(scores, "recency_days") == [(10,)]


def test_reconcile(shop, result_of):
    reconciliation = result_of("reconcile", "--warehouse", shop / "tables")
    assert collect_sorted_rows(
        reconciliation, "bronze_rows", "bad_quantity_rows", "gold_revenue"
    ) == [(2, 1, 19.0)]


def test_star(spark, shop):
    assert run("star", "--warehouse", shop / "tables") == 0
    assert Warehouse(spark, str(shop / "tables")).read("gold_star_orders").count() == 1


def test_export(shop, result_of, tmp_path):
    manifest = result_of(
        "export", "--warehouse", shop / "tables", "--to", tmp_path / "export"
    )
    assert collect_sorted_rows(manifest, "Year", "Month", "revenue") == [
        (2024, 2, 19.0)
    ]


def test_inspect(shop, result_of):
    types = dict(
        collect_sorted_rows(
            result_of("inspect", shop / "orders"), "column_name", "data_type"
        )
    )
    assert (types["quantity"], types["discount"]) == ("int", "string")


def test_audit(shop, result_of):
    assert collect_sorted_rows(
        result_of("audit", "orders", shop / "orders"), "header_state", "data_lines"
    ) == [("match", 2)]


def test_append(shop, result_of):
    load_log = result_of(
        "append", "orders", shop / "orders", "--warehouse", shop / "tables"
    )
    assert collect_sorted_rows(load_log, "outcome", "rows_loaded") == [("loaded", 2)]


def test_refresh_from_empty_directory_does_not_truncate_tables(spark, shop, tmp_path):
    assert (
        run(
            "refresh",
            "--orders",
            tmp_path,
            "--customers",
            shop / "customers",
            "--warehouse",
            shop / "tables",
        )
        == 1
    )
    assert Warehouse(spark, str(shop / "tables")).read("bronze_orders").count() == 2


def test_rejects_input_with_wrong_schema(warehouse, hostile_dir, caplog):
    feed_path = f"{hostile_dir}/order_feed.parquet"
    assert (
        run(
            "merge",
            "--orders",
            feed_path,
            "--customers",
            feed_path,
            "--warehouse",
            warehouse.root.path,
        )
        == 1
    )
    assert (
        run(
            "stream",
            "dim-customer",
            "--inbox",
            feed_path,
            "--warehouse",
            warehouse.root.path,
        )
        == 1
    )
    assert caplog.text.count("lacks the columns customer_name string") == 2
    assert not warehouse.root.exists()


def test_merged_tables_match_full_rebuild_and_support_reports(
    warehouse, hostile_dir, result_of
):
    for order_table, customer_table in [
        ("landed_orders", "landed_customers"),
        ("order_feed", "customer_feed"),
    ]:
        batch_args = [
            f"--orders={hostile_dir}/{order_table}.parquet",
            f"--customers={hostile_dir}/{customer_table}.parquet",
        ]
        assert run("merge", *batch_args, "--warehouse", warehouse.root.path) == 0
    assert_data_equal(
        SalesFact(warehouse).read(),
        run_reference_sql("gold_fact_sales_incremental", hostile_dir),
    )
    kpis = result_of(
        "report", "revenue_kpis", "--merged", "--warehouse", warehouse.root.path
    )
    assert collect_sorted_rows(kpis, "order_count") == [
        (run_reference_sql("silver_orders_upsert", hostile_dir).num_rows,)
    ]


@pytest.mark.parametrize("name", commands.STREAMS)
def test_stream_processes_available_data_and_stops(
    spark, shop, warehouse, tmp_path, name
):
    warehouse.write(
        "silver_customers",
        Warehouse(spark, str(shop / "tables")).read("silver_customers"),
    )
    input_df = (
        customers(spark, customer("C1"))
        if name == "dim-customer"
        else orders(spark, order("O1"))
    )
    input_df.write.parquet(str(tmp_path / "inbox"))
    inbox = shop / "orders" if name == "order-files" else tmp_path / "inbox"
    assert (
        run("stream", name, "--inbox", inbox, "--warehouse", warehouse.root.path) == 0
    )
    assert list(tmp_path.rglob("commits/0"))


def test_query_prints_result_and_cleans_up_temp_files(spark, hostile_dir, capsys):
    assert run("query", "silver_customers", "--data", hostile_dir, "--rows", 2) == 0
    assert "only showing top 2 rows" in capsys.readouterr().out
    assert not list(Path(spark.conf.get("spark.checkpoint.dir")).glob("tillhouse-*"))


def test_list_prints_all_queries(capsys):
    assert run("list") == 0
    assert all_queries().keys() <= set(capsys.readouterr().out.split())


def test_missing_input_fails_without_traceback(spark, tmp_path, caplog):
    assert run("report", "revenue_kpis", "--warehouse", tmp_path / "nowhere") == 1
    assert "silver_orders" in caplog.text
    assert not (tmp_path / "nowhere").exists()


@pytest.mark.parametrize(
    "words",
    ["query nothing --data x", "status --warehouse x --conf y", "reconcile --rules z"],
)
def test_invalid_arguments_exit_with_usage_error(words):
    with pytest.raises(SystemExit, match="2"):
        run(*words.split())
