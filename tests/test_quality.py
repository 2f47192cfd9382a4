"""Test the outputs and failure conditions of the data quality checks. Malformed lines are synthetic."""

from datetime import date

import pytest
from pyspark.sql.functions import col, lit

from tests.support import (
    assert_data_equal,
    customer,
    customers,
    make_file_lines_df,
    order,
    orders,
    collect_sorted_rows,
)
from tillhouse.errors import DataCheckError
from tillhouse.plans import gold
from tillhouse.quality import files, loads, quarantine
from tillhouse.quality.orders import find_month_first_dates, find_price_outliers
from tillhouse.quality.reconciliation import reconcile
from tillhouse.rules import CUSTOMERS, ORDERS, OrderRules


def test_non_quarantined_rows_are_written_to_silver(warehouse, hostile):
    quarantine.quarantine_orders(warehouse, hostile.landed_orders)
    quarantine.quarantine_customers(warehouse, hostile.landed_customers)
    assert_data_equal(warehouse.read("silver_orders"), hostile.clean_orders())
    assert_data_equal(warehouse.read("silver_customers"), hostile.clean_customers())


def test_raises_when_row_is_neither_accepted_nor_quarantined(spark, warehouse):
    class NullablePredicateRules(OrderRules):
        def accepts(self):
            return col("quantity") != "0"

    with pytest.raises(
        DataCheckError, match="1 kept and 0 quarantined orders out of 2"
    ):
        quarantine.quarantine_orders(
            warehouse,
            orders(spark, order("O1"), order("O2", quantity=None)),
            NullablePredicateRules(),
        )


def test_quality_gate_quarantines_entire_load_when_over_20_percent_invalid(
    spark, warehouse
):
    passing_load = [order("O1", 0, unit_price="free"), *[order("O2", 0)] * 4]
    failing_load = [order("O3", 24, unit_price="free"), *[order("O4", 24)] * 3]
    quarantine.apply_quality_gate(
        warehouse, orders(spark, *passing_load, *failing_load)
    )
    assert_data_equal(
        warehouse.read("bronze_accepted_orders"), orders(spark, *passing_load)
    )
    assert_data_equal(
        warehouse.read("quarantine_order_loads"), orders(spark, *failing_load)
    )


@pytest.mark.parametrize(
    ("table", "damage"),
    [
        ("silver_orders", lambda df: df.limit(1)),
        ("gold_fact_sales", lambda df: df.withColumn("Total_orders", lit(1))),
        (
            "gold_fact_sales",
            lambda df: df.withColumn("Total_revenue", col("Total_revenue") + 0.01),
        ),
    ],
    ids=["lost order", "wrong count", "wrong revenue"],
)
def test_reconcile_raises_on_mismatch_between_layers(spark, warehouse, table, damage):
    bronze_df = orders(spark, order("O1"), order("O2"))
    silver_df = ORDERS.clean(bronze_df)
    fact_df = gold.build_sales_fact(
        silver_df, CUSTOMERS.clean(customers(spark, customer("C1")))
    )
    for name, df in {"silver_orders": silver_df, "gold_fact_sales": fact_df}.items():
        warehouse.write(name, damage(df) if name == table else df)
    with pytest.raises(DataCheckError, match="do not balance"):
        reconcile(warehouse, bronze_df)


def test_parse_rows_by_header_handles_reordered_columns(spark):
    lines_df = make_file_lines_df(
        spark, {1: ["a,b", '1,"x,y"'], 2: [' "B" ,note,A', '"x,y",dropped,1']}
    )
    assert collect_sorted_rows(
        files.parse_rows_by_header(lines_df, ["a", "b", "c"])
    ) == [(1, 2, "1", "x,y", None), (2, 2, "1", "x,y", None)]


def test_multiline_recovery_skips_incomplete_records(spark):
    lines_df = make_file_lines_df(
        spark,
        {
            1: ["a,b,c", '1,"two', 'lines",x', '2,"too', 'short"', '3,"cut off'],
            2: ['end",x'],
        },
    )
    assert collect_sorted_rows(
        files.recover_multiline_records(lines_df, ["a", "b", "c"])
    ) == [(1, 2, "1", "two\nlines", "x")]


def test_multiline_recovery_handles_many_lines_and_multiple_multiline_fields(any_size):
    records = [
        ("1", "three\nshort, plain\nlines", "x"),
        ("two\nbroken", "fields\n", "y"),
        ("3", "\n" * 40, "z\n\nz"),
    ]
    text = "\n".join(
        ",".join(f'"{value}"' for value in record)
        for record in [("0", "whole", "w"), *records]
    )
    lines_df = make_file_lines_df(any_size, {1: ["a,b,c", *text.split("\n")]})
    result_df = files.recover_multiline_records(lines_df, ["a", "b", "c"])
    assert collect_sorted_rows(result_df) == [
        (1, line_no, *record)
        for line_no, record in zip((3, 6, 9), records, strict=True)
    ]
    assert (
        files.recover_multiline_records(lines_df.filter("line_no != 4"), ["a"]).count()
        == 2
    )


def test_date_is_flagged_when_only_month_first_parse_fits_load_date(spark):
    raw_dates = ["03/01/2024", "02/29/2024", "01/03/2024", "05/06/2023"]
    result_df = find_month_first_dates(
        orders(spark, *[order(text, order_date=text) for text in raw_dates])
    )
    assert collect_sorted_rows(
        result_df, "raw_order_date", "order_date", "likely_date"
    ) == [
        ("02/29/2024", None, date(2024, 2, 29)),
        ("03/01/2024", date(2024, 1, 3), date(2024, 3, 1)),
    ]


def test_price_at_threshold_is_not_an_outlier(spark):
    prices = ["0.09", "0.10", "0.30", "0.30", "0.30", "0.90", "0.91"]
    silver_df = ORDERS.clean(
        orders(
            spark, *[order(f"O{n}", unit_price=price) for n, price in enumerate(prices)]
        )
    )
    assert collect_sorted_rows(
        find_price_outliers(silver_df), "order_id", "direction"
    ) == [("O0", "low"), ("O6", "high")]


def test_load_volumes_are_compared_with_the_same_weekday(spark):
    weekly_counts = [4, 4, 1, 9, 0, 4]
    bronze_df = orders(
        spark,
        *[
            order("O1", week * 7 * 24)
            for week, count in enumerate(weekly_counts)
            for _ in range(count)
        ],
    )
    verdicts = [
        verdict
        for _, verdict in collect_sorted_rows(
            loads.daily_volumes(bronze_df), "load_date", "verdict"
        )
    ]
    assert verdicts[::7] == ["normal", "normal", "low", "high", "missing", "normal"]


def test_schemas_are_inferred_per_header_from_well_formed_lines(spark):
    lines_by_file = {
        1: ["a,b", "1,x", "END"],
        2: ["a,b", '"3000000000",'],
        3: [" B,a", "0.5,7"],
        4: ["c"],
    }
    assert collect_sorted_rows(
        files.infer_schemas_by_header(make_file_lines_df(spark, lines_by_file))
    ) == [
        (" B,a", 1, 1, " B", "double", 1),
        (" B,a", 1, 2, "a", "int", 1),
        ("a,b", 2, 1, "a", "bigint", 2),
        ("a,b", 2, 2, "b", "string", 2),
        ("c", 1, 1, "c", "string", 0),
    ]
