"""Check reports against hand-calculated results to catch bugs shared by a job and its reference SQL."""

from datetime import date
from decimal import Decimal

from pytest import approx

from tests.support import (
    customer,
    customers,
    load_time,
    order,
    orders,
    collect_sorted_rows,
)
from tillhouse.incremental.restatement import revenue_vintages
from tillhouse.quality import rule_checks
from tillhouse.quality.loads import arrival_delays
from tillhouse.reports import finance, products, sales
from tillhouse.rules import CUSTOMERS, ORDERS

FEBRUARY, MARCH, APRIL, MAY, JUNE = (date(2024, month, 1) for month in range(2, 7))
MONTH_HOURS = 31 * 24


def clean(spark, *overrides):
    """Build one silver order per override dict. The default is two kettles at 10.00 each, on 29 February 2024."""
    return ORDERS.clean(
        orders(
            spark, *[order(f"O{i}", **override) for i, override in enumerate(overrides)]
        )
    )


def test_sales_kpis(spark):
    orders_df = clean(
        spark,
        {},
        {"discount": "0.25", "customer_id": "C2"},
        {"unit_price": "free"},
        {"quantity": "-1"},
    )
    assert collect_sorted_rows(sales.sales_kpis(orders_df)) == [
        (3, 2, 2, 6, 40.0, 35.0, 17.5)
    ]


def test_monthly_trend(spark):
    units_by_date = {
        "2023-02-10": "1",
        "2024-01-10": "2",
        "2024-02-10": "3",
        "2024-04-10": "4",
        None: "5",
    }
    orders_df = clean(
        spark,
        *[
            {"order_date": day, "quantity": quantity}
            for day, quantity in units_by_date.items()
        ],
    )
    assert collect_sorted_rows(sales.monthly_trend(orders_df)) == [
        (None, None, 1, 5, 50.0, None, None, None),
        (2023, 2, 1, 1, 10.0, None, None, 10.0),
        (2024, 1, 1, 2, 20.0, None, None, 20.0),
        (2024, 2, 1, 3, 30.0, 1.5, 3.0, 50.0),
        (2024, 4, 1, 4, 40.0, None, None, 90.0),
    ]


def test_net_sales(spark):
    orders_df = clean(
        spark,
        {"discount": "0.25"},
        {"order_status": " returned"},
        {"order_status": "Cancelled"},
        {},
    )
    assert collect_sorted_rows(finance.net_sales(orders_df)) == [
        (FEBRUARY, 80.0, 5.0, 20.0, 20.0, 35.0)
    ]


def test_revenue_bridge(spark):
    last_year = {"order_date": "2023-06-01"}
    dropped = {**last_year, "product_id": "P2", "unit_price": "2.50"}
    new = {"product_id": "P3", "unit_price": "3.50"}
    orders_df = clean(
        spark, last_year, {"quantity": "3", "unit_price": "12"}, dropped, new
    )
    assert collect_sorted_rows(finance.revenue_bridge(orders_df, 2024)) == [
        ("TOYS", 25.0, 10.0, 6.0, 7.0, -5.0, 43.0)
    ]


def test_price_history_skips_missing_decimal_points_and_placeholder_dates(spark):
    prices_by_date = {
        "1970-01-01": "17.00",
        "2023-09-01": "18.79",
        "2023-10-01": "1879",
        "2023-11-01": "18.79",
        "2024-02-01": "19.99",
        "2099-12-31": "21.00",
    }
    orders_df = clean(
        spark,
        *[
            {"order_date": day, "unit_price": price}
            for day, price in prices_by_date.items()
        ],
    )
    assert collect_sorted_rows(products.price_history(orders_df)) == [
        ("P1", 1, Decimal("18.79"), None, date(2023, 9, 1), FEBRUARY),
        ("P1", 2, Decimal("19.99"), Decimal("18.79"), FEBRUARY, None),
    ]


def test_vintages_ignore_duplicates_and_recover_from_infinite_amount(spark):
    versions = [{}, {}, {"discount": "1e308"}, {"quantity": "3"}]
    bronze_df = orders(
        spark,
        order("O2"),
        *[
            order("O1", i * MONTH_HOURS, **override)
            for i, override in enumerate(versions)
        ],
    )
    infinity = float("inf")
    assert collect_sorted_rows(revenue_vintages(bronze_df)) == [
        (FEBRUARY, MARCH, 2, 40.0, 2, 40.0),
        (FEBRUARY, MAY, 0, -infinity, 2, -infinity),
        (FEBRUARY, JUNE, 0, infinity, 2, 50.0),
    ]


def test_vintages_restate_both_months_when_order_month_changes(spark):
    bronze_df = orders(
        spark, order("O1"), order("O1", MONTH_HOURS, order_date="2024-03-01")
    )
    assert collect_sorted_rows(revenue_vintages(bronze_df)) == [
        (FEBRUARY, MARCH, 1, 20.0, 1, 20.0),
        (FEBRUARY, APRIL, -1, -20.0, 0, 0.0),
        (MARCH, APRIL, 1, 20.0, 1, 20.0),
    ]


def test_rule_preview_counts_totals_affected_by_discount_changes(spark):
    overrides = [
        {"discount": "5%"},
        {"discount": "15%"},
        {"discount": "15%", "unit_price": None},
        {"category": "Cloths"},
    ]
    bronze_df = orders(
        spark, *[order(f"O{i}", **override) for i, override in enumerate(overrides)]
    )
    assert collect_sorted_rows(
        rule_checks.preview_rule_change(bronze_df, ORDERS, rule_checks.PROPOSED_ORDERS)
    ) == [
        ("category", 4, 1, 0),
        ("discount", 4, 3, 2),
        ("order_date", 4, 0, 0),
        ("quantity", 4, 0, 0),
        ("total_amount", 4, 2, 1),
        ("unit_price", 4, 0, 0),
    ]


def test_arrival_delays_use_first_load_time(spark):
    on_time_orders = [order("O1"), order("O1", 240), order("O2"), order("O3", 23)]
    bronze_df = orders(
        spark,
        *on_time_orders,
        order("O4", 48),
        order("O5", order_date="2024-03-02"),
        order(None),
    )
    assert collect_sorted_rows(arrival_delays(bronze_df)) == [(1, 3, 0.75), (3, 1, 1.0)]


def test_value_shapes(spark):
    bronze_df = orders(
        spark,
        *[
            order("O1", unit_price=price)
            for price in ("$47.19", "$10.00", "10.00", "n/a", None)
        ],
    )
    shapes_df = (
        rule_checks.value_shapes(bronze_df, ORDERS)
        .filter("column_name = 'unit_price'")
        .drop("column_name")
    )
    assert collect_sorted_rows(shapes_df) == [
        ("$99.99", 2, 2),
        ("99.99", 1, 0),
        ("a/a", 1, 1),
    ]


def test_order_cleaning_trace(spark):
    bronze_df = orders(
        spark,
        order(
            "O1",
            order_date="29/02/2024",
            category=" fashion",
            quantity="-2",
            discount="ten",
        ),
    )
    [trace] = collect_sorted_rows(rule_checks.trace_cleaning(bronze_df, ORDERS))
    assert trace[:6] == (
        "O1",
        load_time(),
        "29/02/2024",
        date(2024, 2, 29),
        " fashion",
        "CLOTHING",
    )
    assert trace[6:] == (
        "-2",
        -2,
        "10.00",
        Decimal(10),
        "ten",
        0.1,
        "20.00",
        approx(-18),
        "negative_quantity",
    )


def test_customer_cleaning_trace(spark):
    bronze_df = customers(
        spark,
        customer(
            " C1",
            email="",
            gender="F",
            date_of_birth="soon",
            loyalty_points="1,200 pts",
        ),
    )
    [trace] = collect_sorted_rows(rule_checks.trace_cleaning(bronze_df, CUSTOMERS))
    assert trace[:8] == (
        "C1",
        load_time(),
        "F",
        "U",
        "soon",
        None,
        "2020-01-01",
        date(2020, 1, 1),
    )
    assert trace[8:] == ("1,200 pts", 1200, "Active", "ACTIVE", "missing_email")
