"""Test the bronze-to-silver cleaning rules. All personal data and addresses are synthetic."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import rand

from tests.support import (
    assert_data_equal,
    customer,
    customers,
    order,
    orders,
    collect_sorted_rows,
    create_session_with_conf,
)
from tillhouse.rules import CUSTOMERS, ORDERS, RuleSet
from tillhouse.sources.dataset import Dataset


def test_order_fields_are_cast_and_total_is_recomputed(spark):
    raw_order = order(
        "O1",
        order_date="01/02/2024",
        category=" fashion ",
        quantity=" 3",
        unit_price="9.995",
        discount="ten",
    )
    silver_df = ORDERS.clean(orders(spark, raw_order))
    assert collect_sorted_rows(silver_df, *ORDERS.converted_fields) == [
        (date(2024, 2, 1), "CLOTHING", 3, Decimal("10.00"), 0.1, 27.0)
    ]


def test_discount_words_are_matched_exactly(spark):
    expected = {
        None: 0.0,
        "5%": 0.0,
        "10%": 0.1,
        "ten": 0.1,
        "0.25": 0.25,
        "Ten": None,
        " 5%": None,
        "15%": None,
    }
    silver_df = ORDERS.clean(
        orders(spark, *[order(text, discount=text) for text in expected])
    )
    assert dict(collect_sorted_rows(silver_df, "order_id", "discount")) == expected


def test_deduplication_keeps_latest_load_and_breaks_ties_by_smallest_raw_fields(spark):
    bronze_df = orders(
        spark,
        order("later", 0, quantity="1"),
        order("later", 1, quantity="5"),
        order("tied", 0, quantity="9"),
        order("tied", 0, quantity="10"),
        order("tied", 0, quantity=None),
        order(None, 0, quantity="3"),
        order(None, 1, quantity="4"),
    )
    assert collect_sorted_rows(ORDERS.clean(bronze_df), "order_id", "quantity") == [
        (None, 4),
        ("later", 5),
        ("tied", 10),
    ]


def test_invalid_latest_record_does_not_fall_back_to_older_version(spark):
    assert ORDERS.clean(
        orders(spark, order("O1", 0), order("O1", 1, quantity="-1"))
    ).isEmpty()
    assert CUSTOMERS.clean(
        customers(spark, customer("C1", 0), customer(" C1 ", 1, email="ana@shop"))
    ).isEmpty()


def test_customer_fields_are_normalized(spark):
    bronze_df = customers(
        spark,
        customer("C1", gender=" male", status="inactive ", loyalty_points="1,200 pts"),
        customer("C2", gender="F", status="Blocked", loyalty_points="none"),
        customer("C3", gender=None, status=None, loyalty_points=None),
    )
    actual = collect_sorted_rows(
        CUSTOMERS.clean(bronze_df), "customer_id", "gender", "status", "loyalty_points"
    )
    assert actual == [
        ("C1", "M", "INACTIVE", 1200),
        ("C2", "U", "UNKNOWN", None),
        ("C3", "U", "UNKNOWN", None),
    ]


@pytest.mark.parametrize("rules", RuleSet(), ids=RuleSet._fields)
def test_silver_is_independent_of_row_order_partitioning_and_ansi_mode(
    spark, hostile, rules
):
    session = create_session_with_conf(
        spark, {"spark.sql.ansi.enabled": "false", "spark.sql.shuffle.partitions": "1"}
    )
    table = f"landed_{rules.source}"
    shuffled_df = (
        getattr(Dataset(session, hostile.folder), table)
        .repartition(7)
        .sortWithinPartitions(rand(3))
    )
    assert_data_equal(rules.clean(shuffled_df), rules.clean(getattr(hostile, table)))


def test_rule_file_extends_default_rules(spark, tmp_path):
    path = tmp_path / "rules.toml"
    path.write_text("""
        [orders]
        date_layouts = ["dd.MM.yyyy"]
        discount_words = { "5%" = 0.05 }

        [customers]
        gender_codes = { F = "F" }
        """)
    rules = RuleSet.from_file(path)
    bronze_df = orders(
        spark,
        order("O1", order_date="02.03.2024", discount="5%"),
        order("O2", discount="ten"),
    )
    assert collect_sorted_rows(
        rules.orders.clean(bronze_df), "order_date", "discount"
    ) == [
        (date(2024, 2, 29), 0.1),
        (date(2024, 3, 2), 0.05),
    ]
    assert collect_sorted_rows(
        rules.customers.clean(customers(spark, customer("C1", gender="f"))), "gender"
    ) == [("F",)]
    assert ORDERS.discount_words["5%"] == 0


@pytest.mark.parametrize(
    "content",
    [
        "[",
        "[order]",
        "orders = 1",
        "orders.statuses = ['NEW']",
        "orders.date_layouts = 'dd.MM.yyyy'",
        "customers.date_layouts = ['d/M/yy']",
        "orders.discount_words.half = 'a half'",
    ],
)
def test_invalid_rule_file_is_rejected(tmp_path, content):
    path = tmp_path / "rules.toml"
    path.write_text(content)
    with pytest.raises(ValueError):
        RuleSet.from_file(path)
