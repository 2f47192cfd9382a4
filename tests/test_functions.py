"""Unit tests for the column functions. All addresses, numbers and malformed lines are synthetic."""

import math
import random
from datetime import UTC, date, datetime
from decimal import ROUND_HALF_UP, Context, Decimal

import pytest
from pyspark.sql.functions import coalesce, col, lit, transform, try_to_date

from tests.support import (
    evaluate_rule,
    make_df,
    collect_sorted_rows,
    create_session_with_conf,
)
from tillhouse.functions import csv_text, dates, numbers, text
from tillhouse.functions.aggregates import most_frequent_value


@pytest.fixture(scope="module", params=["true", "false"], ids=["ansi", "lenient"])
def session(request, spark):
    return create_session_with_conf(spark, {"spark.sql.ansi.enabled": request.param})


def assert_rule(session, rule, cases: dict, null_cases=()):
    expected = {**cases, **dict.fromkeys(null_cases)}
    assert evaluate_rule(session, rule, expected) == expected


def test_parse_date_accepts_only_the_four_supported_formats(session):
    valid = dict.fromkeys(
        ["2024-04-03", "2024/04/03", "03-04-2024", "03/04/2024"], date(2024, 4, 3)
    )
    valid |= {
        "29/02/2024": date(2024, 2, 29),
        "0001-01-01": date.min,
        "9999-12-31": date.max,
    }
    out_of_range = ["31/02/2024", "2023-02-29", "12/31/2024", "0000-01-01"]
    malformed = [
        "2024-4-3",
        " 2024-04-03",
        "2024-04-03\n",
        "2024-04/03",
        "2024-04-03 10:00:00",
        "٢٠٢٤-04-03",
        "",
        None,
    ]
    assert_rule(session, dates.parse_date, valid, out_of_range + malformed)


def test_parse_date_matches_spark_builtin_parser(spark):
    rng = random.Random(1)

    def random_date_string() -> str:
        year = rng.randint(1, 2200)
        month = rng.randint(0, 13)
        day = rng.randint(0, 32)
        parts = [f"{year:04}", f"{month:0{rng.choice([1, 2, 2])}}", f"{day:02}"]
        return rng.choice("-/.").join(parts[:: rng.choice([1, -1])])

    def parse_with_builtin(column):
        return coalesce(*[try_to_date(column, fmt) for fmt in dates.DATE_FORMATS])

    inputs = {random_date_string() for _ in range(3000)}
    assert evaluate_rule(spark, dates.parse_date, inputs) == evaluate_rule(
        spark, parse_with_builtin, inputs
    )


def test_parse_date_uses_first_format_that_yields_a_valid_date(spark):
    cases = {"03/04/2024": date(2024, 4, 3), "12/31/2024": date(2024, 12, 31)}
    assert_rule(
        spark,
        lambda column: dates.parse_date(column, ["dd/MM/yyyy", "MM/dd/yyyy"]),
        cases,
    )


def test_parse_date_rejects_incomplete_format(spark):
    with pytest.raises(ValueError, match="yyyy, MM and dd"):
        dates.parse_date(col("text"), ["MM/yyyy"])


def test_to_integer_accepts_only_32_bit_integers(session):
    valid = {"7": 7, "+7": 7, "-0": 0, " 007\t": 7, "2147483647": 2**31 - 1}
    assert_rule(
        session,
        numbers.to_integer,
        valid,
        ["2.5", "1.0", "1e2", "2147483648", "two", "1 2", "", None],
    )


def test_to_price_rounds_half_up_to_cents(session):
    valid = {
        "47.19": "47.19",
        " 1.005 ": "1.01",
        "-1.005": "-1.01",
        "1e3": "1000",
        ".5": "0.5",
        "1e-999999999": "0",
    }
    invalid = ["$12", "1,200", "99999999.995", "1e999999999", "NaN", "1d", "", None]
    assert_rule(
        session,
        numbers.to_price,
        {raw: Decimal(price) for raw, price in valid.items()},
        invalid,
    )


def test_to_double_accepts_only_finite_decimal_numbers(session):
    valid = {"0.15": 0.15, "3e-1": 0.3, "-2.": -2.0}
    assert_rule(
        session,
        numbers.to_double,
        valid,
        ["NaN", "Infinity", "1e999", "0x10", "1f", "15%", "", None],
    )


def test_numeric_parsers_match_python_decimal(spark):
    rng = random.Random(2)
    inputs = {
        "".join(rng.choices("0015599.e+- \t", k=rng.randint(1, 12)))
        for _ in range(30_000)
    }
    lenient_context = Context(prec=50, rounding=ROUND_HALF_UP, traps=[])
    values = {raw: lenient_context.create_decimal(raw.strip()) for raw in inputs}
    values = {raw: value for raw, value in values.items() if not value.is_nan()}

    prices = {
        raw: lenient_context.quantize(value, Decimal("0.01"))
        for raw, value in values.items()
    }
    expected_by_rule = {
        numbers.to_price: {
            raw: price
            for raw, price in prices.items()
            if price.is_finite() and abs(price) < 10**8
        },
        numbers.to_double: {
            raw: float(raw) for raw in values if math.isfinite(float(raw))
        },
        numbers.to_integer: {
            raw: int(raw)
            for raw in values
            if set(raw).isdisjoint(".e") and abs(int(raw)) < 2**31
        },
    }
    for rule, expected in expected_by_rule.items():
        assert_rule(spark, rule, expected, inputs - expected.keys())


def test_digits_to_int_ignores_non_digit_characters(session):
    valid = {"1,200 pts": 1200, "-50": 50, "12.5": 125}
    assert_rule(
        session, numbers.digits_to_int, valid, ["none", "99999999999", "", None]
    )


def test_is_email_validates_address_format(session):
    valid = ["ana@shop.example", "A.b+c_d-1@x-y.shop.EXAMPLE", "ana@shop.example\n"]
    invalid = [
        "ana@shop",
        "ana@@shop.example",
        "aña@shop.example",
        "ana @shop.example",
        "ana@shop.e",
        "",
        None,
    ]
    assert_rule(
        session,
        text.is_email,
        dict.fromkeys(valid, True) | dict.fromkeys(invalid, False),
    )


def test_label_trims_spaces_but_not_other_whitespace(session):
    assert_rule(
        session,
        text.label,
        {" Straße ": "STRASSE", "a\t": "A\t", "\xa0a": "\xa0A"},
        ["", "  ", None],
    )


def test_shape_masks_digits_and_words(session):
    assert_rule(
        session, text.shape, {"$47.19 net": "$99.99 a", "Décor": "a", "": ""}, [None]
    )


def test_recode_falls_back_to_default(session):
    assert_rule(
        session,
        lambda column: text.recode(column, {"a": "b"}, default=column),
        {"a": "b", "A": "A"},
        [None],
    )
    assert_rule(
        session, lambda column: text.recode(column, {}, default=lit("?")), {"a": "?"}
    )


def test_utc_day_ignores_session_time_zone(spark):
    session = create_session_with_conf(
        spark, {"spark.sql.session.timeZone": "Pacific/Kiritimati"}
    )
    timestamps = [
        (datetime(1969, 12, 31, 23, 59, tzinfo=UTC),),
        (datetime(2024, 3, 1, 23, 59, tzinfo=UTC),),
    ]
    dates_df = make_df(session, timestamps, "at timestamp").select(dates.utc_day("at"))
    assert collect_sorted_rows(dates_df) == [(date(1969, 12, 31),), (date(2024, 3, 1),)]


def test_leap_day_birthday_falls_on_march_first_in_non_leap_years(spark):
    ages = {"2004-02-28": -1, "2023-02-28": 18, "2023-03-01": 19, "2024-02-29": 20}
    assert_rule(
        spark,
        lambda as_of: dates.age_in_years(lit(date(2004, 2, 29)), as_of.cast("date")),
        ages,
    )


def test_most_frequent_value_ignores_nulls_and_breaks_ties_by_smallest_value(spark):
    counts_df = make_df(
        spark, [(None, 9), ("b", 2), ("a", 2), ("A", 1)], "value string, count int"
    )
    assert collect_sorted_rows(
        counts_df.agg(most_frequent_value(col("value"), col("count")))
    ) == [("a",)]


def test_csv_fields_are_split_and_unquoted(spark):
    cases = {
        'a,"b,c",,""': ["a", "b,c", None, None],
        '"say \\"hi\\"", "x"': ['say "hi"', ' "x"'],
        'a,"never, closed': ["a", "never, closed"],
        'a,"': ["a", '"'],
        '"' + "x" * 200_000 + '"': ["x" * 200_000],
    }
    assert_rule(
        spark,
        lambda line: transform(csv_text.split_fields(line), csv_text.field_value),
        cases,
    )


@pytest.mark.parametrize(
    ("check", "holds_for"),
    [
        (csv_text.has_sound_quotes, {"a,b", 'a,"b,c"', 'c",d'}),
        (csv_text.ends_inside_quotes, {'a,"b', 'a,"b\\"'}),
        (csv_text.starts_inside_quotes, {'c",d'}),
    ],
)
def test_csv_quote_checks(spark, check, holds_for):
    lines = ["a,b", 'a,"b,c"', 'a,"b', 'a,"b\\"', 'c",d', '"a"b,c']
    assert_rule(spark, check, {line: line in holds_for for line in lines})
