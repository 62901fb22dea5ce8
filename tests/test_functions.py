"""Column functions on hand-made values, including odd ones, under ANSI on and off."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from storeline.functions import dates, lookups, numbers, pricing, text


def one(spark, expr, value, type_name="string"):
    df = spark.createDataFrame([(value,)], f"v {type_name}")
    return df.select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def any_mode(spark, request):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield spark
    spark.conf.set("spark.sql.ansi.enabled", before)


TEXT_CASES = [
    (text.strip_symbols, "AC-ME!", "ACME"),
    (text.strip_symbols, " ac_me", " acme"),
    (text.strip_symbols, "BR_042@", "BR042"),
    (text.normalize_coupon, " SAVE10 ", "save10"),
    (text.normalize_coupon, " ", ""),
    (text.normalize_coupon, None, None),
    (text.title_case, "sUNDAY", "Sunday"),
    (text.title_case, " sunday", " Sunday"),
    (text.fix_spelling, "Coton", "Cotton"),
    (text.fix_spelling, "coton", "coton"),
    (text.fix_spelling, "Alumium", "Aluminum"),
    (text.recode_channel, "web", "Website"),
    (text.recode_channel, "app", "Mobile"),
    (text.recode_channel, "WEB", "WEB"),
    (text.recode_channel, None, None),
    (text.recode_category, "BOOKS", "BKS"),
    (text.recode_category, "toys", "toys"),
    (text.default_label, None, "Not Available"),
    (text.coupon_flag, "save10", 1),
    (text.coupon_flag, "", 1),
    (text.coupon_flag, None, 0),
]


@pytest.mark.parametrize("fn,value,expected", TEXT_CASES)
def test_text(any_mode, fn, value, expected):
    assert one(any_mode, fn, value) == expected


NUMBER_CASES = [
    (numbers.parse_weight, "305g", 305),
    (numbers.parse_weight, "305 g", 305),
    (numbers.parse_weight, "12.5g", 12),
    (numbers.parse_weight, "2kg", None),
    (numbers.parse_weight, "305G", None),
    (numbers.parse_decimal_comma, "22,5", 22.5),
    (numbers.parse_decimal_comma, "22.5", 22.5),
    (numbers.parse_decimal_comma, "1,022,5", None),
    (numbers.parse_quantity, "Two", 2),
    (numbers.parse_quantity, "3", 3),
    (numbers.parse_quantity, "2.9", 2),
    (numbers.parse_quantity, "two", None),
    (numbers.parse_quantity, "-1", -1),
    (numbers.parse_quantity, ".5", None),
    (numbers.parse_quantity, "99999999999", None),
    (numbers.parse_price, "$19.99", 19.99),
    (numbers.parse_price, "$1,200", None),
    (numbers.parse_price, "£5", None),
    (numbers.parse_price, "1.5d", None),
    (numbers.parse_price, "NaN", None),
    (numbers.parse_price, "n/a", None),
    (numbers.parse_percent, "12.5%", 12.5),
    (numbers.parse_percent, "%", None),
    (numbers.parse_noisy_amount, "USD 3.25", 3.25),
    (numbers.parse_noisy_amount, "T 61.19", 61.19),
    (numbers.parse_noisy_amount, "-4", -4.0),
    (numbers.parse_noisy_amount, "1,50", 150.0),
    (numbers.parse_noisy_amount, "Rs. 12", 0.12),
    (numbers.parse_noisy_amount, "n/a", None),
    (numbers.parse_int, " 01 ", 1),
]


@pytest.mark.parametrize("fn,value,expected", NUMBER_CASES)
def test_numbers(any_mode, fn, value, expected):
    got = one(any_mode, fn, value)
    if expected is None:
        assert got is None
    else:
        assert got == pytest.approx(expected)


@pytest.mark.parametrize("value,expected", [(-7, 7), (None, 0), (-(2**31), 0), (5, 5)])
def test_abs_or_zero(any_mode, value, expected):
    assert one(any_mode, numbers.abs_or_zero, value, "int") == expected


@pytest.mark.parametrize("value,expected", [
    ("2025-08-03 14:05:09", dt.datetime(2025, 8, 3, 14, 5, 9)),
    ("03-08-2025 14:05", dt.datetime(2025, 8, 3, 14, 5)),
    ("2025/08/03", None),
    ("2025-08-03T14:05:09", None),
    ("N/A", None),
    (None, None),
])
def test_order_timestamp(any_mode, value, expected):
    assert one(any_mode, dates.parse_timestamp_multi, value) == expected


@pytest.mark.parametrize("value,expected", [
    ("07-03-2024", dt.date(2024, 3, 7)), ("31-02-2024", None), ("7-3-2024", None), ("2024-03-05", None),
])
def test_calendar_date(any_mode, value, expected):
    assert one(any_mode, lambda c: dates.parse_date(c, dates.CALENDAR_DATE_FORMAT), value) == expected


def test_format_shape():
    assert dates.format_shape("dd-MM-yyyy HH:mm") == r"^\d{2}\-\d{2}\-\d{4}\ \d{2}:\d{2}$"


@pytest.mark.parametrize("value,expected", [("Sunday", 1), (" Sunday", 0), (None, 0), ("Saturday", 1)])
def test_weekend_flag(any_mode, value, expected):
    assert one(any_mode, dates.weekend_flag, value) == expected


def test_labels(spark):
    df = spark.createDataFrame([(3, -5, 2025), (None, None, 2025)], "q int, w int, y int")
    got = df.select(dates.quarter_label("q", "y").alias("q"), dates.week_label("w", "y").alias("w")).collect()
    assert [tuple(r) for r in got] == [("Q3-2025", "Week5-2025"), ("", "")]


def test_date_key_and_month(spark):
    df = spark.createDataFrame([(dt.date(2024, 3, 7),), (None,)], "d date")
    got = df.select(dates.date_key("d").alias("k"), dates.month_name("d").alias("m")).collect()
    assert [tuple(r) for r in got] == [(20240307, "March"), (None, None)]


def test_utc_date_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        df = spark.sql("SELECT TIMESTAMP '2024-01-01 23:30:00 UTC' AS ts")
        assert df.select(dates.utc_date("ts")).first()[0] == dt.date(2024, 1, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


PRICING = [
    # price, qty, pct, tax, currency, gross, discount, net, net_inr
    (19.99, 2, 10.0, 3.25, " usd ", 40.0, 4, 39.25, 3604),
    (100.0, 1, 7.0, 0.0, "INR", 100.0, 8, 92.0, 92),
    (2.5, 1, 0.0, 0.0, "GBP", 3.0, 0, 3.0, 378),
    (2.5, -1, 50.0, 0.0, "AED", -3.0, -1, -2.0, -50),
    (10.0, 1, 0.0, 1.0, "EUR", 10.0, 0, 11.0, None),
    (10.0, 1, 0.0, None, "INR", 10.0, 0, None, None),
]


def test_pricing(any_mode):
    rows = [r[:5] for r in PRICING]
    df = any_mode.createDataFrame(rows, "unit_price double, quantity int, discount_pct double, "
                                        "tax_amount double, unit_price_currency string")
    got = df.withColumns(pricing.price_columns()).select(
        "gross_amount", "discount_amount", "net_amount", "net_amount_inr").collect()
    assert [tuple(r) for r in got] == [r[5:] for r in PRICING]


@pytest.mark.parametrize("country,state,region", [
    ("Australia", "WA", "West"), ("United States", "WA", "Other"), ("India", None, "Other"),
    ("India", "WB", "North"), ("Canada", "IL", "Other"), ("india", "MH", "Other"), (None, "MH", "Other"),
])
def test_region(spark, country, state, region):
    df = spark.createDataFrame([(country, state)], "country string, state string")
    assert df.select(lookups.region_of("country", "state")).first()[0] == region


def test_rates_and_home_currency(spark):
    df = spark.createDataFrame([(" usd ", "India"), ("EUR", "France"), (None, None)], "c string, country string")
    got = df.select(lookups.inr_rate("c"), lookups.home_currency("country")).collect()
    assert [tuple(r) for r in got] == [(91.8, "INR"), (None, None), (None, None)]
