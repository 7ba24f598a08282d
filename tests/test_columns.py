"""Hand-made cases for the column expressions and normalisation rules."""

import datetime as dt
from contextlib import contextmanager
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from vendstream.functions import (
    api_order_time,
    as_quantity,
    export_order_time,
    machine_label,
    money,
    pad_code,
    price_text,
    product_and_lane,
    shipping_status,
    week_start,
)


def _one(spark, col, values, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(col).collect()]


def test_product_and_lane_splits_at_last_colon(spark):
    df = spark.createDataFrame([("Tea: green : 7",), ("Water",), (None,), (" Oat bar :007 ",)], "v string")
    name, lane = product_and_lane("v")
    got = [tuple(r) for r in df.select(name, lane).collect()]
    assert got == [("Tea: green", "7"), ("Water", ""), ("", ""), ("Oat bar", "007")]


def test_pad_code_never_cuts_and_keeps_empty(spark):
    assert _one(spark, pad_code("v", 4), ["42", "12345", "", "0042"]) == ["0042", "12345", "", "0042"]


def test_shipping_status_by_prefix(spark):
    got = _one(spark, shipping_status("v"), ["出货失败(jam)", "refunded", None, "", "已出货(补发)", "未出货"])
    assert got == ["Shipment failed", "refunded", "", "", "Goods Shipped", "Not shipped"]


def test_price_fallbacks(spark):
    df = spark.createDataFrame(
        [("0", "5", "6"), (None, "0", "6"), (None, None, None), (None, "", "2.5"), (None, "n/a", "3"),
         ("2.675", None, None)], "a string, b string, c string")
    got = [r[0] for r in df.select(money(price_text("a", "b", "c"))).collect()]
    assert got == [Decimal("0.00"), Decimal("6.00"), Decimal("0.00"), Decimal("2.50"), None, Decimal("2.68")]


@contextmanager
def _zone(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        yield
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


# 2026-03-29 03:30 falls in the Riga spring-forward gap; the result must not move.
ZONES = ["UTC", "Europe/Riga"]


# The time texts below are made up; several are malformed on purpose.
@pytest.mark.parametrize("zone", ZONES)
def test_api_time_rules(spark, zone):
    with _zone(spark, zone):
        got = _one(spark, api_order_time("v"), [
            "2026-03-29 03:30:00.250", "2025-4-1 9:05:03", "2025-04-01", "2025-04-01T10:00:00",
            "0000-00-00 00:00:00", "01.04.2025 10:00:00", "null", "2025-02-30 10:00:00",
            "2025-04-01 10:00:60", "2024-02-29 23:59:59", "2025-02-29 12:00:00",
            "2025-01-01 24:00:00", "2025-13-01 00:00:00", "2025-01-00 10:00:00",
            "2025-01-01 10:60:00", "2025-10-26 03:30:00"])
    assert got == [dt.datetime(2026, 3, 29, 3, 30), dt.datetime(2025, 4, 1, 9, 5, 3),
                   None, None, None, None, None, None, None, dt.datetime(2024, 2, 29, 23, 59, 59),
                   None, None, None, None, None, dt.datetime(2025, 10, 26, 3, 30)]


@pytest.mark.parametrize("zone", ZONES)
def test_export_time_rules(spark, zone):
    with _zone(spark, zone):
        got = _one(spark, export_order_time("v"), [
            "2025-06-01 10:11:12", "2025/06/01 10:11", "—", None, "2025-06-01", "2025/06-01 10:11",
            "2026/03/29 03:30", "2025-6-1 7:05", "2025/02/30 10:00", "2025-06-01 10:11:60"])
    assert got == [dt.datetime(2025, 6, 1, 10, 11, 12), dt.datetime(2025, 6, 1, 10, 11),
                   None, None, None, None, dt.datetime(2026, 3, 29, 3, 30),
                   dt.datetime(2025, 6, 1, 7, 5), None, None]


def test_quantity(spark):
    assert _one(spark, as_quantity("v"), ["2", None, "", "x", "2.0", " 3 ", "2.5", "nan", "1d"]) == [
        2, 0, 0, None, 2, 3, None, None, None]
    assert _one(spark, as_quantity("v", missing=None), [None, "1"]) == [None, 1]


def test_machine_label(spark):
    df = spark.createDataFrame([("Riga Mall", "1"), ("", "2"), (None, "")], "l string, c string")
    got = [r[0] for r in df.select(machine_label("l", "c")).collect()]
    assert got == ["Riga Mall", "Automāts 2", "Automāts "]


def test_week_start_is_monday(spark):
    df = spark.createDataFrame([(dt.date(2026, 3, 1),), (dt.date(2026, 3, 2),)], "d date")
    got = [r[0] for r in df.select(week_start("d")).collect()]
    assert got == [dt.date(2026, 2, 23), dt.date(2026, 3, 2)]
    assert df.select(F.lit(1)).count() == 2
