"""Nested report documents: arrays and structs aligned for charts and drill-downs.

Each document collects one bounded group: a machine's days over the series
span, a machine-day's products, a day's 24 hours or a machine's stock lines.
Inputs are aggregated before they are collected, so a group's size is set by
the calendar or the catalogue, never by the number of orders.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vendstream.functions import business_today, machine_label, money_total, qty_sum, zero_money
from vendstream.operators.sales import last_sales_day, orders_on_day, shipped_orders
from vendstream.operators.series import dense_daily_series


def series_documents(series: DataFrame) -> DataFrame:
    """Per machine: ``dates`` ascending and ``rev`` and ``cnt`` aligned with
    them, zeros included."""
    docs = series.groupBy("machine_code", "label").agg(
        F.array_sort(F.collect_list(F.struct("order_date", "rev", "cnt"))).alias("_days"))
    return docs.select(
        "machine_code", "label",
        F.transform("_days", lambda d: d["order_date"]).alias("dates"),
        F.transform("_days", lambda d: d["rev"]).alias("rev"),
        F.transform("_days", lambda d: d["cnt"]).alias("cnt"))


def day_documents(day_sales: DataFrame) -> DataFrame:
    """Per day and machine with sales: label, totals and ``products`` ordered
    by ``qty`` descending then name."""
    items = F.struct(F.col("product_name").alias("name"), "qty", "rev")
    docs = day_sales.groupBy("order_date", "machine_code", "location").agg(
        F.sum("qty").alias("qty"), money_total("rev").alias("rev"),
        F.collect_list(items).alias("_products"))
    ordered = F.array_sort(
        "_products",
        lambda a, b: (F.when(a["qty"] > b["qty"], -1).when(a["qty"] < b["qty"], 1)
                      .when(a["name"] < b["name"], -1).when(a["name"] > b["name"], 1)
                      .otherwise(0)))
    return docs.select("order_date", "machine_code",
                       machine_label("location", "machine_code").alias("label"),
                       "qty", "rev", ordered.alias("products"))


def machine_dashboard(book: DataFrame, day: dt.date | str | Column | None = None, days: int = 21,
                      now: dt.datetime | None = None) -> DataFrame:
    """Per machine of the book: its daily ``rev`` and ``cnt`` on the last
    ``days`` days through the business day of ``now``, and the units, revenue and
    ``products`` of one ``day``.

    Without a day it is the last one with sales, without ``now`` the present
    moment. A day text that is no date has no sales; a book without shipped
    orders gives nothing."""
    chart = series_documents(dense_daily_series(book, business_today(now), days))
    day = last_sales_day(book) if day is None else day
    sold = (orders_on_day(shipped_orders(book), day).groupBy("machine_code", "product_name")
            .agg(qty_sum().alias("qty"), F.coalesce(money_total("price_eur"), zero_money()).alias("rev")))
    product = F.struct((-F.col("qty")).alias("order"), F.col("product_name").alias("name"), "qty", "rev")
    drilled = sold.groupBy("machine_code").agg(
        F.sum("qty").alias("day_qty"), money_total("rev").alias("day_rev"), F.array_sort(F.collect_list(product)).alias("items"))
    products = F.transform("items", lambda p: F.struct(p["name"].alias("name"), p["qty"].alias("qty"), p["rev"].alias("rev")))
    return chart.join(drilled, "machine_code", "left").select(
        *chart.columns, F.coalesce("day_qty", F.lit(0)).cast("bigint").alias("day_qty"),
        F.coalesce("day_rev", zero_money()).alias("day_rev"),
        F.coalesce(products, F.array().cast("array<struct<name:string,qty:bigint,rev:decimal(22,2)>>")).alias("products"))


def hourly_documents(profile: DataFrame) -> DataFrame:
    """Per sales day: 24-element ``orders`` and ``revenue`` arrays by hour."""
    docs = profile.groupBy("order_date").agg(
        F.array_sort(F.collect_list(F.struct("hour", "cnt", "rev"))).alias("_hours"))
    return docs.select("order_date",
                       F.transform("_hours", lambda h: h["cnt"]).alias("orders"),
                       F.transform("_hours", lambda h: h["rev"]).alias("revenue"))


def stock_documents(stock: DataFrame) -> DataFrame:
    """Per machine: ``products`` of its current stock lines with recent
    sales, lowest remaining first, then name, then product code."""
    key = F.struct(
        F.col("remaining").alias("remaining"),
        F.col("product_name").isNull().alias("_no_name"), F.col("product_name").alias("_name"),
        F.col("product_code").isNull().alias("_no_code"), F.col("product_code").alias("_code"))
    item = F.struct(key.alias("k"), F.struct(F.col("product_name").alias("name"), "remaining",
                                             "capacity", "sold7").alias("v"))
    docs = stock.groupBy("machine_code", "label").agg(F.array_sort(F.collect_list(item)).alias("_items"))
    return docs.select("machine_code", "label",
                       F.transform("_items", lambda i: i["v"]).alias("products"))
