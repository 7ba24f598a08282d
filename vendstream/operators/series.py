"""Gap-free time series, buckets and per-machine cards.

The dense daily series holds every known machine on every day of the span,
zeros included. It is built as a calendar generated per machine (the span
bounds are scalar subqueries, so there is no cross join) left-joined to the
pre-aggregated daily sales: the raw book is aggregated first and only the
small aggregate meets the calendar.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vendstream.functions import (
    SHIPPED,
    machine_label,
    money_total,
    qty_sum,
    rev_sum,
    week_start,
    zero_money,
)
from vendstream.operators.sales import (
    _day,
    daily_machine_sales,
    hourly_sales,
    latest_day,
    machine_dimension,
    shipped_orders,
)


def machines_with_labels(book: DataFrame) -> DataFrame:
    """Machines of the book (any status) with their display label."""
    return machine_dimension(book).select(
        "machine_code", machine_label("location", "machine_code").alias("label"))


def dense_daily_series(book: DataFrame, through: dt.date | str | Column | None = None,
                       days: int | None = None) -> DataFrame:
    """``rev`` and ``cnt`` of every machine on every day from the first
    shipped day to the later of the last shipped day and ``through``, or on
    the last ``days`` of these only.

    Machines with only failed or unshipped orders get all-zero series. No
    shipped rows give no output. Rows = machines x days."""
    shipped = shipped_orders(book)
    first = shipped.select(F.min("order_date")).scalar()
    last = shipped.select(F.max("order_date")).scalar()
    end = last if through is None else F.greatest(last, _day(through))
    if days is not None:
        first = F.when(first.isNotNull(), F.greatest(first, F.date_sub(end, days - 1)))
    grid = machines_with_labels(book).select(
        "machine_code", "label",
        F.explode(F.when(first.isNotNull(), F.sequence(first, end))).alias("order_date"))
    daily = daily_machine_sales(book if days is None else book.filter(F.col("order_date") >= first))
    return (grid.join(daily, ["order_date", "machine_code"], "left")
            .select("order_date", "machine_code", "label",
                    F.coalesce("rev", zero_money()).alias("rev"),
                    F.coalesce("cnt", F.lit(0).cast("bigint")).alias("cnt")))


def trailing_days(series: DataFrame, n: int | None = 21) -> DataFrame:
    """The last ``n`` calendar days of a dense series (all of it for None)."""
    if n is None:
        return series
    end = series.select(F.max("order_date")).scalar()
    return series.filter(F.col("order_date") > F.date_sub(end, n))


def with_all_machines(series: DataFrame) -> DataFrame:
    """Add one row per day with ``machine_code`` and ``label`` null holding
    the sums over all machines."""
    totals = (series.groupBy("order_date")
              .agg(money_total("rev").alias("rev"), F.sum("cnt").alias("cnt"))
              .select("order_date", F.lit(None).cast("string").alias("machine_code"),
                      F.lit(None).cast("string").alias("label"), "rev", "cnt"))
    return series.select("order_date", "machine_code", "label", "rev", "cnt").unionByName(totals)


def weekly_machine_sales(series: DataFrame) -> DataFrame:
    """Monday-to-Sunday sums of each machine's series, labelled by the
    Monday; partial weeks at either end are kept."""
    return (series.groupBy(week_start("order_date").alias("week_start"), "machine_code", "label")
            .agg(money_total("rev").alias("rev"), F.sum("cnt").alias("cnt")))


def series_with_total(series: DataFrame) -> DataFrame:
    """Per-day and per-week sums of each machine plus an all-machines row
    (``machine_code`` null) per bucket, in one grouping-sets aggregation."""
    both = series.select(
        F.explode(F.array(
            F.struct(F.lit("day").alias("grain"), F.col("order_date").alias("bucket")),
            F.struct(F.lit("week").alias("grain"), week_start("order_date").alias("bucket")),
        )).alias("g"), "machine_code", "rev", "cnt").select("g.*", "machine_code", "rev", "cnt")
    return (both.groupingSets([["grain", "bucket", "machine_code"], ["grain", "bucket"]],
                              "grain", "bucket", "machine_code")
            .agg(money_total("rev").alias("rev"), F.sum("cnt").alias("cnt")))


def machine_kpis(series: DataFrame) -> DataFrame:
    """Whole-period ``rev`` and ``cnt`` per machine plus a fleet total row
    (``machine_code`` and ``label`` null). An empty series gives nothing."""
    return (series.groupingSets([["machine_code", "label"], []], "machine_code", "label")
            .agg(money_total("rev").alias("rev"), F.sum("cnt").alias("cnt")))


def dense_hourly_profile(book: DataFrame) -> DataFrame:
    """``cnt`` and ``rev`` for all 24 hours of every day that has shipped
    sales; hours without sales are 0. Rows = 24 x sales days."""
    hourly = hourly_sales(book)
    days = hourly.select("order_date").distinct()
    grid = days.select("order_date", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
    return (grid.join(hourly, ["order_date", "hour"], "left")
            .select("order_date", "hour",
                    F.coalesce("cnt", F.lit(0).cast("bigint")).alias("cnt"),
                    F.coalesce("rev", zero_money()).alias("rev")))


def day_machine_cards(book: DataFrame, day: dt.date | str | Column | None = None) -> DataFrame:
    """Units and revenue of one day for every machine of the machine table;
    idle machines show 0. Matched on machine code, never on label."""
    d = latest_day(book) if day is None else _day(day)
    sold = (book.filter((F.col("shipping_status") == SHIPPED) & (F.col("order_date") == d))
            .groupBy("machine_code").agg(qty_sum().alias("qty"), rev_sum().alias("rev")))
    return (machines_with_labels(book).join(sold, "machine_code", "left")
            .select("machine_code", "label",
                    F.coalesce("qty", F.lit(0).cast("bigint")).alias("qty"),
                    F.coalesce("rev", zero_money()).alias("rev")))


def machine_uptime_gaps(book: DataFrame) -> DataFrame:
    """Runs of consecutive days on which a machine has no order line of any
    status, from its first order day to the latest book day: ``gap_start``,
    ``gap_end`` and ``gap_days``. A run that reaches the latest day means the
    machine has gone quiet; short runs inside busy periods mean slow days.

    The calendar is generated per machine and only its idle days are ranked,
    so a machine's window holds at most one row per calendar day."""
    anchor = latest_day(book)
    active = book.select("machine_code", "order_date").distinct()
    first = active.groupBy("machine_code").agg(F.min("order_date").alias("_first"))
    grid = first.select("machine_code", F.explode(F.sequence("_first", anchor)).alias("order_date"))
    idle = grid.join(active, ["machine_code", "order_date"], "left_anti")
    w = Window.partitionBy("machine_code").orderBy("order_date")
    runs = idle.withColumn("_run", F.date_sub("order_date", F.row_number().over(w)))
    return (runs.groupBy("machine_code", "_run")
            .agg(F.min("order_date").alias("gap_start"), F.max("order_date").alias("gap_end"),
                 F.count(F.lit(1)).alias("gap_days"))
            .drop("_run"))
