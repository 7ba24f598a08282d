"""Sales measures over the book.

``rev`` is the exact decimal sum of ``price_eur`` (never price times
quantity), ``cnt`` the number of book rows and ``qty`` the sum of
``quantity``. Every measure starts from the shipped rows. Aggregations are
plain ``groupBy``s, so Spark combines partial sums on the map side and a busy
machine or day never concentrates raw rows in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vendstream.functions import SHIPPED, SHIPPING_STATUS_RULES, iso_date, qty_sum, rev_sum, zero_money


def shipped_orders(book: DataFrame) -> DataFrame:
    """Book rows whose shipment succeeded (status exactly ``Goods Shipped``)."""
    return book.filter(F.col("shipping_status") == SHIPPED)


def latest_day(book: DataFrame) -> Column:
    """The latest ``order_date`` of any status, as a scalar subquery."""
    return book.select(F.max("order_date")).scalar()


def last_sales_day(book: DataFrame) -> Column:
    """The latest order date with a shipped order."""
    return shipped_orders(book).select(F.max("order_date")).scalar()


def latest_book_day(book: DataFrame) -> DataFrame:
    """One row: ``latest_day``, the largest order date of any status (null
    for an empty book)."""
    return book.agg(F.max("order_date").alias("latest_day"))


def _day(day: dt.date | str | Column) -> Column:
    if isinstance(day, Column):
        return day
    if isinstance(day, dt.date):
        return F.lit(day)
    return iso_date(F.lit(day))


def orders_on_day(book: DataFrame, day: dt.date | str | Column | None = None) -> DataFrame:
    """Book rows of one calendar day, any status. A day text that is not
    exactly ``YYYY-MM-DD`` gives no rows; no day means the latest book day."""
    d = latest_day(book) if day is None else _day(day)
    return book.filter(F.col("order_date") == d)


def orders_between(book: DataFrame, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """Book rows whose payment date lies in ``[start, end]``, both whole days
    included; ``start > end`` gives no rows. Filters on the partition column
    so a stored book is pruned to those dates."""
    return book.filter(F.col("order_date").between(_day(start), _day(end)))


def daily_machine_sales(book: DataFrame) -> DataFrame:
    """``rev`` and ``cnt`` per day and machine over shipped rows; no zero rows."""
    return (shipped_orders(book).groupBy("order_date", "machine_code")
            .agg(rev_sum().alias("rev"), F.count(F.lit(1)).alias("cnt")))


def day_product_sales(book: DataFrame, day: dt.date | str | Column | None = None,
                      all_days: bool = True) -> DataFrame:
    """``qty`` and ``rev`` per day, machine, location and product name over
    shipped rows, for every day or for one day. Two product codes with one
    name form one row."""
    rows = shipped_orders(book)
    if not all_days:
        rows = orders_on_day(rows, latest_day(book) if day is None else _day(day))
    return (rows.groupBy("order_date", "machine_code", "location", "product_name")
            .agg(qty_sum().alias("qty"), rev_sum().alias("rev")))


def day_sales_rollup(book: DataFrame, day: dt.date | str | Column) -> DataFrame:
    """One day's product sales per machine, machine subtotals, a grand total
    and (on the total row) the number of machines that sold.

    ``level`` is ``product``, ``machine`` or ``total``. A day without shipped
    rows gives no rows at all."""
    rows = shipped_orders(book).filter(F.col("order_date") == _day(day))
    g = (rows.groupingSets([["machine_code", "location", "product_name"],
                            ["machine_code", "location"], []],
                           "machine_code", "location", "product_name")
         .agg(qty_sum().alias("qty"), rev_sum().alias("rev"),
              F.count_distinct("machine_code").alias("_machines"),
              F.grouping_id().alias("_gid")))
    level = (F.when(F.col("_gid") == 0, "product").when(F.col("_gid") == 1, "machine")
             .otherwise("total"))
    return g.select(level.alias("level"), "machine_code", "location", "product_name", "qty",
                    "rev", F.when(F.col("_gid") == 7, F.col("_machines")).alias("machines_sold"))


def day_product_totals(book: DataFrame, day: dt.date | str | Column | None = None) -> DataFrame:
    """One day's ``qty`` and ``rev`` per product across machines, plus a
    total row (``product_name`` null) that exists even on an idle day."""
    d = latest_day(book) if day is None else _day(day)
    rows = shipped_orders(book).filter(F.col("order_date") == d)
    per_product = rows.groupBy("product_name").agg(qty_sum().alias("qty"), rev_sum().alias("rev"))
    total = rows.agg(F.lit(None).cast("string").alias("product_name"), qty_sum().alias("qty"),
                     F.coalesce(rev_sum(), zero_money()).alias("rev"))
    return per_product.unionByName(total)


def hourly_sales(book: DataFrame) -> DataFrame:
    """``cnt`` and ``rev`` per day and hour of day over shipped rows."""
    return (shipped_orders(book).groupBy("order_date", "hour")
            .agg(F.count(F.lit(1)).alias("cnt"), rev_sum().alias("rev")))


def daily_totals(book: DataFrame) -> DataFrame:
    """``cnt`` and ``rev`` per day across the fleet over shipped rows."""
    return (shipped_orders(book).groupBy("order_date")
            .agg(F.count(F.lit(1)).alias("cnt"), rev_sum().alias("rev")))


def weekday_demand(book: DataFrame) -> DataFrame:
    """``cnt``, ``rev`` and ``share`` of all shipped rows per weekday name."""
    per_day = (shipped_orders(book).groupBy("weekday")
               .agg(F.count(F.lit(1)).alias("cnt"), rev_sum().alias("rev")))
    total = per_day.select(F.sum("cnt")).scalar()
    return per_day.withColumn("share", F.col("cnt") / total)


def machine_dimension(book: DataFrame) -> DataFrame:
    """The machine table: ``order_lines`` per machine and location, any status."""
    return book.groupBy("machine_code", "location").agg(F.count(F.lit(1)).alias("order_lines"))


def sales_overview(book: DataFrame) -> DataFrame:
    """One row: first and last shipped day, total shipped revenue and the
    number of distinct machines of any status."""
    shipped = F.col("shipping_status") == SHIPPED
    return book.agg(
        F.min(F.when(shipped, F.col("order_date"))).alias("first_day"),
        F.max(F.when(shipped, F.col("order_date"))).alias("last_day"),
        F.coalesce(F.sum(F.when(shipped, F.col("price_eur"))), zero_money()).alias("total_revenue"),
        F.count_distinct("machine_code").alias("machines"),
    )


def units_sold_trailing(book: DataFrame, days: int = 7) -> DataFrame:
    """``qty`` per machine and product name over the last ``days`` book days,
    counted back from the latest day of any status."""
    anchor = latest_day(book)
    rows = shipped_orders(book).filter(F.col("order_date") >= F.date_sub(anchor, days - 1))
    return rows.groupBy("machine_code", "product_name").agg(qty_sum().alias("qty"))


def product_sales(book: DataFrame) -> DataFrame:
    """``qty`` and ``rev`` per product name over shipped rows."""
    return (shipped_orders(book).groupBy("product_name")
            .agg(qty_sum().alias("qty"), rev_sum().alias("rev")))


# The book's statuses of a vend that failed and of an order never vended.
FAILED = dict(SHIPPING_STATUS_RULES)["出货失败"]
NOT_SHIPPED = dict(SHIPPING_STATUS_RULES)["未出货"]


def shipment_failure_rate(book: DataFrame) -> DataFrame:
    """Per day and machine, order lines of any status: ``orders``, how many
    were ``shipped``, ``failed`` and ``not_shipped``, and ``failed_share`` =
    failed / orders. A machine whose lanes jam shows a rising share."""
    status = F.col("shipping_status")
    per = book.groupBy("order_date", "machine_code").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count(F.when(status == SHIPPED, 1)).alias("shipped"),
        F.count(F.when(status == FAILED, 1)).alias("failed"),
        F.count(F.when(status == NOT_SHIPPED, 1)).alias("not_shipped"))
    return per.withColumn("failed_share", F.col("failed") / F.col("orders"))


def lane_sales(book: DataFrame) -> DataFrame:
    """Shipped ``cnt``, units (``qty``) and revenue per machine and cargo
    lane, with the number of distinct products the lane sold."""
    return (shipped_orders(book).groupBy("machine_code", "cargo_lane")
            .agg(F.count(F.lit(1)).alias("cnt"), qty_sum().alias("qty"), rev_sum().alias("rev"),
                 F.count_distinct("product_name").alias("products")))


def weekday_hour_profile(book: DataFrame) -> DataFrame:
    """Shipped ``cnt`` and ``rev`` per weekday name and hour of day: the
    weekly shape of demand, one row per combination that had sales."""
    return (shipped_orders(book).groupBy("weekday", "hour")
            .agg(F.count(F.lit(1)).alias("cnt"), rev_sum().alias("rev")))


def idle_machines(book: DataFrame, min_days: int = 1) -> DataFrame:
    """Machines of the book (any status) whose last shipped sale lies at
    least ``min_days`` days before the latest book day, or that never sold:
    ``last_sale_day`` and ``idle_days`` (both null when never sold)."""
    anchor = latest_day(book)
    last = shipped_orders(book).groupBy("machine_code").agg(F.max("order_date").alias("last_sale_day"))
    out = (book.select("machine_code").distinct().join(last, "machine_code", "left")
           .select("machine_code", "last_sale_day",
                   F.datediff(anchor, F.col("last_sale_day")).alias("idle_days")))
    return out.filter(F.col("idle_days").isNull() | (F.col("idle_days") >= min_days))


def product_mix_shift(book: DataFrame, recent_days: int = 7, prior_days: int = 28) -> DataFrame:
    """Per product name: units in the last ``recent_days`` book days and in
    the ``prior_days`` before them, each as a share of the fleet's units in
    that period, and ``share_change`` = recent share - prior share. Days are
    counted back from the latest day of any status; a period without units
    has null shares."""
    anchor = latest_day(book)
    recent = F.col("order_date") >= F.date_sub(anchor, recent_days - 1)
    rows = shipped_orders(book).filter(
        F.col("order_date") >= F.date_sub(anchor, recent_days + prior_days - 1))
    per = rows.groupBy("product_name").agg(
        qty_sum(F.when(recent, F.col("quantity"))).alias("recent_qty"),
        qty_sum(F.when(~recent, F.col("quantity"))).alias("prior_qty"))
    recent_total = per.select(F.sum("recent_qty")).scalar()
    prior_total = per.select(F.sum("prior_qty")).scalar()
    recent_share = F.try_divide(F.col("recent_qty"), recent_total)
    prior_share = F.try_divide(F.col("prior_qty"), prior_total)
    return per.select("product_name", "recent_qty", "prior_qty",
                      recent_share.alias("recent_share"), prior_share.alias("prior_share"),
                      (recent_share - prior_share).alias("share_change"))
