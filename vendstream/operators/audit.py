"""Reconciliation and change reports over the ingest.

One-row summaries combine several independent aggregates; each is a scalar
subquery, so every input is scanned by a distributed aggregate and only the
final numbers meet.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vendstream.functions import SHIPPED, is_number, present, zero_money
from vendstream.operators.dedup import ARRIVAL, keyed
from vendstream.operators.lookups import with_location
from vendstream.operators.normalize import api_book_columns
from vendstream.schemas import BOOK_COLUMNS, ORDER_FIELDS


def _unreadable(text: str) -> F.Column:
    return F.coalesce(present(text) & ~is_number(text), F.lit(False))


def bad_export_amounts(rows: DataFrame) -> F.Column:
    """Export lines whose price or quantity is present but not a number."""
    bad = _unreadable("commodity_price") | _unreadable("quantity")
    return rows.filter(bad).select(F.count(F.lit(1))).scalar()


def export_audit(raw_lines: DataFrame, deduped: DataFrame, book: DataFrame) -> DataFrame:
    """One row reconciling an export build: raw, kept and duplicate lines,
    date range, machines, products, shipped revenue and unreadable amounts."""
    raw_rows = raw_lines.select(F.count(F.lit(1))).scalar()
    stats = book.agg(
        F.count(F.lit(1)).alias("kept_rows"),
        F.min("order_date").alias("first_day"), F.max("order_date").alias("last_day"),
        F.count_distinct("machine_code").alias("machines"),
        F.count_distinct("product_name").alias("products"),
        F.coalesce(F.sum(F.when(F.col("shipping_status") == SHIPPED, F.col("price_eur"))),
                   zero_money()).alias("shipped_revenue"))
    return stats.select(
        raw_rows.alias("raw_rows"), "kept_rows", (raw_rows - F.col("kept_rows")).alias("duplicate_rows"),
        "first_day", "last_day", "machines", "products", "shipped_revenue",
        bad_export_amounts(deduped).alias("bad_amounts"))


def bad_api_amounts(raw: DataFrame) -> DataFrame:
    """Raw orders whose chosen price text or quantity text cannot be read."""
    cols = api_book_columns(raw)
    return cols.filter(_unreadable("_price_text") | _unreadable("spsl"))


def refresh_summary(changes: DataFrame, today: dt.date | str) -> DataFrame:
    """One row summarising a merge of ``old_and_new`` versions: total and new
    keys, the rebuilt book's date range (any status) and shipped revenue, the
    fetched-through date and unreadable amounts.

    All figures come from one aggregate: the book is the merged rows with a
    readable payment time, so its figures are conditional."""
    merged = api_book_columns(changes.select(
        "order_key", F.coalesce("new", "old").alias("v"), F.col("old").isNull().alias("_added")).select("order_key", "_added", "v.*"))
    timed = F.col("payment_time").isNotNull()
    shipped = timed & (F.col("shipping_status") == SHIPPED)
    return merged.agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.count_if("_added").alias("new_orders"),
        F.min(F.when(timed, F.col("order_date"))).alias("first_day"),
        F.max(F.when(timed, F.col("order_date"))).alias("last_day"),
        F.coalesce(F.sum(F.when(shipped, F.col("price_eur"))), zero_money()).alias("shipped_revenue"),
        F.lit(today).cast("date").alias("fetched_through"),
        F.count(F.when(_unreadable("_price_text") | _unreadable("spsl"), 1)).alias("bad_amounts"))


def refresh_history(raw: DataFrame, pages: DataFrame) -> DataFrame:
    """What each fetched batch brought: orders ``received``, new ones, changed
    ones, and the number of orders and the book's shipped revenue after it.

    Nothing is replayed. The last version of an order in each batch is set
    against the one before, which gives the batch a signed change of revenue;
    the changes are then added up in batch order. Sorting needs one row per
    order and batch, so a key that very many rows share is reduced first."""
    version = F.struct(*ORDER_FIELDS)
    versions = keyed(raw).groupBy("order_key", "batch_id").agg(
        F.max_by(version, F.struct("page", "position")).alias("version"))
    typed = api_book_columns(versions.select("order_key", "batch_id", "version", "version.*"))
    earned = F.when(F.col("payment_time").isNotNull() & (F.col("shipping_status") == SHIPPED), F.col("price_eur"))
    before = Window.partitionBy("order_key").orderBy("batch_id")
    steps = (typed.select("order_key", "batch_id", "version", F.coalesce(earned, zero_money()).alias("rev"))
             .withColumn("was", F.lag(F.struct("version", "rev")).over(before)))
    known = F.col("was").isNotNull()
    brought = steps.groupBy("batch_id").agg(
        F.count("*").alias("received"), F.count_if(~known).alias("new_orders"),
        F.count_if(known & ~F.col("version").eqNullSafe(F.col("was.version"))).alias("changed_orders"),
        F.sum(F.col("rev") - F.coalesce("was.rev", zero_money())).alias("rev"))
    batches = pages.groupBy("batch_id").agg(F.min("fetched_at").alias("fetched_at"))
    # One row per batch from here on.
    so_far = Window.orderBy("batch_id")
    none = F.lit(0).cast("bigint")
    return batches.join(brought, "batch_id", "left").select(
        "batch_id", "fetched_at", *(F.coalesce(c, none).alias(c) for c in ("received", "new_orders", "changed_orders")),
        F.coalesce(F.sum("new_orders").over(so_far), none).alias("total_orders"),
        F.coalesce(F.sum("rev").over(so_far), zero_money()).cast("decimal(22,2)").alias("shipped_revenue"))


def revenue_revisions(raw: DataFrame, pages: DataFrame) -> DataFrame:
    """How far the revenue of each order date moved after it was first reported,
    and on which fetch day it settled.

    No book is rebuilt per fetch day. An order that a fetch day changes takes
    its old price from its old date and adds the new one to its new date; these
    changes, summed per date and fetch day, tell when a date's revenue moved."""
    batches = pages.groupBy("batch_id").agg(F.to_date(F.min("fetched_at")).alias("fetch_day"))
    sold_on = F.when(F.col("shipping_status") == SHIPPED, F.col("order_date"))
    # Only the date and the price go on; whole orders would be sorted and shuffled for nothing.
    version = F.struct(F.struct(*ARRIVAL).alias("arrival"), sold_on.alias("order_date"), F.coalesce("price_eur", zero_money()).alias("rev"))
    typed = api_book_columns(keyed(raw)).select("order_key", "batch_id", version.alias("version"))
    versions = typed.join(F.broadcast(batches), "batch_id").groupBy("order_key", "fetch_day").agg(F.max("version").alias("version"))
    days = Window.partitionBy("order_key").orderBy("fetch_day")
    # A batch fetched late may hold an older version than the one known.
    latest = F.max("version").over(days)
    steps = versions.select("order_key", "fetch_day", latest.alias("now")).withColumn("was", F.lag("now").over(days))
    sides = F.array(F.struct("now.order_date", F.col("now.rev").alias("rev")), F.struct("was.order_date", (-F.col("was.rev")).alias("rev")))
    moved = (steps.select("fetch_day", F.explode(sides).alias("side")).filter("side.order_date is not null")
             .groupBy("side.order_date", "fetch_day").agg(F.sum("side.rev").alias("rev")))
    # One row, as long as the calendar of fetches.
    fetches = batches.agg(F.collect_set("fetch_day").alias("fetches"))
    reported = F.array_min(F.filter("fetches", lambda d: d > F.col("order_date")))
    revised = (F.col("fetch_day") > F.col("reported_on")) & (F.col("rev") != 0)
    first = F.coalesce(F.sum(F.when(F.col("fetch_day") <= F.col("reported_on"), F.col("rev"))), zero_money())
    return (moved.crossJoin(F.broadcast(fetches)).withColumn("reported_on", reported).groupBy("order_date", "reported_on")
            .agg(F.when(F.col("reported_on").isNotNull(), first).cast("decimal(22,2)").alias("reported_revenue"),
                 F.sum("rev").cast("decimal(22,2)").alias("revenue"), F.count_if(revised).alias("revisions"),
                 F.coalesce(F.max(F.when(revised, F.col("fetch_day"))), "reported_on").alias("settled_on")))


def order_version_changes(raw: DataFrame) -> DataFrame:
    """For each order landed more than once: how many versions, and the
    mapped status and order date of its first and last versions."""
    cols = api_book_columns(keyed(raw))
    version = F.struct(F.col("shipping_status").alias("status"), F.col("order_date").alias("date"))
    arrival = F.struct(*ARRIVAL)
    per_key = (cols.groupBy("order_key")
               .agg(F.count(F.lit(1)).alias("versions"),
                    F.min_by(version, arrival).alias("_first"),
                    F.max_by(version, arrival).alias("_last"))
               .filter(F.col("versions") >= 2))
    changed = ~(F.col("_first.status").eqNullSafe(F.col("_last.status"))
                & F.col("_first.date").eqNullSafe(F.col("_last.date")))
    return per_key.select("order_key", "versions",
                          F.col("_first.status").alias("first_status"),
                          F.col("_last.status").alias("last_status"),
                          F.col("_first.date").alias("first_date"),
                          F.col("_last.date").alias("last_date"),
                          changed.alias("changed"))


def rejected_api_orders(deduped: DataFrame) -> DataFrame:
    """Orders left out of the book or carrying unreadable amounts, one row
    per reason: ``no_time``, ``bad_time``, ``bad_price``, ``bad_quantity``."""
    cols = api_book_columns(deduped)
    reasons = F.array(
        F.when(F.col("_time_text") == "", F.lit("no_time")),
        F.when((F.col("_time_text") != "") & F.col("payment_time").isNull(), F.lit("bad_time")),
        F.when(~is_number("_price_text"), F.lit("bad_price")),
        F.when(_unreadable("spsl"), F.lit("bad_quantity")),
    )
    return (cols.select("order_key", F.explode(F.array_compact(reasons)).alias("reason")))


def touched_book_dates(changes: DataFrame, sites: DataFrame) -> DataFrame:
    """Order dates whose book rows differ after merging ``old_and_new``
    versions: old and new dates of changed orders, dates that empty and dates
    that appear. Only orders with a new version can change, so only their old
    and new rows are compared, as signed row counts per date."""
    sides = F.array(F.struct(F.lit(-1).alias("sign"), F.col("old").alias("v")), F.struct(F.lit(1).alias("sign"), F.col("new").alias("v")))
    rows = (changes.filter("new is not null").select("order_key", F.explode(sides).alias("side"))
            .filter("side.v is not null").select("order_key", "side.sign", "side.v.*"))
    booked = with_location(api_book_columns(rows), sites).filter(F.col("payment_time").isNotNull())
    return booked.groupBy(*BOOK_COLUMNS).agg(F.sum("sign").alias("net")).filter("net != 0").select("order_date").distinct()


def late_arrivals(orders: DataFrame, pages: DataFrame, raw: DataFrame) -> DataFrame:
    """Book orders an earlier fetch should have seen: a batch whose window
    held the payment time, fetched after the payment but before the order
    first landed, and none of whose pages held the order.

    Windows are cut into hours, and orders meet the batches of their hour in
    an equi-join whose condition drops all but the few batches fetched before
    the order was seen. Only those go on to the check against their own pages."""
    ok_pages = pages.filter(~F.col("code").eqNullSafe("S9999"))
    batches = ok_pages.groupBy("batch_id").agg(
        F.min("fetched_at").alias("fetch_time"),
        F.min(F.col("request.starttime").try_cast("timestamp_ntz")).alias("w_start"),
        F.max(F.col("request.endtime").try_cast("timestamp_ntz")).alias("w_end"))
    hours = F.sequence("w_start", F.col("w_end") + F.expr("INTERVAL 1 HOUR"), F.expr("INTERVAL 1 HOUR"))
    binned = (batches.filter("w_start <= w_end").select("*", F.explode(hours).alias("bin"))
              .withColumn("order_date", F.to_date("bin")).withColumn("hour", F.hour("bin")).drop("bin"))
    fetched = ok_pages.select("page_id", "fetched_at")
    seen = keyed(raw).join(fetched, "page_id").select("order_key", "batch_id", "fetched_at")
    first_seen = seen.groupBy("order_key").agg(F.min("fetched_at").alias("first_fetched_at"))
    timed = (orders.filter(F.col("payment_time").isNotNull())
             .select("order_key", "payment_time", "order_date", "hour").join(first_seen, "order_key"))
    candidates = timed.join(binned, ["order_date", "hour"]).filter(
        F.col("payment_time").between(F.col("w_start"), F.col("w_end"))
        & (F.col("payment_time") < F.col("fetch_time")) & (F.col("fetch_time") < F.col("first_fetched_at")))
    missed = candidates.join(seen.select("order_key", "batch_id").distinct(), ["order_key", "batch_id"], "left_anti")
    return missed.groupBy("order_key", "payment_time", "first_fetched_at").agg(F.count("*").alias("missed_batches"))
