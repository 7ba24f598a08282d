"""Checks of what arrived: fetched windows against the vendor's own count, the
two sales books against each other, the windows to fetch again, and paid orders
that never delivered."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vendstream.functions import SHIPPED, machine_label, present, zero_money
from vendstream.sources.pages import EXPIRED_TOKEN

DEFAULT_PAGE_SIZE = 50
# Order fields that both books hold, in the order they are reported.
COMPARED = ["order_date", "machine_code", "product_name", "price_eur", "quantity", "shipped"]

# Statuses of an order whose goods stayed in the machine, and how the feed and
# the exports begin to name a refund.
UNDELIVERED = ["Shipment failed", "Not shipped"]
FEED_REFUND, EXPORT_REFUND = "已退款", "Refunded"


def window_completeness(pages: DataFrame) -> DataFrame:
    """Per fetched window (``batch_id``) the rows and pages that the vendor
    counted, the pages that arrived with rows, and runs of ``missing`` page
    numbers to fetch again. A window without any answer is not complete."""
    answer = ~F.col("code").eqNullSafe(EXPIRED_TOKEN) & F.col("data").isNotNull()
    size = F.max("request.page_size")
    found = pages.groupBy("batch_id").agg(
        F.max(F.when(answer, F.col("data.total"))).alias("expected_rows"),
        F.when(size >= 1, size).otherwise(DEFAULT_PAGE_SIZE).alias("page_size"),
        F.count_if(F.col("code") == EXPIRED_TOKEN).alias("expired"),
        F.array_sort(F.collect_set(F.when(answer & (F.size("data.data") > 0), F.col("page").cast("bigint")))).alias("arrived"))
    found = found.withColumn("expected_pages", F.ceil(F.col("expected_rows") / F.col("page_size")))
    # Missing pages lie between neighbours of this list.
    last = F.coalesce("expected_pages", F.lit(0))
    found = found.withColumn("edges", F.concat(
        F.array(F.lit(0).cast("bigint")), F.filter("arrived", lambda p: (p >= 1) & (p <= last)), F.array(last + 1)))
    gaps = F.transform(F.slice("edges", F.lit(1), F.size("edges") - 1), lambda p, n: F.struct(
        (p + 1).alias("first"), (F.get("edges", n + 1) - 1).alias("last")))
    return (found.withColumn("missing", F.filter(gaps, lambda g: g["first"] <= g["last"]))
            .select("batch_id", "expected_rows", "expected_pages", F.size("arrived").cast("bigint").alias("received_pages"),
                    "expired", "missing",
                    (F.col("expected_rows").isNotNull() & (F.size("missing") == 0)).alias("complete")))


def reconcile_books(api_book: DataFrame, export_book: DataFrame) -> DataFrame:
    """Numbered orders on which the two books disagree, with the names of the
    differing fields and each book's shipped revenue of the order.

    A number may occur several times in a book. Equal rows of both books
    cancel out, and only what is left is compared field by field, so no
    order's rows are ever gathered in one place."""
    def side(book: DataFrame, api: int) -> DataFrame:
        return book.filter("order_number != ''").select(
            "order_number", "order_date", "machine_code", "product_name", "price_eur",
            F.coalesce("quantity", F.lit(0)).alias("quantity"),
            F.col("shipping_status").eqNullSafe(SHIPPED).alias("shipped"),
            F.lit(api).alias("api"), F.lit(1 - api).alias("export"))

    def revenue(count: str) -> F.Column:
        return F.coalesce(F.sum(F.when(F.col("shipped"), F.col(count))).cast("decimal(22,2)"), zero_money())

    priced = side(api_book, 1).unionByName(side(export_book, 0))
    rows = priced.groupBy("order_number", *COMPARED).agg(
        F.sum("api").alias("api"), F.sum("export").alias("export"),
        F.sum(F.when(F.col("api") == 1, F.col("price_eur"))).alias("api_price"),
        F.sum(F.when(F.col("export") == 1, F.col("price_eur"))).alias("export_price"))
    orders = rows.groupBy("order_number").agg(
        F.sum("api").alias("api"), F.sum("export").alias("export"),
        revenue("api_price").alias("api_revenue"), revenue("export_price").alias("export_revenue"))
    values = F.explode(F.array(*(F.struct(F.lit(n).alias("field"), F.col(c).cast("string").alias("value"))
                                 for n, c in enumerate(COMPARED)))).alias("v")
    names = F.array(*map(F.lit, COMPARED))
    fields = (rows.filter("api != export").select("order_number", (F.col("api") - F.col("export")).alias("more"), values)
              .groupBy("order_number", "v.field", "v.value").agg(F.sum("more").alias("more")).filter("more != 0")
              .groupBy("order_number").agg(F.transform(F.array_sort(F.collect_set("field")), lambda n: F.get(names, n))
                                           .alias("fields")))
    differences = (F.when(F.col("export") == 0, F.array(F.lit("only_api")))
                   .when(F.col("api") == 0, F.array(F.lit("only_export"))).otherwise(F.col("fields")))
    return orders.join(fields, "order_number").select(
        "order_number", differences.alias("differences"), "api_revenue", "export_revenue")


def backfill_plan(orders: DataFrame, export_book: DataFrame, export_lines: DataFrame, days: int = 7) -> DataFrame:
    """The fewest feed windows, of at most ``days`` days each, that cover every
    day with ``missing`` orders (in the exports, not in the feed) or ``stale``
    ones (the feed still waits for goods that an export line shows as settled).

    Orders are reduced to one row per day first; the windows are then laid out
    over that list, each from the first day that no window covers yet. The
    merge hints are there because well-packed files make millions of order
    numbers look small enough to send to every task."""
    status = F.col("shipping_status")
    known = orders.filter("order_number != ''").groupBy("order_number").agg(
        F.bool_and(status == "Not shipped").alias("waiting"))
    settled = (export_lines.filter(status.isin(SHIPPED, "Shipment failed", EXPORT_REFUND))
               .select("order_number").distinct().withColumn("settled", F.lit(True)))
    missing, stale = F.col("waiting").isNull(), F.col("waiting") & F.col("settled")
    gaps = (export_book.filter("order_number != '' and order_date is not null").select("order_number", "order_date")
            .join(known.hint("merge"), "order_number", "left").join(settled.hint("merge"), "order_number", "left")
            .filter(missing | stale)
            .groupBy("order_date").agg(F.count_if(missing).alias("missing"), F.count_if(stale).alias("stale")))
    listed = gaps.agg(F.array_sort(F.collect_list(F.struct("order_date", "missing", "stale"))).alias("gaps"))
    starts = F.aggregate("gaps.order_date", F.array().cast("array<date>"), lambda found, day: F.when(
        day < F.date_add(F.array_max(found), days), found).otherwise(F.array_append(found, day)))
    return (listed.select(starts.alias("starts"), F.explode("gaps").alias("gap")).select("starts", "gap.*")
            .groupBy(F.array_max(F.filter("starts", lambda s: s <= F.col("order_date"))).alias("start"))
            .agg(F.max("order_date").alias("end"), F.count("*").alias("gap_days"), F.sum("missing").alias("missing"),
                 F.sum("stale").alias("stale"))
            .select(F.concat("start", F.lit(" 00:00:00")).alias("starttime"), F.concat("end", F.lit(" 23:59:59")).alias("endtime"),
                    "gap_days", "missing", "stale"))


def refunds_due(orders: DataFrame, store: DataFrame, export_book: DataFrame, export_lines: DataFrame) -> DataFrame:
    """Paid orders that never delivered and that neither the feed nor any
    export line shows as shipped or refunded.

    ``orders`` and ``store`` hold the feed's orders, normalised and raw, by
    ``order_key``. An order of the exports counts only where the feed lacks
    its number. The feed's orders that wait for their payment are left out;
    those without an order number can't be matched with a refund and stay."""
    open_orders = F.col("shipping_status").isin(UNDELIVERED) & (F.col("price_eur") > 0)
    unpaid = store.filter(~present("zfsj")).select("order_key")
    feed = orders.filter(open_orders)
    feed = feed.filter("shipping_status != 'Not shipped'").unionByName(
        feed.filter("shipping_status = 'Not shipped'").join(unpaid, "order_key", "left_anti")).drop("order_key")
    numbers = orders.select("order_number")
    exported = export_book.filter(open_orders & (F.col("order_number") != "")).join(numbers, "order_number", "left_anti")
    status = F.col("shipping_status")
    settled = orders.filter((status == SHIPPED) | status.startswith(FEED_REFUND)).select("order_number").unionByName(
        export_lines.filter(status.isin(SHIPPED, EXPORT_REFUND) | present("refund_time")).select("order_number"))
    return (feed.unionByName(exported).join(settled.filter("order_number != ''"), "order_number", "left_anti")
            .select("order_number", "payment_time", "machine_code", machine_label("location", "machine_code").alias("label"),
                    "product_name", F.col("price_eur").alias("amount"), "shipping_status", "source_file"))
