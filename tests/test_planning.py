"""Planning and completeness reports on small made-up rows, with literal results."""

import datetime as dt
from decimal import Decimal

import pytest

from tests.helpers import book, book_row
from vendstream.operators import completeness, planning
from vendstream.plans import feed, reports
from vendstream.schemas import INVENTORY_PAGE_SCHEMA, ORDER_FIELDS, ORDER_PAGE_SCHEMA, STOCK_FIELDS
from vendstream.sources.pages import flatten_inventory_pages

D, M = dt.date, Decimal


def _page(page_id, batch, page, total, rows=1, code="H0000", size=50):
    order = tuple(None for _ in ORDER_FIELDS)
    data = None if code == "S9999" else {"total": total, "data": [order] * rows}
    return {"page_id": page_id, "batch_id": batch, "page": page, "code": code, "data": data,
            "request": {"starttime": None, "endtime": None, "page_size": size}}


def test_window_completeness_names_runs_of_missing_pages(spark):
    pages = spark.createDataFrame([
        _page(1, 1, 2, 301), _page(2, 1, 2, 301), _page(3, 1, 5, 301), _page(4, 1, 6, 301, rows=0),
        _page(5, 2, 1, None, code="S9999"),
        _page(6, 3, 1, 0, rows=0),
        _page(7, 4, 1, 50, size=0)], ORDER_PAGE_SCHEMA)
    rows = completeness.window_completeness(pages).orderBy("batch_id").collect()
    assert [tuple(r) for r in rows] == [
        (1, 301, 7, 2, 0, [(1, 1), (3, 4), (6, 7)], False),
        (2, None, None, 0, 1, [], False),
        (3, 0, 0, 0, 0, [], True),
        (4, 50, 1, 1, 0, [], True)]


def test_reconcile_books_compares_numbers_held_several_times(spark):
    at = "2026-03-02 10:00:00"
    api = book(spark, [book_row("same", at, "A"), book_row("api", at, "A", price="2.00"), book_row("", at, "A"),
                       book_row("price", at, "A", price="3.00", qty=None), book_row("twice", at, "A"),
                       book_row("twice", at, "B"), book_row("swap", at, "A", "Tea"), book_row("swap", at, "B", "Nuts")])
    export = book(spark, [book_row("same", at, "A", location="elsewhere"), book_row("export", at, "A", status="Refunded"),
                          book_row("price", at, "A", price=None, qty=0), book_row("twice", at, "A"),
                          book_row("twice", at, "A"), book_row("swap", at, "B", "Tea"), book_row("swap", at, "A", "Nuts")])
    found = {r.order_number: tuple(r)[1:] for r in completeness.reconcile_books(api, export).collect()}
    # The swapped rows differ, but each field holds the same values in both books.
    found.pop("swap", None)
    assert found == {"api": (["only_api"], M("2.00"), M("0.00")), "export": (["only_export"], M("0.00"), M("0.00")),
                     "price": (["price_eur"], M("3.00"), M("0.00")), "twice": (["machine_code"], M("2.00"), M("2.00"))}
    assert "swap" not in {r.order_number for r in completeness.reconcile_books(api, export).collect()}


def test_refunds_are_due_for_paid_orders_that_nothing_settles(spark):
    at, failed, waiting = "2026-03-02 10:00:00", "Shipment failed", "Not shipped"
    # Order number, status, and the feed's payment time.
    feed_rows = [("due", failed, at), ("unpaid", waiting, ""), ("paid", waiting, at), ("resent", failed, at),
                 ("resent", "Goods Shipped", at), ("back", failed, at), ("back", "已退款(部分)", at),
                 ("refunded", failed, at), ("timed", failed, at), ("", failed, at)]
    orders = book(spark, [book_row(n, at, "A", status=s) for n, s, _ in feed_rows] + [book_row("free", at, "A", price="0.00", status=failed)])
    keys = [str(n) for n in range(len(feed_rows) + 1)]
    orders = spark.createDataFrame([(k, *r) for k, r in zip(keys, orders.collect())], "order_key string, " + ", ".join(
        f"{f.name} {f.dataType.simpleString()}" for f in orders.schema))
    store = spark.createDataFrame([(k, t) for k, (_, _, t) in zip(keys, feed_rows)] + [(keys[-1], at)], "order_key string, zfsj string")
    exported = book(spark, [book_row("only", None, "B", status=waiting, location="Hall", source="x.csv"),
                            book_row("unpaid", at, "B", status=failed), book_row("", at, "B", status=failed)])
    lines = spark.createDataFrame([("refunded", "Refunded", None), ("timed", failed, "2026-03-03"), ("due", failed, ""),
                                   ("", "Refunded", None), (None, "Refunded", None)],
                                  "order_number string, shipping_status string, refund_time string")
    found = completeness.refunds_due(orders, store, exported, lines).collect()
    assert sorted((r.order_number, r.label, r.amount, r.shipping_status, r.source_file) for r in found) == [
        ("", "Automāts A", M("1.00"), failed, "api"), ("due", "Automāts A", M("1.00"), failed, "api"),
        ("only", "Hall", M("1.00"), waiting, "x.csv"), ("paid", "Automāts A", M("1.00"), waiting, "api")]


def test_period_comparison_follows_the_business_day(spark):
    b = book(spark, [book_row("1", "2026-03-03 10:00:00", "A", price="2.00", qty=2), book_row("2", "2026-03-01 10:00:00", "A"),
                     book_row("3", "2026-02-27 10:00:00", "A"), book_row("4", "2026-03-04 10:00:00", "A")])
    # 22:30 UTC is past midnight in the business zone.
    for now in (dt.datetime(2026, 3, 2, 22, 30), dt.datetime(2026, 3, 3, 12, tzinfo=dt.timezone.utc)):
        assert [tuple(r) for r in planning.period_comparison(b, now, 2).collect()] == [
            ("A", "Tea", 2, M("2.00"), 1, M("1.00"), M("1.00"))]
    today = dt.datetime.now(dt.timezone.utc)
    b = book(spark, [book_row("1", (today - dt.timedelta(3)).strftime("%Y-%m-%d 10:00:00"), "A")])
    assert planning.period_comparison(b).first().qty == 1


def _stock_page(spark, snapshots):
    pages = []
    for snapshot, (at, lines) in snapshots.items():
        rows = [{**dict.fromkeys(STOCK_FIELDS), "jqbh": m, "spbh": code, "spmc": name, "sptxm": bar, "kcsl": n}
                for m, code, name, bar, n in lines]
        pages.append({"page_id": snapshot, "snapshot_id": snapshot, "page": 1, "fetched_at": dt.datetime.fromisoformat(at),
                      "code": "H0000", "data": {"total": len(rows), "list": rows, "data": None}})
    return spark.createDataFrame(pages, INVENTORY_PAGE_SCHEMA)


def test_stock_movements_skip_snapshots_without_the_line(spark):
    pages = _stock_page(spark, {
        1: ("2026-03-01 00:00:00", [("A", "1", "Tea", None, 5), ("A", "2", "Tea", None, 5), ("A", "3", None, None, 2)]),
        2: ("2026-03-02 00:00:00", [("A", "3", None, None, 1)]),
        3: ("2026-03-03 00:00:00", [("A", "1", "Tea", None, 9), ("A", "1", "Tea", None, 8)])})
    b = book(spark, [book_row("0", "2026-02-28 23:59:59", "A", qty=7), book_row("1", "2026-03-01 00:00:00", "A", qty=2),
                     book_row("2", "2026-03-02 10:00:00", "A", qty=1), book_row("3", "2026-03-03 00:00:00", "A", qty=4)])
    sites = spark.createDataFrame([], "machine_code string, location string")
    stock = feed.normalize_inventory(flatten_inventory_pages(pages), sites)
    rows = planning.stock_movements(stock, pages, b).orderBy("snapshot_id").collect()
    assert [tuple(r) for r in rows] == [("A", None, 2, 1, 2, 1, 0, -1), ("A", "Tea", 3, 1, 10, 8, 3, 1)]


def test_stockouts_end_with_the_next_sale_or_snapshot(spark):
    pages = _stock_page(spark, {
        1: ("2026-03-01 00:00:00", [("A", "1", "Tea", None, 3), ("A", "2", "Nuts", None, 2), ("A", "3", None, None, 0), ("A", "4", "Bar", None, 9)]),
        2: ("2026-03-02 00:00:00", [("A", "1", "Tea", None, 0), ("A", "2", "Nuts", None, 1)])})
    b = book(spark, [book_row("0", "2026-02-28 23:59:59", "A", qty=7), book_row("1", "2026-03-01 09:59:59", "A", qty=2),
                     book_row("2", "2026-03-01 12:00:00", "A", qty=None), book_row("3", "2026-03-01 12:00:00", "A", qty=1),
                     book_row("4", "2026-03-01 13:30:00", "A", qty=1), book_row("5", "2026-03-02 00:00:00", "A", qty=1),
                     book_row("6", "2026-03-01 18:00:00", "A", "Nuts", qty=2), book_row("7", "2026-03-04 00:00:00", "A", "Nuts")])
    sites = spark.createDataFrame([], "machine_code string, location string")
    rows = planning.stockouts(feed.normalize_inventory(flatten_inventory_pages(pages), sites), pages, b)
    t = dt.datetime
    assert sorted((tuple(r)[1:] for r in rows.collect()), key=str) == sorted([
        ("Tea", 1, 3, t(2026, 3, 1, 12), t(2026, 3, 1, 13, 30), 1.5), ("Nuts", 1, 2, t(2026, 3, 1, 18), None, 6.0),
        (None, 1, 0, t(2026, 3, 1), None, 24.0), ("Tea", 2, 0, t(2026, 3, 2), None, None),
        ("Nuts", 2, 1, t(2026, 3, 4), None, None)], key=str)


def test_visits_go_on_past_midnight(spark):
    def sales(machine, *times):
        return [book_row(f"{machine}{n}", at, machine, product) for n, (at, product) in enumerate(times)]

    b = book(spark, [
        *sales("A", ("2026-03-01 23:57:00", "Tea"), ("2026-03-01 23:59:00", "Nuts"), ("2026-03-02 00:01:00", "Bar"),
               ("2026-03-02 00:03:01", "Tea"), ("2026-03-02 00:03:01", "")),
        *sales("B", ("2026-03-01 23:59:00", "Tea"), ("2026-03-01 23:59:00", "Tea"), ("2026-03-01 23:59:30", "Nuts"), ("2026-03-03 00:00:00", "Bar")),
        *sales("", ("2026-03-01 10:00:00", "Tea"), ("2026-03-01 10:00:00", "Nuts"))])
    starts = planning.visits(b).select("machine_code", "visit").distinct().orderBy("machine_code", "visit").collect()
    t = dt.datetime
    assert [tuple(r) for r in starts] == [("A", t(2026, 3, 1, 23, 57)), ("A", t(2026, 3, 2, 0, 3, 1)),
                                          ("B", t(2026, 3, 1, 23, 59)), ("B", t(2026, 3, 3))]
    assert sorted(tuple(r) for r in planning.bought_together(b).collect()) == [
        ("Bar", "Nuts", 1, 2, 2, 1.0), ("Bar", "Tea", 1, 2, 3, pytest.approx(4 / 6)), ("Nuts", "Tea", 2, 2, 3, pytest.approx(8 / 6))]


def test_a_visit_may_span_whole_days(spark):
    start = dt.datetime(2026, 3, 1, 23, 30)
    b = book(spark, [book_row(str(n), str(start + dt.timedelta(seconds=100 * n)), "A") for n in range(900)])
    assert [r.visit for r in planning.visits(b).select("visit").distinct().collect()] == [start]


def test_backfill_windows_start_on_days_with_gaps(spark):
    waiting, failed = "Not shipped", "Shipment failed"
    day = "2026-03-{:02} 10:00:00".format
    exported = book(spark, [book_row("known", day(1), "A"), book_row("m1", day(2), "A"), book_row("m2", day(2), "A"),
                            book_row("s1", day(8), "A"), book_row("m3", day(9), "A"), book_row("s2", day(20), "A", status=waiting),
                            book_row("open", day(25), "A", status=waiting), book_row("", day(26), "A"), book_row("untimed", None, "A")])
    orders = book(spark, [book_row("known", day(1), "A"), book_row("s1", day(8), "A", status=waiting), book_row("s2", None, "A", status=waiting),
                          book_row("open", day(25), "A", status=waiting), book_row("", day(3), "A", status=waiting)])
    lines = spark.createDataFrame([("s1", "Refunded"), ("s1", "Goods Shipped"), ("s2", waiting), ("s2", failed), ("open", waiting), (None, failed)],
                                  "order_number string, shipping_status string")
    found = completeness.backfill_plan(orders, exported, lines)
    assert "BroadcastHashJoin" not in found._jdf.queryExecution().executedPlan().toString()
    assert [tuple(r) for r in found.orderBy("starttime").collect()] == [
        ("2026-03-02 00:00:00", "2026-03-08 23:59:59", 2, 2, 1), ("2026-03-09 00:00:00", "2026-03-09 23:59:59", 1, 1, 0),
        ("2026-03-20 00:00:00", "2026-03-20 23:59:59", 1, 0, 1)]
    assert completeness.backfill_plan(orders, exported.limit(0), lines).count() == 0


def test_product_dimension_prefers_the_latest_stock_name(spark):
    pages = _stock_page(spark, {
        1: ("2026-03-01 00:00:00", [("A", "1", "Old tea", "111", 5), ("A", "2", "Tea", "222", 5)]),
        2: ("2026-03-02 00:00:00", [("A", " 1 ", "Tea", "", 5), ("A", "1", "", None, 5), ("A", "", "Lost", None, 1)])})
    at = "2026-03-02 10:00:00"
    b = book(spark, [book_row("1", at, "A", "Nuts", number="0003"), book_row("2", at, "A", "Bar", number="0003"),
                     book_row("3", at, "A", "Green tea", number="0001"), book_row("4", at, "A", "", number="0004")])
    aliases = spark.createDataFrame([("Tea", "T")], "product_name string, short_name string")
    rows = planning.product_dimension(b, flatten_inventory_pages(pages), aliases).orderBy("product_number").collect()
    assert [tuple(r) for r in rows] == [
        ("0001", "Tea", "T", "111", 3, 1, 1), ("0002", "Tea", "T", "222", 1, 1, 0),
        ("0003", "Bar", "Bar", None, 2, 0, 2), ("0004", "", "", None, 0, 0, 1)]


def test_forecast_learns_only_from_the_past_and_beats_the_mean(spark, sf001):
    b, start = reports.book(spark, sf001), reports.FORECAST_START
    past = planning.demand_forecast(b.filter(b.order_date < start), start)
    found = planning.demand_forecast(b, start)
    rows = {(r.machine_code, r.order_date): r for r in found.collect()}
    assert {k: r.forecast for k, r in rows.items()} == {
        (r.machine_code, r.order_date): pytest.approx(r.forecast) for r in past.collect()}
    assert len(rows) == 14 * b.filter(b.order_date < start).select("machine_code").distinct().count()
    means = {m: sum(r.forecast for (k, _), r in rows.items() if k == m) / 14 for m, _ in rows}
    assert sum((r.forecast - r.actual) ** 2 for r in rows.values()) <= 1.05 * sum(
        (means[m] - r.actual) ** 2 for (m, _), r in rows.items())
