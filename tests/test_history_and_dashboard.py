"""Refresh history, the dashboard for any day and moment, and change reports,
on made-up versions of a few orders and by replaying the landed batches."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tests.helpers import book, book_row, raw, raw_order
from vendstream.functions import business_date, business_today
from vendstream.operators import audit, dedup, documents, sales
from vendstream.operators.normalize import drop_untimed, normalize_api_orders
from vendstream.plans import reports
from vendstream.schemas import ORDER_PAGE_SCHEMA
from vendstream.sources.pages import flatten_order_pages
from vendstream.sources.tables import load, machine_sites

M, D = Decimal, dt.date
AT = "2025-05-01 10:00:00"


def _pages(spark, batches):
    """Landed pages (id, batch, landing time, window) without their rows."""
    return spark.createDataFrame([
        {"page_id": n, "batch_id": b, "page": 1, "code": "H0000", "fetched_at": dt.datetime.fromisoformat(at),
         "request": {"starttime": start, "endtime": end, "page_size": 50}} for n, b, at, start, end in batches], ORDER_PAGE_SCHEMA)


def test_history_adds_up_signed_changes(spark):
    rows = raw(spark, [
        raw_order(1, 1, 0, uuid="a", zfsj=AT, price="2.00"), raw_order(1, 1, 1, uuid="b", zfsj="", price="5.00"),
        # An order that repeats within a batch counts once, by its last version.
        raw_order(3, 1, 0, uuid="a", zfsj=AT, price="9.00"), raw_order(3, 2, 0, uuid="a", zfsj=AT, price="3.00"),
        raw_order(3, 1, 1, uuid="b", zfsj="", price="5.00"), raw_order(4, 1, 0, uuid="a", zfsj=AT, price="3.00", status="已退款"),
        raw_order(4, 1, 1, zfsj=AT, price=None), raw_order(4, 1, 2, zfsj=AT, price="1.00")])
    pages = _pages(spark, [(n, n, f"2025-05-0{n} 12:00:00", None, None) for n in (1, 2, 3, 4)])
    assert [tuple(r)[2:] for r in audit.refresh_history(rows, pages).orderBy("batch_id").collect()] == [
        (2, 2, 0, 2, M("2.00")), (0, 0, 0, 2, M("2.00")), (2, 0, 1, 2, M("3.00")), (2, 1, 1, 3, M("1.00"))]


def test_history_equals_replayed_batches(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    history = {r.batch_id: r for r in reports.refresh_history(spark, tables).collect()}
    pages = load(spark, tables, "order_pages")
    batches = sorted(r.batch_id for r in pages.select("batch_id").distinct().collect())
    assert sorted(history) == batches
    assert sum(r.new_orders for r in history.values()) == history[batches[-1]].total_orders
    assert history[batches[-1]].shipped_revenue == reports.sales_overview(spark, tables).first().total_revenue
    for last in batches[:: len(batches) // 3]:
        store = dedup.dedup_api_orders(flatten_order_pages(pages.filter(F.col("batch_id") <= last)))
        so_far = drop_untimed(normalize_api_orders(store, machine_sites(spark, tables)))
        earned = sales.shipped_orders(so_far).agg(F.sum("price_eur")).first()[0] or 0
        assert (history[last].total_orders, history[last].shipped_revenue) == (store.count(), earned)


def test_revenue_settles_after_its_last_change(spark):
    later = "2025-05-04 10:00:00"
    rows = raw(spark, [
        raw_order(1, 1, 0, uuid="a", zfsj=AT, price="2.00"), raw_order(2, 1, 0, uuid="b", zfsj=AT, price="5.00"),
        # The order moves to another day, then back with another price.
        raw_order(3, 1, 0, uuid="b", zfsj=later, price="5.00"), raw_order(5, 1, 0, uuid="b", zfsj=AT, price="4.00"),
        # Batch 4 was fetched last, but batch 5 holds the newer version.
        raw_order(4, 1, 0, uuid="b", zfsj=AT, price="9.00"), raw_order(5, 1, 1, uuid="c", zfsj="2025-05-09 10:00:00", price=None)])
    pages = _pages(spark, [(n, n, f"2025-05-0{day} 12:00:00", None, None) for n, day in ((1, 1), (2, 2), (3, 3), (4, 6), (5, 5))])
    found = audit.revenue_revisions(rows, pages).orderBy("order_date").collect()
    assert [tuple(r) for r in found] == [
        (D(2025, 5, 1), D(2025, 5, 2), M("7.00"), M("6.00"), 2, D(2025, 5, 5)),
        (D(2025, 5, 4), D(2025, 5, 5), M("0.00"), M("0.00"), 0, D(2025, 5, 5)),
        (D(2025, 5, 9), None, None, M("0.00"), 0, None)]


def test_revenue_revisions_shuffle_no_whole_orders(spark, data_dir):
    plan = reports.revenue_revisions(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    carried = [line for line in plan.splitlines() if "Aggregate" in line]
    assert carried and not any("jqmc" in line for line in carried)


def test_dashboard_follows_the_chosen_day_span_and_moment(spark):
    b = book(spark, [book_row("1", "2026-03-01 10:00:00", "A", price="2.00", qty=2), book_row("2", "2026-03-01 11:00:00", "A", "Nuts", qty=3),
                     book_row("3", "2026-03-02 10:00:00", "A", price=None, qty=None), book_row("4", "2026-02-01 10:00:00", "B"),
                     book_row("5", "2026-03-03 10:00:00", "C", status="Not shipped")])
    # Both moments fall on the third of March in the business zone.
    for now in (dt.datetime(2026, 3, 2, 22, 30), dt.datetime(2026, 3, 3, 12, tzinfo=dt.timezone.utc)):
        found = {r.machine_code: r for r in documents.machine_dashboard(b, "2026-03-01", 3, now).collect()}
        assert found.keys() == {"A", "B", "C"} and found["A"].dates == [D(2026, 3, 1), D(2026, 3, 2), D(2026, 3, 3)]
        assert (found["A"].rev, found["A"].cnt) == ([M("3.00"), M("0.00"), M("0.00")], [2, 1, 0])
        assert (found["A"].day_qty, found["A"].day_rev) == (5, M("3.00"))
        assert [tuple(p) for p in found["A"].products] == [("Nuts", 3, M("1.00")), ("Tea", 2, M("2.00"))]
        assert (found["C"].day_qty, found["C"].products) == (0, [])
    last = {r.machine_code: r for r in documents.machine_dashboard(b).collect()}
    assert len(last["A"].dates) == 21 and [tuple(p) for p in last["A"].products] == [("Tea", 0, M("0.00"))]
    assert last["A"].dates[-1] == spark.range(1).select(business_today()).first()[0]
    assert all(not r.products for r in documents.machine_dashboard(b, "1 March").collect())
    assert documents.machine_dashboard(b.filter("order_number = '5'")).count() == 0


def test_business_date_does_not_depend_on_the_session_zone(spark):
    moment = F.timestamp_seconds(F.lit(1772490600))  # 2026-03-02 22:30 UTC
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for own in ("UTC", "America/New_York", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", own)
            assert spark.range(1).select(business_date(moment)).first()[0] == D(2026, 3, 3)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_reports_answer_for_another_day(spark, sf001):
    rows = reports.book(spark, sf001).filter("order_date = '2025-07-04'").collect()
    assert rows and sorted(map(str, reports.orders_on_day(spark, sf001, "2025-07-04").collect())) == sorted(map(str, rows))
    shipped = [r for r in rows if r.shipping_status == "Goods Shipped"]
    total = reports.day_sales_rollup(spark, sf001, D(2025, 7, 4)).filter("level = 'total'").first()
    assert total.rev == sum(r.price_eur or 0 for r in shipped)
    assert {r.order_date for r in reports.day_drilldown(spark, sf001, "2025-07-04").collect()} == {D(2025, 7, 4)}
    live = reports.trailing_days_series(spark, sf001, None, 2).agg(F.max("order_date"), F.count_distinct("order_date")).first()
    assert tuple(live) == (spark.range(1).select(business_today()).first()[0], 2)


def test_late_orders_and_touched_dates(spark):
    rows = raw(spark, [raw_order(3, 3, 0, uuid="late", zfsj=AT, price="2.00"), raw_order(1, 1, 0, uuid="seen", zfsj=AT),
                       raw_order(3, 3, 1, uuid="seen", zfsj="2025-05-02 10:00:00")])
    rows = rows.withColumn("page_id", F.col("batch_id"))
    window = ("2025-05-01 00:00:00", "2025-05-01 23:59:59")
    pages = _pages(spark, [(1, 1, "2025-05-01 12:00:00", *window), (2, 2, "2025-05-01 09:00:00", *window),
                           (3, 3, "2025-05-03 12:00:00", *window), (4, 4, "2025-05-02 12:00:00", "2025-05-02 00:00:00", "2025-05-02 23:59:59")])
    sites = spark.createDataFrame([], "machine_code string, location string")
    orders = normalize_api_orders(dedup.dedup_api_orders(rows), sites)
    found = audit.late_arrivals(orders, pages, rows).collect()
    assert [tuple(r) for r in found] == [("late", dt.datetime(2025, 5, 1, 10), dt.datetime(2025, 5, 3, 12), 1)]
    changes = dedup.old_and_new(rows, F.col("batch_id") == 3)
    assert {r.order_date for r in audit.touched_book_dates(changes, sites).collect()} == {D(2025, 5, 1), D(2025, 5, 2)}
    same = dedup.old_and_new(rows.filter("batch_id = 1").crossJoin(spark.range(2)), F.col("id") == 1)
    assert audit.touched_book_dates(same, sites).count() == 0
