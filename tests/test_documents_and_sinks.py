"""Queries whose output is nested or written: checked against the flat
queries they are built from, by brute force over collected rows, and by
exact round trips through the files they write."""

import os
from collections import Counter
from decimal import Decimal

from pyspark.sql import functions as F

from vendstream.plans import jobs, reports
from vendstream.schemas import BOOK_COLUMNS, ORDER_FIELDS
from vendstream.sinks import books
from vendstream.sources.snapshots import read_keyed_snapshots


def _rows(df, *cols):
    return Counter(tuple(r) for r in df.select(*cols).collect())


def _sql_sum(values):
    """SUM as SQL has it: nulls skipped, null when nothing is left."""
    present = [v for v in values if v is not None]
    return sum(present, Decimal("0")) if present else None


def test_series_documents_align_with_the_series(spark, sf001):
    docs = reports.series_documents(spark, sf001).collect()
    flat = reports.dense_daily_series(spark, sf001)
    assert docs, "the series has machines"
    dates = {tuple(d.dates) for d in docs}
    assert len(dates) == 1, "every machine shares one dates array"
    only = list(dates.pop())
    assert only == sorted(only) and len(only) == len(set(only))
    exploded = Counter((d.machine_code, d.label, day, rev, cnt)
                       for d in docs for day, rev, cnt in zip(d.dates, d.rev, d.cnt))
    assert exploded == _rows(flat, "machine_code", "label", "order_date", "rev", "cnt")
    assert all(len(d.rev) == len(d.cnt) == len(d.dates) for d in docs)


def test_day_documents_match_product_sales_and_order(spark, sf001):
    docs = reports.day_documents(spark, sf001).collect()
    flat = reports.day_product_sales(spark, sf001)
    exploded = Counter((d.order_date, d.machine_code, p.name, p.qty, p.rev)
                       for d in docs for p in d.products)
    assert exploded == _rows(flat, "order_date", "machine_code", "product_name", "qty", "rev")
    for d in docs:
        assert d.qty == sum(p.qty for p in d.products)
        assert d.rev == _sql_sum(p.rev for p in d.products)
        keys = [(-p.qty, p.name) for p in d.products]
        assert keys == sorted(keys)
    labels = {(r.machine_code, r.label) for r in reports.attach_locations(spark, sf001).collect()}
    assert {(d.machine_code, d.label) for d in docs} <= labels
    assert len({(d.order_date, d.machine_code) for d in docs}) == len(docs)


def test_day_drilldown_is_the_last_shipped_day(spark, sf001):
    shipped = reports.shipped_orders(spark, sf001).collect()
    last = max(r.order_date for r in shipped)
    got = reports.day_drilldown(spark, sf001)
    want = reports.day_documents(spark, sf001).filter(F.col("order_date") == last)
    cols = ["order_date", "machine_code", "label", "qty", "rev"]
    assert got.count() > 0
    assert _rows(got, *cols) == _rows(want, *cols)
    sold = {r.machine_code for r in shipped if r.order_date == last}
    assert {r.machine_code for r in got.collect()} == sold


def test_hourly_documents_have_24_hours_summing_to_day_totals(spark, sf001):
    docs = reports.hourly_documents(spark, sf001).collect()
    profile = {(r.order_date, r.hour): (r.cnt, r.rev)
               for r in reports.dense_hourly_profile(spark, sf001).collect()}
    totals = {r.order_date: (r.cnt, r.rev) for r in reports.daily_totals(spark, sf001).collect()}
    assert {d.order_date for d in docs} == set(totals)
    for d in docs:
        assert len(d.orders) == len(d.revenue) == 24
        for h in range(24):
            assert (d.orders[h], d.revenue[h]) == profile[(d.order_date, h)]
        assert (sum(d.orders), _sql_sum(d.revenue)) == totals[d.order_date]


def test_stock_documents_match_stock_lines_and_order(spark, sf001):
    docs = reports.stock_documents(spark, sf001).collect()
    flat = reports.stock_with_sales(spark, sf001).collect()
    exploded = Counter((d.machine_code, d.label, p.name, p.remaining, p.capacity, p.sold7)
                       for d in docs for p in d.products)
    assert exploded == Counter((r.machine_code, r.label, r.product_name, r.remaining,
                                r.capacity, r.sold7) for r in flat)
    codes = {}
    for r in flat:
        codes.setdefault(r.machine_code, []).append(
            (r.remaining, r.product_name is None, r.product_name or "",
             r.product_code is None, r.product_code or ""))
    for d in docs:
        want = sorted(codes[d.machine_code])
        assert [(p.remaining, p.name is None, p.name or "") for p in d.products] == \
            [w[:3] for w in want]
    assert len({d.machine_code for d in docs}) == len(docs)


def test_snapshot_counts_equal_the_named_queries(spark, sf001):
    got = {r.dataset: (r.as_of, r.row_count)
           for r in jobs.publish_report_snapshot(spark, sf001).collect()}
    want = {"series": reports.series_documents(spark, sf001).count(),
            "hourly": reports.hourly_documents(spark, sf001).count(),
            "days": reports.day_documents(spark, sf001).count(),
            "stock": reports.stock_documents(spark, sf001).count()}
    assert got == {k: (reports.FEED_TODAY.isoformat(), v) for k, v in want.items()}


def test_snapshot_without_stock_still_writes_the_rest(spark, sf001, scratch):
    def no_stock():
        raise FileNotFoundError("no inventory landed")

    out = jobs.publish_snapshot(spark, reports.book(spark, sf001), no_stock, scratch,
                                "2025-10-02", reports.FEED_TODAY)
    assert {r.dataset for r in out.collect()} == {"series", "hourly", "days"}
    assert sorted(os.listdir(f"{scratch}/as_of=2025-10-02")) == ["days", "hourly", "series"]
    series = spark.read.json(f"{scratch}/as_of=2025-10-02/series")
    assert series.count() == reports.series_documents(spark, sf001).count()


def test_keyed_snapshots_round_trip_exactly(spark, sf001, scratch):
    store = reports.store(spark, sf001).select("order_key", *ORDER_FIELDS)
    path = f"{scratch}/keyed"
    books.write_keyed_snapshots(store, path, "2025-10-02", orders_per_document=100)
    back = read_keyed_snapshots(spark, path)
    assert back.select("fetched_through").distinct().collect()[0][0] == "2025-10-02"
    assert _rows(back.drop("fetched_through"), "order_key", *ORDER_FIELDS) == \
        _rows(store, "order_key", *ORDER_FIELDS)
    docs = spark.read.text(path).count()
    assert docs == -(-store.count() // 100)


def test_keyed_snapshots_of_a_missing_store_read_as_no_rows(spark, scratch):
    assert read_keyed_snapshots(spark, f"{scratch}/never-written").count() == 0


def test_book_csv_has_header_payment_order_and_exact_text(spark, sf001, scratch):
    book = reports.drop_untimed_orders(spark, sf001)
    path = f"{scratch}/csv"
    books.write_book_csv(book, path)
    parts = sorted(p for p in os.listdir(path) if p.startswith("part-"))
    with open(f"{path}/{parts[0]}", encoding="utf-8") as fh:
        assert fh.readline().rstrip("\n") == ",".join(BOOK_COLUMNS)
    back = books.read_book_csv(spark, path)
    assert back.columns == BOOK_COLUMNS
    # Part files are read back in name order, which is the written order.
    rows = [r for p in parts for r in books.read_book_csv(spark, f"{path}/{p}").collect()]
    assert len(rows) == book.count()
    keys = [(r.payment_time, r.order_number) for r in rows]
    assert keys == sorted(keys)
    want = book.select(
        "order_number", F.date_format("payment_time", "yyyy-MM-dd HH:mm:ss").alias("payment_time"),
        F.date_format("order_date", "yyyy-MM-dd").alias("order_date"),
        F.col("price_eur").cast("string").alias("price_eur")).collect()
    assert Counter(tuple(r) for r in want) == \
        Counter((r.order_number, r.payment_time, r.order_date, r.price_eur) for r in rows)


def test_book_csv_job_returns_every_book_row(spark, sf001):
    out = jobs.write_book_csv(spark, sf001)
    assert out.count() == reports.drop_untimed_orders(spark, sf001).count()
    assert all(isinstance(v, (str, type(None))) for v in out.first())
