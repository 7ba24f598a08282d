"""Hand-made cases for the book operators, with literal expected rows."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tests.helpers import book, book_row, raw, raw_order
from vendstream.operators import dedup, ranking, sales, series, stock
from vendstream.operators.normalize import drop_untimed, normalize_api_orders

D = dt.date


def _sites(spark):
    return spark.createDataFrame([("M1", "Riga Mall")], "machine_code string, location string")


def test_dense_series_fills_gaps_and_keeps_failed_only_machines(spark):
    b = book(spark, [book_row("1", "2026-03-02 10:00:00", "A"),
                     book_row("2", "2026-03-04 11:00:00", "A"),
                     book_row("3", "2026-03-03 09:00:00", "B", status="Shipment failed")])
    rows = series.dense_daily_series(b, "2026-03-05").collect()
    assert len(rows) == 8
    assert sum(1 for r in rows if r.cnt == 0) == 6
    b_rows = [r for r in rows if r.machine_code == "B"]
    assert {r.label for r in b_rows} == {"Automāts B"} and all(r.cnt == 0 for r in b_rows)
    assert series.machine_kpis(series.dense_daily_series(b)).filter(F.col("machine_code").isNull()) \
        .first().cnt == 2


def test_dense_series_without_shipped_rows_is_empty(spark):
    b = book(spark, [book_row("1", "2026-03-02 10:00:00", "A", status="Not shipped")])
    assert series.dense_daily_series(b, "2026-03-05").count() == 0
    assert series.machine_kpis(series.dense_daily_series(b)).count() == 0


def test_hourly_profile_only_days_with_sales(spark):
    b = book(spark, [book_row("1", "2026-03-02 10:00:00", "A"),
                     book_row("2", "2026-03-04 23:59:59", "A"),
                     book_row("3", "2026-03-03 09:00:00", "B", status="Shipment failed")])
    rows = series.dense_hourly_profile(b).collect()
    assert len(rows) == 48
    assert D(2026, 3, 3) not in {r.order_date for r in rows}
    assert sum(r.cnt for r in rows) == 2


def test_revenue_never_multiplies_by_quantity(spark):
    b = book(spark, [book_row("1", "2026-03-02 10:00:00", "A", price="5.00", qty=2)])
    r = sales.day_product_sales(b).first()
    assert (r.qty, r.rev) == (2, Decimal("5.00"))


def test_trailing_units_anchor_on_any_status(spark):
    b = book(spark, [book_row("1", "2026-03-03 10:00:00", "A", qty=1),
                     book_row("2", "2026-03-04 10:00:00", "A", qty=2),
                     book_row("3", "2026-03-10 10:00:00", "A", status="Shipment failed")])
    assert [tuple(r) for r in sales.units_sold_trailing(b, 7).collect()] == [("A", "Tea", 2)]


def test_day_totals_exist_on_idle_day_and_rollup_does_not(spark):
    b = book(spark, [book_row("1", "2026-03-03 10:00:00", "A"),
                     book_row("2", "2026-03-04 10:00:00", "A", status="Not shipped")])
    totals = sales.day_product_totals(b).collect()
    assert [tuple(r) for r in totals] == [(None, 0, Decimal("0.00"))]
    assert sales.day_sales_rollup(b, "2026-03-04").count() == 0
    roll = {r.level: r for r in sales.day_sales_rollup(b, "2026-03-03").collect()}
    assert roll["total"].machines_sold == 1 and roll["machine"].machines_sold is None


def test_orders_on_day_rejects_malformed_day(spark):
    b = book(spark, [book_row("1", "2026-03-03 10:00:00", "A")])
    assert sales.orders_on_day(b, "2026-3-3").count() == 0
    assert sales.orders_on_day(b, "2026-03-03").count() == 1
    assert sales.orders_on_day(b).count() == 1


def test_orders_between_includes_both_ends(spark):
    b = book(spark, [book_row("1", "2025-06-01 00:00:00", "A"), book_row("2", "2025-06-30 23:59:59", "A"),
                     book_row("3", "2025-07-01 00:00:00", "A")])
    assert sales.orders_between(b, "2025-06-01", "2025-06-30").count() == 2
    assert sales.orders_between(b, "2025-06-30", "2025-06-01").count() == 0


def test_stock_status_thresholds(spark):
    s = spark.createDataFrame([(0, 0), (3, 12), (4, 12), (5, 0), (-1, 12)], "remaining int, capacity int")
    assert [r.status for r in stock.stock_status(s).collect()] == ["out", "low", "ok", "ok", "low"]


def test_shared_product_name_gets_full_sales(spark):
    s = spark.createDataFrame([("A", "L", "0001", "Tea", 1, 5), ("A", "L", "0002", "Tea", 2, 5)],
                              "machine_code string, label string, product_code string, "
                              "product_name string, remaining int, capacity int")
    sold = spark.createDataFrame([("A", "Tea", 4), ("A", "Cola", 9)],
                                 "machine_code string, product_name string, qty bigint")
    assert sorted(r.sold7 for r in stock.stock_with_sales(s, sold).collect()) == [4, 4]


def test_newest_snapshot_replaces_older(spark):
    rows = spark.createDataFrame(
        [(1, 1, 0, 10, "A", "L", "0001", "Tea", 3, 5), (1, 1, 1, 10, "A", "L", "0002", "Cola", 3, 5),
         (2, 1, 0, 20, "A", "L", "0001", "Tea", 1, 5), (2, 2, 0, 21, "A", "L", "0001", "Tea", 2, 5)],
        "snapshot_id bigint, page int, position int, page_id bigint, machine_code string, "
        "label string, product_code string, product_name string, remaining int, capacity int")
    got = [tuple(r) for r in stock.latest_inventory(rows).collect()]
    assert got == [("A", "L", "0001", "Tea", 2, 5)]


def test_api_dedup_keeps_last_version_and_keyless_rows_collapse(spark):
    r = raw(spark, [raw_order(1, 1, 0, uuid="u-1", status="未出货", zfsj=""),
                    raw_order(2, 1, 0, uuid="u-1", status="已出货", zfsj="2026-03-02 10:00:00"),
                    raw_order(1, 1, 1, uuid="", ddbh="9001"),
                    raw_order(1, 1, 2, uuid="", ddbh="", price="1"),
                    raw_order(2, 1, 1, uuid="", ddbh="", price="2")])
    d = {x.order_key: x for x in dedup.dedup_api_orders(r).collect()}
    assert set(d) == {"u-1", "9001", ""}
    assert d["u-1"].showchzt == "已出货" and d[""].spzj == "2"
    b = drop_untimed(normalize_api_orders(dedup.dedup_api_orders(r), _sites(spark))).collect()
    assert [x.shipping_status for x in b if x.payment_time] == ["Goods Shipped"]
    assert b[0].location == "Riga Mall"


def test_upsert_replaces_whole_rows_and_is_idempotent(spark):
    store = dedup.dedup_api_orders(raw(spark, [raw_order(1, 1, 0, uuid="u-1", status="未出货"),
                                               raw_order(1, 1, 1, uuid="u-2")]))
    batch = dedup.dedup_api_orders(raw(spark, [raw_order(2, 1, 0, uuid="u-1", status="已出货")]))
    once = dedup.upsert_orders(store, batch)
    twice = dedup.upsert_orders(once, batch)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    assert {r.order_key: r.showchzt for r in once.collect()} == {"u-1": "已出货", "u-2": "已出货"}


def test_export_dedup_keeps_first_file_then_line(spark):
    from vendstream.schemas import EXPORT_ROW_SCHEMA
    base = [None] * 22
    def line(f, i, order):
        row = list(base)
        row[4] = order
        return (f, i, *row)
    rows = spark.createDataFrame([line("b.csv", 2, "9001"), line("a.csv", 5, "9001"),
                                  line("a.csv", 3, None), line("b.csv", 2, None)], EXPORT_ROW_SCHEMA)
    got = sorted((r.order_number or "", r.source_file, r.row_index)
                 for r in dedup.dedup_exports(rows).collect())
    assert got == [("", "a.csv", 3), ("9001", "a.csv", 5)]


def _sorts_before_dealing(df):
    _, dealt, before = df._jdf.queryExecution().executedPlan().toString().partition("Exchange hashpartitioning")
    return not dealt or "- Sort [" in before


def test_orders_are_dealt_by_key_before_whole_rows_are_sorted(spark):
    rows = raw(spark, [raw_order(1, 1, n, uuid="u-1", price=str(n)) for n in range(3)]
               + [raw_order(b, 1, 5 + n, uuid="", ddbh=None, price=str(n)) for b in (1, 2) for n in range(4)])
    kept = dedup.dedup_api_orders(rows)
    assert not _sorts_before_dealing(kept)
    assert {r.order_key: r.spzj for r in kept.collect()} == {"u-1": "2", "": "3"}
    changes = dedup.old_and_new(rows, F.col("batch_id") == 2)
    assert not _sorts_before_dealing(changes)
    found = {r.order_key: (r.old.batch_id, r.old.spzj, r.new and r.new.spzj) for r in changes.collect()}
    assert found == {"u-1": (1, "2", None), "": (1, "3", "3")}


def test_export_lines_are_dealt_by_number_before_whole_rows_are_sorted(spark):
    from vendstream.schemas import EXPORT_ROW_SCHEMA
    rows = spark.createDataFrame([(f, n, *[None] * 4, order, *[None] * 17) for f in ("b.csv", "a.csv")
                                  for n, order in enumerate(["9001", None, "", None, ""], 2)], EXPORT_ROW_SCHEMA)
    kept = dedup.dedup_exports(rows)
    assert not _sorts_before_dealing(kept)
    assert {(r.order_number, r.source_file, r.row_index) for r in kept.collect()} == {
        ("9001", "a.csv", 2), (None, "a.csv", 3), ("", "a.csv", 4)}


def test_watermark_and_windows(spark):
    store = dedup.keyed(raw(spark, [raw_order(1, 1, 0, uuid="u", zfsj="2026-03-10 10:00:00"),
                                    raw_order(1, 1, 1, uuid="v", zfsj="junk")]))
    assert dedup.ingest_watermark(store, "2026-03-12", "2026-01-01").first().since == D(2026, 3, 9)
    assert dedup.ingest_watermark(store, "2026-03-12", "2026-01-01", since="2026-03-20").first().since \
        == D(2026, 3, 12)
    w = sorted(tuple(r)[:2] for r in dedup.fetch_windows(spark, "2026-03-01", "2026-03-10").collect())
    assert w == [(D(2026, 3, 1), D(2026, 3, 7)), (D(2026, 3, 8), D(2026, 3, 10)),
                 (D(2026, 3, 9), D(2026, 3, 10))]
    w = sorted(tuple(r)[:2] for r in dedup.fetch_windows(spark, "2026-03-01", "2026-03-09").collect())
    assert w == [(D(2026, 3, 1), D(2026, 3, 7)), (D(2026, 3, 8), D(2026, 3, 9))]


def test_global_rank_matches_a_plain_sort(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 1000).alias("k"), "id").repartition(7)
    ranked = ranking.global_rank(df, [F.asc("k"), F.asc("id")])
    got = [(r.k, r.id, r.sort_rank) for r in ranked.orderBy("sort_rank").collect()]
    want = sorted((r.k, r.id) for r in df.collect())
    assert [(k, i) for k, i, _ in got] == want
    assert [s for _, _, s in got] == list(range(1, 5001))


def test_results_do_not_depend_on_partitioning(spark, sf001):
    from vendstream.plans import feed
    b = feed.api_book(spark, sf001)
    one = series.dense_daily_series(b.coalesce(1), "2025-10-02")
    many = series.dense_daily_series(b.repartition(13), "2025-10-02")
    assert sorted(map(tuple, one.collect())) == sorted(map(tuple, many.collect()))


def test_uptime_gaps_are_runs_of_days_without_any_line(spark):
    b = book(spark, [book_row("1", "2026-03-02 10:00:00", "A"),
                     book_row("2", "2026-03-05 10:00:00", "A"),
                     book_row("3", "2026-03-03 09:00:00", "B", status="Shipment failed"),
                     book_row("4", "2026-03-06 09:00:00", "B")])
    got = sorted(tuple(r) for r in series.machine_uptime_gaps(b).collect())
    assert got == [("A", D(2026, 3, 3), D(2026, 3, 4), 2), ("A", D(2026, 3, 6), D(2026, 3, 6), 1),
                   ("B", D(2026, 3, 4), D(2026, 3, 5), 2)]


def test_idle_machines_lists_quiet_and_never_sold_machines(spark):
    b = book(spark, [book_row("1", "2026-03-06 10:00:00", "A"),
                     book_row("2", "2026-03-04 10:00:00", "C"),
                     book_row("3", "2026-03-05 10:00:00", "B", status="Shipment failed")])
    got = sorted(tuple(r) for r in sales.idle_machines(b, 1).collect())
    assert got == [("B", None, None), ("C", D(2026, 3, 4), 2)]


def test_product_mix_shift_has_null_shares_for_an_empty_period(spark):
    b = book(spark, [book_row("1", "2026-03-06 10:00:00", "A", product="Tea", qty=3),
                     book_row("2", "2026-03-05 10:00:00", "A", product="Water", qty=1)])
    got = {r.product_name: r for r in sales.product_mix_shift(b, 7, 28).collect()}
    assert (got["Tea"].recent_qty, got["Tea"].prior_qty) == (3, 0)
    assert got["Tea"].recent_share == 0.75 and got["Tea"].prior_share is None
    assert got["Water"].share_change is None


def test_days_of_cover_is_null_without_recent_sales(spark):
    s = spark.createDataFrame([("A", "Tea", 7, 10, 14), ("A", "Water", 5, 10, 0)],
                              "machine_code string, product_name string, remaining int, "
                              "capacity int, sold7 bigint")
    got = {r.product_name: (r.daily_sold, r.days_of_cover) for r in stock.days_of_cover(s).collect()}
    assert got == {"Tea": (2.0, 3.5), "Water": (0.0, None)}
