"""Tables as they land: folders of parts, new files in mid-session, stores
whose writes broke off, and rows that must not be lost on the way."""

import csv
import datetime as dt
import json
import os
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.helpers import book, book_row, raw, raw_order
from vendstream.operators import audit, dedup
from vendstream.plans import feed, jobs, reports
from vendstream.sinks import books
from vendstream.sources.exports import read_export_files
from vendstream.sources.snapshots import parse_keyed_snapshots
from vendstream.streaming import jobs as streams
from vendstream.streaming import order_book

TABLES = ["order_pages", "inventory_pages", "machine_sites"]


@pytest.fixture()
def parts(data_dir, scratch):
    """The small tables, each as a folder of three part files."""
    for name in TABLES:
        table = pq.read_table(f"{data_dir}/sf0.001/{name}.parquet")
        third = -(-table.num_rows // 3)
        for n in range(3):
            path = f"{scratch}/tables/{name}.parquet/part-{n}.parquet"
            pq.write_to_dataset(table.slice(n * third, third), path.rpartition("/")[0],
                                basename_template=f"part-{n}-{{i}}.parquet")
    return f"{scratch}/tables"


def rows(df):
    return sorted(map(str, df.collect()))


def test_the_sales_book_shuffles_only_the_fields_it_needs(spark, parts):
    plan = feed.api_orders(spark, parts)._jdf.queryExecution().executedPlan().toString()
    assert " AS zfsj#" in plan and " AS dsfjybh#" not in plan
    reports.book(spark, parts)
    assert reports._key(spark, parts, "store") not in reports._BUILT
    assert rows(reports.orders(spark, parts)) == rows(feed.api_orders(spark, parts, reports.store(spark, parts)))


def test_the_export_book_shuffles_only_the_columns_it_needs(spark, sf001):
    plan = feed.export_book(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "commodity_price#" in plan and "tp_order_no#" not in plan


def test_streams_read_tables_stored_as_folders(spark, data_dir, parts):
    whole = f"{data_dir}/sf0.001"
    want = rows(jobs.refresh_order_book(spark, whole))
    assert want and rows(streams.stream_order_book(spark, parts)) == want
    assert rows(streams.stream_stock_view(spark, parts)) == rows(jobs.refresh_stock_view(spark, whole))
    assert rows(streams.stream_sales_buckets(spark, parts)) == rows(streams.stream_sales_buckets(spark, whole))


def test_reports_include_pages_that_land_in_mid_session(spark, data_dir, parts):
    path = f"{parts}/order_pages.parquet"
    pages = pq.read_table(path)
    shutil.move(f"{path}/part-2-0.parquet", f"{parts}/later.parquet")
    before = reports.drop_untimed_orders(spark, parts).count()
    shutil.move(f"{parts}/later.parquet", f"{path}/part-2-0.parquet")
    assert pages.num_rows and reports.drop_untimed_orders(spark, parts).count() > before
    assert rows(reports.drop_untimed_orders(spark, parts)) == rows(jobs.refresh_order_book(spark, parts))


def test_replayed_pages_change_nothing(spark, data_dir, scratch):
    from vendstream.sources.tables import machine_sites
    sites = machine_sites(spark, f"{data_dir}/sf0.001")
    stored = []
    for name in ("one", "two"):
        os.makedirs(f"{scratch}/landing", exist_ok=True)
        shutil.copy(f"{data_dir}/sf0.001/order_pages.parquet", f"{scratch}/landing/{name}.parquet")
        streams.run_order_book(spark, f"{scratch}/landing", sites, scratch)
        stored.append(rows(order_book.read_raw(spark, scratch)))
    assert stored[0] and stored[0] == stored[1]


def test_a_new_book_replaces_all_dates_of_the_old_one(spark, scratch):
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        books.write_book(book(spark, [book_row("1", "2025-05-01 10:00:00", "M1")]), scratch)
        books.write_book(book(spark, [book_row("2", "2025-05-02 10:00:00", "M2")]), scratch)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", "static")
    assert [r.order_number for r in books.read_book(spark, scratch).collect()] == ["2"]
    assert [r.machine_code for r in books.read_machines(spark, scratch).collect()] == ["M2"]


def test_csv_copy_keeps_spaces(spark, scratch):
    books.write_book_csv(book(spark, [book_row("1", "2025-05-01 10:00:00", "M1", product=" Tea ")]), f"{scratch}/csv")
    assert spark.read.text(f"{scratch}/csv").filter("value like '%, Tea ,%' or value like '%\" Tea \"%'").count() == 1


def test_snapshot_lists_empty_datasets(spark, scratch):
    unsold = book(spark, [book_row("1", "2025-05-01 10:00:00", "M1", status="Not shipped")])
    def no_stock():
        raise RuntimeError("no stock feed")
    listed = jobs.publish_snapshot(spark, unsold, no_stock, scratch, "2025-05-01", dt.date(2025, 5, 1))
    assert {r.dataset for r in listed.collect()} == {"series", "hourly", "days"}
    assert {r.dataset: r.row_count for r in listed.collect()}["days"] == 0


def test_unfinished_store_versions_are_ignored(spark, scratch):
    store = dedup.dedup_api_orders(raw(spark, [raw_order(1, 1, 0, uuid="a"), raw_order(1, 1, 1, uuid="b")]))
    books.write_raw_store(store, scratch, "2025-05-01", version="001")
    store.limit(1).withColumn("fetched_through", F.lit("x")).write.parquet(f"{scratch}/version=002")
    assert books.read_raw_store(spark, scratch).count() == 2


def test_surplus_fields_and_damaged_documents_are_errors(spark, scratch):
    with open(f"{scratch}/export.csv", "w") as f:
        f.write("title\nheader\n" + ",".join(map(str, range(25))) + "\n")
    with pytest.raises(Exception, match="line 2: more than 22 fields"):
        read_export_files(spark, f"{scratch}/export.csv").collect()
    good = json.dumps({"orders": {"k": {"uuid": "k"}}, "fetched_through": "2025-05-01"})
    assert parse_keyed_snapshots(spark.createDataFrame([(good,)], "value string")).count() == 1
    with pytest.raises(Exception, match="(?i)malformed"):
        parse_keyed_snapshots(spark.createDataFrame([(good[:-9],)], "value string")).collect()


def test_lines_of_split_export_files_keep_their_numbers(spark, scratch):
    lines = [[f"n{n % 700}", f'a "quoted", name {n}', ""] for n in range(3000)]
    for name in ("a b.csv", "c.csv"):
        with open(f"{scratch}/{name}", "w", encoding="utf-8-sig", newline="") as f:
            csv.writer(f).writerows([["title"], ["header"], *([""] * 4 + line for line in lines)])
    split = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        found = read_export_files(spark, f"{scratch}/*.csv")
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    names = [found.columns[2 + k] for k in (4, 5, 6)]
    assert sorted(tuple(r) for r in found.select("source_file", "row_index", *names).collect()) == [
        (name, n + 2, one, other, None) for name in ("a b.csv", "c.csv") for n, (one, other, _) in enumerate(lines)]


def test_amounts_follow_one_rule_for_numbers(spark):
    orders = dedup.dedup_api_orders(raw(spark, [
        raw_order(1, 1, 0, uuid="fine", price="2.50", spsl="2.0"), raw_order(1, 1, 1, uuid="nan", price="nan"),
        raw_order(1, 1, 2, uuid="letter", price="1d", spsl="x"), raw_order(1, 1, 3, uuid="empty", price="")]))
    found = {(r.order_key, r.reason) for r in audit.rejected_api_orders(orders).collect() if r.reason != "no_time"}
    assert found == {("nan", "bad_price"), ("letter", "bad_price"), ("letter", "bad_quantity"), ("empty", "bad_price")}
    summary = audit.refresh_summary(dedup.old_and_new(orders, F.lit(True)), dt.date(2025, 5, 1)).first()
    assert (summary.total_orders, summary.new_orders, summary.bad_amounts) == (4, 4, 2)


def test_a_resumed_refresh_merges_only_windows_that_reach_its_date(spark, data_dir, scratch):
    from vendstream.sources.tables import load, machine_sites
    tables = f"{data_dir}/sf0.001"
    pages, sites = load(spark, tables, "order_pages"), machine_sites(spark, tables)
    early = F.col("fetched_at") < F.lit(reports.BATCH_CUTOFF)
    jobs.refresh_book(spark, pages.filter(early), sites, scratch, reports.FEED_TODAY)
    everything = jobs.resume_refresh(spark, pages.filter(~early), sites, scratch, reports.FEED_TODAY, since="2000-01-01")
    want = rows(jobs.refresh_order_book(spark, tables))
    assert rows(everything) == want
    assert rows(jobs.resume_refresh(spark, pages.filter(~early), sites, scratch, reports.FEED_TODAY)) == want
    assert 0 < jobs.incremental_refresh(spark, tables).count() <= len(want)
