"""Streaming refresh over pages that land in several files, out of order and
replayed: the streamed book, raw store and buckets must equal what the batch
queries compute from all pages at once."""

import os
import shutil
from collections import Counter

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from vendstream.operators.dedup import dedup_api_orders
from vendstream.plans import jobs, reports
from vendstream.schemas import ORDER_FIELDS, ORDER_PAGE_SCHEMA
from vendstream.sources.pages import flatten_order_pages
from vendstream.sources.tables import load, machine_sites
from vendstream.streaming import jobs as streams
from vendstream.streaming import order_book, sales_buckets, stock_view


def _rows(df, cols):
    return Counter(tuple(r) for r in df.select(*cols).collect())


def _land_in_parts(source, landing, parts):
    """Split the landed order pages by batch into ``parts`` files, and
    return the file names in batch order."""
    table = pq.read_table(source)
    batches = sorted(set(table.column("batch_id").to_pylist()))
    size = -(-len(batches) // parts)
    names = []
    for i in range(parts):
        chosen = batches[i * size:(i + 1) * size]
        part = table.filter(pc.is_in(table.column("batch_id"), value_set=pa.array(chosen)))
        name = f"order_pages_{i:02d}.parquet"
        pq.write_table(part, f"{landing}/{name}")
        names.append(name)
    return names


def test_streamed_book_matches_batch_book_whatever_the_landing_order(spark, sf001, scratch):
    staging, landing, root = f"{scratch}/staging", f"{scratch}/landing", f"{scratch}/out"
    for d in (staging, landing):
        os.makedirs(d)
    names = _land_in_parts(f"{sf001}/order_pages.parquet", staging, 2)
    sites = machine_sites(spark, sf001)

    def land(name, as_name=None):
        shutil.copy(f"{staging}/{name}", f"{landing}/{as_name or name}")
        streams.run_order_book(spark, landing, sites, root, files_per_batch=1, start=sales_buckets.start)

    # Newest batches land first, the oldest afterwards: later versions must
    # still win because arrival order is carried in the rows.
    land(names[1])
    land(names[0])
    book_cols = list(reports.drop_untimed_orders(spark, sf001).columns)
    want_book = _rows(reports.drop_untimed_orders(spark, sf001), book_cols)
    assert _rows(order_book.read_book(spark, root), book_cols) == want_book

    raw_cols = ["order_key", "uuid", "ddbh", "zfsj", "showchzt", "batch_id", "page", "position"]
    want_store = _rows(dedup_api_orders(flatten_order_pages(load(spark, sf001, "order_pages"))), raw_cols)
    assert _rows(order_book.read_raw(spark, root), raw_cols) == want_store

    # A page file that lands a second time under another name changes nothing.
    land(names[0], "order_pages_99.parquet")
    assert _rows(order_book.read_book(spark, root), book_cols) == want_book

    # Buckets refreshed along with the book equal buckets of the whole book.
    got = sales_buckets.read_buckets(spark, root)
    want = sales_buckets.bucket_rows(reports.book(spark, sf001)).select(
        "grain", "bucket_start", "machine_code", "cnt", "rev")
    cols = ["grain", "bucket_start", "machine_code", "cnt", "rev"]
    assert _rows(got, cols) == _rows(want, cols)
    assert got.filter(F.col("grain") == "week").count() > 0


def test_orders_leave_their_old_day_also_without_a_key(spark, scratch):
    """Made-up versions of one order with a key and of orders without one."""
    sites = spark.createDataFrame([], "machine_code string, location string")
    os.makedirs(f"{scratch}/landing")
    first = [("a", "2025-05-01 10:00:00"), ("", "2025-05-01 11:00:00"), ("b", "2025-05-02 10:00:00")]
    second = [("a", "2025-05-03 10:00:00"), ("", "2025-05-04 11:00:00"), ("c", "")]
    for batch, orders in enumerate((first, second, first), 1):
        rows = [{**dict.fromkeys(ORDER_FIELDS), "uuid": k, "zfsj": at, "jqbh": "M"} for k, at in orders]
        page = {"page_id": batch, "batch_id": batch if batch < 3 else 1, "page": 1, "code": "H0000",
                "data": {"total": 3, "data": rows}}
        pages = spark.createDataFrame([page], ORDER_PAGE_SCHEMA)
        pages.coalesce(1).write.mode("append").parquet(f"{scratch}/landing")
        streams.run_order_book(spark, f"{scratch}/landing", sites, f"{scratch}/out")
        days = sorted(str(r.order_date) for r in order_book.read_book(spark, f"{scratch}/out").collect())
        assert days == (["2025-05-01", "2025-05-01", "2025-05-02"] if batch == 1 else ["2025-05-02", "2025-05-03", "2025-05-04"])
    assert order_book.read_raw(spark, f"{scratch}/out").count() == 4


def test_streamed_stock_view_matches_the_batch_view_when_pages_trickle_in(spark, sf001, scratch):
    staging, landing, root = f"{scratch}/staging", f"{scratch}/landing", f"{scratch}/stock"
    for d in (staging, landing):
        os.makedirs(d)
    table = pq.read_table(f"{sf001}/inventory_pages.parquet")
    # Pages are split across files in reverse page order, so the newest
    # snapshot is only complete once the last file has landed.
    order = sorted(range(table.num_rows), key=lambda i: (-table.column("page")[i].as_py(), i))
    third = -(-len(order) // 3)
    sites = machine_sites(spark, sf001)
    for n in range(3):
        name = f"inventory_pages_{n:02d}.parquet"
        pq.write_table(table.take(order[n * third:(n + 1) * third]), f"{staging}/{name}")
        shutil.copy(f"{staging}/{name}", f"{landing}/{name}")
        stock_view.start(spark, landing, sites, lambda: reports.book(spark, sf001), root,
                         f"{root}/_checkpoints", files_per_batch=1).awaitTermination()
    cols = stock_view.VIEW_COLUMNS
    want = jobs.stock_view(reports.current_stock(spark, sf001), reports.book(spark, sf001))
    assert _rows(stock_view.read_view(spark, root), cols) == _rows(want, cols)
