"""End-to-end jobs: refresh, legacy rebuild, stock, snapshots and charts.

Jobs that write take the folder to write under; the ``(spark, tables_dir)``
forms write to a new folder under the session's shared checkpoint folder
and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt
import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vendstream.functions import iso_date
from vendstream.operators import audit, dedup, documents, sales, series, stock
from vendstream.operators.normalize import drop_untimed, normalize_api_orders, normalize_export_orders
from vendstream.plans import feed, reports
from vendstream.schemas import ORDER_FIELDS
from vendstream.session import shared_dir
from vendstream.sinks import books
from vendstream.sources import snapshots
from vendstream.sources.pages import flatten_order_pages
from vendstream.sources.tables import load, machine_sites

log = logging.getLogger(__name__)

# Threshold of the stock view: at most this share of capacity left is low.
LOW_SHARE = stock.LOW_STOCK_SHARE


def refresh_book(spark: SparkSession, pages: DataFrame, sites: DataFrame, root: str,
                 today: dt.date | str) -> DataFrame:
    """Merge landed order pages into the raw store under ``root``, rebuild
    the book and machine table, write a summary, and return the book.

    Stored and landed versions meet in one aggregate, which is written once;
    the summary and the new store come from that. Replaying pages that were
    already merged changes nothing."""
    versions = [*ORDER_FIELDS, *dedup.ARRIVAL]
    rows = flatten_order_pages(pages).select(*versions, F.lit(True).alias("incoming"))
    store_root = f"{root}/raw"
    try:
        stored = books.read_raw_store(spark, store_root)
        rows = rows.unionByName(stored.select(*versions, F.lit(False).alias("incoming")))
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "UNABLE_TO_INFER_SCHEMA" not in str(exc):
            raise
    path = shared_dir(spark, "changes")
    dedup.old_and_new(rows, F.col("incoming")).write.parquet(path)
    changes = spark.read.parquet(path)
    books.write_raw_store(dedup.merged_versions(changes), store_root, str(today))
    merged = books.read_raw_store(spark, store_root).drop("fetched_through")
    book = drop_untimed(normalize_api_orders(merged, sites))
    books.write_book(book, f"{root}/book")
    audit.refresh_summary(changes, today).write.mode("overwrite").json(f"{root}/summary")
    return books.read_book(spark, f"{root}/book")


def refresh_order_book(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh job over all landed pages of the folder; returns the new book."""
    root = shared_dir(spark, "refresh")
    return refresh_book(spark, load(spark, tables_dir, "order_pages"),
                        machine_sites(spark, tables_dir), root, reports.FEED_TODAY)


def resume_refresh(spark: SparkSession, pages: DataFrame, sites: DataFrame, root: str, today: dt.date | str,
                   since: dt.date | str | None = None) -> DataFrame:
    """Refresh the book under ``root`` from newly fetched pages, as
    ``refresh_book`` does, but merge only windows that reach the resume date.

    That date is the watermark of the stored orders unless ``since`` names
    another. A page whose window has no readable end counts as new."""
    stored = books.read_raw_store(spark, f"{root}/raw")
    since = dedup.ingest_watermark(stored, today, reports.DEFAULT_SINCE, since).first()[0]
    end = iso_date(F.substring("request.endtime", 1, 10))
    return refresh_book(spark, pages.filter(end.isNull() | (end >= F.lit(since))), sites, root, today)


def incremental_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The book after a first refresh up to the batch cutoff and a second one
    that resumes from its watermark."""
    root = shared_dir(spark, "incremental")
    pages, sites = load(spark, tables_dir, "order_pages"), machine_sites(spark, tables_dir)
    early = F.col("fetched_at") < F.lit(reports.BATCH_CUTOFF)
    refresh_book(spark, pages.filter(early), sites, root, reports.FEED_TODAY)
    return resume_refresh(spark, pages.filter(~early), sites, root, reports.FEED_TODAY)


def rebuild_from_exports(spark: SparkSession, lines: DataFrame, sites: DataFrame,
                         root: str) -> DataFrame:
    """Legacy job: export lines to a de-duplicated book that replaces any
    earlier one, with machine table, CSV copy in payment order and audit."""
    deduped = dedup.dedup_exports(lines)
    book = normalize_export_orders(deduped, sites)
    books.write_book(book, f"{root}/book")
    stored = books.read_book(spark, f"{root}/book")
    books.write_book_csv(stored, f"{root}/orders_csv")
    audit.export_audit(lines, deduped, stored).write.mode("overwrite").json(f"{root}/audit")
    return stored


def rebuild_book_from_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rebuild_from_exports(spark, feed.export_lines(spark, tables_dir),
                                machine_sites(spark, tables_dir), shared_dir(spark, "exports"))


def stock_view(latest: DataFrame, book: DataFrame, low: float = LOW_SHARE) -> DataFrame:
    """Newest stock lines with recent sales and status."""
    with_sales = stock.stock_with_sales(latest, sales.units_sold_trailing(book, 7))
    return stock.stock_status(with_sales, low).select(
        "machine_code", "label", "product_code", "product_name", "remaining", "capacity",
        "sold7", "status")


def refresh_stock_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stock job: the view is written whole to a new folder and read back."""
    root = shared_dir(spark, "stock")
    view = stock_view(reports.current_stock(spark, tables_dir), reports.book(spark, tables_dir))
    view.write.mode("overwrite").parquet(f"{root}/stock")
    return spark.read.parquet(f"{root}/stock")


def publish_snapshot(spark: SparkSession, book: DataFrame, latest_stock, root: str,
                     as_of: str, through: dt.date | str) -> DataFrame:
    """Write the series, hourly, stock and per-day datasets under one
    ``as_of`` stamp and list what was written with row counts. When stock
    cannot be produced the other datasets are still written."""
    dense = series.dense_daily_series(book, through).persist()
    datasets = {
        "series": lambda: documents.series_documents(dense),
        "hourly": lambda: documents.hourly_documents(series.dense_hourly_profile(book)),
        "days": lambda: documents.day_documents(sales.day_product_sales(book)),
        "stock": lambda: documents.stock_documents(
            stock.stock_with_sales(latest_stock(), sales.units_sold_trailing(book, 7))),
    }
    written = []
    for name, build in datasets.items():
        path = f"{root}/as_of={as_of}/{name}"
        try:
            build().write.mode("overwrite").json(path)
        except Exception as exc:
            if name != "stock":
                raise
            log.warning("stock snapshot skipped: %s", exc)
            continue
        written.append((name, path))
    dense.unpersist()
    # One line of text per document: counting needs no schema, and an empty
    # dataset counts 0.
    counts = [spark.read.text(path).agg(F.count("*").alias("row_count"))
              .select(F.lit(name).alias("dataset"), F.lit(as_of).alias("as_of"), "row_count") for name, path in written]
    return reduce(DataFrame.unionByName, counts)


def publish_report_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    as_of = reports.FEED_TODAY.isoformat()
    return publish_snapshot(spark, reports.book(spark, tables_dir),
                            lambda: reports.current_stock(spark, tables_dir),
                            shared_dir(spark, "snapshot"), as_of, reports.FEED_TODAY)


def dashboard_view(spark: SparkSession, tables_dir: str, today: dt.date | str | None = reports.FEED_TODAY,
                   days: int = reports.DASHBOARD_DAYS) -> DataFrame:
    """Default dashboard chart: the last ``days`` days of the series through
    today, plus an all-machines line."""
    return series.with_all_machines(reports.trailing_days_series(spark, tables_dir, today, days))


def today_machine_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The day report for the latest book day of any status."""
    b = reports.book(spark, tables_dir)
    return sales.day_sales_rollup(b, sales.latest_day(b))


def machine_sales_chart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chart job: each machine's series from the first to the last shipped
    day, with per-machine totals and weekly sums written beside it."""
    dense = series.dense_daily_series(reports.book(spark, tables_dir))
    root = shared_dir(spark, "chart")
    dense.write.mode("overwrite").parquet(f"{root}/series")
    chart = spark.read.parquet(f"{root}/series")
    series.machine_kpis(chart).write.mode("overwrite").parquet(f"{root}/totals")
    series.weekly_machine_sales(chart).write.mode("overwrite").parquet(f"{root}/weekly")
    return chart


# Sinks and sources as jobs ---------------------------------------------------

def write_book(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = shared_dir(spark, "book")
    books.write_book(reports.book(spark, tables_dir), root)
    return books.read_book(spark, root)


def write_book_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = shared_dir(spark, "book-csv")
    books.write_book_csv(reports.book(spark, tables_dir), path)
    return books.read_book_csv(spark, path)


def write_raw_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = shared_dir(spark, "raw-store")
    books.write_raw_store(reports.store(spark, tables_dir), root, reports.FEED_TODAY.isoformat())
    return books.read_raw_store(spark, root).drop("batch_id", "page", "position")


def read_keyed_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyed raw-order documents of the folder's store, saved and read back."""
    path = shared_dir(spark, "keyed")
    books.write_keyed_snapshots(reports.store(spark, tables_dir), path,
                                reports.FEED_TODAY.isoformat())
    return snapshots.read_keyed_snapshots(spark, path)


def register_book(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expose ``orders`` and ``machines`` as views and run the example query."""
    b = reports.book(spark, tables_dir)
    b.createOrReplaceTempView("orders")
    sales.machine_dimension(b).createOrReplaceTempView("machines")
    return spark.sql("""
        SELECT order_date, COUNT(*) AS orders, SUM(price_eur) AS rev
        FROM orders
        WHERE shipping_status = 'Goods Shipped'
        GROUP BY order_date
    """)
