"""Report queries over a folder of landed tables.

Each function takes a session and the folder holding the tables and returns
a DataFrame. The shared inputs - the normalised orders, the book, the raw
store, the export book and the current stock - are built once per state of
the landed files and written as tables under the session's shared checkpoint
folder, as a dashboard keeps its book: every report then starts from the
same typed rows instead of re-reading and re-de-duplicating the landed
pages, and a lost executor costs a re-read of those files, not a rebuild.
The book is partitioned by ``order_date``, so day and range reports read
only their dates.

Parameters default to the sample feed's reporting dates; pass others to
report on other days.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vendstream.functions import business_today
from vendstream.operators import (audit, completeness, dedup, documents, lookups, planning, ranking, sales, series,
                                  stock)
from vendstream.plans import feed
from vendstream.sources.pages import flatten_order_pages
from vendstream.sources import exports
from vendstream.operators.normalize import drop_untimed
from vendstream.session import shared_dir
from vendstream.sources.tables import load, machine_sites, product_aliases, table_path

# Business "today" of the sample feed, the day its last refresh ran.
FEED_TODAY = dt.date(2025, 10, 2)
# First day a refresh fetches when nothing is stored yet.
DEFAULT_SINCE = dt.date(2025, 4, 1)
# Day of the fixed day report, and the month of the range report.
REPORT_DAY = dt.date(2025, 9, 27)
RANGE_START, RANGE_END = dt.date(2025, 6, 1), dt.date(2025, 6, 30)
# Start of the fetch-window coverage report.
WINDOWS_SINCE = dt.date(2025, 9, 1)
# Landing time separating the stored raw orders from the next batch.
BATCH_CUTOFF = dt.datetime(2025, 7, 1, 0, 0, 0)
# What the order reports are built from.
ORDER_TABLES = ("order_pages", "machine_sites")
# Moment of the period comparison, and first day of the demand forecast.
REPORT_MOMENT = dt.datetime(2025, 9, 20, 21, 30, tzinfo=dt.timezone.utc)
FORECAST_START = dt.date(2025, 9, 15)
# Days shown by the dashboard's default chart.
DASHBOARD_DAYS = 21
# What a user of the dashboard asks for in the sample feed.
ASKED_MOMENT, ASKED_DAY, ASKED_DAYS = dt.datetime(2025, 10, 3, 21, 30, tzinfo=dt.timezone.utc), "2025-08-16", 14

Day = dt.date | str | Column

_BUILT: dict[tuple[str, str, str], tuple[str, DataFrame]] = {}


def _landed(spark: SparkSession, tables_dir: str, tables: tuple[str, ...]) -> str:
    """A mark that changes whenever a file of the tables is added, removed or
    replaced. The driver lists the files through Spark's own file systems."""
    jvm, conf = spark._jvm, spark._jsc.hadoopConfiguration()
    listed = []
    for table in tables:
        path = jvm.org.apache.hadoop.fs.Path(table_path(tables_dir, table))
        listed.append(jvm.org.apache.commons.lang3.ArrayUtils.toString(path.getFileSystem(conf).listStatus(path)))
    # Reading a file changes its access time.
    return re.sub(r"access_time=\d+", "", " ".join(listed))


def _key(spark: SparkSession, tables_dir: str, name: str) -> tuple[str, str, str]:
    return spark.sparkContext.applicationId, tables_dir.rstrip("/"), name


def _materialized(spark: SparkSession, tables_dir: str, name: str, tables: tuple[str, ...], build,
                  partition_by: str | None = None) -> DataFrame:
    """``build(spark, tables_dir)`` written as a table in the shared folder
    and read back in its own column order. It is built anew when the files of
    ``tables``, which it comes from, have changed."""
    landed = _landed(spark, tables_dir, tables)
    key = _key(spark, tables_dir, name)
    if key not in _BUILT or _BUILT[key][0] != landed:
        df = build(spark, tables_dir)
        path = shared_dir(spark, name)
        writer = (df.hint("rebalance", partition_by).write.partitionBy(partition_by)
                  if partition_by else df.write)
        writer.mode("errorifexists").parquet(path)
        _BUILT[key] = landed, spark.read.schema(df.schema).parquet(path).select(*df.columns)
    return _BUILT[key][1]


def book(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The API sales book of the folder, built once per session from the
    normalised orders."""
    return _materialized(spark, tables_dir, "book", ORDER_TABLES, lambda s, d: drop_untimed(orders(s, d)),
                         partition_by="order_date")


def orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalised last versions with ``order_key``, untimed ones included.
    They come from the store if the session has built it; if not, straight from
    the landed pages, with only the fields that a book needs."""
    return _materialized(spark, tables_dir, "orders", ORDER_TABLES, lambda s, d: feed.api_orders(
        s, d, store(s, d) if _key(s, d, "store") in _BUILT else None))


def store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last landed version of every order key, with all its fields."""
    return _materialized(spark, tables_dir, "store", ORDER_TABLES[:1], feed.raw_store)


def export_book(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _materialized(spark, tables_dir, "export_book", ("export_rows", "machine_sites"), feed.export_book)


def current_stock(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stock lines of the newest snapshot."""
    return _materialized(spark, tables_dir, "stock", ("inventory_pages", "machine_sites"),
                         lambda s, d: stock.latest_inventory(feed.stock_rows(s, d)))


def _series(spark: SparkSession, tables_dir: str, today: Day | None, days: int | None = None) -> DataFrame:
    return series.dense_daily_series(book(spark, tables_dir), business_today() if today is None else today, days)


# Ingest: sources, de-duplication and normalisation -------------------------

def read_order_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.raw_orders(spark, tables_dir)


def read_inventory_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.raw_stock(spark, tables_dir)


def read_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.export_lines(spark, tables_dir)


def union_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The data lines of every export file, duplicates included, each with
    its file and line. All files are read in one scan."""
    return exports.read_exports(load(spark, tables_dir, "export_rows"))


def dedup_api_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dedup.dedup_api_orders(feed.raw_orders(spark, tables_dir))


def dedup_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dedup.dedup_exports(feed.export_lines(spark, tables_dir))


def normalize_api_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orders(spark, tables_dir)


def drop_untimed_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return book(spark, tables_dir)


def normalize_export_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return export_book(spark, tables_dir)


def normalize_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.stock_rows(spark, tables_dir)


def latest_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return current_stock(spark, tables_dir)


def _changes(spark: SparkSession, tables_dir: str, cutoff: dt.datetime) -> DataFrame:
    """Each order's last version landed before the cutoff, and since then."""
    pages = load(spark, tables_dir, "order_pages")
    rows = flatten_order_pages(pages, F.col("fetched_at") >= F.lit(cutoff))
    return dedup.old_and_new(rows, F.col("mark"))


def upsert_orders(spark: SparkSession, tables_dir: str, cutoff: dt.datetime = BATCH_CUTOFF) -> DataFrame:
    """Raw orders landed before the cutoff merged with those landed after."""
    return dedup.merged_versions(_changes(spark, tables_dir, cutoff))


def ingest_watermark(spark: SparkSession, tables_dir: str, today: dt.date = FEED_TODAY,
                     default_since: dt.date = DEFAULT_SINCE) -> DataFrame:
    return dedup.ingest_watermark(store(spark, tables_dir), today, default_since)


def ingest_window_counts(spark: SparkSession, tables_dir: str, since: dt.date = WINDOWS_SINCE,
                         today: dt.date = FEED_TODAY) -> DataFrame:
    return dedup.ingest_window_counts(store(spark, tables_dir), since, today)


# Filters ----------------------------------------------------------------

def shipped_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.shipped_orders(book(spark, tables_dir))


def orders_on_day(spark: SparkSession, tables_dir: str, day: Day = REPORT_DAY) -> DataFrame:
    return sales.orders_on_day(book(spark, tables_dir), day)


def orders_between(spark: SparkSession, tables_dir: str, start: Day = RANGE_START, end: Day = RANGE_END) -> DataFrame:
    return sales.orders_between(book(spark, tables_dir), start, end)


# Aggregates ---------------------------------------------------------------

def daily_machine_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.daily_machine_sales(book(spark, tables_dir))


def day_product_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.day_product_sales(book(spark, tables_dir))


def day_sales_rollup(spark: SparkSession, tables_dir: str, day: Day = REPORT_DAY) -> DataFrame:
    return sales.day_sales_rollup(book(spark, tables_dir), day)


def day_product_totals(spark: SparkSession, tables_dir: str, day: Day | None = None) -> DataFrame:
    """Without a day, the latest one of the book."""
    return sales.day_product_totals(book(spark, tables_dir), day)


def hourly_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.hourly_sales(book(spark, tables_dir))


def daily_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.daily_totals(book(spark, tables_dir))


def weekday_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.weekday_demand(book(spark, tables_dir))


def machine_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.machine_dimension(book(spark, tables_dir))


def latest_book_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.latest_book_day(book(spark, tables_dir))


def sales_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.sales_overview(book(spark, tables_dir))


def units_sold_trailing(spark: SparkSession, tables_dir: str, days: int = 7) -> DataFrame:
    return sales.units_sold_trailing(book(spark, tables_dir), days)


def attach_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lookups.attach_locations(book(spark, tables_dir), machine_sites(spark, tables_dir))


def attach_short_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    sold = sales.product_sales(book(spark, tables_dir))
    return lookups.attach_short_names(sold, product_aliases(spark, tables_dir)).select(
        "product_name", "display_name", "qty", "rev")


# Series ---------------------------------------------------------------------

def dense_daily_series(spark: SparkSession, tables_dir: str, today: Day | None = FEED_TODAY) -> DataFrame:
    """Pass ``today=None``, here and below, for the present business day."""
    return _series(spark, tables_dir, today)


def trailing_days_series(spark: SparkSession, tables_dir: str, today: Day | None = FEED_TODAY,
                         days: int = DASHBOARD_DAYS) -> DataFrame:
    return _series(spark, tables_dir, today, days)


def weekly_machine_sales(spark: SparkSession, tables_dir: str, today: Day | None = FEED_TODAY) -> DataFrame:
    return series.weekly_machine_sales(_series(spark, tables_dir, today))


def series_with_total(spark: SparkSession, tables_dir: str, today: Day | None = FEED_TODAY) -> DataFrame:
    return series.series_with_total(_series(spark, tables_dir, today))


def machine_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.machine_kpis(series.dense_daily_series(book(spark, tables_dir)))


def dense_hourly_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.dense_hourly_profile(book(spark, tables_dir))


def day_machine_cards(spark: SparkSession, tables_dir: str, day: Day | None = None) -> DataFrame:
    """Without a day, the latest one of the book."""
    return series.day_machine_cards(book(spark, tables_dir), day)


# Rankings ---------------------------------------------------------------

def rank_machine_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ranking.rank_machine_products(sales.day_product_sales(book(spark, tables_dir)))


def rank_day_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ranking.rank_day_products(book(spark, tables_dir))


def low_stock_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ranking.low_stock_first(current_stock(spark, tables_dir))


def book_in_time_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ranking.book_in_time_order(export_book(spark, tables_dir))


# Stock ----------------------------------------------------------------------

def stock_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stock.stock_status(current_stock(spark, tables_dir))


def stock_with_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    sold = sales.units_sold_trailing(book(spark, tables_dir), 7)
    return stock.stock_with_sales(current_stock(spark, tables_dir), sold)


def days_of_cover(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stock.days_of_cover(stock_with_sales(spark, tables_dir))


def shipment_failure_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.shipment_failure_rate(book(spark, tables_dir))


def idle_machines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.idle_machines(book(spark, tables_dir), 1)


def product_mix_shift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.product_mix_shift(book(spark, tables_dir), 7, 28)


def machine_uptime_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.machine_uptime_gaps(book(spark, tables_dir))


def lane_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.lane_sales(book(spark, tables_dir))


def weekday_hour_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.weekday_hour_profile(book(spark, tables_dir))


def restock_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stock.restock_list(current_stock(spark, tables_dir))


def locations_from_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stock.locations_from_inventory(feed.raw_stock(spark, tables_dir))


# Documents --------------------------------------------------------------

def series_documents(spark: SparkSession, tables_dir: str, today: Day | None = FEED_TODAY) -> DataFrame:
    return documents.series_documents(_series(spark, tables_dir, today))


def day_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return documents.day_documents(sales.day_product_sales(book(spark, tables_dir)))


def day_drilldown(spark: SparkSession, tables_dir: str, day: Day | None = None) -> DataFrame:
    """The documents of one day, by default the last one with shipped sales."""
    b = book(spark, tables_dir)
    day = sales.last_sales_day(b) if day is None else day
    return documents.day_documents(sales.day_product_sales(b, day, all_days=False))


def hourly_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return documents.hourly_documents(series.dense_hourly_profile(book(spark, tables_dir)))


def stock_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return documents.stock_documents(stock_with_sales(spark, tables_dir))


def dashboard_on_demand(spark: SparkSession, tables_dir: str, day: Day | None = ASKED_DAY, days: int = ASKED_DAYS,
                        now: dt.datetime | None = ASKED_MOMENT) -> DataFrame:
    """Every machine's last ``days`` days through the business day of ``now``,
    and its products on ``day``. Pass None for the last day with sales and for
    the present moment."""
    return documents.machine_dashboard(book(spark, tables_dir), day, days, now)


# Audits -----------------------------------------------------------------

def export_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = feed.export_lines(spark, tables_dir)
    return audit.export_audit(lines, dedup.dedup_exports(lines), export_book(spark, tables_dir))


def refresh_summary(spark: SparkSession, tables_dir: str, cutoff: dt.datetime = BATCH_CUTOFF,
                    today: dt.date = FEED_TODAY) -> DataFrame:
    return audit.refresh_summary(_changes(spark, tables_dir, cutoff), today)


def refresh_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each fetched window brought, and the book's revenue after it."""
    return audit.refresh_history(feed.raw_orders(spark, tables_dir), load(spark, tables_dir, "order_pages"))


def revenue_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each day's revenue moved after it was first reported."""
    return audit.revenue_revisions(feed.raw_orders(spark, tables_dir), load(spark, tables_dir, "order_pages"))


def order_version_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.order_version_changes(feed.raw_orders(spark, tables_dir))


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.late_arrivals(orders(spark, tables_dir), load(spark, tables_dir, "order_pages"),
                               feed.raw_orders(spark, tables_dir))


def rejected_api_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.rejected_api_orders(store(spark, tables_dir))


def touched_book_dates(spark: SparkSession, tables_dir: str, cutoff: dt.datetime = BATCH_CUTOFF) -> DataFrame:
    return audit.touched_book_dates(_changes(spark, tables_dir, cutoff), machine_sites(spark, tables_dir))


def window_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return completeness.window_completeness(load(spark, tables_dir, "order_pages"))


def reconcile_books(spark: SparkSession, tables_dir: str) -> DataFrame:
    return completeness.reconcile_books(book(spark, tables_dir), export_book(spark, tables_dir))


def backfill_plan(spark: SparkSession, tables_dir: str, days: int = 7) -> DataFrame:
    """The fewest windows to fetch again for orders that only the exports show."""
    return completeness.backfill_plan(orders(spark, tables_dir), export_book(spark, tables_dir),
                                      feed.export_lines(spark, tables_dir), days)


def refunds_due(spark: SparkSession, tables_dir: str) -> DataFrame:
    versions = store(spark, tables_dir)  # built first, so that the orders come from it
    return completeness.refunds_due(orders(spark, tables_dir), versions, export_book(spark, tables_dir),
                                    feed.export_lines(spark, tables_dir))


# Planning -------------------------------------------------------------------

def period_comparison(spark: SparkSession, tables_dir: str, now: dt.datetime | None = REPORT_MOMENT,
                      days: int = 30) -> DataFrame:
    """Pass ``now=None`` to compare up to the present moment."""
    return planning.period_comparison(book(spark, tables_dir), now, days)


def stock_movements(spark: SparkSession, tables_dir: str) -> DataFrame:
    return planning.stock_movements(feed.stock_rows(spark, tables_dir), load(spark, tables_dir, "inventory_pages"),
                                    book(spark, tables_dir))


def stockouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each stock line sold out, and how long it stood empty."""
    return planning.stockouts(feed.stock_rows(spark, tables_dir), load(spark, tables_dir, "inventory_pages"),
                              book(spark, tables_dir))


def bought_together(spark: SparkSession, tables_dir: str, pause: int = 120) -> DataFrame:
    """Products that customers buy in one visit."""
    return planning.bought_together(book(spark, tables_dir), pause)


def demand_forecast(spark: SparkSession, tables_dir: str, start: dt.date = FORECAST_START, days: int = 14) -> DataFrame:
    return planning.demand_forecast(book(spark, tables_dir), start, days)


def product_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    return planning.product_dimension(book(spark, tables_dir), feed.raw_stock(spark, tables_dir),
                                      product_aliases(spark, tables_dir))
