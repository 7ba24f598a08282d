"""The streaming jobs run over a folder of landed tables until caught up.

Each job streams the folder's landed page files (``availableNow``: process
everything that has landed, then stop), writes under a new folder in the
session's shared checkpoint folder and returns its final result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vendstream.session import shared_dir
from vendstream.sources.tables import machine_sites, table_path
from vendstream.streaming import order_book, sales_buckets, stock_view


def _landing(tables_dir: str, table: str) -> str:
    """A pattern that only the table's own file or folder matches. A stream
    takes a single file by a pattern only."""
    path = table_path(tables_dir, table)
    return f"{path[:-1]}[{path[-1]}]"


def run_order_book(spark: SparkSession, landing: str, sites: DataFrame, root: str, files_per_batch: int | None = None,
                   start=order_book.start) -> None:
    """Stream the landed order pages into the book under ``root`` until caught up."""
    start(spark, landing, sites, root, f"{root}/_checkpoints/order_book", files_per_batch=files_per_batch).awaitTermination()


def stream_order_book(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = shared_dir(spark, "stream-book")
    run_order_book(spark, _landing(tables_dir, "order_pages"), machine_sites(spark, tables_dir), root)
    return order_book.read_book(spark, root)


def stream_sales_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = shared_dir(spark, "stream-buckets")
    run_order_book(spark, _landing(tables_dir, "order_pages"), machine_sites(spark, tables_dir), root, start=sales_buckets.start)
    return sales_buckets.read_buckets(spark, root)


def stream_stock_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = shared_dir(spark, "stream-stock")
    run_order_book(spark, _landing(tables_dir, "order_pages"), machine_sites(spark, tables_dir), root)
    stock_view.start(spark, _landing(tables_dir, "inventory_pages"), machine_sites(spark, tables_dir),
                     lambda: order_book.read_book(spark, root), f"{root}/stock", f"{root}/_checkpoints/stock").awaitTermination()
    return stock_view.read_view(spark, f"{root}/stock")
