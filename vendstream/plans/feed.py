"""Building the sales book and the stock view from the landed tables.

These are the shared first stages of every report: they read the landed
pages, keep the last version of each order and normalise it. Reports take
the resulting DataFrames, so Catalyst sees one plan from the Parquet scan to
the report and prunes columns and filters all the way down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vendstream.operators.dedup import dedup_api_orders, dedup_exports
from vendstream.operators.normalize import (
    BOOK_EXPORT_COLUMNS,
    BOOK_FIELDS,
    drop_untimed,
    normalize_api_orders,
    normalize_export_orders,
    normalize_inventory,
)
from vendstream.sources.exports import read_exports
from vendstream.sources.pages import flatten_inventory_pages, flatten_order_pages
from vendstream.sources.tables import load, machine_sites


def raw_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed raw order row with its arrival position."""
    return flatten_order_pages(load(spark, tables_dir, "order_pages"))


def raw_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last version of every order key."""
    return dedup_api_orders(raw_orders(spark, tables_dir))


def api_orders(spark: SparkSession, tables_dir: str, store: DataFrame | None = None) -> DataFrame:
    """Normalised last versions, with ``order_key``, untimed orders included;
    from ``store`` if the last versions are at hand."""
    if store is None:
        store = dedup_api_orders(raw_orders(spark, tables_dir), BOOK_FIELDS)
    return normalize_api_orders(store, machine_sites(spark, tables_dir))


def api_book(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The API sales book: last versions with a readable payment time."""
    return drop_untimed(api_orders(spark, tables_dir))


def export_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data lines of all export files (title and header lines skipped)."""
    return read_exports(load(spark, tables_dir, "export_rows"))


def export_book(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The export-built book: first line per order number, normalised."""
    return normalize_export_orders(dedup_exports(export_lines(spark, tables_dir), BOOK_EXPORT_COLUMNS),
                                   machine_sites(spark, tables_dir))


def raw_stock(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed stock row with its snapshot and arrival position."""
    return flatten_inventory_pages(load(spark, tables_dir, "inventory_pages"))


def stock_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalised stock rows of all snapshots."""
    return normalize_inventory(raw_stock(spark, tables_dir), machine_sites(spark, tables_dir))
