"""Loading the fleet's tables from a folder of Parquet datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vendstream.schemas import (
    EXPORT_ROW_SCHEMA,
    INVENTORY_PAGE_SCHEMA,
    MACHINE_SITES_SCHEMA,
    ORDER_PAGE_SCHEMA,
    PRODUCT_ALIASES_SCHEMA,
)

_SCHEMAS = {
    "order_pages": ORDER_PAGE_SCHEMA,
    "inventory_pages": INVENTORY_PAGE_SCHEMA,
    "export_rows": EXPORT_ROW_SCHEMA,
    "machine_sites": MACHINE_SITES_SCHEMA,
    "product_aliases": PRODUCT_ALIASES_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table of the folder with its declared schema."""
    return spark.read.schema(_SCHEMAS[name]).parquet(table_path(tables_dir, name))


def machine_sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Known machine locations: ``machine_code`` (unique) and ``location``."""
    return load(spark, tables_dir, "machine_sites")


def product_aliases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Short product names for charts: ``product_name`` (unique) and ``short_name``."""
    return load(spark, tables_dir, "product_aliases")
