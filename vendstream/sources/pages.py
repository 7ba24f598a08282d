"""Landed vendor responses flattened into raw rows.

A landed page is one response of the vendor's listing: a status ``code``, a
message and a ``data`` envelope holding the rows. Arrival order is carried as
data - ``(batch_id, page, position)`` for orders and ``(snapshot_id, page,
position)`` for stock - because later versions must win regardless of how the
files were split or scheduled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vendstream.schemas import (
    INVENTORY_PAGE_SCHEMA,
    ORDER_FIELDS,
    ORDER_PAGE_SCHEMA,
    STOCK_FIELDS,
)

EXPIRED_TOKEN = "S9999"


def _usable(pages: DataFrame) -> DataFrame:
    return pages.filter(~F.col("code").eqNullSafe(EXPIRED_TOKEN) & F.col("data").isNotNull())


def flatten_order_pages(pages: DataFrame, mark: Column | None = None) -> DataFrame:
    """One raw order row per element of ``data.data``.

    Expired-token pages and pages without rows give nothing; a page that
    landed twice gives its rows twice, each with its own ``page_id``. The
    sixteen order fields are kept exactly as landed. A ``mark`` of the page,
    if one is given, goes along with its rows."""
    marks = [] if mark is None else [mark.alias("mark")]
    rows = (_usable(pages)
            .filter(F.col("data.data").isNotNull())
            .select("page_id", "batch_id", "page", *marks,
                    F.posexplode("data.data").alias("position", "o")))
    return rows.select("page_id", "batch_id", "page", "position",
                       *[F.col(f"o.{f}").alias(f) for f in ORDER_FIELDS], *(["mark"] if marks else []))


def read_order_pages(spark: SparkSession, path: str) -> DataFrame:
    """Read landed order pages with the declared schema and flatten them."""
    return flatten_order_pages(spark.read.schema(ORDER_PAGE_SCHEMA).parquet(path))


def flatten_inventory_pages(pages: DataFrame) -> DataFrame:
    """One raw stock row per element of ``data.list``, or of ``data.data``
    when the list is null or empty."""
    rows = F.when(F.size("data.list") > 0, F.col("data.list")).otherwise(F.col("data.data"))
    flat = (_usable(pages)
            .select("page_id", "snapshot_id", "page", F.posexplode(rows).alias("position", "s")))
    return flat.select("page_id", "snapshot_id", "page", "position",
                       *[F.col(f"s.{f}").alias(f) for f in STOCK_FIELDS])


def read_inventory_pages(spark: SparkSession, path: str) -> DataFrame:
    """Read landed stock pages with the declared schema and flatten them."""
    return flatten_inventory_pages(spark.read.schema(INVENTORY_PAGE_SCHEMA).parquet(path))
