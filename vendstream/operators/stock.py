"""The current stock view: newest snapshot, recent sales and status.

A stock snapshot replaces the previous one whole, so the view is the newest
snapshot only; a product missing from it is gone even if older snapshots
hold it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vendstream.functions import strip

STOCK_COLUMNS = ["machine_code", "label", "product_code", "product_name", "remaining", "capacity"]

# A line is low when remaining / capacity is at or below this share.
LOW_STOCK_SHARE = 0.25


def latest_inventory(stock_rows: DataFrame) -> DataFrame:
    """Rows of the newest snapshot, the last row per machine and product code
    by ``(page, position)``; a null product code is one group."""
    newest = stock_rows.select(F.max("snapshot_id")).scalar()
    rows = stock_rows.filter(F.col("snapshot_id") == newest)
    kept = (rows.groupBy("machine_code", "product_code")
            .agg(F.max_by(F.struct("label", "product_name", "remaining", "capacity"),
                          F.struct("page", "position")).alias("_kept")))
    return kept.select("machine_code", "_kept.label", "product_code", "_kept.product_name",
                       "_kept.remaining", "_kept.capacity")


def stock_status(stock: DataFrame, low: float = LOW_STOCK_SHARE) -> DataFrame:
    """``status``: ``out`` when nothing remains, ``low`` when remaining is at
    most ``low`` of a non-zero capacity, else ``ok``. Capacity 0 counts as full."""
    r, c = F.col("remaining"), F.col("capacity")
    status = (F.when(r == 0, "out")
              .when((c != 0) & (r / c <= F.lit(low)), "low")
              .otherwise("ok"))
    return stock.withColumn("status", status)


def stock_with_sales(stock: DataFrame, sold: DataFrame) -> DataFrame:
    """Add ``sold7``: units sold recently by the same machine under exactly
    the same product name, else 0. Two codes sharing a name both get the full
    amount; sold products absent from stock do not appear."""
    s = sold.select(F.col("machine_code").alias("_m"), F.col("product_name").alias("_p"),
                    F.col("qty").alias("_qty"))
    joined = stock.join(s, (F.col("machine_code") == F.col("_m")) & (F.col("product_name") == F.col("_p")),
                        "left")
    return (joined.withColumn("sold7", F.coalesce("_qty", F.lit(0).cast("bigint")))
            .drop("_m", "_p", "_qty"))


def restock_list(stock: DataFrame) -> DataFrame:
    """Stock lines short of capacity, with ``shortage = capacity - remaining``.
    Lines with unreliable capacity (0, or below remaining) are not listed."""
    return (stock.withColumn("shortage", F.col("capacity") - F.col("remaining"))
            .filter(F.col("shortage") > 0))


def locations_from_inventory(raw_stock: DataFrame) -> DataFrame:
    """Each machine's site name from the stock feed: the trimmed ``dwmc`` of
    its latest row (by snapshot, page, position) that has one."""
    site = strip("dwmc")
    rows = raw_stock.filter(F.col("jqbh").isNotNull()).select(
        F.col("jqbh").alias("machine_code"), site.alias("site"), "snapshot_id", "page", "position")
    rows = rows.filter(F.col("site").isNotNull() & (F.col("site") != ""))
    return rows.groupBy("machine_code").agg(
        F.max_by("site", F.struct("snapshot_id", "page", "position")).alias("site"))


def days_of_cover(stock_with_sold: DataFrame, days: int = 7) -> DataFrame:
    """Add ``daily_sold`` = ``sold7`` / ``days`` and ``days_of_cover`` =
    remaining / daily_sold: how many days the line lasts at its recent pace.
    Lines that sold nothing have no cover figure (null), so refills can be
    ordered by urgency without dividing by zero."""
    daily = F.col("sold7") / F.lit(float(days))
    return (stock_with_sold.withColumn("daily_sold", daily)
            .withColumn("days_of_cover",
                        F.when(F.col("sold7") > 0, F.col("remaining") / F.col("daily_sold"))))
