"""Streaming stock view: each complete inventory snapshot replaces the view.

Landed stock pages are kept by snapshot, so a micro-batch reads only the pages
of the snapshots it touched and of the one it applies. A snapshot is complete
once its distinct pages hold as many rows as the vendor's ``data.total`` says;
until then it is not applied, however its pages were split over micro-batches.
Each applied snapshot is a partition of its own and readers take the newest,
so they see one whole snapshot or the previous one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vendstream.operators import sales, stock
from vendstream.operators.normalize import normalize_inventory
from vendstream.schemas import INVENTORY_PAGE_SCHEMA
from vendstream.sources.pages import EXPIRED_TOKEN, flatten_inventory_pages
from vendstream.streaming import partitions

VIEW_COLUMNS = ["machine_code", "label", "product_code", "product_name", "remaining", "capacity",
                "sold7", "status"]
VIEW_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in VIEW_COLUMNS[:4]] + [T.StructField(c, T.IntegerType()) for c in VIEW_COLUMNS[4:6]]
    + [T.StructField("sold7", T.LongType()), T.StructField("status", T.StringType()), T.StructField("snapshot_id", T.LongType())])


def _pages_path(root: str) -> str:
    return f"{root.rstrip('/')}/pages"


def _view_path(root: str) -> str:
    return f"{root.rstrip('/')}/view"


def complete_snapshots(pages: DataFrame) -> DataFrame:
    """Snapshot ids whose distinct usable pages hold ``data.total`` rows."""
    rows = F.when(F.size("data.list") > 0, F.size("data.list")).otherwise(F.coalesce(F.size("data.data"), F.lit(0)))
    usable = pages.filter(~F.col("code").eqNullSafe(EXPIRED_TOKEN) & F.col("data").isNotNull())
    per_page = usable.groupBy("snapshot_id", "page").agg(
        F.max(F.greatest(rows, F.lit(0))).alias("rows"), F.max("data.total").alias("total"))
    per_snapshot = per_page.groupBy("snapshot_id").agg(F.sum("rows").alias("rows"), F.max("total").alias("total"))
    return per_snapshot.filter(F.col("rows") >= F.col("total")).select("snapshot_id")


def apply_pages(spark: SparkSession, pages: DataFrame, sites: DataFrame, book: DataFrame, root: str) -> None:
    """Store one micro-batch of stock pages and apply the newest complete snapshot."""
    touched = [r.snapshot_id for r in pages.select("snapshot_id").distinct().collect()]
    stored = partitions.read(spark, _pages_path(root), INVENTORY_PAGE_SCHEMA, "page_id")
    landed = stored.filter(F.col("snapshot_id").isin(touched)).unionByName(pages).dropDuplicates(["page_id"])
    partitions.replace(landed, _pages_path(root), "snapshot_id", touched)
    # Only a snapshot with a page in this micro-batch can have become
    # complete; earlier ones were already weighed when their pages landed.
    stored = partitions.read(spark, _pages_path(root), INVENTORY_PAGE_SCHEMA, "page_id")
    fresh = complete_snapshots(stored.filter(F.col("snapshot_id").isin(touched))).agg(F.max("snapshot_id")).first()[0]
    newest = max((s for s in (fresh, _applied_snapshot(spark, root)) if s is not None), default=None)
    if newest is None:
        return
    rows = normalize_inventory(flatten_inventory_pages(stored.filter(F.col("snapshot_id") == newest)), sites)
    view = stock.stock_with_sales(stock.latest_inventory(rows), sales.units_sold_trailing(book, 7))
    view = stock.stock_status(view).select(*VIEW_COLUMNS, F.lit(newest).cast("bigint").alias("snapshot_id"))
    partitions.replace(view, _view_path(root), "snapshot_id", [newest])


def _applied_snapshot(spark: SparkSession, root: str) -> int | None:
    return spark.read.schema(VIEW_SCHEMA).parquet(_view_path(root)).agg(F.max("snapshot_id")).first()[0]


def read_view(spark: SparkSession, root: str) -> DataFrame:
    """The stock view of the newest applied snapshot."""
    view = partitions.read(spark, _view_path(root), VIEW_SCHEMA, "machine_code")
    return view.filter(F.col("snapshot_id") == _applied_snapshot(spark, root)).select(*VIEW_COLUMNS)


def start(spark: SparkSession, landing: str, sites: DataFrame, book_reader: Callable[[], DataFrame], root: str,
          checkpoint: str, files_per_batch: int | None = None, available_now: bool = True):
    """Start the stock stream over stock page files landing in ``landing``.
    ``book_reader`` gives the book to count recent sales in."""
    partitions.create(spark, _pages_path(root), INVENTORY_PAGE_SCHEMA, "snapshot_id")
    partitions.create(spark, _view_path(root), VIEW_SCHEMA, "snapshot_id")
    reader = spark.readStream.schema(INVENTORY_PAGE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    writer = (reader.parquet(landing).writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, _: apply_pages(spark, df, sites, book_reader(), root)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
