"""Streaming refresh of the raw store and the sales book.

Landed order pages are read as a file stream. Structured Streaming keeps the
latest version of every order in its state, by ``(batch_id, page, position)``,
so a version only wins when it is later, however late it lands, and a
micro-batch touches just the keys on its pages. Their new versions then
replace the old ones in the raw store and the book, both partitioned by day:
only days that an order has moved from or to are rewritten.

Progress is checkpointed; a restarted query resumes after the last finished
micro-batch, and one that broke off is run again to the same end.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vendstream.functions import iso_date
from vendstream.operators.dedup import ARRIVAL, keyed
from vendstream.operators.normalize import api_book_columns, drop_untimed, normalize_api_orders
from vendstream.schemas import BOOK_SCHEMA, ORDER_FIELDS, ORDER_PAGE_SCHEMA
from vendstream.session import shared_dir
from vendstream.sources.pages import flatten_order_pages
from vendstream.streaming import partitions

RAW_SCHEMA = T.StructType(
    [T.StructField("order_key", T.StringType()), *(T.StructField(f, T.StringType()) for f in ORDER_FIELDS),
     T.StructField("batch_id", T.LongType()), T.StructField("page", T.IntegerType()),
     T.StructField("position", T.IntegerType()), T.StructField("day", T.DateType())])


def _raw_path(root: str) -> str:
    return f"{root.rstrip('/')}/raw"


def _book_path(root: str) -> str:
    return f"{root.rstrip('/')}/book"


def read_raw(spark: SparkSession, root: str) -> DataFrame:
    """The raw store: the latest version of every order key."""
    return partitions.read(spark, _raw_path(root), RAW_SCHEMA, "order_key")


def read_book(spark: SparkSession, root: str) -> DataFrame:
    """The current streamed book, in book columns."""
    return partitions.read(spark, _book_path(root), BOOK_SCHEMA, "machine_code")


def latest_versions(pages: DataFrame) -> DataFrame:
    """Per order key its ``latest`` version, with the day it is stored under,
    and all ``days`` its versions were on.

    An order without a readable payment time is stored under the day it was
    created. Orders without a key replace one another on any day, so theirs
    are not gathered."""
    rows = api_book_columns(keyed(flatten_order_pages(pages))).withColumn("day", F.coalesce(
        "order_date", iso_date(F.substring("cjsj", 1, 10)), F.lit(dt.date(1970, 1, 1))))
    return rows.groupBy("order_key").agg(
        F.max_by(F.struct(*ORDER_FIELDS, *ARRIVAL, "day"), F.struct(*ARRIVAL)).alias("latest"),
        F.collect_set(F.when(F.col("order_key") != "", F.col("day"))).alias("days"))


def merge_versions(versions: DataFrame, sites: DataFrame, root: str) -> list[dt.date]:
    """Put the latest versions of some orders into the raw store and the book
    under ``root``. Returns the days rewritten."""
    spark = versions.sparkSession
    new = versions.select("order_key", "latest.*")
    days = new.select("day").union(versions.select(F.explode("days")))
    if not new.filter("order_key = ''").isEmpty():
        # File statistics lead to the few files with an empty key.
        days = days.union(read_raw(spark, root).filter("order_key = ''").select("day"))
    # At most one for every day of the calendar.
    touched = [r.day for r in days.distinct().collect()]
    if touched:
        on_these = F.col("day").isin(touched)
        kept = read_raw(spark, root).filter(on_these).join(new.select("order_key"), "order_key", "left_anti")
        partitions.replace(kept.unionByName(new), _raw_path(root), "day", touched)
        stored = read_raw(spark, root).filter(on_these).drop("day")
        partitions.replace(drop_untimed(normalize_api_orders(stored, sites)), _book_path(root), "order_date", touched)
    return touched


def start(spark: SparkSession, landing: str, sites: DataFrame, root: str, checkpoint: str,
          files_per_batch: int | None = None, available_now: bool = True,
          then: Callable[[list[dt.date]], None] | None = None):
    """Start the streaming refresh over page files landing in ``landing``.
    After each micro-batch, ``then`` is called with the days rewritten."""
    partitions.create(spark, _raw_path(root), RAW_SCHEMA, "day")
    partitions.create(spark, _book_path(root), BOOK_SCHEMA, "order_date")
    reader = spark.readStream.schema(ORDER_PAGE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)

    def merge(versions: DataFrame, _: int) -> None:
        # Stored, so that the state is asked once. A stream's own session also
        # plans without adaptive execution, which sizes the files written next.
        path = shared_dir(spark, "versions")
        versions.write.parquet(path)
        touched = merge_versions(spark.read.schema(versions.schema).parquet(path), sites, root)
        if then and touched:
            then(touched)

    writer = (latest_versions(reader.parquet(landing)).writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint).foreachBatch(merge))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
