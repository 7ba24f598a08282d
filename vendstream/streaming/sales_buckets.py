"""Hour, day and week sales totals kept current as the streamed book changes.

Buckets are partitioned by the Monday of their week. When days of the book
were rewritten, the buckets of their weeks are summed anew from the book, so a
correction that moves an order updates both its old and its new buckets, and
a bucket that loses its last shipped row disappears.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vendstream.functions import week_start
from vendstream.operators.sales import shipped_orders
from vendstream.streaming import order_book, partitions

BUCKET_SCHEMA = T.StructType([
    T.StructField("grain", T.StringType()),
    T.StructField("bucket_start", T.TimestampNTZType()),
    T.StructField("machine_code", T.StringType()),
    T.StructField("cnt", T.LongType()),
    T.StructField("rev", T.DecimalType(22, 2)),
    T.StructField("monday", T.DateType()),
])


def _path(root: str) -> str:
    return f"{root.rstrip('/')}/buckets"


def bucket_rows(book: DataFrame) -> DataFrame:
    """All hour, day and week buckets of a book (its shipped rows). The book
    is summed once by hour and machine; each sum then counts in three buckets."""
    sums = (shipped_orders(book).groupBy("order_date", "hour", "machine_code")
            .agg(F.count("*").alias("cnt"), F.sum("price_eur").alias("rev")))
    day, monday = F.col("order_date").cast("timestamp_ntz"), week_start("order_date")
    buckets = F.array(*(F.struct(F.lit(grain).alias("grain"), at.alias("bucket_start"), machine.alias("machine_code"))
                        for grain, at, machine in (
                            ("hour", day + F.make_interval(hours=F.col("hour")), F.lit(None).cast("string")),
                            ("day", day, F.col("machine_code")),
                            ("week", monday.cast("timestamp_ntz"), F.col("machine_code")))))
    return (sums.select(monday.alias("monday"), "cnt", "rev", F.explode(buckets).alias("b"))
            .groupBy("b.grain", "b.bucket_start", "b.machine_code", "monday")
            .agg(F.sum("cnt").alias("cnt"), F.sum("rev").cast("decimal(22,2)").alias("rev"))
            .select(*BUCKET_SCHEMA.fieldNames()))


def refresh(spark: SparkSession, root: str, touched: list[dt.date]) -> None:
    """Sum the weeks of the touched days anew from the book under ``root``."""
    mondays = sorted({d - dt.timedelta(d.weekday()) for d in touched})
    days = [m + dt.timedelta(n) for m in mondays for n in range(7)]
    book = order_book.read_book(spark, root).filter(F.col("order_date").isin(days))
    partitions.replace(bucket_rows(book), _path(root), "monday", mondays)


def read_buckets(spark: SparkSession, root: str) -> DataFrame:
    return partitions.read(spark, _path(root), BUCKET_SCHEMA, "grain").drop("monday")


def start(spark: SparkSession, landing: str, sites: DataFrame, root: str, checkpoint: str, **options):
    """Start the order book's stream with its buckets, both under ``root``."""
    partitions.create(spark, _path(root), BUCKET_SCHEMA, "monday")
    return order_book.start(spark, landing, sites, root, checkpoint,
                            then=lambda days: refresh(spark, root, days), **options)
