"""Storing the sales book, its machine table, a CSV copy and the raw store.

The book is partitioned by ``order_date`` (reports filter on it, so scans are
pruned to the dates asked for) and sorted within files by machine and
product. Rows are rebalanced on the partition column before writing: each
date lands in few files, and AQE splits a date that is unusually large.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vendstream.operators.sales import machine_dimension
from vendstream.schemas import BOOK_COLUMNS, BOOK_SCHEMA, MACHINES_SCHEMA, ORDER_FIELDS


def book_path(root: str) -> str:
    return f"{root.rstrip('/')}/orders"


def machines_path(root: str) -> str:
    return f"{root.rstrip('/')}/machines"


def write_book(book: DataFrame, root: str) -> None:
    """Replace the stored book and its machine table under ``root``."""
    (book.select(*BOOK_COLUMNS)
     .hint("rebalance", "order_date")
     .sortWithinPartitions("order_date", "machine_code", "product_name")
     .write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("order_date")
     .parquet(book_path(root)))
    machine_dimension(read_book(book.sparkSession, root)).write.mode("overwrite").parquet(
        machines_path(root))


def read_book(spark: SparkSession, root: str) -> DataFrame:
    """The stored book with its declared types, in book column order."""
    return spark.read.schema(BOOK_SCHEMA).parquet(book_path(root)).select(*BOOK_COLUMNS)


def read_machines(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(MACHINES_SCHEMA).parquet(machines_path(root))


CSV_OPTIONS = {
    "header": "true",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_book_csv(book: DataFrame, path: str) -> None:
    """The book as one delimited text dataset with a header row, in payment
    order (ties by order number). Part files follow the sort order, so
    reading them in name order gives the rows in payment order."""
    out = book.select(*BOOK_COLUMNS).withColumn("price_eur", F.col("price_eur").cast("string"))
    (out.orderBy(F.asc_nulls_last("payment_time"), F.asc("order_number"))
     .write.mode("overwrite").options(**CSV_OPTIONS).csv(path))


# Null marker on read: with it an unquoted empty field reads as null and a
# quoted empty field ("") as an empty string, as they were written.
_CSV_READ_NULL = "\u0001"


def read_book_csv(spark: SparkSession, path: str) -> DataFrame:
    """The CSV copy read back as text, every column a string."""
    schema = ", ".join(f"`{c}` string" for c in BOOK_COLUMNS)
    return (spark.read.schema(schema).option("header", "true").option("multiLine", "true")
            .option("encoding", "UTF-8").option("nullValue", _CSV_READ_NULL).csv(path))


def new_version() -> str:
    """A store version id that sorts after every earlier one."""
    return f"{time.time_ns():020d}"


def _version_path(root: str, version: str) -> str:
    return f"{root.rstrip('/')}/version={version}"


def _finished_path(root: str) -> str:
    return f"{root.rstrip('/')}/finished"


def write_raw_store(store: DataFrame, root: str, fetched_through: str,
                    version: str | None = None) -> str:
    """Write the merged raw orders and the fetched-through date as a new
    store version under ``root``; earlier versions are left untouched. The
    version counts once it is listed as finished. Returns the version written."""
    version = version or new_version()
    (store.select("order_key", *ORDER_FIELDS, "batch_id", "page", "position")
     .withColumn("fetched_through", F.lit(fetched_through))
     .write.mode("errorifexists").parquet(_version_path(root, version)))
    (store.sparkSession.range(1).select(F.lit(version).alias("version")).coalesce(1)
     .write.mode("errorifexists").parquet(f"{_finished_path(root)}/{version}"))
    return version


def read_raw_store(spark: SparkSession, root: str) -> DataFrame:
    """The newest finished version of the raw store; what a write that broke
    off has left is not read."""
    finished = spark.read.schema("version string").parquet(f"{_finished_path(root)}/*")
    return spark.read.parquet(_version_path(root, finished.agg(F.max("version")).first()[0]))


def write_keyed_snapshots(store: DataFrame, path: str, fetched_through: str,
                          orders_per_document: int = 5000) -> None:
    """Save raw orders as keyed JSON documents ``{"orders": {key: row},
    "fetched_through": date}``, one document per line.

    Keys are spread over documents by hash, with the number of documents
    grown with the store so each holds about ``orders_per_document`` keys."""
    documents = max(1, -(-store.count() // orders_per_document))
    docs = (store.withColumn("_doc", F.pmod(F.xxhash64("order_key"), F.lit(documents)))
            .groupBy("_doc")
            .agg(F.map_from_entries(F.collect_list(
                F.struct("order_key", F.struct(*ORDER_FIELDS)))).alias("orders"))
            .select(F.to_json(F.struct("orders", F.lit(fetched_through).alias("fetched_through")))
                    .alias("value")))
    docs.write.mode("errorifexists").text(path)


__all__ = ["write_book", "read_book", "write_book_csv", "read_book_csv",
           "write_raw_store", "read_raw_store", "write_keyed_snapshots", "read_machines"]
