"""Saved keyed raw-order documents read back into rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vendstream.schemas import ORDER_FIELDS, ORDER_ROW

KEYED_DOCUMENT = T.StructType([
    T.StructField("orders", T.MapType(T.StringType(), ORDER_ROW)),
    T.StructField("fetched_through", T.StringType()),
])


def parse_keyed_snapshots(lines: DataFrame) -> DataFrame:
    """One raw order row per entry of each document's ``orders`` map, with
    its key and the document's ``fetched_through`` date. A damaged document
    is an error: dropping it would lose all its orders."""
    docs = lines.select(F.from_json("value", KEYED_DOCUMENT, {"mode": "FAILFAST"}).alias("d"))
    rows = docs.select(F.explode("d.orders").alias("order_key", "o"), "d.fetched_through")
    return rows.select("order_key", *[F.col(f"o.{f}").alias(f) for f in ORDER_FIELDS],
                       "fetched_through")


def read_keyed_snapshots(spark: SparkSession, path: str) -> DataFrame:
    """Read keyed documents (one JSON document per line) from ``path``; a
    store that does not exist yet reads as no rows."""
    try:
        lines = spark.read.text(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
            raise
        lines = spark.createDataFrame([], "value string")
    return parse_keyed_snapshots(lines)
