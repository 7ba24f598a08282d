"""Partitioned tables that a micro-batch updates one partition at a time.

Spark's dynamic partition overwrite replaces just the partitions that are
written. A row without values marks each of them, so that a partition whose
last row has gone is replaced as well; readers skip these rows. Writing the
same partitions again changes nothing, so a micro-batch may run twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def create(spark: SparkSession, path: str, schema: T.StructType, column: str) -> None:
    """Make sure that the table exists."""
    spark.createDataFrame([], schema).write.mode("append").partitionBy(column).parquet(path)


def replace(rows: DataFrame, path: str, column: str, values: list[dt.date | int]) -> None:
    """Replace the partitions ``values`` of the table with ``rows``, which may
    be read from it."""
    marks = rows.sparkSession.createDataFrame([(v,) for v in values], T.StructType([rows.schema[column]]))
    (rows.unionByName(marks, allowMissingColumns=True).hint("rebalance", column)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(column).parquet(path))


def read(spark: SparkSession, path: str, schema: T.StructType, never_null: str) -> DataFrame:
    """The table's rows; marks are told by their null in ``never_null``."""
    return spark.read.schema(schema).parquet(path).filter(F.col(never_null).isNotNull()).select(*schema.fieldNames())
