"""Orderings of report rows, returned as an explicit ``sort_rank`` column.

Per-group ranks are windows partitioned by the group (a machine's products,
a day's products), so each window holds a bounded number of aggregated rows.
The global rank of the time-ordered book is computed without a window over
the whole table: a range-partitioned sort, then per-partition offsets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vendstream.operators.sales import shipped_orders
from vendstream.functions import qty_sum, rev_sum


def rank_machine_products(day_sales: DataFrame) -> DataFrame:
    """Rank each machine's products per day by ``qty`` descending, ties by
    product name (binary order)."""
    w = Window.partitionBy("order_date", "machine_code").orderBy(F.desc("qty"), F.asc("product_name"))
    return day_sales.select("order_date", "machine_code", "product_name", "qty", "rev",
                            F.row_number().over(w).alias("sort_rank"))


def rank_day_products(book: DataFrame) -> DataFrame:
    """Products per day across all machines, ranked by ``qty`` descending,
    ties by product name."""
    totals = (shipped_orders(book).groupBy("order_date", "product_name")
              .agg(qty_sum().alias("qty"), rev_sum().alias("rev")))
    w = Window.partitionBy("order_date").orderBy(F.desc("qty"), F.asc("product_name"))
    return totals.withColumn("sort_rank", F.row_number().over(w))


def low_stock_first(stock: DataFrame) -> DataFrame:
    """Each machine's stock lines ranked by ``remaining`` ascending, ties by
    product name and then product code, nulls last."""
    w = Window.partitionBy("machine_code").orderBy(
        F.asc("remaining"), F.asc_nulls_last("product_name"), F.asc_nulls_last("product_code"))
    return stock.withColumn("sort_rank", F.row_number().over(w))


def global_rank(df: DataFrame, order: list, rank_col: str = "sort_rank") -> DataFrame:
    """Number all rows 1..N in the given order, fully distributed.

    The rows are range-partitioned and sorted, each row gets its position in
    its partition, and a partition's offset is the number of rows in the
    partitions before it. Only one count per partition meets on one task.
    The sorted rows are checkpointed to the session's checkpoint folder first,
    so the partition a row fell in cannot change between the two passes."""
    sorted_rows = df.orderBy(*order).select(
        "*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_mid"))
    sorted_rows = sorted_rows.checkpoint(eager=True)
    firsts = sorted_rows.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    offsets = firsts.select(
        "_part", "_first",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_before"))
    ranked = sorted_rows.join(F.broadcast(offsets), "_part").withColumn(
        rank_col, F.coalesce(F.col("_before"), F.lit(0)) + F.col("_mid") - F.col("_first") + 1)
    return ranked.drop("_part", "_mid", "_first", "_before")


def book_in_time_order(book: DataFrame) -> DataFrame:
    """The book in ascending payment time, untimed rows last, ties by order
    number and then file name, numbered by ``sort_rank``."""
    return global_rank(book, [F.asc_nulls_last("payment_time"), F.asc("order_number"),
                              F.asc("source_file")])
