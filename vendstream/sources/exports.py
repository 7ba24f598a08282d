"""Spreadsheet exports of the vendor portal.

Each export file starts with a title line and a header line, then one order
line per row with 22 positional columns. Overlapping exports repeat orders;
provenance (file name and line number) is kept so de-duplication can pick
the first occurrence deterministically.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vendstream.schemas import EXPORT_COLUMNS
from vendstream.session import shared_dir

LEADING_LINES = 2
_COLUMNS = ["source_file", "row_index"] + EXPORT_COLUMNS


class NoExportRows(ValueError):
    """Raised when an export build finds no lines to read."""


def read_exports(rows: DataFrame) -> DataFrame:
    """Data lines of every export file: the two leading lines of each file
    are skipped and duplicates across files are kept.

    ``rows`` holds one row per file line with ``source_file``, ``row_index``
    (0-based line number) and the 22 columns. An input without any line is an
    error rather than an empty book."""
    if rows.isEmpty():
        raise NoExportRows("no export lines to read")
    return rows.filter(F.col("row_index") >= LEADING_LINES).select(*_COLUMNS)


def union_exports(frames: list[DataFrame]) -> DataFrame:
    """Append the data lines of several export batches, keeping every copy
    of an order together with its own file name and line number."""
    if not frames:
        raise NoExportRows("no export batches given")
    return reduce(lambda a, b: a.unionByName(b), [f.select(*_COLUMNS) for f in frames])


def read_export_files(spark: SparkSession, pattern: str, multiline: bool = False) -> DataFrame:
    """Read delimited export files matching a glob into export lines.

    Many tasks share a large file. Each counts the lines of its split, and the
    counts of the splits before it give the line numbers, so the first
    occurrence of an order stays well defined. Set ``multiline`` if cells may
    hold line breaks; each file is then read by one task. Blank lines do not
    count, empty fields become null, and a line with more fields than there
    are columns is an error."""
    schema = ", ".join(f"{c} string" for c in [*EXPORT_COLUMNS, "surplus"])
    lines = (spark.read.schema(schema).option("escape", '"').option("multiLine", multiline).csv(pattern)
             .select("*", F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("split"),
                     F.monotonically_increasing_id().alias("at")))
    # Written once, so that numbers and lines come from the same reading.
    folder = shared_dir(spark, "export-lines")
    lines.write.parquet(folder)
    lines = spark.read.parquet(folder)
    in_file = Window.partitionBy("path").orderBy("split")
    splits = lines.groupBy("path", "split").agg(F.min("at").alias("first"), F.count("*").alias("n")).select(
        "path", "split", (F.sum("n").over(in_file) - F.col("n") - F.col("first")).alias("shift"))
    name = F.url_decode(F.substring_index("path", "/", -1))
    number = F.col("at") + F.col("shift")
    surplus = F.raise_error(F.concat(name, F.lit(", line "), number, F.lit(f": more than {len(EXPORT_COLUMNS)} fields")))
    return read_exports(lines.join(splits, ["path", "split"]).select(
        name.alias("source_file"), F.when(F.col("surplus").isNull(), number).otherwise(surplus.cast("bigint")).alias("row_index"),
        *EXPORT_COLUMNS))
