"""Intermediate tables in the cluster's shared folder, row keys, and joins by id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vendstream.session import shared_dir

# Ids that surely fit into every executor as a broadcast set.
BROADCAST_IDS = 2_000_000
# Long texts that cross to Python at once. Spark's default of 10,000 rows keeps
# several copies of them in the memory of each task.
TEXTS_AT_ONCE = 1000
_BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
# More than any one file has.
ROWS_OF_A_FILE = 1 << 40


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once and return the written table: later steps reread its
    files, also after an executor is lost, in place of computing it again."""
    path = shared_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_from_texts(df: DataFrame, name: str) -> DataFrame:
    """``stored`` for what Python makes of long texts: they reach it at most
    TEXTS_AT_ONCE at a time. The session's own setting is put back after."""
    conf = df.sparkSession.conf
    rows = conf.get(_BATCH_ROWS)
    conf.set(_BATCH_ROWS, str(min(int(rows), TEXTS_AT_ONCE) if int(rows) > 0 else TEXTS_AT_ONCE))
    try:
        return stored(df, name)
    finally:
        conf.set(_BATCH_ROWS, rows)


def small_side(df: DataFrame, rows: int = BROADCAST_IDS) -> DataFrame:
    """Broadcast ``df`` in the next join if it counts at most ``rows`` rows;
    beyond that the join shuffles both sides."""
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def numbered(documents: DataFrame) -> DataFrame:
    """``documents`` with ``row_key``, a number that no other row has and that
    stays the same whenever the rows are read again.

    It is made of the row's file and its place there. What is not simply a
    Parquet table, or rows and columns of one, is written as one first."""
    plan = documents._jdf.queryExecution().analyzed()
    while plan.nodeName() in ("Project", "Filter", "SubqueryAlias"):
        plan = plan.child()
    if plan.nodeName() != "LogicalRelation" or not plan.simpleString(1).endswith(" parquet"):
        documents = stored(documents, "rows")
    placed = documents.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_place"))
    files = sorted(r[0] for r in placed.select("_file").distinct().collect())
    files = documents.sparkSession.createDataFrame([(f, n * ROWS_OF_A_FILE) for n, f in enumerate(files)], "_file string, _first long")
    return placed.join(F.broadcast(files), "_file").select(*documents.columns, (F.col("_first") + F.col("_place")).alias("row_key"))


def rows_of(documents: DataFrame, ids: DataFrame, key: str = "doc_id") -> DataFrame:
    """The documents whose ``key`` is listed; null matches a listed null."""
    listed = small_side(ids.select(F.col(key).alias("listed")))
    return documents.join(listed, F.col(key).eqNullSafe(F.col("listed")), "left_semi")


def without(documents: DataFrame, ids: DataFrame, key: str = "doc_id") -> DataFrame:
    """The documents whose ``key`` is not listed; null matches a listed null."""
    listed = small_side(ids.select(F.col(key).alias("listed")))
    return documents.join(listed, F.col(key).eqNullSafe(F.col("listed")), "left_anti")
