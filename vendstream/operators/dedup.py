"""De-duplication, incremental merge and fetch bookkeeping.

"First" and "last" are defined by arrival-order columns carried as data,
never by the order rows happen to be read in. The keep-one-row-per-key steps
are ``max_by``/``min_by`` aggregates over rows dealt out by key. Such an
aggregate sorts whole rows, and a task that reads a large file would sort more
than its memory holds; dealing first spreads each file over all tasks. Rows
without a key may be many and would all meet in one task, so they are cut to
those that count before they are dealt.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vendstream.functions import first_present, iso_date
from vendstream.schemas import EXPORT_COLUMNS, ORDER_FIELDS, RAW_STORE_COLUMNS

ARRIVAL = ["batch_id", "page", "position"]


def order_key() -> F.Column:
    """``uuid`` if neither null nor empty, else ``ddbh``, else ``""``."""
    return F.coalesce(first_present("uuid", "ddbh"), F.lit(""))


def keyed(raw: DataFrame) -> DataFrame:
    """Raw order rows with their ``order_key``."""
    return raw.withColumn("order_key", order_key())


def _deal(rows: DataFrame, key: str, order: list[str], *picks: F.Column) -> DataFrame:
    """The rows dealt out by ``key``. Of those whose key is null or empty, only
    the ones at the places in ``order`` that ``picks`` names are left."""
    place, dealt = F.struct(*order), rows
    for none in (F.col(key).isNull(), F.col(key).eqNullSafe("")):
        counts = [place.eqNullSafe(rows.filter(none).select(pick).scalar()) for pick in picks]
        dealt = dealt.filter(reduce(or_, counts, ~none))
    return dealt.repartition(key)


def _keep_one(df: DataFrame, key: str, order: list[str], cols: list[str], last: bool):
    best, pick = (F.max, F.max_by) if last else (F.min, F.min_by)
    row, rank = F.struct(*cols), F.struct(*order)
    dealt = _deal(df.select(key, *[c for c in cols if c != key]), key, order, best(rank))
    return dealt.groupBy(key).agg(pick(row, rank).alias("_kept")).select(key, "_kept.*")


def dedup_api_orders(raw: DataFrame, fields: list[str] = ORDER_FIELDS) -> DataFrame:
    """The last landed version of every API order, by ``(batch_id, page,
    position)``. Returns ``order_key``, the raw ``fields`` and the arrival
    columns; one row per distinct key. Every version is shuffled, so name only
    the fields that are needed."""
    return _keep_one(keyed(raw), "order_key", ARRIVAL, fields + ARRIVAL, last=True)


def dedup_exports(rows: DataFrame, columns: list[str] = EXPORT_COLUMNS) -> DataFrame:
    """The first export line of every order number, by file name (binary
    order) and then line number, with its ``columns``, the order number among
    them. Null order numbers form one group."""
    cols = ["source_file", "row_index"] + columns
    kept = _keep_one(rows, "order_number", ["source_file", "row_index"],
                     [c for c in cols if c != "order_number"], last=False)
    return kept.select(*cols)


def old_and_new(rows: DataFrame, incoming: F.Column) -> DataFrame:
    """For every order key of raw ``rows`` the last stored version ``old`` and
    the last ``incoming`` one ``new``, null where there is none. Both sides
    come from one aggregate over one pass."""
    version, arrival = F.struct(*ORDER_FIELDS, *ARRIVAL), F.struct(*ARRIVAL)
    stored, fetched = F.when(~incoming, arrival), F.when(incoming, arrival)
    return _deal(keyed(rows), "order_key", ARRIVAL, F.max(stored), F.max(fetched)).groupBy("order_key").agg(
        F.max_by(version, stored).alias("old"), F.max_by(version, fetched).alias("new"))


def merged_versions(changes: DataFrame) -> DataFrame:
    """The raw store after merging ``old_and_new`` versions: a new version
    replaces the stored one whole."""
    return changes.select("order_key", F.coalesce("new", "old").alias("v")).select("order_key", "v.*")


def upsert_orders(store: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge a batch of raw orders into the store: a batch row replaces the
    stored row of its key whole, stored keys absent from the batch stay, and
    nothing is deleted. Replaying the same batch changes nothing."""
    kept = store.join(batch.select("order_key"), "order_key", "left_anti")
    return kept.select(*RAW_STORE_COLUMNS).unionByName(batch.select(*RAW_STORE_COLUMNS))


def order_day(raw: DataFrame) -> F.Column:
    """The stored date of a raw order: the first ten characters of ``zfsj``
    (else ``cjsj``) when they form a valid ``YYYY-MM-DD`` date."""
    return iso_date(F.substring(first_present("zfsj", "cjsj"), 1, 10))


def ingest_watermark(store: DataFrame, today: dt.date | str, default_since: dt.date | str,
                     since: dt.date | str | None = None, overlap_days: int = 1) -> DataFrame:
    """The date an incremental refresh resumes from, as one row ``since``.

    An explicit ``since`` wins; else the latest valid stored date minus the
    overlap, else ``default_since``; the result never passes ``today``."""
    today_c = F.lit(today).cast("date")
    if since is not None:
        start = F.lit(since).cast("date")
        return store.sparkSession.range(1).select(F.least(start, today_c).alias("since"))
    latest = store.select(F.max(order_day(store)).alias("d"))
    return latest.select(
        F.least(F.coalesce(F.date_sub("d", overlap_days), F.lit(default_since).cast("date")),
                today_c).alias("since"))


def fetch_windows(spark, since: dt.date | str, today: dt.date | str) -> DataFrame:
    """The windows a refresh asks for: seven-day windows from ``since`` (the
    last one clipped at ``today``), plus ``[today - 1, today]`` unless it is
    already one of them. Its size is set by the two dates alone."""
    s, t = F.lit(since).cast("date"), F.lit(today).cast("date")
    weekly = (spark.range(1)
              .select(F.explode(F.when(s <= t, F.sequence(s, t, F.expr("INTERVAL 7 DAYS")))
                                .otherwise(F.array().cast("array<date>"))).alias("window_start"))
              .select("window_start", F.least(F.date_add("window_start", 6), t).alias("window_end")))
    tail = spark.range(1).select(F.date_sub(t, 1).alias("window_start"), t.alias("window_end"))
    return weekly.unionByName(tail).distinct()


def ingest_window_counts(store: DataFrame, since: dt.date | str, today: dt.date | str) -> DataFrame:
    """Stored orders (one row per key) per fetch window, both ends inclusive;
    empty windows show 0 and an order counts in every window holding its date.

    Windows are expanded to their days, so the match with the orders is an
    equi-join on the date; the calendar side is bounded by the two dates and
    is broadcast."""
    windows = fetch_windows(store.sparkSession, since, today)
    days = windows.select("window_start", "window_end",
                          F.explode(F.sequence("window_start", "window_end")).alias("day"))
    dated = store.select("order_key", order_day(store).alias("day")).filter(F.col("day").isNotNull())
    counts = (dated.join(F.broadcast(days), "day")
              .groupBy("window_start", "window_end").agg(F.count("*").alias("orders")))
    return (windows.join(counts, ["window_start", "window_end"], "left")
            .select("window_start", "window_end", F.coalesce("orders", F.lit(0)).alias("orders")))
