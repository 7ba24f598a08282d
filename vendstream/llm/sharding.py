"""Sharding a corpus through fixed virtual slots.

Every document hashes into one of a few thousand slots and stays there. Only
the small map from slots to shards knows how many shards there are. It is
stored in versions; a rebalance edits the newest one and moves no more slots
than the sizes ask for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vendstream.llm.tables import stored

SLOTS = 4096
# Bytes that a document costs besides its text.
ROW_BYTES = 16


def sized(documents: DataFrame, slots: int = SLOTS) -> DataFrame:
    """Each document's ``doc_id``, ``size``, ``text_crc32`` and ``virtual_slot``.

    The size is the text's UTF-8 bytes and ROW_BYTES; a null text has no
    bytes and the checksum 0. The slot depends on doc_id alone; where that is
    null, on the text. Repeated rows are sized and placed one by one."""
    raw = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    crc = F.crc32(raw)
    return documents.select(
        "doc_id", (F.octet_length(raw) + F.lit(ROW_BYTES)).cast("long").alias("size"), crc.alias("text_crc32"),
        F.pmod(F.xxhash64("doc_id", F.when(F.col("doc_id").isNull(), crc)), F.lit(slots)).cast("int")
        .alias("virtual_slot"))


def slot_sizes(rows: DataFrame, slots: int = SLOTS) -> DataFrame:
    """Bytes and rows of every slot, empty slots included."""
    every = rows.sparkSession.range(slots).select(F.col("id").cast("int").alias("virtual_slot"))
    held = rows.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    return every.join(held, "virtual_slot", "left").fillna(0, ["bytes", "rows"])


def edit_map(sizes: DataFrame, shards: int, current: DataFrame | None = None) -> DataFrame:
    """The slot-to-shard map that evens out the shards' bytes.

    A shard of ``current`` keeps its slots, largest first, as far as they fit
    into an even share. The slots left over - all of them without a current
    map, or those of a shard that is no more - go one by one, largest first,
    to the shard with the fewest bytes. The table has one row per slot, so
    the whole assignment is one array expression over a bounded row."""
    if current is None:
        owned = sizes.withColumn("shard", F.lit(None).cast("int"))
    else:
        owned = sizes.join(current.select("virtual_slot", "shard"), "virtual_slot", "left")
        owned = owned.withColumn("shard", F.when(F.col("shard") < shards, F.col("shard")))
    largest_first = Window.partitionBy("shard").orderBy(F.desc("bytes"), "virtual_slot").rowsBetween(
        Window.unboundedPreceding, 0)
    share = (sizes.agg(F.sum("bytes")).first()[0] or 0) / shards
    owned = owned.withColumn("filled", F.sum("bytes").over(largest_first))
    stays = F.col("shard").isNotNull() & (F.col("filled") <= share)
    kept = owned.filter(stays).select("virtual_slot", "shard", "bytes")
    free = owned.filter(~F.coalesce(stays, F.lit(False))).select("virtual_slot", "bytes")

    loads = (owned.sparkSession.range(shards).select(F.col("id").cast("int").alias("shard"))
             .join(kept.groupBy("shard").agg(F.sum("bytes").alias("bytes")), "shard", "left").fillna(0, ["bytes"]))
    table = free.withColumn("shard", F.lit(None).cast("int")).unionByName(
        loads.withColumn("virtual_slot", F.lit(None).cast("int")))
    dealt = table.agg(
        F.sort_array(F.collect_list(F.when(F.col("shard").isNull(), F.struct("bytes", "virtual_slot"))), asc=False)
        .alias("queue"),
        F.sort_array(F.collect_list(F.when(F.col("shard").isNotNull(), F.struct("bytes", "shard")))).alias("loads")
    ).select(F.explode(F.expr(f"""
        aggregate(queue,
          struct(loads, cast(array() as array<struct<virtual_slot: int, shard: int>>) as moved),
          (s, slot) -> struct(
            sort_array(concat(slice(s.loads, 2, {shards}), array(struct(
              s.loads[0].bytes + slot.bytes as bytes, s.loads[0].shard as shard)))) as loads,
            concat(s.moved, array(struct(slot.virtual_slot as virtual_slot, s.loads[0].shard as shard))) as moved),
          s -> s.moved)""")).alias("m")).select("m.virtual_slot", "m.shard")
    return kept.select("virtual_slot", "shard").union(dealt)


def save_map(slot_map: DataFrame, folder: str, version: int) -> DataFrame:
    """Store one version of the map; an existing version is never replaced."""
    path = f"{folder}/version={version}"
    slot_map.coalesce(1).write.mode("errorifexists").parquet(path)
    return load_map(slot_map.sparkSession, folder, version)


def load_map(spark: SparkSession, folder: str, version: int) -> DataFrame:
    return spark.read.schema("virtual_slot int, shard int").parquet(f"{folder}/version={version}")


def place(rows: DataFrame, slot_map: DataFrame) -> DataFrame:
    """Each row's ``shard`` and its gapless position ``slot`` there.

    Rows are numbered within their virtual slot; the rows of the shard's
    earlier virtual slots come before them. No task numbers a whole shard."""
    before = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy("virtual_slot").agg(F.count("*").alias("n")).join(F.broadcast(slot_map), "virtual_slot")
              .select("virtual_slot", "shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start")))
    within = Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size")
    return (rows.withColumn("nth", F.row_number().over(within)).join(F.broadcast(starts), "virtual_slot")
            .withColumn("slot", (F.col("start") + F.col("nth") - 1).cast("long")).drop("start", "nth"))


def shard_documents(documents: DataFrame, shards: int, map_folder: str) -> DataFrame:
    """Put every document into one of ``shards`` shards with near-equal bytes,
    storing the first version of the map in ``map_folder``."""
    rows = stored(sized(documents), "sized")
    slot_map = save_map(edit_map(slot_sizes(rows), shards), map_folder, 1)
    return place(rows, slot_map)
