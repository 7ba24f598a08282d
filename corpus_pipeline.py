"""From raw documents to training sequences, one stored stage after another.

Each stage takes the session, the documents that its predecessor kept, and
the folder of the side tables. All but the last return the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vendstream.llm import benchmark_leaks, near_copies, packing, quality, secrets
from vendstream.llm.tables import numbered, rows_of, stored, stored_from_texts, without
from vendstream.session import shared_dir
from vendstream.sources.tables import table_path


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic and low-quality documents. The classifier is fitted on the
    labelled ones among ``docs``; each row is judged by itself, whatever its
    doc_id."""
    model = quality.fit_classifier(docs, spark.read.parquet(table_path(sf_dir, "labels")))
    rows = numbered(docs)
    scored = quality.score_documents(rows.withColumn("doc_id", F.col("row_key")), model)
    rejected = stored(scored.filter("not kept").select(F.col("doc_id").alias("row_key")), "rejected")
    return without(rows, rejected, "row_key").select(*docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near copies: the one with the smallest
    doc_id, and one without only where no other has any."""
    rows = numbered(docs)
    groups = near_copies.near_copies(rows.select(F.col("row_key").alias("doc_id"), "text"))
    groups = stored(groups.select(F.col("doc_id").alias("row_key"), "component_id"), "groups")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key"))
    kept = groups.join(rows.select("row_key", "doc_id"), "row_key").groupBy("component_id").agg(first["row_key"].alias("row_key"))
    copies = stored(groups.join(kept, "row_key", "left_anti").select("row_key"), "copies")
    return without(rows, copies, "row_key").select(*docs.columns)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the rows that hold a benchmark item."""
    rows = numbered(docs)
    leaks = benchmark_leaks.leaks_by_row(rows, spark.read.parquet(table_path(sf_dir, "benchmark")))
    return without(rows, stored(leaks.select("row_key").distinct(), "leaks"), "row_key").select(*docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts and set ``n_chars`` anew where one was."""
    found = secrets.scan_versions(docs, shared_dir(spark, "secret_ledger")).filter(F.size("secrets") > 0)
    found = stored(found.select("doc_id", "blob", "secrets").distinct(), "secrets")
    held = rows_of(docs, found).withColumn("blob", secrets.content_address(F.col("text"))).alias("d")
    found = found.alias("f")
    same = F.col("d.doc_id").eqNullSafe(F.col("f.doc_id")) & (F.col("d.blob") == F.col("f.blob"))
    masked = held.join(found, same, "left").select("d.*", "secrets").withColumn(
        "text", F.when(F.col("secrets").isNotNull(), secrets.mask_secrets(F.col("text"), F.col("secrets")))
        .otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.when(F.col("secrets").isNotNull(), F.length("text").cast("long"))
                                   .otherwise(F.col("n_chars")))
    return without(docs, found).unionByName(masked.select(*docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and place their pieces in training sequences."""
    pieces = packing.token_pieces(docs, packing.default_vocabulary())
    return packing.pack_pieces(stored_from_texts(pieces, "pieces"))


STAGES = [
    ("quality", keep_quality),
    ("near copies", keep_one_of_near_copies),
    ("benchmark copies", drop_benchmark_copies),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to the folder's ``documents``."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = stored_from_texts(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
