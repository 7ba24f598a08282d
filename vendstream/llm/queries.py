"""The corpus operators over a folder of tables: ``documents`` (doc_id, text,
lang, source), ``pages`` (page_id, url, html), ``benchmark`` (item_id, text)
and ``labels`` (doc_id, quality, toxic). Each function reads whole tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vendstream.llm import (benchmark_leaks, block_labeller, collocations, html_text, line_copies, near_copies, packing,
                            passages, quality, secrets, sharding, token_alignment, web_archive)
from vendstream.llm.tables import stored, stored_from_texts
from vendstream.session import shared_dir
from vendstream.sources.tables import table_path

SHARDS = 40


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document in one of SHARDS shards of near-equal bytes, with its
    position ``slot`` there and the fixed ``virtual_slot`` that it hashes to."""
    placed = sharding.shard_documents(_table(spark, tables_dir, "documents"), SHARDS, shared_dir(spark, "shard_map"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")


def extract_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = _table(spark, tables_dir, "pages")
    return html_text.extract_text(pages, block_labeller.train()).select("page_id", "url", "text", "n_chars")


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    pieces = packing.token_pieces(_table(spark, tables_dir, "documents"), packing.default_vocabulary())
    pieces = stored_from_texts(pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"), "pieces")
    return packing.pack_pieces(pieces)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to, and which one stays."""
    return near_copies.near_copies(_table(spark, tables_dir, "documents"))


def benchmark_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that hold benchmark items, also edited."""
    return benchmark_leaks.benchmark_leaks(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that lose passages which an earlier one holds, with the
    text that remains and the spans taken out."""
    return passages.remove_passages(_table(spark, tables_dir, "documents").select("doc_id", "text"))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The secrets in every document, by kind and place."""
    found = secrets.scan_versions(_table(spark, tables_dir, "documents"), shared_dir(spark, "secret_ledger"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(_listed(F.col("secrets")), 256).alias("base_sha256"), _listed(F.col("secrets")).alias("spans"))


def quality_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents good enough to train on, with the scores that decided."""
    documents = _table(spark, tables_dir, "documents")
    model = quality.fit_classifier(documents, _table(spark, tables_dir, "labels"))
    return quality.score_documents(documents, model).filter("kept").drop("kept")


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page and list what the archives then hold."""
    packages = web_archive.write_packages(_table(spark, tables_dir, "pages"), shared_dir(spark, "web_archive"))
    return web_archive.read_packages(packages).select("page_id", "payload_bytes", "payload_digest", "record_type",
                                                      "refers_to", "url")


def align_vocabularies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two vocabularies line up in every document."""
    return token_alignment.align_tokens(_table(spark, tables_dir, "documents"))


def drop_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the long lines that others hold too."""
    left = line_copies.without_repeated_lines(_table(spark, tables_dir, "documents"))
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def rank_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most telling phrases of each language."""
    return collocations.collocations(_table(spark, tables_dir, "documents"))
