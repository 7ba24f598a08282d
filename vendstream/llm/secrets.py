"""Secret scans that look at every distinct text once.

Versions of documents are addressed by their content. A ledger remembers
which blobs were scanned under which version of the rules; a scan reads only
the pairs it has not seen and joins the findings back to every path.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Kinds of secret in the order they are listed: pattern, the group whose
# length decides, and the characters that it needs.
RULES = (
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    ("access", r"AKIA[A-Z0-9]+", 0, 18),
    ("hex", r"[0-9a-f]{16,}", 0, 16),
)
MASK = "[secret]"
_SPAN = "struct<start: int, rank: int, kind: string, end: int>"


def rules_version(rules=RULES) -> str:
    return hashlib.sha256(repr(rules).encode()).hexdigest()[:16]


def _spans(text: Column, rank: int, rule: tuple) -> Column:
    """Where one rule matches, as code-point offsets: the pieces between the
    matches and the matches themselves add up to the text."""
    kind, pattern, group, least = rule
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    told = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found.alias("hit"), told.alias("told"))
    walked = F.aggregate(
        parts, F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{_SPAN}>").alias("spans")),
        lambda s, p: F.struct(
            (s["at"] + F.length(p["gap"]) + F.coalesce(F.length(p["hit"]), F.lit(0))).alias("at"),
            F.when(F.length(p["told"]) >= least, F.concat(s["spans"], F.array(F.struct(
                (s["at"] + F.length(p["gap"])).alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"),
                (s["at"] + F.length(p["gap"]) + F.length(p["hit"])).alias("end")))))
            .otherwise(s["spans"]).alias("spans")),
        lambda s: s["spans"])
    return F.when(text.rlike(pattern), walked).otherwise(F.array().cast(f"array<{_SPAN}>"))


def find_secrets(text: Column, rules=RULES) -> Column:
    """The secrets of a text as an array of start, rank, kind and end, by
    start and then by the order of the rules. Null texts are empty."""
    text = F.coalesce(text, F.lit(""))
    return F.array_sort(F.concat(*(_spans(text, n, rule) for n, rule in enumerate(rules))))


def content_address(text: Column) -> Column:
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def scan_versions(versions: DataFrame, ledger: str, rules=RULES) -> DataFrame:
    """Scan every version of every document and return ``doc_id``, ``blob``
    and ``secrets`` for each row of ``versions`` (doc_id, text).

    ``ledger`` is the folder of the scans so far; it need not exist. Only
    blobs without an entry under these rules are scanned, each once, however
    many rows share it, and their findings are appended. Null texts count as
    empty; a null doc_id keeps its row; repeated rows each get theirs."""
    spark = versions.sparkSession
    version = rules_version(rules)
    schema = f"blob string, secrets array<{_SPAN}>, rules string"
    paths = versions.select("doc_id", content_address(F.col("text")).alias("blob"))
    spark.createDataFrame([], schema).write.mode("append").parquet(ledger)
    seen = spark.read.schema(schema).parquet(ledger).filter(F.col("rules") == version)
    unseen = (paths.groupBy("blob").agg(F.min("doc_id").alias("doc_id")).join(seen, "blob", "left_anti"))
    texts = versions.select("doc_id", "text", content_address(F.col("text")).alias("blob"))
    due = texts.alias("t").join(
        unseen.alias("u"), F.col("t.doc_id").eqNullSafe(F.col("u.doc_id")) & (F.col("t.blob") == F.col("u.blob")),
        "left_semi")
    (due.select("blob", find_secrets(F.col("text"), rules).alias("secrets"), F.lit(version).alias("rules"))
     .write.mode("append").parquet(ledger))
    known = (spark.read.schema(schema).parquet(ledger).filter((F.col("rules") == version) & (F.size("secrets") > 0))
             .dropDuplicates(["blob"]).select("blob", "secrets"))
    return (paths.join(known, "blob", "left")
            .select("doc_id", "blob", F.coalesce("secrets", F.array().cast(f"array<{_SPAN}>")).alias("secrets")))


def mask_secrets(text: Column, secrets: Column) -> Column:
    """The text with every secret replaced by MASK; overlapping secrets are
    replaced as one."""
    merged = F.aggregate(
        secrets, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")),
        lambda s, x: F.struct(
            F.greatest(s["at"], x["end"]).alias("at"),
            F.when(x["start"] >= s["at"], F.concat(
                s["out"], F.substring(text, s["at"] + 1, x["start"] - s["at"]), F.lit(MASK)))
            .otherwise(s["out"]).alias("out")),
        lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text))))
    return F.when(F.size(secrets) > 0, merged).otherwise(text)
