"""Hierarchical empirical-Bayes quality filter.

A classifier reads each document. Sites and their sections get posteriors of
their own from the documents they hold: a section is shrunk toward its site,
a site toward the corpus, the more so the fewer documents it has.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vendstream.llm.tables import small_side, stored, stored_from_texts
from vendstream.llm.words import release_memory, releasing, sequence_hashes, slices, word_hashes

# Labelled documents that the classifier is fitted on, at most.
LABELLED = 20_000
# Signs - words and marks of style - that the classifier keeps, the strongest
# ones. Weaker than STRONG (a likelihood ratio statistic), a sign may well
# have come about by chance, as there are very many different words.
SIGNS, STRONG = 2_000, 20.0
# Letters that a longer word begins with, as further signs: many languages
# add endings or join words.
STEMS = (3, 4, 5, 6, 7)
# Documents whose posterior chance of being unwanted is higher are rejected.
REJECT = 0.85
# Different signs that a task counts before it passes them on.
COUNTED_AT_ONCE = 1_000_000
_TINY = 1e-6
_WORD, _DIGITS, _MARKS = re.compile(r"[^\W_]+"), re.compile(r"\d+"), re.compile(r"[^\w\s]+|_+")
_CAPITALS = re.compile(r"[A-ZÀ-ÖØ-Þ]+")


def signs_of(text: str | None) -> set[str]:
    """The distinct lower-case words of a text and their stems, and marks for
    its shares of capitals, marks and digits and of distinct words."""
    text = text or ""
    words = _WORD.findall(text.lower())
    found, size = set(words), len(text) or 1
    share = lambda name, part, whole: f" {name}={20 * part // whole}"
    marks = {share("capitals", sum(map(len, _CAPITALS.findall(text))), size),
             share("marks", sum(map(len, _MARKS.findall(text))), size),
             share("digits", sum(map(len, _DIGITS.findall(text))), size),
             share("distinct", len(found), len(words) or 1)}
    return found | {w[:n] + "~" for w in found for n in STEMS if len(w) > n} | marks


def _one_of_copies(documents: DataFrame) -> DataFrame:
    """Leave one document of each group that shares its smallest shingle:
    the words of a text copied fifty times are no evidence fifty times over.
    The choice depends on the texts alone, so every run learns from the same ones."""
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for b in batches for part in slices(b, "text")):
            words, starts = word_hashes(batch.column("text"))
            least = [int(sequence_hashes(words[a:b], 5).min().view(np.int64)) if b > a else 0
                     for a, b in zip(starts[:-1], starts[1:])]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(least, pa.int64())],
                                             names=[*batch.schema.names, "least"])

    return documents.mapInArrow(releasing(mark), "unwanted int, text string, least long").groupBy("least").agg(
        F.min(F.struct(F.xxhash64("text"), "unwanted", "text")).alias("kept")).select("kept.unwanted", "kept.text")


def fit_classifier(documents: DataFrame, labels: DataFrame) -> dict[str, float]:
    """A decision list: for each sign the chance that a document with it is
    unwanted, that is toxic or of quality 0, where that is more than usual.

    Reads up to LABELLED rows of ``labels`` (doc_id, quality, toxic), chosen
    by a hash; rows with both labels null are left out. The sign ``""``
    stands for documents without any of the others."""
    unwanted = F.when((F.col("toxic") == 1) | (F.col("quality") == 0), 1).when(F.coalesce("toxic", "quality").isNotNull(), 0)
    chosen = (labels.select("doc_id", unwanted.alias("unwanted")).filter("unwanted is not null and doc_id is not null")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED))
    read = stored_from_texts(_one_of_copies(documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
                                            .select("unwanted", "text")), "labelled")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, bad = Counter(), Counter()
        table = lambda: pd.DataFrame([(s, bad[s], n) for s, n in held.items()], columns=["sign", "bad", "n"])
        for batch in batches:
            for flag, text in zip(batch["unwanted"], batch["text"]):
                found = signs_of(text)
                held.update(found)
                bad.update(found if flag else ())
                if len(held) > COUNTED_AT_ONCE:
                    yield table()
                    held, bad = Counter(), Counter()
        yield table()

    counts = read.mapInPandas(releasing(count), "sign string, bad long, n long").groupBy("sign").agg(
        F.sum("bad").alias("bad"), F.sum("n").alias("n"))
    rate = read.agg(F.avg("unwanted")).first()[0] or 0.0
    if not 0 < rate < 1:
        return {"": rate}
    part = lambda held, expected: held * F.log(F.greatest(held, F.lit(_TINY)) / expected)
    strength = 2 * (part(F.col("bad"), F.col("n") * rate) + part(F.col("n") - F.col("bad"), F.col("n") * (1 - rate)))
    chance = (F.col("bad") + rate) / (F.col("n") + 1)
    strongest = (counts.select("sign", chance.alias("chance"), strength.alias("strength"))
                 .filter((F.col("strength") >= STRONG) & (F.col("chance") > rate))
                 .orderBy(F.desc("strength"), "sign").limit(SIGNS).collect())
    found = {r["sign"]: r["chance"] for r in strongest}
    plain = read.filter(evidence(F.col("text"), found | {"": -1.0}) < 0)
    left = plain.agg(F.sum("unwanted").alias("bad"), F.count("*").alias("n")).first()
    return found | {"": ((left["bad"] or 0) + rate) / (left["n"] + 1)}


def evidence(text: Column, classifier: dict[str, float]) -> Column:
    """The chance of being unwanted by the strongest sign of a document."""
    @F.pandas_udf("double")
    def strongest(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([max((classifier[s] for s in classifier.keys() & signs_of(t)), default=classifier[""])
                             for t in texts], dtype=float)
        release_memory()

    return strongest(text)


def _log_odds(p: Column) -> Column:
    p = F.greatest(F.least(p, F.lit(1 - _TINY)), F.lit(_TINY))
    return F.log(p / (1 - p))


def _shrunk(groups: DataFrame, parent: Column) -> Column:
    """Each group's rate of unwanted documents (``bad`` of ``n``), drawn
    toward its parent's.

    The parent's rate counts as so many documents: few where the groups differ
    by more than chance, many where they don't."""
    rate = F.col("bad") / F.col("n")
    told = groups.agg((F.sum("bad") / F.sum("n")).alias("mean"), F.count("*").alias("groups"), F.sum("n").alias("n"),
                      (F.sum(F.col("n") * (rate - parent) ** 2) / F.sum("n")).alias("between")).first()
    spread = (told["mean"] or 0.0) * (1 - (told["mean"] or 0.0))
    beyond_chance = (told["between"] or 0.0) - spread * told["groups"] / (told["n"] or 1)
    strength = min(1e6, max(1.0, spread / max(beyond_chance, _TINY)))
    return (F.col("bad") + strength * parent) / (F.col("n") + strength)


def score_documents(documents: DataFrame, classifier: dict[str, float], host: str = "source",
                    path: str = "lang") -> DataFrame:
    """``doc_id``, ``evidence`` (the classifier's chance of being unwanted
    from the text alone), ``site_rate``, ``unwanted`` (the posterior) and
    ``kept``, for every row of ``documents``.

    Null texts are empty. Null hosts and paths are groups of their own."""
    read = stored_from_texts(documents.select("doc_id", F.col(host).alias("host"), F.col(path).alias("path"),
                                              evidence(F.col("text"), classifier).alias("evidence")), "evidence")
    paths = stored(read.groupBy("host", "path").agg(F.count("*").alias("n"), F.sum("evidence").alias("bad")), "paths")
    hosts = paths.groupBy("host").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    prior = F.lit(paths.agg(F.sum("bad") / F.sum("n")).first()[0] or 0.0)
    hosts = hosts.select(F.col("host").alias("site"), _shrunk(hosts, prior).alias("host_rate"))
    paths = paths.join(hosts, F.col("host").eqNullSafe(F.col("site")))
    paths = paths.select("site", F.col("path").alias("section"), _shrunk(paths, F.col("host_rate")).alias("site_rate"))
    odds = _log_odds(F.col("evidence")) + _log_odds(F.col("site_rate")) - _log_odds(prior)
    return (read.join(small_side(paths), F.col("host").eqNullSafe(F.col("site")) & F.col("path").eqNullSafe(F.col("section")))
            .withColumn("unwanted", 1 / (1 + F.exp(-odds)))
            .select("doc_id", "evidence", "site_rate", "unwanted", (F.col("unwanted") <= REJECT).alias("kept")))
