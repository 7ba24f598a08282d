"""Removal of passages that repeat across a corpus.

Texts are cut into units: lines, and within a line sentences and clauses,
since a copied passage seldom fills a whole line. Units are normalised and
their digests grouped over the whole corpus. The earliest occurrence stays;
later ones go where repeated units in a row add up to a passage.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vendstream.llm.tables import numbered, stored
from vendstream.llm.words import mix, slices, word_hashes

# Words that repeated units in a row must hold together to be removed. A
# copied passage of 50 words has about as many in units that it holds whole.
PASSAGE_WORDS = 28
# Shorter units are no evidence, as single words recur everywhere; between
# repeated units they go along.
UNIT_WORDS = 3
# A unit ends at a line break, or at a mark followed by white space.
_UNIT_END = re.compile(r"(?<=\n)|(?<=[.,;:!?]\s)")
_OTHER = re.compile(r"[^\w\0]+")
_ORDER = np.uint64(0xC2B2AE3D27D4EB4F)
UNITS = "row_key long, doc_id long, nth long, start long, end long, words long, digest long"


def _digests(units: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The number of words of each unit and one hash of them in order."""
    words, starts = word_hashes(units)
    counts = np.diff(starts)
    place = np.arange(len(words)) - np.repeat(starts[:-1], counts)
    powers = np.multiply.accumulate(np.full(max(1, int(counts.max(initial=0))), _ORDER))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(words * powers[place])))
    return counts, mix(sums[starts[1:]] - sums[starts[:-1]])


def units(rows: DataFrame) -> DataFrame:
    """One row per unit of UNIT_WORDS or more: ``row_key``, ``doc_id``, the order ``nth``
    in its text, code points ``start`` and ``end``, ``words`` and ``digest``.

    Case, marks and white space do not count in the digest. Null and empty
    texts have no units."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for b in batches for part in slices(b, "text")):
            plain, lengths, counts = [], [], []
            for text in batch.column("text").to_pylist():
                pieces = _UNIT_END.split((text or "").replace("\0", " "))
                plain += _OTHER.sub(" ", "\0".join(pieces).lower()).split("\0")
                lengths += map(len, pieces)
                counts.append(len(pieces))
            words, digests = _digests(pa.array(plain, pa.large_string()))
            first = np.concatenate(([0], np.cumsum(counts)[:-1]))
            ends = np.cumsum(lengths)
            ends = ends - np.repeat(ends[first] - np.array(lengths)[first], counts)
            held = words >= UNIT_WORDS
            # Shorter units take no part in the order.
            nth = np.cumsum(held)
            nth = nth - np.repeat(nth[first] - held[first], counts) - 1
            row = np.repeat(np.arange(batch.num_rows), counts)
            columns = (nth, ends - lengths, ends, words, digests.view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c).cast(pa.int64()).take(pa.array(row[held])) for c in ("row_key", "doc_id")), *(pa.array(c[held], pa.int64()) for c in columns)],
                names=[c.split()[0] for c in UNITS.split(", ")])

    return rows.select("row_key", "doc_id", "text").mapInArrow(cut, UNITS)


def repeated_passages(rows: DataFrame) -> DataFrame:
    """The passages to remove from ``rows`` (row_key, doc_id, text):
    ``row_key``, ``start``, ``end`` (code points of the original text),
    ``words`` and ``first_doc_id``, the first document that holds one of its
    units.

    Occurrences rank by doc_id (none comes last), row and position; the first
    of each unit stays. Every row is judged by itself: a repeated row is a copy
    of the one before it."""
    cut = stored(units(rows), "units")
    rank = F.struct(F.col("doc_id").isNull(), "doc_id", "row_key", "nth")
    first = (cut.groupBy("digest").agg(F.min(rank).alias("first"), F.count("*").alias("n"))
             .filter("n > 1").select("digest", "first"))
    later = cut.join(first, "digest").filter(rank > F.col("first"))
    in_order = Window.partitionBy("row_key").orderBy("nth")
    return (later.withColumn("run", F.col("nth") - F.row_number().over(in_order))
            .groupBy("row_key", "run").agg(F.min("start").alias("start"), F.max("end").alias("end"),
                                           F.sum("words").alias("words"), F.min("first.doc_id").alias("first_doc_id"))
            .filter(F.col("words") >= PASSAGE_WORDS).drop("run"))


def remove_passages(documents: DataFrame) -> DataFrame:
    """The rows of ``documents`` (doc_id, text, ...) that lose passages: their
    columns, with the text that remains, and ``removed``, the spans taken out by
    original offsets. A column of that name gives way."""
    rows = numbered(documents.drop("removed"))
    spans = repeated_passages(rows).groupBy("row_key").agg(
        F.sort_array(F.collect_list(F.struct("start", "end", "words", "first_doc_id"))).alias("removed"))
    left = F.aggregate(
        "removed", F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("out")),
        lambda s, x: F.struct(x["end"].alias("at"), F.concat(
            s["out"], F.substring("text", (s["at"] + 1).cast("int"), (x["start"] - s["at"]).cast("int"))).alias("out")),
        lambda s: F.concat(s["out"], F.substring("text", (s["at"] + 1).cast("int"), F.length("text"))))
    return rows.join(spans, "row_key").withColumn("text", left).drop("row_key")
