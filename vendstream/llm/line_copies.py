"""Removal of long lines that many documents repeat, such as notices and menus.

The texts are read once for the digests of their long lines. Two aggregates
of plain numbers, combined before each shuffle, count the documents of every
digest and find the one that keeps the line, so a line that very many
documents hold burdens no single task. What comes back is a compressed bitmap
per document, not its text.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vendstream.llm.tables import numbered, small_side, stored
from vendstream.llm.words import slices

# Shorter lines are never removed.
LINE_CHARS = 40
# Documents that must hold a line before it is removed from any.
DOCUMENTS = 5
# Bitmaps that surely fit into every executor.
BROADCAST_BITMAPS = 250_000
_BLANKS = b" \t\n\v\f\r"
LINES = "high long, low long, no_id boolean, doc_id long, row_key long, nth int, lines int, again boolean"


def long_lines(rows: DataFrame) -> DataFrame:
    """One row per line of LINE_CHARS or more: its 128-bit digest in two
    halves, its document, its number there, the document's ``lines``, and
    whether the row holds it ``again``.

    White space at the ends and the case of A-Z do not count. A row without
    doc_id has its row_key in place of one."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for b in batches for part in slices(b, "text")):
            digests, row, nth, lines, again = [], [], [], [], []
            for n, text in enumerate(batch.column("text").cast(pa.large_binary()).to_pylist()):
                every, seen = (text or b"").split(b"\n"), set()
                for k, line in enumerate(every):
                    if len(line) >= LINE_CHARS:
                        key = line.strip(_BLANKS).lower()
                        if len(key) >= LINE_CHARS and (key.isascii() or len(key.decode()) >= LINE_CHARS):
                            digests.append(xxhash.xxh3_128_digest(key))
                            again.append(digests[-1] in seen)
                            seen.add(digests[-1])
                            row.append(n)
                            nth.append(k)
                            lines.append(len(every))
            halves = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
            row = pa.array(row, pa.int64())
            doc_id = batch.column("doc_id").cast(pa.int64()).take(row)
            row_key = batch.column("row_key").take(row)
            yield pa.RecordBatch.from_arrays(
                [pa.array(halves[:, 0]), pa.array(halves[:, 1]), doc_id.is_null(), doc_id.fill_null(row_key), row_key,
                 pa.array(nth, pa.int32()), pa.array(lines, pa.int32()), pa.array(again, pa.bool_())], names=[c.split()[0] for c in LINES.split(", ")])

    return rows.select("row_key", "doc_id", "text").mapInArrow(cut, LINES)


def repeated_lines(lines: DataFrame, documents: int = DOCUMENTS) -> DataFrame:
    """The ``long_lines`` to remove: those in ``documents`` rows or more, but
    for the first row with the largest doc_id (rows without one come last)."""
    holders = lines.filter(~F.col("again")).groupBy("high", "low", "no_id", "doc_id").agg(
        F.count("*").alias("n"), F.min("row_key").alias("row"))
    last = F.coalesce(F.max_by("row", F.when(~F.col("no_id"), F.col("doc_id"))), F.max("row"))
    repeated = holders.groupBy("high", "low").agg(F.sum("n").alias("n"), last.alias("last")).filter(F.col("n") >= documents)
    repeated = stored(repeated.select("high", "low", "last"), "repeated")
    return lines.join(small_side(repeated), ["high", "low"]).filter("row_key != last").select("row_key", "nth", "lines")


def keep_bitmaps(rows: DataFrame, documents: int = DOCUMENTS) -> DataFrame:
    """Per row that loses lines: ``row_key``, ``n_dropped`` and ``keep``, one
    bit per line of its text, packed and compressed."""
    removed = repeated_lines(stored(long_lines(rows), "lines"), documents).groupBy("row_key").agg(
        F.max("lines").alias("lines"), F.collect_list("nth").alias("removed"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            maps = []
            for lines, dropped in zip(batch.column("lines").to_pylist(), batch.column("removed")):
                keep = np.ones(lines, np.uint8)
                keep[dropped.values.to_numpy()] = 0
                maps.append(zlib.compress(np.packbits(keep).tobytes()))
            dropped = pa.array([len(d) for d in batch.column("removed")], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("row_key"), dropped, pa.array(maps, pa.binary())],
                                             names=["row_key", "n_dropped", "keep"])

    return removed.mapInArrow(pack, "row_key long, n_dropped long, keep binary")


def kept_text(text: str | None, keep: bytes | None) -> str:
    """The lines of a text that its bitmap keeps; all of them without one."""
    if keep is None:
        return text or ""
    bits = np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8))
    return "\n".join([line for line, stays in zip((text or "").split("\n"), bits) if stays])


def without_repeated_lines(documents: DataFrame) -> DataFrame:
    """Every row of ``documents`` (doc_id, text): ``doc_id``, the ``text``
    that remains, ``n_lines`` before and ``n_dropped``.

    Null and empty texts are one empty line. Each row counts as a document,
    also where several share a doc_id."""
    rows = numbered(documents.select("doc_id", "text"))
    bitmaps = stored(keep_bitmaps(rows), "bitmaps")

    def drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for b in batches for part in slices(b, "text")):
            texts = batch.column("text").to_pylist()
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()),
                 pa.array([kept_text(t, k) for t, k in zip(texts, batch.column("keep").to_pylist())], pa.string()),
                 pa.array([(t or "").count("\n") + 1 for t in texts], pa.int64()), batch.column("n_dropped").fill_null(0)],
                names=["doc_id", "text", "n_lines", "n_dropped"])

    # Many bitmaps are hashed, so that the texts are dealt out but not sorted.
    return rows.join(small_side(bitmaps.hint("shuffle_hash"), BROADCAST_BITMAPS), "row_key", "left").mapInArrow(
        drop, "doc_id long, text string, n_lines long, n_dropped long")
