"""Benchmark items that a training corpus contains, also edited.

The short word sequences of each item are seeds. Where a document shares a
seed that few items hold, the passage around it is aligned with the item by
Smith-Waterman, so that changed, added and dropped words cost little. A
common phrase alone brings nobody together: seeds that many items hold count
only where the passage shares several.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vendstream.llm.tables import numbered, rows_of, stored, stored_from_texts
from vendstream.llm.words import releasing, sequence_hashes, slices, word_hashes

SEED_WORDS = 4
# A seed with at most this many places in the benchmark is rare.
RARE = 8
# The share of an item's words that seeds must cover around a common seed.
SEVERAL = 0.25
# The share of an item's best possible alignment that counts as a copy.
COPIED = 0.4
MATCH, MISMATCH, GAP = 2, -1, -1
# Bits of the filter that spares the shuffle most of the corpus; 16 MB.
FILTER_BITS = 1 << 27


def _runs(words: np.ndarray, starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Where each run of ``size`` words within one text begins, and its hash."""
    if len(words) < size:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    left = np.repeat(starts[1:], np.diff(starts)) - np.arange(len(words))
    at = np.flatnonzero(left >= size)
    return at, sequence_hashes(words, size)[at]


def _item_seeds(items: DataFrame) -> DataFrame:
    """Every run of SEED_WORDS words of the items, or all words of a shorter
    one: ``item_id``, ``item_at`` (its first word), ``seed``, and ``n`` and
    ``size``, the words of the item and of the run."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for b in batches for part in slices(b, "text")):
            words, starts = word_hashes(batch.column("text"))
            for size in range(1, SEED_WORDS + 1):
                at, seeds = _runs(words, starts, size)
                row = np.searchsorted(starts, at, side="right") - 1
                n = np.diff(starts)[row]
                own = np.minimum(n, SEED_WORDS) == size
                at, seeds, row, n = at[own], seeds[own], row[own], n[own]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("item_id").cast(pa.int64()).take(pa.array(row, pa.int64())), pa.array(at - starts[row], pa.int64()),
                     pa.array(seeds.view(np.int64)), pa.array(n, pa.int64()), pa.array(np.full(len(at), size), pa.int64())],
                    names=["item_id", "item_at", "seed", "n", "size"])

    return items.select("item_id", "text").mapInArrow(cut, "item_id long, item_at long, seed long, n long, size long")


def _shared_seeds(rows: DataFrame, kept: np.ndarray, sizes: list[int], reach: int) -> DataFrame:
    """The runs of ``sizes`` words that the bit set ``kept`` holds: ``row_key``,
    ``at``, ``seed`` and ``covered``, how many words within ``reach`` of it
    lie in such runs. A single word counts only where it is the whole text."""
    bits = rows.sparkSession.sparkContext.broadcast(kept)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for b in batches for part in slices(b, "text")):
            words, starts = word_hashes(batch.column("text"))
            found, edges = [], np.zeros(len(words) + 1, np.int64)
            for size in sizes:
                at, seeds = _runs(words, starts, size)
                place = seeds & np.uint64(FILTER_BITS - 1)
                hit = (bits.value[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) == 1
                at, seeds = at[hit], seeds[hit]
                if size == 1:
                    alone = np.diff(starts)[np.searchsorted(starts, at, side="right") - 1] == 1
                    at, seeds = at[alone], seeds[alone]
                edges[at] += 1
                edges[at + size] -= 1
                found.append((at, seeds))
            at, seeds = (np.concatenate(part) for part in zip(*found))
            row = np.searchsorted(starts, at, side="right") - 1
            covered = np.concatenate(([0], np.cumsum(np.cumsum(edges[:-1]) > 0)))
            covered = covered[np.minimum(at + reach, starts[row + 1])] - covered[np.maximum(at - reach, starts[row])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("row_key").take(pa.array(row, pa.int64())), pa.array(at - starts[row], pa.int64()),
                 pa.array(seeds.view(np.int64)), pa.array(covered, pa.int64())], names=["row_key", "at", "seed", "covered"])

    return rows.select("row_key", "text").mapInArrow(releasing(cut), "row_key long, at long, seed long, covered long")


def _filter_bits(seeds: DataFrame) -> np.ndarray:
    """A bit set of the seeds. Its size is fixed, however many there are."""
    place = F.col("seed").bitwiseAND(F.lit(FILTER_BITS - 1))
    words = seeds.groupBy(F.shiftright(place, 6).alias("word")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast((seed & {FILTER_BITS - 1}) & 63 as int))")).alias("bits")).toPandas()
    bits = np.zeros(FILTER_BITS // 64, np.uint64)
    bits[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64).view(np.uint64)
    return bits


def may_match(item: np.ndarray, passage: np.ndarray) -> bool:
    """False where an alignment cannot reach COPIED, as the passage lacks too
    many of the item's words. Spares most alignments of common phrases."""
    return np.count_nonzero(np.isin(item, passage)) >= COPIED * len(item)


def align(item: np.ndarray, passage: np.ndarray) -> float:
    """The best local alignment of two word sequences, as a share of what the
    whole item would score."""
    if not len(item) or not len(passage):
        return 0.0
    steps = -GAP * np.arange(len(passage) + 1)
    row, best = np.zeros(len(passage) + 1, np.int64), 0
    for word in item:
        down = np.where(passage == word, MATCH, MISMATCH) + row[:-1]
        row = np.maximum(np.concatenate(([0], np.maximum(down, row[1:] + GAP))), 0)
        row = np.maximum.accumulate(row + steps) - steps
        best = max(best, int(row.max()))
    return best / (MATCH * len(item))


def _passages(texts: DataFrame) -> DataFrame:
    """The word hashes of each listed place of a text, one row per place."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for n in range(batch.num_rows):
                row, places = batch.slice(n, 1), batch.column("places")[n].as_py()
                words, _ = word_hashes(row.column("text"))
                same = pa.array(np.zeros(len(places), np.int64))
                yield pa.RecordBatch.from_arrays(
                    [row.column("row_key").take(same), row.column("doc_id").cast(pa.int64()).take(same),
                     pa.array([p["item_id"] for p in places], pa.int64()), pa.array([p["lo"] for p in places], pa.int64()),
                     pa.array([words[p["lo"]:p["hi"]].tobytes() for p in places], pa.binary())],
                    names=["row_key", "doc_id", "item_id", "first_word", "passage"])

    return texts.select("row_key", "doc_id", "text", "places").mapInArrow(
        releasing(cut), "row_key long, doc_id long, item_id long, first_word long, passage binary")


def _scored(pairs: DataFrame) -> DataFrame:
    """``score`` for each ``passage`` and the ``text`` of its item."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, starts = word_hashes(batch.column("text"))
            scores = []
            for n, passage in enumerate(batch.column("passage")):
                item, passage = words[starts[n]:starts[n + 1]], np.frombuffer(passage.as_py(), np.uint64)
                scores.append(align(item, passage) if may_match(item, passage) else 0.0)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("row_key", "doc_id", "item_id", "first_word")), pa.array(scores, pa.float64())],
                names=["row_key", "doc_id", "item_id", "first_word", "score"])

    return pairs.select("row_key", "doc_id", "item_id", "first_word", "passage", "text").mapInArrow(
        score, "row_key long, doc_id long, item_id long, first_word long, score double")


def candidate_places(rows: DataFrame, items: DataFrame) -> DataFrame:
    """Where a row may hold an item: ``row_key``, ``item_id`` and the words
    ``lo`` to ``hi`` to align. Each shared rare seed gives at most RARE
    places, so the list grows with the corpus, not with rows times items."""
    seeds = stored(_item_seeds(items), "seeds")
    reach, sizes = seeds.agg(F.max("n"), F.collect_set("size")).first()
    # What has to be covered around a seed before its items are looked up.
    need = F.when(F.col("held") > RARE, SEVERAL * F.col("n")).otherwise(0)
    held = seeds.groupBy("seed").agg(F.count("*").alias("held"), F.min("n").alias("n")).select("seed", "held", need.alias("least"))
    hits = _shared_seeds(rows, _filter_bits(seeds), sorted(sizes) or [SEED_WORDS], reach or 0)
    met = hits.join(held, "seed").filter("covered >= least").join(seeds, "seed").filter(F.col("covered") >= need)
    # Seeds of one copy lie on about the same diagonal.
    shift, size = F.col("at") - F.col("item_at"), F.col("n") + 1
    return (met.groupBy("row_key", "item_id", F.floor(shift / size))
            .agg(F.greatest(F.min(shift) - F.first("n") / 2, F.lit(0)).cast("long").alias("lo"),
                 F.max(shift + size * 3 / 2).cast("long").alias("hi"))
            .select("row_key", "item_id", "lo", "hi"))


def leaks_by_row(rows: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Copies of benchmark items (item_id, text) in ``rows`` (row_key, doc_id,
    text): ``row_key``, ``doc_id``, ``item_id``, ``score`` (1 for a full copy)
    and ``first_word``, where the passage begins. A row lists each item once,
    with its best score.

    One shared rare seed is enough for an alignment. An item of two or three
    words has to occur whole; one of a single word, which any text may hold,
    only matches a text of just that word. Texts without words match nothing,
    and items without an id are left out."""
    items = benchmark.filter("item_id is not null").select("item_id", "text")
    places = stored_from_texts(candidate_places(rows, items).groupBy("row_key")
                               .agg(F.collect_list(F.struct("item_id", "lo", "hi")).alias("places")), "places")
    texts = rows_of(rows.select("row_key", "doc_id", "text"), places, "row_key").join(places, "row_key")
    return (_scored(_passages(texts).join(items, "item_id"))
            .filter(F.col("score") >= COPIED).groupBy("row_key", "doc_id", "item_id")
            .agg(F.max("score").alias("score"), F.max_by("first_word", "score").alias("first_word")))


def benchmark_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``leaks_by_row`` for documents (doc_id, text) without a row key. Rows
    without a doc_id are searched too and listed with a null one."""
    return leaks_by_row(numbered(documents.select("doc_id", "text")), benchmark).drop("row_key")
