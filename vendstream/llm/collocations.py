"""Phrases whose words keep company more than their parts would suggest.

Counting is divided by prefix: phrases that begin alike are counted in one
group, and the groups are cut so that each fits in memory. A group sorts its
word sequences, which makes them the leaves of a subtree as deep as the longest
phrase, and reads the count of every phrase from the leaves below its node.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vendstream.llm.tables import small_side, stored
from vendstream.llm.words import LOWER, byte_set, mix, slices, text_bytes, word_runs

WORDS = 4
# Occurrences of a phrase that is worth a score.
COUNT = 30
# A phrase is dropped if a longer one around it has this share of its count.
PART_OF = 80
LISTED = 2000
# Sequences that a group holds, about.
GROUP_LEAVES = 1_000_000
# Text bytes whose sequences are counted before they are sent.
SLICE = 4 << 20
# Prefixes of a slice with less than this share of it are never heavy.
HEAVY_SHARE = 1 / 4096
# Distinct words that are counted before they are sent.
KNOWN_WORDS = 1 << 17
# The most frequent words have short numbers; others are sent by their hash.
NUMBERED_WORDS = 1 << 20
# Rows of phrases that surely fit into every executor.
BROADCAST_PHRASES = 500_000
_BREAKS = byte_set(b".,;:!?\n\v\f\r")
_BLANKS = _BREAKS | byte_set(b" \t")
_BASE = np.uint64(0x9FB21C651E98DF25)
_NODE = ["w1", "w2", "w3", "w4"]


def _rows(documents: DataFrame) -> DataFrame:
    lang = F.coalesce("lang", F.lit("und"))
    return documents.select(lang.alias("lang"), F.xxhash64(lang).alias("salt"), "text")


def _words(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """Per word of a batch: its hash, which differs between languages and is
    above NUMBERED_WORDS, the run of words without a mark it stands in, its text's row, and
    where it lies in the batch's bytes."""
    raw, offsets = text_bytes(batch.column("text"))
    hashes, starts, lengths = word_runs(raw, offsets, _BLANKS)
    row = np.searchsorted(offsets, starts, side="right") - 1
    salt = batch.column("salt").to_numpy().view(np.uint64)
    hashes = mix(hashes ^ salt[row])
    run = np.searchsorted(np.flatnonzero(_BREAKS[raw]), starts) + row
    return np.maximum(hashes, np.uint64(NUMBERED_WORDS + 1)), run, row, starts, lengths, raw


def _sequences(words: np.ndarray, run: np.ndarray) -> np.ndarray:
    """The WORDS words from each word on, 0 beyond the end of its run or from
    a word that is 0. Sequences of one word are left out."""
    found = np.zeros((WORDS, len(words)), np.uint64)
    found[0] = words
    for k in range(1, WORDS):
        found[k, :-k] = np.where((run[k:] == run[:-k]) & (found[k - 1, :-k] != 0), words[k:], np.uint64(0))
    return found[:, found[1] != 0]


def _prefixes(sequences: np.ndarray) -> list[np.ndarray]:
    """A hash of the first two, three, ... words of each sequence."""
    found = [sequences[0]]
    for word in sequences[1:]:
        found.append(mix(found[-1] * _BASE + word))
    return found[1:]


def vocabulary(documents: DataFrame) -> DataFrame:
    """Counts ``n`` by ``hash``: of each word, with its ``lang`` and ``word``,
    and of the prefixes that may be heavy, where these are null."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, names = Counter(), {}

        def rows() -> pa.RecordBatch:
            lang, word = zip(*(names.get(h, (None, None)) for h in known)) if known else ((), ())
            return pa.RecordBatch.from_arrays(
                [pa.array(lang, pa.string()), pa.array(word, pa.string()),
                 pa.array(np.array(list(known), np.uint64).view(np.int64)), pa.array(list(known.values()), pa.int64())],
                names=["lang", "word", "hash", "n"])

        for batch in (part for b in batches for part in slices(b, "text", SLICE)):
            words, run, row, starts, lengths, raw = _words(batch)
            every, first, n = np.unique(words, return_index=True, return_counts=True)
            for h, k in zip(every.tolist(), first.tolist()):
                if h not in names:
                    word = LOWER[raw[starts[k]:starts[k] + lengths[k]]].tobytes().decode()
                    names[h] = batch.column("lang")[row[k]].as_py(), word
            known.update(dict(zip(every.tolist(), n.tolist())))
            for prefix in _prefixes(_sequences(words, run))[:-1]:
                every, n = np.unique(prefix, return_counts=True)
                heavy = n > max(1, HEAVY_SHARE * len(prefix))
                known.update(dict(zip(every[heavy].tolist(), n[heavy].tolist())))
            if len(known) > KNOWN_WORDS:
                yield rows()
                known, names = Counter(), {}
        yield rows()

    return (_rows(documents).mapInArrow(count, "lang string, word string, hash long, n long")
            .groupBy("hash", "lang", "word").agg(F.sum("n").alias("n")))


def _merged(rows: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sequences in order, equal ones as one with their counts added up. What
    ``rows`` holds beside the WORDS words goes along."""
    order = np.lexsort(rows[WORDS - 1::-1])
    rows, n = rows[:, order], n[order]
    fresh = np.flatnonzero(np.concatenate(([True], (rows[:WORDS, 1:] != rows[:WORDS, :-1]).any(axis=0))))
    return rows[:, fresh], np.add.reduceat(n, fresh)


def _packed(rows: np.ndarray, n: np.ndarray) -> bytes:
    # Bytes of the same weight together: most of them are 0.
    values = np.concatenate((rows.ravel(), n.view(np.uint64))).view(np.uint8).reshape(-1, 8)
    return pa.compress(values.T.tobytes(), "zstd", asbytes=True)


def _unpacked(leaves: bytes, size: int) -> np.ndarray:
    values = np.frombuffer(pa.decompress(leaves, 8 * (WORDS + 2) * size, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(values.reshape(8, -1).T).view(np.uint64).reshape(WORDS + 2, size)


def _number(words: np.ndarray, known: np.ndarray, numbers: np.ndarray, complete: bool) -> np.ndarray:
    """The numbers of ``known`` words, which are in order, and the hashes of
    others. If ``known`` is complete, others are too rare for any phrase: 0."""
    if not len(known):
        return np.zeros_like(words)
    at = np.minimum(np.searchsorted(known, words), len(known) - 1)
    return np.where(known[at] == words, numbers[at], np.uint64(0) if complete else words)


def phrase_nodes(documents: DataFrame, frequent: np.ndarray, complete: bool, groups: int, heavy: np.ndarray,
                 least: int) -> DataFrame:
    """The count ``n`` of every phrase of two words or more that occurs
    ``least`` times, by its words ``w1`` to ``w4`` (0 beyond its end): their
    place in ``frequent`` from 1 on, or else their hash.

    A sequence goes to the group of its first two words, of its first three
    if these two are ``heavy``, or of all four. The counts of a heavy prefix
    from several groups are added up in the end."""
    order = np.argsort(frequent)
    known = documents.sparkSession.sparkContext.broadcast((frequent[order], order.astype(np.uint64) + np.uint64(1)))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for b in batches for part in slices(b, "text", SLICE)):
            words, run, *_ = _words(batch)
            numbers = _number(words, *known.value, complete)
            sequences = _sequences(numbers, run)
            if not sequences.shape[1]:
                continue
            key, *longer = _prefixes(_sequences(np.where(numbers == 0, numbers, words), run))
            depth = np.full(len(key), 2, np.uint64)
            for prefix in longer:
                split = np.isin(key, heavy)
                key, depth = np.where(split, prefix, key), depth + split
            rows, n = _merged(np.vstack((sequences, depth, key % np.uint64(groups))), np.ones(len(key), np.int64))
            order = np.argsort(rows[-1], kind="stable")
            parts = np.split(order, np.flatnonzero(np.diff(rows[-1, order])) + 1)
            yield pa.RecordBatch.from_arrays(
                [pa.array([int(rows[-1, p[0]]) for p in parts], pa.int64()), pa.array([len(p) for p in parts], pa.int64()),
                 pa.array([_packed(rows[:-1, p], n[p]) for p in parts], pa.binary())], names=["group", "size", "leaves"])

    def subtree(table: pa.Table) -> pa.Table:
        parts = [_unpacked(leaves.as_py(), size.as_py()) for leaves, size in zip(table.column("leaves"), table.column("size"))]
        leaves = np.concatenate(parts, axis=1)
        leaves, n = _merged(leaves[:-1], leaves[-1].view(np.int64))
        nodes, fresh = [], np.concatenate(([True], leaves[0, 1:] != leaves[0, :-1]))
        for depth in range(2, WORDS + 1):
            fresh[1:] |= leaves[depth - 1, 1:] != leaves[depth - 1, :-1]
            at = np.flatnonzero(fresh)
            total = np.add.reduceat(n, at)
            # Above the prefix that was dealt by, other groups hold leaves as well.
            kept = (leaves[depth - 1, at] != 0) & ((total >= least) | (leaves[WORDS, at] > depth))
            node = leaves[:WORDS, at[kept]].view(np.int64)
            node[depth:] = 0
            nodes.append(np.vstack((node, total[kept])))
        return pa.table(list(np.concatenate(nodes, axis=1)), names=[*_NODE, "n"])

    dealt = _rows(documents).mapInArrow(deal, "group long, size long, leaves binary")
    nodes = dealt.groupBy("group").applyInArrow(lambda t: subtree(t), ", ".join(f"{c} long" for c in [*_NODE, "n"]))
    return nodes.groupBy(*_NODE).agg(F.sum("n").alias("n")).filter(F.col("n") >= least)


def _spelt(nodes: DataFrame, words: DataFrame) -> DataFrame:
    """``lang``, ``words``, ``phrase`` and ``n`` of phrases given by ``number``."""
    names = small_side(words.select("number", "lang", "word"), BROADCAST_PHRASES)
    for k, column in enumerate(_NODE):
        name = names.select(F.col("number").alias(column), F.col("word").alias(f"s{k}"), *(["lang"] if k == 0 else []))
        nodes = nodes.join(name, column, "inner" if k < 2 else "left")
    spelt = F.array_compact(F.array(*(f"s{k}" for k in range(WORDS))))
    return nodes.select("lang", spelt.alias("words"), F.array_join(spelt, " ").alias("phrase"), "n")


def _part(first: Column, size: Column) -> Column:
    return F.array_join(F.slice("words", first, size), " ")


def phrase_counts(documents: DataFrame, least: int = COUNT) -> tuple[DataFrame, DataFrame, DataFrame]:
    """All frequent phrases of two to WORDS words (``lang``, ``words``,
    ``phrase``, ``n``), all frequent words (``lang``, ``phrase``, ``n``) and the
    number of words ``n`` in each language."""
    found = stored(vocabulary(documents), "vocabulary")
    words = found.filter("word is not null")
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    groups = 1 + (totals.agg(F.sum("n")).first()[0] or 0) // GROUP_LEAVES
    # At most sixteen for each group.
    heavy = found.filter(F.col("word").isNull() & (F.col("n") > GROUP_LEAVES // 8)).select("hash").toPandas()["hash"]
    words = words.filter(F.col("n") >= least)
    top = words.orderBy(F.desc("n"), "hash").limit(NUMBERED_WORDS).select("hash").toPandas()
    nodes = phrase_nodes(documents, top["hash"].to_numpy(np.int64).view(np.uint64), len(top) < NUMBERED_WORDS, groups,
                         heavy.to_numpy(np.int64).view(np.uint64), least)
    top["number"] = np.arange(1, len(top) + 1)
    numbers = documents.sparkSession.createDataFrame(top, "hash long, number long")
    words = words.join(F.broadcast(numbers), "hash", "left").withColumn("number", F.coalesce("number", "hash"))
    return stored(_spelt(nodes, words), "phrases"), words.select("lang", F.col("word").alias("phrase"), "n"), totals


def collocations(documents: DataFrame, least: int = COUNT, listed: int = LISTED) -> DataFrame:
    """The ``listed`` best phrases of each language in ``documents`` (text,
    lang): ``lang``, ``rank``, ``phrase``, its count ``a``, the counts ``l`` and
    ``r`` of its two parts, the language's words ``n``, and ``score``.

    A phrase scores 2,000,000 * a / (l + r), rounded down, at the cut where that is
    least. Marks and line breaks end a phrase. A phrase that mostly occurs
    within one longer phrase is left out. Rows without a language are ``und``;
    repeated rows count each time; null and empty texts have no phrases."""
    phrases, words, totals = phrase_counts(documents, least)
    counts = small_side(stored(phrases.select("lang", "phrase", "n").union(words), "counts"), BROADCAST_PHRASES)
    size = F.size("words")

    longer = phrases.filter(size > 2).select("lang", "n", "words", F.explode(F.sequence(F.lit(2), size - 1)).alias("size")).select(
        "lang", "n", "words", "size", F.explode(F.sequence(F.lit(1), F.size("words") - F.col("size") + 1)).alias("first"))
    around = longer.groupBy("lang", _part(F.col("first"), F.col("size")).alias("phrase")).agg(F.max("n").alias("around"))
    whole = phrases.join(around, ["lang", "phrase"], "left").filter(
        F.col("around").isNull() | (100 * F.col("around") < PART_OF * F.col("n")))

    cuts = whole.select("lang", "phrase", F.col("n").alias("a"), "words", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", _part(F.lit(1), F.col("k")).alias("left"),
                       _part(F.col("k") + 1, F.size("words") - F.col("k")).alias("right"))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])
    # Beyond 64 bits, the product stays exact as a decimal.
    cuts = cuts.withColumn("score", F.expr("(cast(2000000 as decimal(18, 0)) * a) div (l + r)"))
    worst = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = worst.withColumn("rank", F.row_number().over(best).cast("long")).filter(F.col("rank") <= listed)
    return ranked.join(F.broadcast(totals), "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
